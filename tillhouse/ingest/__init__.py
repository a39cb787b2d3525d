"""Ingest polled JSON responses into dimension tables, fact tables and report marts."""
