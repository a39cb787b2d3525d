"""Denormalized tables for dashboards. Each has a single grain, so aggregations never double-count amounts."""
