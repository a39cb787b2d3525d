"""Data marts: persisted aggregates of the fact tables, refreshed in full or for a date range."""
