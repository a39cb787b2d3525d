"""Data quality checks for completeness, consistency and freshness, and the load audit trail."""
