"""On-demand queries for reports, the dashboard and customer segments."""
