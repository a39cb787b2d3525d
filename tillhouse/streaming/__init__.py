"""Structured Streaming versions of the current-day jobs.

API responses can arrive days late and out of order, and none may be dropped, so no watermark can safely
close a window. State is therefore kept in warehouse tables instead of the executors' state stores:
each micro-batch is upserted into those tables, and only the affected dates are recomputed.
"""
