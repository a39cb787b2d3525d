"""Streaming alerts for late or slow deliveries by branch and day. Later updates can retract an alert."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, named
from tillhouse.marts.mart import BRANCH_DAY_KEY
from tillhouse.operators.merge import record_version_expr, upsert
from tillhouse.operators.percentiles import aggregate_with_percentiles
from tillhouse.sources.tables import DELIVERIES, daily_table, fact_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

# An alert fires when the late delivery rate or p90 delivery time is strictly above its threshold.
MAX_LATE_RATE = Decimal("0.2")
MAX_P90_MINUTES = 75

LIVE_DELIVERIES = fact_table("live_deliveries", *DELIVERIES.key)
ALERTS = daily_table("live_delivery_alerts", "organization_id", "alert")


def delivery_alerts(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per branch, day and exceeded threshold. Both comparisons use exact arithmetic."""
    count_exprs = {"deliveries": "count(*)", "late": "count_if(is_late)"}
    daily_stats_df = aggregate_with_percentiles(
        deliveries_df, BRANCH_DAY_KEY, "delivery_minutes", {"p90": 90}, count_exprs
    )
    late_rate_check = f"'late_rate', late / deliveries, {MAX_LATE_RATE}D, late > {literal(MAX_LATE_RATE)} * deliveries"
    p90_check = f"'p90_minutes', CAST(p90 AS double), {MAX_P90_MINUTES}D, p90 > {MAX_P90_MINUTES}"
    checks_df = daily_stats_df.selectExpr(
        "*",
        f"stack(2, {late_rate_check}, {p90_check}) AS (alert, observed, threshold, is_raised)",
    )
    return checks_df.filter("is_raised").select(
        *ALERTS.key, "observed", "threshold", "deliveries"
    )


def update_alerts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a micro-batch, keeping the latest record per delivery, and recompute alerts for the affected dates."""
    version_columns = named(
        age=record_version_expr(fetched_at="updated_at", poll_id="0")
    )
    updates_df = batch.select(
        *DELIVERIES.key,
        *BRANCH_DAY_KEY,
        "delivery_minutes",
        "is_late",
        *version_columns,
    )
    affected_dates = upsert(warehouse, LIVE_DELIVERIES, updates_df)
    warehouse.replace(
        ALERTS,
        delivery_alerts(warehouse.read(LIVE_DELIVERIES, affected_dates)),
        affected_dates,
    )


DELIVERY_ALERTS = StreamJob("delivery_alerts", DELIVERIES, update_alerts)
