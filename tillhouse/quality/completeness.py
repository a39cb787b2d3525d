"""Data completeness and freshness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, named
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import FACTS
from tillhouse.sources.warehouse import Warehouse

STALE_AFTER_MINUTES = 5
_MICROS_PER_MINUTE = 60_000_000


def missing_days(daily_df: DataFrame) -> DataFrame:
    """Summarize date gaps between the first and last loaded day, overall and for each department code."""
    scoped = daily_df.selectExpr(
        "business_date",
        "stack(2, 'all', NULL, 'department', department_code) AS (scope, department_code)",
    )
    next_date = "lead(business_date) OVER (PARTITION BY scope, department_code ORDER BY business_date)"
    days = scoped.distinct().select("*", *named(following=next_date))
    gap_filter = "FILTER (WHERE datediff(following, business_date) > 1)"
    return days.groupBy("scope", "department_code").agg(
        *named(
            date_from="min(business_date)",
            date_to="max(business_date)",
            loaded_days="count(*)",
            missing_days="datediff(max(business_date), min(business_date)) + 1 - count(*)",
            first_missing=f"min(business_date + 1) {gap_filter}",
            last_missing=f"max(following - 1) {gap_filter}",
        )
    )


def compute_freshness(
    warehouse: Warehouse, stale_after_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Compute the lag per fact table and branch, relative to the latest update across all fact tables."""
    latest_updates = materialize(
        union_all(
            warehouse.read(table).select(
                "organization_id",
                "updated_at",
                *named(table_name=literal(table.name), day=table.dated_by or "NULL"),
            )
            for table in FACTS
        )
        .groupBy("table_name", "organization_id")
        .agg(
            *named(
                rows_count="count(*)",
                last_updated_at="max(updated_at)",
                last_business_date="max(day)",
            )
        )
    )
    (latest_micros,) = latest_updates.selectExpr(
        "unix_micros(max(last_updated_at))"
    ).first()
    lag = f"({literal(latest_micros)} - unix_micros(last_updated_at))"
    is_stale = f"{lag} > {stale_after_minutes * _MICROS_PER_MINUTE}"
    return latest_updates.select(
        "*", *named(minutes_behind=f"{lag} DIV {_MICROS_PER_MINUTE}", is_stale=is_stale)
    )
