"""Approximate aggregates for groups too large to sort or count exactly. Sketches are compact and merge map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named
from tillhouse.functions.times import month_start
from tillhouse.marts.customers import read_identified_orders
from tillhouse.sources.tables import DELIVERIES
from tillhouse.sources.warehouse import Warehouse

PERCENTILES = (50, 90, 95)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

TRAILING_DAYS = (1, 7, 30)
# 2^13 registers take 8 KB and give a standard error of about 1.2%.
SKETCH_BITS = 13


def estimate_delivery_time_percentiles(warehouse: Warehouse) -> DataFrame:
    """Estimate delivery time percentiles overall, by month, and by branch and month."""
    delivery_times = warehouse.read(DELIVERIES).filter("delivery_minutes IS NOT NULL")
    quantiles = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    delivery_metrics = (
        delivery_times.select("*", *named(month_start=month_start("business_date")))
        .rollup("month_start", "organization_id")
        .agg(
            *named(
                level="CASE grouping_id() WHEN 0 THEN 'branch_month' WHEN 1 THEN 'month' ELSE 'total' END",
                deliveries="count(*)",
                minutes=f"percentile_approx(double(delivery_minutes), array({quantiles}), {PERCENTILE_ACCURACY})",
            )
        )
    )
    estimates = {
        f"p{percentile}_minutes": f"minutes[{index}]"
        for index, percentile in enumerate(PERCENTILES)
    }
    return delivery_metrics.select(
        "level", "month_start", "organization_id", "deliveries", *named(**estimates)
    )


def estimate_active_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct customers over each date's trailing windows, for the chain and for each branch.

    Each order is added only to its own day's HyperLogLog sketch; longer windows union the daily sketches.
    """
    branch_sketches = (
        read_identified_orders(warehouse)
        .groupBy("business_date", "organization_id")
        .agg(
            *named(
                orders="count(*)", sketch=f"hll_sketch_agg(customer_id, {SKETCH_BITS})"
            )
        )
    )
    group_columns = ("level", "business_date", "organization_id")
    stack_levels_expr = (
        "stack(2, 'branch', organization_id, 'chain', NULL) AS (level, organization_id)"
    )
    daily_sketches = (
        branch_sketches.selectExpr(
            "business_date", "orders", "sketch", stack_levels_expr
        )
        .groupBy(*group_columns)
        .agg(*named(orders_count="sum(orders)", sketch="hll_union_agg(sketch)"))
    )
    window_spec = (
        "PARTITION BY level, organization_id ORDER BY unix_date(business_date)"
    )
    trailing_sketches = {
        days: f"hll_union_agg(sketch) OVER ({window_spec} RANGE {days - 1} PRECEDING)"
        for days in TRAILING_DAYS
    }
    estimates = {
        f"customers_{days}d": f"hll_sketch_estimate({sketch})"
        for days, sketch in trailing_sketches.items()
    }
    return daily_sketches.select(*group_columns, "orders_count", *named(**estimates))
