"""Branch operations analytics: courier performance, losses, discount outliers and intraday alerts."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    mean,
    to_money,
    money_per_unit,
    money_sum,
    share_of,
    share_of_sums,
)
from tillhouse.functions.date_ranges import DateSet, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.functions.times import ORDER_TIME, days_until
from tillhouse.marts.clock import get_latest_order_date, get_latest_update_micros
from tillhouse.marts.mart import BRANCH_DAY_KEY, Mart, whole_history
from tillhouse.operators.relations import null_safe_join
from tillhouse.sources.tables import DELIVERIES, LOSSES, ORDERS, STOPS, Table
from tillhouse.sources.warehouse import Warehouse

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
MIN_DEVIATION = 0.001
OUTLIER_Z_SCORE = 3

BASELINE_WEEKS = 4
# Alert when revenue falls below, or discounts exceed, these multiples of their baselines.
LOW_REVENUE_RATIO = Decimal("0.75")
HIGH_DISCOUNT_RATIO = Decimal("1.30")
LONG_STOP_THRESHOLD = timedelta(hours=1)


def rank_couriers(warehouse: Warehouse) -> DataFrame:
    """Aggregate delivery metrics by courier ID (not name) and rank couriers by punctuality within each branch."""
    deliveries = warehouse.read(DELIVERIES).filter("courier_employee_id IS NOT NULL")
    latest_name = "max_by(courier_name, struct(updated_at, delivery_id)) FILTER (WHERE courier_name <> '')"
    courier_metrics = deliveries.groupBy("organization_id", "courier_employee_id").agg(
        *named(
            courier_name=latest_name,
            deliveries="count(*)",
            orders="count(DISTINCT order_id)",
            # The set is bounded by the number of dates, and a second distinct count would triple the shuffled rows.
            days_worked="CAST(size(collect_set(business_date)) AS bigint)",
            late_deliveries="count_if(is_late)",
            late_rate=share_of("count_if(is_late)", "count(*)"),
            avg_delivery_minutes=mean("delivery_minutes"),
            avg_courier_waiting_minutes=mean("courier_waiting_minutes"),
        )
    )
    rank_expr = (
        "CAST(rank() OVER (PARTITION BY organization_id ORDER BY late_rate) AS bigint)"
    )
    return courier_metrics.select("*", *named(punctuality_rank=rank_expr))


def compute_loss_breakdown(warehouse: Warehouse) -> DataFrame:
    """Roll up losses by branch, type and reason, with each total as a share of chain or branch revenue."""
    rollup_columns = ("organization_id", "loss_type", "loss_reason")
    metrics = {
        "events": "count(*)",
        "loss_sum": money_sum("loss_sum"),
        "orders_affected": "count(DISTINCT order_id)",
    }
    level = f"CAST({len(rollup_columns)} - {' - '.join(f'grouping({column})' for column in rollup_columns)} AS int)"
    is_chain = "grouping(organization_id)"
    loss_totals = (
        warehouse.read(LOSSES)
        .rollup(*rollup_columns)
        .agg(*named(level=level, is_chain=is_chain, **metrics))
    )
    order_rollup = warehouse.read(ORDERS).rollup("organization_id")
    revenue_totals = order_rollup.agg(
        *named(is_chain=is_chain, net=money_sum("net_revenue"))
    )
    joined = null_safe_join(
        loss_totals, revenue_totals, ["is_chain", "organization_id"], "left"
    )
    return joined.select(
        "level",
        *rollup_columns,
        *metrics,
        *named(revenue_share=share_of("loss_sum", "net")),
    )


def score_discount_outliers(warehouse: Warehouse) -> DataFrame:
    """Compute the z-score of each branch's daily discount share against its previous four weeks."""
    daily_discounts = (
        warehouse.read(ORDERS)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(
            *named(
                gross=money_sum("gross_revenue"),
                discount_share=share_of_sums("discount_sum", "gross_revenue"),
            )
        )
        .filter("gross > 0")
    )
    baseline_agg_suffix = (
        "(CAST(discount_share AS double)) OVER (PARTITION BY organization_id ORDER BY unix_date(business_date) "
        f"RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    with_baseline = daily_discounts.select(
        "*",
        *named(
            baseline_days=f"count{baseline_agg_suffix}",
            baseline_mean=f"avg{baseline_agg_suffix}",
            deviation=f"stddev{baseline_agg_suffix}",
        ),
    )
    has_valid_baseline = (
        f"baseline_days >= {MIN_BASELINE_DAYS} AND deviation >= {MIN_DEVIATION}"
    )
    return with_baseline.select(
        *BRANCH_DAY_KEY,
        "discount_share",
        "baseline_days",
        "baseline_mean",
        *named(
            z_score=f"CASE WHEN {has_valid_baseline} THEN round((discount_share - baseline_mean) / deviation, 4) END",
            is_outlier=f"coalesce(z_score > {OUTLIER_Z_SCORE}, false)",
        ),
    )


def sales_alerts(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return alerts for branches with low revenue or high discounts so far today, or with long-running stops.

    The baseline is the mean for the same weekday in previous weeks, up to the same time of day.
    """
    as_of_date = get_latest_order_date(warehouse)
    as_of_micros = get_latest_update_micros(warehouse)
    microsecond = timedelta(microseconds=1)
    same_weekdays = DateSet(
        frozenset(
            as_of_date - timedelta(weeks=weeks_ago)
            for weeks_ago in range(BASELINE_WEEKS + 1)
        )
    )
    days_ago = days_until(as_of_date, "business_date")
    cutoff_micros = f"{as_of_micros} - {days_ago} * {timedelta(days=1) // microsecond}"
    branch_totals = (
        warehouse.read(ORDERS, same_weekdays)
        .filter(
            f"organization_id IS NOT NULL AND unix_micros({ORDER_TIME}) <= {cutoff_micros}"
        )
        .selectExpr(
            "*",
            "stack(2, 'revenue_low', net_revenue, 'discount_high', discount_sum) AS (alert, amount)",
        )
        .groupBy("organization_id", "alert")
        .agg(
            *named(
                observed=money_sum(f"IF({days_ago} = 0, amount, 0)"),
                earlier=money_sum(f"IF({days_ago} > 0, amount, 0)"),
            )
        )
    )
    is_low = f"observed * {BASELINE_WEEKS} < {literal(LOW_REVENUE_RATIO)} * earlier"
    is_high = f"observed * {BASELINE_WEEKS} > {literal(HIGH_DISCOUNT_RATIO)} * earlier"
    threshold_alerts = branch_totals.filter(
        f"earlier > 0 AND IF(alert = 'revenue_low', {is_low}, {is_high})"
    ).select(
        "organization_id",
        "alert",
        "observed",
        *named(norm=money_per_unit("earlier", str(BASELINE_WEEKS))),
    )
    long_stop_alerts = (
        warehouse.read(STOPS, window)
        .dropna(subset=["organization_id", "product_id"])
        .filter(
            f"ended_at IS NULL AND started_at < timestamp_micros({as_of_micros - LONG_STOP_THRESHOLD // microsecond})"
        )
        .groupBy("organization_id")
        .agg(
            *named(alert="'long_stop'", observed=to_money("count(DISTINCT product_id)"))
        )
    )
    return threshold_alerts.unionByName(long_stop_alerts, allowMissingColumns=True)


SALES_ALERTS = Mart(
    Table("mart_sales_alerts", ("organization_id", "alert")),
    sales_alerts,
    whole_history,
)
