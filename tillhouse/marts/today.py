"""Marts for the live dashboards. Their date window normally covers only the current day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    to_money,
    money_per_unit,
    money_sum,
    money_sums,
    zero_if_null,
    share_of,
)
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.functions.times import ORDER_TIME, utc_date, utc_hour
from tillhouse.ingest.stop_lists import STOP_KEY
from tillhouse.ingest.stop_tracking import STOP_CHECKS
from tillhouse.marts.clock import get_latest_order_date, get_latest_update_micros
from tillhouse.marts.delivery import aggregate_delivery_metrics
from tillhouse.marts.mart import (
    BRANCH_DAY_KEY,
    UPDATED_AT_AGG,
    Mart,
    whole_history,
    with_branch_name,
    with_catalog_names,
)
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.relations import null_safe_join
from tillhouse.sources.tables import DELIVERIES, ORDERS, STOPS, Table, daily_table
from tillhouse.sources.warehouse import Warehouse

# Points deducted from today's health score (out of 100) at a late rate of 1 and per active stop-list entry.
LATE_PENALTY = 40
STOP_PENALTY = 2

HOURLY_KEY = ("business_date", "hour", "organization_id", "order_source")
_SALES_AGGS = {
    "orders_count": "count(*)",
    **money_sums("net_revenue", "discount_sum"),
    "avg_check": money_per_unit(money_sum("net_revenue"), "count(*)"),
    "last_order_at": f"max({ORDER_TIME})",
    **UPDATED_AT_AGG,
}


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales by day, UTC hour, branch and order source."""
    return (
        orders.select("*", *named(hour=utc_hour(ORDER_TIME)))
        .groupBy(*HOURLY_KEY)
        .agg(*named(**_SALES_AGGS))
    )


def today_sales(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return hourly sales with branch names."""
    sales_df = hourly_sales(warehouse.read(ORDERS, window))
    return with_branch_name(sales_df, warehouse).select(
        *HOURLY_KEY, "organization_name", *_SALES_AGGS
    )


def today_delivery(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate delivery metrics by day, branch and status."""
    group_cols = (*BRANCH_DAY_KEY, "delivery_status")
    return with_branch_name(
        aggregate_delivery_metrics(warehouse.read(DELIVERIES, window), group_cols),
        warehouse,
    ).select(
        *group_cols,
        "organization_name",
        "delivery_orders",
        "late_orders",
        "active_deliveries",
        "late_rate",
        "avg_delivery_minutes",
        "p90_delivery_minutes",
    )


def today_stops(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return stop-list entries that are active or ended today, with duration and estimated lost revenue."""
    today = literal(get_latest_order_date(warehouse))
    now_micros = get_latest_update_micros(warehouse)
    current_stops_df = warehouse.read(STOPS, window).filter(
        f"ended_at IS NULL OR {utc_date('ended_at')} = {today}"
    )
    latest_stops_df = latest_per_key(
        current_stops_df, STOP_KEY, ["updated_at", "stoplist_id"]
    )
    duration_micros = f"CAST(coalesce(unix_micros(ended_at), {now_micros}) - unix_micros(started_at) AS decimal(18,0))"
    return with_catalog_names(
        with_branch_name(latest_stops_df, warehouse), warehouse
    ).select(
        *STOP_KEY,
        *named(business_date=today),
        "organization_name",
        "product_name",
        "category_name",
        *named(
            duration_minutes=to_money(f"{duration_micros} / 60000000BD"),
            avg_revenue_per_hour="avg_revenue_per_hour",
            lost_revenue_estimate=to_money(
                f"CAST(avg_revenue_per_hour * {duration_micros} AS decimal(27,2)) / 3600000000BD"
            ),
        ),
    )


def today_branch_status(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Compute sales, deliveries, active stop-list counts and a health score for each branch with orders."""
    sales_df = (
        warehouse.read(ORDERS, window)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(*named(**_SALES_AGGS))
    )
    delivery_aggs = {
        "delivery_orders": "count(*)",
        "late_orders": "count_if(is_late)",
        "active_deliveries": "count_if(is_active)",
    }
    deliveries_df = (
        warehouse.read(DELIVERIES, window)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(*named(**delivery_aggs))
    )
    active_stops_df = warehouse.read(STOPS).filter("ended_at IS NULL")
    stop_counts_df = active_stops_df.groupBy("organization_id").agg(
        *named(active_stoplist_items="count(*)")
    )
    joined_df = null_safe_join(
        null_safe_join(sales_df, deliveries_df, BRANCH_DAY_KEY, "left"),
        stop_counts_df,
        ["organization_id"],
        "left",
    )
    health_score = f"greatest(0, 100 - {LATE_PENALTY} * late_rate - {STOP_PENALTY} * active_stoplist_items)"
    return with_branch_name(
        joined_df.fillna(0, [*delivery_aggs, "active_stoplist_items"]), warehouse
    ).select(
        *BRANCH_DAY_KEY,
        "organization_name",
        *_SALES_AGGS,
        "delivery_orders",
        "late_orders",
        *named(
            late_rate=zero_if_null(share_of("late_orders", "delivery_orders")),
            active_deliveries="active_deliveries",
            active_stoplist_items="active_stoplist_items",
            health_score_today=to_money(health_score),
        ),
    )


def live_board(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return each branch's status with the time its stop list was last checked."""
    stop_checks_df = warehouse.read(STOP_CHECKS).select(
        "organization_id", "stops_checked_at"
    )
    return TODAY_BRANCH_STATUS.rows(warehouse, window).join(
        stop_checks_df, "organization_id", "left"
    )


TODAY_SALES = Mart(
    Table("mart_today_sales", HOURLY_KEY, "business_date"), today_sales, is_live=True
)
TODAY_DELIVERY = Mart(
    daily_table("mart_today_delivery", "organization_id", "delivery_status"),
    today_delivery,
    is_live=True,
)
TODAY_STOPS = Mart(Table("mart_today_stoplists", STOP_KEY), today_stops, whole_history)
TODAY_BRANCH_STATUS = Mart(
    daily_table("mart_today_branch_status", "organization_id"),
    today_branch_status,
    is_live=True,
)
LIVE_BOARD = Mart(
    daily_table("live_board", "organization_id"), live_board, is_live=True
)

TODAY_MARTS = (TODAY_SALES, TODAY_DELIVERY, TODAY_STOPS, TODAY_BRANCH_STATUS)


def build_today_overview(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Join hourly sales with daily branch status."""
    status_df = TODAY_BRANCH_STATUS.rows(warehouse, window).drop(
        "organization_name", *_SALES_AGGS
    )
    return null_safe_join(
        TODAY_SALES.rows(warehouse, window), status_df, BRANCH_DAY_KEY, "left"
    )
