"""Delivered orders with point-in-time customer features and repeat-purchase labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum, zero_if_null
from tillhouse.functions.sql import named
from tillhouse.marts.customers import read_identified_orders
from tillhouse.sources.tables import DELIVERIES
from tillhouse.sources.warehouse import Warehouse

REPEAT_WINDOW_DAYS = 30
RECENT_DAYS = 90


def delivered_orders(warehouse: Warehouse) -> DataFrame:
    """Return one row per order that has a customer and at least one delivery.

    Only the labels ``came_back`` and ``revenue_after`` look past the order date, over the next
    ``REPEAT_WINDOW_DAYS`` days. Orders are pre-aggregated per customer and day, so each window
    partition has at most one row per calendar day.
    """
    orders_df = read_identified_orders(warehouse)
    agg_exprs = named(orders="count(*)", revenue=money_sum("net_revenue"))
    daily_totals_df = orders_df.groupBy("customer_id", "business_date").agg(*agg_exprs)
    customer_window = "PARTITION BY customer_id ORDER BY unix_date(business_date)"
    label_window = f"OVER ({customer_window} RANGE BETWEEN 1 FOLLOWING AND {REPEAT_WINDOW_DAYS} FOLLOWING)"
    customer_history_df = daily_totals_df.select(
        "customer_id",
        "business_date",
        *named(
            orders_so_far=f"sum(orders) OVER ({customer_window})",
            recent_orders=f"sum(orders) OVER ({customer_window} RANGE {RECENT_DAYS} PRECEDING)",
            days_known=f"datediff(business_date, min(business_date) OVER ({customer_window}))",
            days_since_previous=f"datediff(business_date, lag(business_date) OVER ({customer_window}))",
            came_back=f"count(*) {label_window} > 0",
            revenue_after=zero_if_null(f"sum(revenue) {label_window}"),
        ),
    )
    delivery_metrics_df = (
        warehouse.read(DELIVERIES)
        .groupBy("order_id")
        .agg(
            *named(
                is_late="bool_or(is_late)",
                minutes="max(delivery_minutes)",
                delay="max(delay_minutes)",
            )
        )
    )
    order_attributes_df = orders_df.select(
        "order_id",
        "customer_id",
        "business_date",
        "organization_id",
        "is_cancelled",
        "net_revenue",
    )
    return order_attributes_df.join(delivery_metrics_df, "order_id").join(
        customer_history_df, ["customer_id", "business_date"]
    )
