"""Customer retention and repeat order rates by cohort, promotion and delivery time."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from tillhouse.datasets.lookups import get_latest_deliveries
from tillhouse.functions.amounts import mean, money_sum, share_of
from tillhouse.functions.sql import named
from tillhouse.functions.times import days_until, month_start
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.customers import ORDER_SORT_KEY, read_identified_orders
from tillhouse.sources.tables import DISCOUNTS, ORDERS
from tillhouse.sources.warehouse import Warehouse

RETENTION_DAYS = (7, 14, 30)
# The lower bounds of the delivery time buckets, in minutes.
DELIVERY_BUCKETS = (0, 45, 60, 90)


def compute_second_order_rates(warehouse: Warehouse) -> DataFrame:
    """Compute repeat rates and the average time to a second order for each monthly cohort of new customers.

    A customer is eligible for a retention window only once that window has fully elapsed.
    """
    customer_window = "OVER (PARTITION BY customer_id ORDER BY business_date)"
    daily_order_counts = (
        read_identified_orders(warehouse)
        .groupBy("customer_id", "business_date")
        .count()
    )
    first_order_days = daily_order_counts.select(
        *named(
            cohort_month=month_start("business_date"),
            tenure=days_until(get_latest_order_date(warehouse), "business_date"),
            gap=f"IF(count > 1, 0, datediff(lead(business_date) {customer_window}, business_date))",
            day_number=f"row_number() {customer_window}",
        )
    ).filter("day_number = 1")
    eligible_counts = {days: f"count_if(tenure >= {days})" for days in RETENTION_DAYS}
    retained_counts = {
        days: f"count_if(tenure >= {days} AND gap <= {days})" for days in RETENTION_DAYS
    }
    return first_order_days.groupBy("cohort_month").agg(
        *named(
            customers="count(*)",
            repeat_customers="count(gap)",
            repeat_rate=share_of("count(gap)", "count(*)"),
            avg_days_to_second_order=mean("gap"),
            **{f"eligible_{days}d": eligible_counts[days] for days in RETENTION_DAYS},
            **{
                f"retention_{days}d": share_of(
                    retained_counts[days], eligible_counts[days]
                )
                for days in RETENTION_DAYS
            },
        )
    )


def summarize_promotions(warehouse: Warehouse) -> DataFrame:
    """Aggregate orders, revenue, first orders and repeat rate by discount name."""
    order_discounts = (
        warehouse.read(DISCOUNTS)
        .groupBy("order_id", "discount_name")
        .agg(*named(given=money_sum("discount_sum")))
    )
    metrics = named(
        promo_orders="count(*)",
        promo_revenue=money_sum("gross_revenue"),
        promo_discount=money_sum("given"),
        promo_net_revenue=money_sum("net_revenue"),
        customer_orders="count(customer_id)",
        first_orders="count_if(is_first_order)",
        followed_orders="count_if(is_followed)",
        repeat_after_promo=share_of("count_if(is_followed)", "count(customer_id)"),
    )
    return (
        order_discounts.join(_orders_with_repeat_flags(warehouse), "order_id")
        .groupBy("discount_name")
        .agg(*metrics)
    )


def compute_repeat_rate_by_delivery_time(warehouse: Warehouse) -> DataFrame:
    """Compute the share of orders followed by a repeat order, bucketed by the duration of their latest delivery."""
    bucket_cases = (
        f"WHEN delivery_minutes < {high} THEN '{low}-{high}'"
        for low, high in pairwise(DELIVERY_BUCKETS)
    )
    bucket_expr = f"CASE {' '.join(bucket_cases)} ELSE '{DELIVERY_BUCKETS[-1]}+' END"
    delivery_times = get_latest_deliveries(warehouse, "delivery_minutes").filter(
        "delivery_minutes IS NOT NULL"
    )
    orders = (
        _orders_with_repeat_flags(warehouse)
        .filter("customer_id IS NOT NULL")
        .join(delivery_times, "order_id")
    )
    return orders.groupBy(*named(time_bucket=bucket_expr), "is_first_order").agg(
        *named(
            orders="count(*)",
            followed_orders="count_if(is_followed)",
            repeat_rate=share_of("count_if(is_followed)", "count(*)"),
            avg_delivery_minutes=mean("delivery_minutes"),
        )
    )


def _orders_with_repeat_flags(warehouse: Warehouse) -> DataFrame:
    """Return all orders, flagging whether each is the customer's first and whether a later order exists.

    Only each customer's first and last orders are needed, so they are found by aggregation and joined on order ID.
    """
    first_and_last_orders = (
        read_identified_orders(warehouse)
        .groupBy("customer_id")
        .agg(
            *named(
                first_id=f"min({ORDER_SORT_KEY}).order_id",
                last_id=f"max({ORDER_SORT_KEY}).order_id",
            )
        )
        .selectExpr(
            "first_id",
            "last_id",
            "explode(array_distinct(array(first_id, last_id))) AS order_id",
        )
    )
    flags = named(
        is_first_order="order_id <=> first_id",
        is_followed="customer_id IS NOT NULL AND NOT order_id <=> last_id",
    )
    return (
        warehouse.read(ORDERS)
        .join(first_and_last_orders, "order_id", "left")
        .select("*", *flags)
    )
