"""Customer marts: order sequences, lifetime metrics and cohort retention.

POS terminals assign walk-in orders to one placeholder customer, so ``customer_id`` can be heavily
skewed. No step here collects all of a customer's orders in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    to_money,
    money_per_unit,
    money_sum,
    zero_if_null,
    share_of,
)
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import named
from tillhouse.functions.times import ORDER_TIME, days_until, month_start
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.mart import Mart, whole_history
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.tables import BRANCHES, CUSTOMERS, ORDERS, Table
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_ATTRIBUTES = (
    "phone_hash",
    "customer_name",
    "customer_surname",
    "birthdate",
    "gender",
    "customer_type",
    "in_blacklist",
    "blacklist_reason",
)

# Sorts a customer's orders chronologically.
ORDER_SORT_KEY = f"struct(business_date, {ORDER_TIME}, order_id)"


def read_identified_orders(
    warehouse: Warehouse, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Read the orders with a non-null ``customer_id``."""
    return warehouse.read(ORDERS, window).filter("customer_id IS NOT NULL")


def customer_orders(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return each customer order with its sequence number and the customer's lifetime metrics."""
    columns = (
        "order_id",
        "customer_id",
        "organization_id",
        "business_date",
        "order_source",
        "net_revenue",
        "order_type",
        "status",
        "is_delivery",
        "is_cancelled",
        "discount_sum",
        "refund_sum",
        "updated_at",
    )
    sequenced = with_running_totals(
        read_identified_orders(warehouse, window).select(
            *columns, *named(order_time=ORDER_TIME)
        ),
        group_by=["customer_id"],
        order_by=["business_date", "order_time", "order_id"],
        sums={"orders": "1", "revenue": "net_revenue"},
        minima={"first_day": "business_date"},
        maxima={"day": "business_date"},
    )
    return sequenced.select(
        *columns,
        *named(
            order_number_by_customer="orders_before + 1",
            days_since_previous_order="datediff(business_date, day_before)",
            is_first_order="orders_before = 0",
            is_repeat_order="orders_before > 0",
            customer_orders_lifetime="orders_overall",
            customer_revenue_lifetime=to_money("revenue_overall"),
            first_stored_order_date="first_day_overall",
            last_order_date="day_overall",
        ),
    )


def customer_profiles(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Enrich every customer with lifetime metrics. Stored first-order attributes take precedence.

    Profiles are a separate table so that derived first-order values are never written back as stored
    ones, and late-arriving orders can still correct them.
    """
    lifetime_metrics = (
        read_identified_orders(warehouse, window)
        .groupBy("customer_id")
        .agg(
            *named(
                orders="count(*)",
                revenue=money_sum("net_revenue"),
                first_day="min(business_date)",
                last_day="max(business_date)",
                last_update="max(updated_at)",
                first_order=f"min_by(struct(order_source, organization_id), {ORDER_SORT_KEY})",
            )
        )
    )
    customers = warehouse.read(CUSTOMERS).join(lifetime_metrics, "customer_id", "left")
    return customers.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        *named(
            first_order_date="least(first_order_date, first_day)",
            last_order_date="last_day",
            first_order_source="coalesce(first_order_source, first_order.order_source)",
            first_organization_id="coalesce(first_organization_id, first_order.organization_id)",
            orders_count=zero_if_null("orders"),
            total_revenue=zero_if_null("revenue"),
            avg_check=zero_if_null(money_per_unit("revenue", "orders")),
            updated_at="greatest(updated_at, last_update)",
        ),
    )


def customer_summary(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return customers who have ordered, with their first branch, repeat order count and recency."""
    first_branches = warehouse.read(BRANCHES).select(
        *named(
            first_organization_id="organization_id",
            first_organization_name="organization_name",
        )
    )
    active_customers = CUSTOMER_PROFILES.rows(warehouse, window).filter(
        "orders_count > 0"
    )
    return active_customers.join(
        first_branches, "first_organization_id", "left"
    ).select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        "first_order_source",
        "first_organization_id",
        "first_organization_name",
        "orders_count",
        *named(
            repeat_orders="orders_count - 1",
            total_revenue="total_revenue",
            avg_check="avg_check",
            days_since_last_order=days_until(
                get_latest_order_date(warehouse), "last_order_date"
            ),
            updated_at="updated_at",
        ),
    )


def customer_retention(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Compute retention of known customers by cohort (first-order month), order month and source.

    Orders are pre-aggregated to one row per customer, month and source, so row counts equal distinct
    customer counts. A repeat order is one placed on a later day than the customer's first order.
    """
    monthly_activity = (
        read_identified_orders(warehouse, DateWindow(end=window.end))
        .groupBy(
            "customer_id",
            *named(order_month=month_start("business_date")),
            "order_source",
        )
        .agg(
            *named(
                orders="count(*)",
                revenue=money_sum("net_revenue"),
                first_day="min(business_date)",
                last_day="max(business_date)",
            )
        )
    )
    matched = monthly_activity.join(
        warehouse.read(CUSTOMERS).select("customer_id", "first_order_date"),
        "customer_id",
    )
    with_cohort_date = matched.select(
        "*",
        *named(
            joined="least(first_order_date, min(first_day) OVER (PARTITION BY customer_id))"
        ),
    )
    repeat_customers_expr = "count_if(last_day > joined)"
    return (
        with_cohort_date.filter(window.covers("order_month"))
        .select("*", *named(cohort_month=month_start("joined")))
        .groupBy("cohort_month", "order_month", "order_source")
        .agg(
            *named(
                months_since_first_order="CAST(months_between(order_month, cohort_month) AS int)",
                customers_count="count(*)",
                repeat_customers=repeat_customers_expr,
                orders_count="sum(orders)",
                net_revenue=money_sum("revenue"),
                avg_check=money_per_unit(money_sum("revenue"), "sum(orders)"),
                ltv=money_per_unit(money_sum("revenue"), "count(*)"),
                retention_rate=share_of(repeat_customers_expr, "count(*)"),
            )
        )
    )


CUSTOMER_ORDERS = Mart(
    Table("mart_customer_orders", ("order_id",), "business_date"),
    customer_orders,
    whole_history,
)
CUSTOMER_PROFILES = Mart(
    Table("dim_customer_profiles", ("customer_id",)), customer_profiles, whole_history
)
CUSTOMER_SUMMARY = Mart(
    Table("mart_customer_summary", ("customer_id",)),
    customer_summary,
    whole_history,
    after=(CUSTOMER_PROFILES,),
)
CUSTOMER_RETENTION = Mart(
    Table(
        "mart_customer_retention",
        ("cohort_month", "order_month", "order_source"),
        "order_month",
    ),
    customer_retention,
    DateWindow.whole_months,
)
