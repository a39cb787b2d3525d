"""Lookups that enrich datasets with additional columns.

Dimension joins read both sides directly from their tables. This lets Spark broadcast a small
dimension, and split skewed customer or product partitions once it is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.datasets.dataset import Lookup, RelatedTables
from tillhouse.functions.amounts import money_sum
from tillhouse.functions.sql import named
from tillhouse.functions.text import null_if_empty, unknown_if_null
from tillhouse.functions.times import calendar_columns, days_until
from tillhouse.ingest.employees import EMPLOYEES
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.departments import with_department_branch
from tillhouse.operators.merge import latest_per_key
from tillhouse.sources.tables import (
    BRANCHES,
    CUSTOMERS,
    DELIVERIES,
    DISCOUNTS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from tillhouse.sources.warehouse import Warehouse

_CALENDAR_COLUMNS = calendar_columns("business_date")
_DELIVERY_COLUMNS = (
    "delivery_zone",
    "delivery_status",
    "delivery_minutes",
    "delay_minutes",
    "cooking_minutes",
    "courier_waiting_minutes",
    "courier_name",
    "address_text",
    "complete_before",
    "when_delivered",
    "is_late",
)


def concat_distinct(expression: str) -> str:
    """Aggregate a group's distinct values into a comma-separated string, sorted by code point."""
    return f"array_join(sort_array(collect_set({expression})), ', ')"


def _with_calendar(rows: DataFrame, tables: RelatedTables) -> DataFrame:
    return rows.select("*", *named(**_CALENDAR_COLUMNS))


def _with_recency(rows: DataFrame, tables: RelatedTables) -> DataFrame:
    return rows.select(
        "*",
        *named(
            days_since_last_order=days_until(
                get_latest_order_date(tables.warehouse), "last_order_date"
            )
        ),
    )


def with_line_names(lines: DataFrame, tables: Warehouse | RelatedTables) -> DataFrame:
    """Fill missing product and category names on order lines from the product table."""
    products = tables.read(PRODUCTS).select(
        "product_id", *named(_product="product_name", _category="category_name")
    )
    name_columns = {
        "product_name": expr(
            f"coalesce({null_if_empty('product_name')}, {unknown_if_null('_product')})"
        ),
        "category_name": expr(f"coalesce({null_if_empty('category_name')}, _category)"),
    }
    return (
        lines.join(products, "product_id", "left")
        .withColumns(name_columns)
        .drop("_product", "_category")
    )


def _with_phone_hash_by_order(lines: DataFrame, tables: RelatedTables) -> DataFrame:
    """Join ``phone_hash`` through orders, so rows already partitioned by order are not reshuffled by customer."""
    orders = PHONE_HASH.attach(tables.read(ORDERS), tables)
    return lines.join(orders.select("order_id", "phone_hash"), "order_id", "left")


def _with_payment_summary(orders: DataFrame, tables: RelatedTables) -> DataFrame:
    aggregations = named(
        payment_sum=money_sum("payment_sum"),
        payment_types=concat_distinct(unknown_if_null("payment_type")),
        payment_groups=concat_distinct(unknown_if_null("payment_group")),
    )
    payments = tables.read(PAYMENTS).groupBy("order_id").agg(*aggregations)
    return orders.join(payments, "order_id", "left").fillna({"payment_sum": 0})


def _with_discount_summary(orders: DataFrame, tables: RelatedTables) -> DataFrame:
    aggregations = named(
        item_discount_sum=money_sum("discount_sum"),
        has_manual_discount="bool_or(is_manual)",
        discount_names=concat_distinct(unknown_if_null("discount_name")),
    )
    discounts = tables.read(DISCOUNTS).groupBy("order_id").agg(*aggregations)
    return orders.join(discounts, "order_id", "left").fillna(
        {"item_discount_sum": 0, "has_manual_discount": False}
    )


def get_latest_deliveries(
    tables: Warehouse | RelatedTables, *columns: str
) -> DataFrame:
    """Return ``order_id`` and the given columns of each order's most recently updated delivery."""
    deliveries = tables.read(DELIVERIES).filter("order_id IS NOT NULL")
    sort_columns = ["updated_at", "delivery_id"]
    return latest_per_key(
        deliveries.select("order_id", *sort_columns, *columns),
        ["order_id"],
        sort_columns,
    ).drop(*sort_columns)


def _with_latest_delivery(orders: DataFrame, tables: RelatedTables) -> DataFrame:
    latest_deliveries = get_latest_deliveries(tables, *_DELIVERY_COLUMNS, "is_active")
    joined = orders.join(
        latest_deliveries.withColumnRenamed("is_active", "is_active_delivery"),
        "order_id",
        "left",
    )
    return joined.fillna(False, ["is_late", "is_active_delivery"])


def _with_department_branch(rows: DataFrame, tables: RelatedTables) -> DataFrame:
    return with_department_branch(rows, tables.warehouse)


DEPARTMENT_BRANCH = Lookup(
    "department_code", ("organization_id", "organization_name"), _with_department_branch
)
CALENDAR = Lookup("business_date", tuple(_CALENDAR_COLUMNS), _with_calendar)
RECENCY = Lookup("last_order_date", ("days_since_last_order",), _with_recency)
BRANCH_NAME = Lookup.into(BRANCHES, "organization_name")
PHONE_HASH = Lookup.into(CUSTOMERS, "phone_hash")
PHONE_HASH_BY_ORDER = Lookup("order_id", PHONE_HASH.columns, _with_phone_hash_by_order)
EMPLOYEE = Lookup.into(EMPLOYEES, "employee_name", employee_role="role")
PARENT_ORDER = Lookup.into(
    ORDERS,
    "customer_id",
    "order_source",
    "order_type",
    "is_delivery",
    order_status="status",
)
LINE_NAMES = Lookup("product_id", ("product_name", "category_name"), with_line_names)
PAYMENT_SUMMARY = Lookup(
    "order_id",
    ("payment_sum", "payment_types", "payment_groups"),
    _with_payment_summary,
)
DISCOUNT_SUMMARY = Lookup(
    "order_id",
    ("item_discount_sum", "has_manual_discount", "discount_names"),
    _with_discount_summary,
)
LATEST_DELIVERY = Lookup(
    "order_id", (*_DELIVERY_COLUMNS, "is_active_delivery"), _with_latest_delivery
)
