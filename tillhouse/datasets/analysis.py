"""The nine analysis datasets, which also serve as the report builder's data sources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.datasets import lookups
from tillhouse.datasets.dataset import Dataset
from tillhouse.functions.amounts import to_money, money_per_unit, share_of
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.functions.times import utc_hour
from tillhouse.ingest.polls import ORDER_SYSTEM
from tillhouse.ingest.report_marts import REPORTED_STAFF_SALES
from tillhouse.marts.customers import CUSTOMER_ATTRIBUTES, CUSTOMER_ORDERS
from tillhouse.marts.mart import prefilter_by_orders, whole_history
from tillhouse.marts.sales import DAILY_SALES
from tillhouse.sources import tables
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def _read_facts(table: Table, warehouse: Warehouse, window: DateWindow) -> DataFrame:
    return warehouse.read(table, window).select(
        "*", *named(source_system=literal(ORDER_SYSTEM))
    )


def _read_orders(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    orders = _read_facts(tables.ORDERS, warehouse, window)
    return orders.select("*", *named(open_hour=utc_hour("opened_at"), orders_count="1"))


def _read_order_lines(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Read order lines with order attributes and profit metrics, dropping lines with no matching order."""
    lines = _read_facts(tables.ORDER_ITEMS, warehouse, window)
    orders = prefilter_by_orders(warehouse.read(tables.ORDERS), lines, window).select(
        "order_id",
        "customer_id",
        "order_source",
        "order_type",
        "is_delivery",
        "is_cancelled",
        *named(order_status="status", open_hour=utc_hour("opened_at")),
    )
    profit_expr = "net_revenue - cost_sum"
    metrics = named(
        profit_sum=to_money(profit_expr),
        margin_rate=share_of(profit_expr, "net_revenue"),
        item_lines_count="1",
    )
    return lines.join(orders, "order_id").select("*", *metrics)


def _read_known_customer_orders(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Read orders with a match in the customer table, adding customer attributes and lifetime metrics."""
    customers = warehouse.read(tables.CUSTOMERS).select(
        "customer_id", *CUSTOMER_ATTRIBUTES, *named(known_since="first_order_date")
    )
    orders = CUSTOMER_ORDERS.rows(warehouse, window).withColumnRenamed(
        "status", "order_status"
    )
    lifetime_metrics = named(
        first_order_date="least(known_since, first_stored_order_date)",
        customer_repeat_orders_lifetime="customer_orders_lifetime - 1",
        customer_avg_check_lifetime=money_per_unit(
            "customer_revenue_lifetime", "customer_orders_lifetime"
        ),
    )
    return (
        orders.join(customers, "customer_id")
        .select("*", *lifetime_metrics)
        .drop("known_since", "first_stored_order_date")
    )


def _read_operations(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    column_mapping = {
        f"loss_{suffix}": f"operation_{suffix}"
        for suffix in ("id", "type", "reason", "sum", "comment")
    }
    return _read_facts(tables.LOSSES, warehouse, window).withColumnsRenamed(
        column_mapping
    )


def _read_staff_sales(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    return REPORTED_STAFF_SALES.rows(warehouse, window).select(
        "*", *named(organization_name="department_name")
    )


def _dataset_table(name: str, key: tuple[str, ...]) -> Table:
    return Table(f"dataset_{name}", key, "business_date")


_CALENDAR_AND_BRANCH_LOOKUPS = (lookups.CALENDAR, lookups.BRANCH_NAME)
_ORDER_LOOKUPS = (
    lookups.PARENT_ORDER,
    lookups.PHONE_HASH,
    *_CALENDAR_AND_BRANCH_LOOKUPS,
)

SALES = Dataset(
    _dataset_table("sales", DAILY_SALES.table.key),
    DAILY_SALES.rows,
    (lookups.CALENDAR,),
)
ORDERS = Dataset(
    _dataset_table("orders", tables.ORDERS.key),
    _read_orders,
    (
        lookups.PHONE_HASH,
        lookups.PAYMENT_SUMMARY,
        lookups.DISCOUNT_SUMMARY,
        lookups.LATEST_DELIVERY,
        *_CALENDAR_AND_BRANCH_LOOKUPS,
    ),
)
PRODUCTS = Dataset(
    _dataset_table("products", tables.ORDER_ITEMS.key),
    _read_order_lines,
    (lookups.PHONE_HASH_BY_ORDER, lookups.LINE_NAMES, *_CALENDAR_AND_BRANCH_LOOKUPS),
)
PAYMENTS = Dataset(
    _dataset_table("payments", tables.PAYMENTS.key),
    partial(_read_facts, tables.PAYMENTS),
    _ORDER_LOOKUPS,
)
DISCOUNTS = Dataset(
    _dataset_table("discounts", tables.DISCOUNTS.key),
    partial(_read_facts, tables.DISCOUNTS),
    _ORDER_LOOKUPS,
)
DELIVERY = Dataset(
    _dataset_table("delivery", tables.DELIVERIES.key),
    partial(_read_facts, tables.DELIVERIES),
    _ORDER_LOOKUPS,
)
CUSTOMERS = Dataset(
    _dataset_table("customers", tables.ORDERS.key),
    _read_known_customer_orders,
    (lookups.RECENCY, *_CALENDAR_AND_BRANCH_LOOKUPS),
    whole_history,
)
OPERATIONS = Dataset(
    _dataset_table("operations", ("operation_id",)),
    _read_operations,
    (*_ORDER_LOOKUPS, lookups.EMPLOYEE),
)
STAFF = Dataset(
    _dataset_table("staff", REPORTED_STAFF_SALES.table.key),
    _read_staff_sales,
    (lookups.CALENDAR,),
)
