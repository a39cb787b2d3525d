"""Lifetime product purchases per customer, both standalone and joined to the customer's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.datasets import lookups
from tillhouse.datasets.dataset import Dataset, Lookup, RelatedTables
from tillhouse.functions.amounts import money_sum, quantity_sum
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import named
from tillhouse.marts.customers import (
    CUSTOMER_ORDERS,
    CUSTOMER_PROFILES,
    read_identified_orders,
)
from tillhouse.operators.relations import repartition_by_keys
from tillhouse.sources.tables import CUSTOMERS, ORDER_ITEMS, Table
from tillhouse.sources.warehouse import Warehouse

PURCHASE_KEY = ("customer_id", "product_id", "product_name", "category_name")

# To limit skew, a customer's orders are joined to their products in chunks of this size, each with its own join key.
ORDERS_PER_CHUNK = 64


def read_purchased_lines(warehouse: Warehouse) -> DataFrame:
    """Read the non-modifier lines of orders that have a customer, filling missing product and category names."""
    order_customers = read_identified_orders(warehouse).select(
        "order_id", "customer_id"
    )
    lines = warehouse.read(ORDER_ITEMS).filter("NOT is_modifier")
    return lookups.with_line_names(lines, warehouse).join(order_customers, "order_id")


def aggregate_lifetime_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate lifetime totals per customer and product. A renamed product gets one row per name."""
    return lines.groupBy(*PURCHASE_KEY).agg(
        *named(
            product_orders_lifetime="count(DISTINCT order_id)",
            items_qty_lifetime=quantity_sum("quantity"),
            product_revenue_lifetime=money_sum("net_revenue"),
            first_product_order_date="min(business_date)",
            last_product_order_date="max(business_date)",
        )
    )


def _build_purchases(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Build lifetime purchase metrics. ``window`` is ignored because they cover the full history."""
    return aggregate_lifetime_purchases(read_purchased_lines(warehouse))


_PROFILE_COLUMNS = {
    "phone_hash": "phone_hash",
    "customer_orders_lifetime": "orders_count",
    "customer_revenue_lifetime": "total_revenue",
    "customer_last_order_date": "last_order_date",
}


def _with_profile(rows: DataFrame, tables: RelatedTables) -> DataFrame:
    profiles = CUSTOMER_PROFILES.rows(tables.warehouse).select(
        "customer_id", *named(**_PROFILE_COLUMNS)
    )
    return rows.join(profiles, "customer_id", "left")


def _build_purchases_by_order(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Build every product and order combination per customer, so queries can filter on both at once.

    The fan-out is intentional, but heavily skewed toward high-volume customers. The join key is
    therefore salted: orders are split into chunks and products are replicated to each chunk, spreading
    the work across the cluster. All other joins run before the fan-out, and no shuffle follows it.
    """
    customer_lookup = Lookup.into(
        CUSTOMERS, "phone_hash", known_since="first_order_date"
    )
    orders_dataset = Dataset(
        CUSTOMER_ORDERS.table,
        CUSTOMER_ORDERS.rows,
        (customer_lookup, lookups.BRANCH_NAME),
    )
    salted_orders = orders_dataset.rows(warehouse, window=window).select(
        "customer_id",
        "phone_hash",
        "business_date",
        "organization_id",
        "organization_name",
        "order_source",
        "is_first_order",
        "is_repeat_order",
        "customer_orders_lifetime",
        "customer_revenue_lifetime",
        "last_order_date",
        *named(
            first_order_date="least(known_since, first_stored_order_date)",
            period_order_id="order_id",
            period_order_revenue="net_revenue",
            run=f"(order_number_by_customer - 1) DIV {ORDERS_PER_CHUNK}",
        ),
    )
    order_counts = read_identified_orders(warehouse).groupBy("customer_id").count()
    salted_products = (
        _build_purchases(warehouse, window)
        .join(order_counts, "customer_id")
        .selectExpr(
            "*", f"explode(sequence(0L, (count - 1) DIV {ORDERS_PER_CHUNK})) AS run"
        )
    )
    join_keys = ["customer_id", "run"]
    joined = repartition_by_keys(salted_orders, join_keys).join(
        repartition_by_keys(salted_products, join_keys), join_keys
    )
    return joined.drop("run", "count")


CUSTOMER_PRODUCTS = Dataset(
    Table("dataset_customer_products", PURCHASE_KEY),
    _build_purchases,
    (Lookup("customer_id", tuple(_PROFILE_COLUMNS), _with_profile),),
)
CUSTOMER_SEGMENTS = Dataset(
    Table("dataset_customer_segments", (*PURCHASE_KEY, "period_order_id")),
    _build_purchases_by_order,
    (lookups.RECENCY,),
)
