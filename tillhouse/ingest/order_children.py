"""Fully reload orders so that child row deletions propagate to the fact tables.

The standard loaders only upsert, so a line item missing from a newer snapshot is never deleted. This
module replaces an order's line items, payments and discounts with those of its latest snapshot.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum, zero_if_null
from tillhouse.functions.sql import named
from tillhouse.ingest.order_facts import (
    ORDER_STEPS,
    load_discounts,
    load_order_items,
    load_payments,
)
from tillhouse.ingest.polls import Loader
from tillhouse.operators.merge import (
    record_version_expr,
    latest_per_key,
    merge_records,
    get_affected_days,
    upsert,
)
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import DISCOUNTS, ORDER_ITEMS, PAYMENTS, Table
from tillhouse.sources.warehouse import Warehouse

# Tracks the snapshot each order was last reloaded from and the number of rows that reload deleted.
RELOADED_ORDERS = Table("reloaded_orders", ("order_id",), "business_date")

_CHILD_LOADERS = (load_order_items, load_payments, load_discounts)


def replace_children(warehouse: Warehouse, copies: DataFrame) -> None:
    """Replace the child rows of every order that has a snapshot newer than its last reload."""
    versioned = copies.select(
        "order_id",
        "business_date",
        "organization_id",
        "poll_id",
        "fetched_at",
        "position",
        "items",
        "payments",
        "discounts",
        *named(copy_age=record_version_expr("position")),
    )
    latest = latest_per_key(versioned, ["order_id"], ["copy_age"])
    with warehouse.transaction():
        if warehouse.is_written(RELOADED_ORDERS):
            applied_versions = warehouse.read(RELOADED_ORDERS).selectExpr(
                "order_id", "copy_age AS applied_age"
            )
            latest = latest.join(applied_versions, "order_id", "left").filter(
                "applied_age IS NULL OR copy_age > applied_age"
            )
        with staged(latest) as latest:
            log_reload = partial(
                upsert,
                warehouse,
                RELOADED_ORDERS,
                _build_reload_records(warehouse, latest),
            )
            warehouse.together(
                [
                    log_reload,
                    *(
                        partial(_replace_child_rows, warehouse, loader, latest)
                        for loader in _CHILD_LOADERS
                    ),
                ]
            )


# Steps for a complete order load that replaces child rows instead of upserting them.
REPLACING_ORDER_STEPS = (
    *(step for step in ORDER_STEPS if step not in _CHILD_LOADERS),
    replace_children,
)


def get_reloaded_order_totals(warehouse: Warehouse) -> DataFrame:
    """Return each reloaded order's current row counts and totals from the three child tables."""
    reloaded = warehouse.read(RELOADED_ORDERS).select("order_id", "removed_rows")
    child_rows = union_all(
        [
            warehouse.read(ORDER_ITEMS).select("order_id", "gross_revenue"),
            warehouse.read(PAYMENTS).select("order_id", "payment_sum"),
            warehouse.read(DISCOUNTS).select("order_id", "discount_sum"),
        ]
    )
    combined = union_all([child_rows.join(reloaded, "order_id", "left_semi"), reloaded])
    return combined.groupBy("order_id").agg(
        *named(
            lines="count(gross_revenue)",
            payments="count(payment_sum)",
            discounts="count(discount_sum)",
            lines_gross=zero_if_null(money_sum("gross_revenue")),
            payment_sum=zero_if_null(money_sum("payment_sum")),
            discount_sum=zero_if_null(money_sum("discount_sum")),
            removed_rows="max(removed_rows)",
        )
    )


def _replace_child_rows(
    warehouse: Warehouse, loader: Loader, newest: DataFrame
) -> None:
    table = loader.table
    with warehouse.changing(table):
        days = get_affected_days(warehouse, table, newest, key=["order_id"])
        unaffected_rows = warehouse.read(table, days).join(
            newest, "order_id", "left_anti"
        )
        replacement_rows = merge_records(
            loader.records(newest), ("order_id", *table.key), loader.rules
        )
        warehouse.replace(table, union_all([replacement_rows, unaffected_rows]), days)


def _build_reload_records(warehouse: Warehouse, newest: DataFrame) -> DataFrame:
    deleted_rows = union_all(
        warehouse.read(loader.table)
        .join(newest, "order_id", "left_semi")
        .join(loader.records(newest), ["order_id", *loader.table.key], "left_anti")
        .select("order_id")
        for loader in _CHILD_LOADERS
    )
    orders_with_counts = newest.join(
        deleted_rows.groupBy("order_id").count(), "order_id", "left"
    )
    return orders_with_counts.select(
        "order_id",
        "business_date",
        "copy_age",
        *named(removed_rows=zero_if_null("count"), age="copy_age"),
    )
