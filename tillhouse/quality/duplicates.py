"""Duplicate key and load idempotency checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum, zero_if_null
from tillhouse.functions.sql import literal, named
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.order_facts import load_orders
from tillhouse.ingest.polls import read_polls
from tillhouse.ingest.stop_lists import STOP_KEY
from tillhouse.marts.mart import BRANCH_DAY_KEY
from tillhouse.operators.relations import union_all
from tillhouse.sources.tables import (
    API_POLLS,
    DELIVERIES,
    DISCOUNTS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    STOPS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

DUPLICATE_KEYS = Table("check_repeated_keys", ("check_name", "key"))


@dataclass(frozen=True)
class UniquenessCheck:
    """A key expected to be unique, or nearly unique, among the table rows that match a condition."""

    table: Table
    key: tuple[str, ...]
    condition: str = "true"

    def rows(self, warehouse: Warehouse) -> DataFrame:
        """Return the table rows that match the check's condition."""
        return warehouse.read(self.table).filter(self.condition)


UNIQUENESS_CHECKS = {
    "order_id": UniquenessCheck(ORDERS, ORDERS.key),
    "order_item_id": UniquenessCheck(ORDER_ITEMS, ORDER_ITEMS.key),
    "order_product": UniquenessCheck(ORDER_ITEMS, ("order_id", "product_id")),
    "payment": UniquenessCheck(PAYMENTS, ("order_id", "payment_type", "payment_sum")),
    "discount": UniquenessCheck(DISCOUNTS, ("order_id", "discount_name")),
    "delivery": UniquenessCheck(DELIVERIES, ("order_id",), "order_id IS NOT NULL"),
    "stop": UniquenessCheck(STOPS, STOP_KEY),
    "poll": UniquenessCheck(API_POLLS, API_POLLS.key),
}


def check_key_uniqueness(warehouse: Warehouse) -> DataFrame:
    """Write each duplicate key and its count for review, and return one summary row per check."""

    def find_duplicates(name: str, check: UniquenessCheck) -> DataFrame:
        duplicates = (
            check.rows(warehouse).groupBy(*check.key).count().filter("count > 1")
        )
        key_json = f"to_json(struct({', '.join(check.key)}), map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
        return duplicates.select(
            *named(check_name=literal(name), key=key_json, repeats="count")
        )

    warehouse.replace(
        DUPLICATE_KEYS,
        union_all(
            find_duplicates(name, check) for name, check in UNIQUENESS_CHECKS.items()
        ),
    )
    row_counts = (
        check.rows(warehouse).select(
            *named(check_name=literal(name), checked="count(*)")
        )
        for name, check in UNIQUENESS_CHECKS.items()
    )
    surplus_rows = zero_if_null("sum(repeats - 1)")
    aggregations = named(
        rows_count="max(checked)",
        distinct_keys=f"max(checked) - {surplus_rows}",
        repeated_keys="count(repeats)",
        surplus_rows=surplus_rows,
        max_repeats="coalesce(max(repeats), least(max(checked), 1))",
    )
    return (
        union_all([warehouse.read(DUPLICATE_KEYS), *row_counts])
        .groupBy("check_name")
        .agg(*aggregations)
    )


def check_reload_idempotency(warehouse: Warehouse) -> DataFrame:
    """Load the order polls twice and compare totals by day and branch before, between and after the loads."""
    snapshots = {"before": warehouse.read(ORDERS)}
    parsed_orders = ORDER_FEED.parse(read_polls(warehouse))
    for run in ("first", "second"):
        load_orders(warehouse, parsed_orders)
        snapshots[run] = warehouse.read(ORDERS)
    orders = union_all(
        df.select(*BRANCH_DAY_KEY, "net_revenue", *named(state=literal(state)))
        for state, df in snapshots.items()
    )
    metrics = orders.groupBy(*BRANCH_DAY_KEY).agg(
        *named(
            **{f"orders_{state}": f"count_if(state = '{state}')" for state in snapshots}
        ),
        *named(
            **{
                f"net_{state}": money_sum(f"IF(state = '{state}', net_revenue, 0)")
                for state in snapshots
            }
        ),
    )
    return metrics.select(
        "*",
        *named(
            is_changed="orders_before <> orders_first OR net_before <> net_first",
            is_stable="orders_first = orders_second AND net_first = net_second",
        ),
    )
