"""Audit checksums of loaded data, retained after the raw API responses are deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sums, quantity_sum
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.marts.mart import BRANCH_DAY_KEY, Mart
from tillhouse.quality.run_log import logged_run, count_table_rows
from tillhouse.sources.tables import ORDER_ITEMS, ORDERS, Table
from tillhouse.sources.warehouse import Warehouse


def content_digest(columns: list[str]) -> str:
    """Build a SQL expression for an order-independent digest of a group's rows.

    Row hashes are summed, which allows map-side aggregation and keeps duplicate rows from cancelling out.
    Spark skips nulls when hashing, so each value is preceded by a null flag.
    """
    row_hash = (
        f"xxhash64({', '.join(f'isnull({column}), {column}' for column in columns)})"
    )
    return (
        f"sha2(concat_ws(':', count(*), sum(CAST({row_hash} AS decimal(28,0)))), 256)"
    )


def checksums(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Compute counts, totals and content hashes for orders and line items, by day and branch."""

    def summarize_table(
        name: str, table: Table, order_count_expr: str, quantity_expr: str
    ) -> DataFrame:
        metric_exprs = {
            "rows_count": "count(*)",
            "orders_count": order_count_expr,
            "items_qty": quantity_sum(quantity_expr),
            **money_sums("gross_revenue", "net_revenue"),
            "content_hash": content_digest(
                [column for column in table.columns if column != "updated_at"]
            ),
        }
        aggregated = (
            warehouse.read(table, window)
            .groupBy(*BRANCH_DAY_KEY)
            .agg(*named(**metric_exprs))
        )
        return aggregated.select(
            *named(dataset_name=literal(name)), *BRANCH_DAY_KEY, *metric_exprs
        )

    item_checksums = summarize_table(
        "order_items", ORDER_ITEMS, "count(DISTINCT order_id)", "quantity"
    )
    return summarize_table("orders", ORDERS, "count(*)", "0").unionByName(
        item_checksums
    )


CHECKSUMS = Mart(
    Table("etl_load_checksums", ("dataset_name", *BRANCH_DAY_KEY), "business_date"),
    checksums,
)


def record_checksums(warehouse: Warehouse, window: DateWindow = ALL_DATES) -> None:
    """Refresh the checksums for a date window and log the run."""
    with logged_run(warehouse, "record_checksums", window) as counters:
        CHECKSUMS.refresh(warehouse, window)
        counters.update(
            count_table_rows(warehouse, [ORDERS, ORDER_ITEMS, CHECKSUMS.table], window)
        )
