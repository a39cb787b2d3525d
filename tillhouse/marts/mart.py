"""The ``Mart`` class and helpers shared by all marts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.text import UNKNOWN
from tillhouse.sources.tables import BRANCHES, PRODUCTS, Table
from tillhouse.sources.warehouse import Warehouse

BRANCH_DAY_KEY = ("business_date", "organization_id")
# Track data freshness as the latest update timestamp among each group's source rows.
UPDATED_AT_AGG = {"updated_at": "max(updated_at)"}


@dataclass(frozen=True)
class Mart:
    """A target table and the function that builds its rows for a date window.

    ``scope`` expands a requested window to all affected dates. ``after`` lists the upstream marts,
    which are refreshed first. If ``is_live`` is set, the mart skips the initial backfill and contains
    only the dates it has been refreshed for.
    """

    table: Table
    build: Callable[[Warehouse, DateWindow], DataFrame]
    scope: Callable[[DateWindow], DateWindow] = lambda window: window
    after: tuple[Mart, ...] = ()
    is_live: bool = False

    def refresh(self, warehouse: Warehouse, window: DateWindow = ALL_DATES) -> None:
        """Overwrite the date window, removing groups or dates that no longer have facts. Other dates are unchanged.

        The first refresh of a non-live mart backfills all history, so a partial load is never treated as complete.
        """
        with warehouse.changing(self.table):
            window = (
                self.scope(window)
                if self.is_live or warehouse.is_written(self.table)
                else ALL_DATES
            )
            for upstream_mart in self.after:
                upstream_mart.refresh(warehouse, window)
            warehouse.replace(self.table, self.build(warehouse, window), window)

    def rows(self, warehouse: Warehouse, window: DateWindow = ALL_DATES) -> DataFrame:
        """Read the materialized mart, or compute it from the fact tables if it has never been refreshed."""
        if warehouse.is_written(self.table):
            return warehouse.read(self.table, window)
        return self.build(warehouse, self.scope(window)).filter(
            window.covers(self.table.dated_by)
        )


def refresh_in_temp_warehouse(
    spark: SparkSession, source_dir: str, mart: Mart
) -> DataFrame:
    """Refresh a mart in a temporary warehouse backed by ``source_dir`` and return it without ``updated_at``."""
    warehouse = Warehouse.temporary(spark, source_dir)
    mart.refresh(warehouse)
    return warehouse.read(mart.table).drop(*UPDATED_AT_AGG)


def whole_history(window: DateWindow) -> DateWindow:
    """Return the full-refresh scope, for marts where a change on any date can affect any row."""
    return ALL_DATES


def with_branch_name(
    df: DataFrame, warehouse: Warehouse, default: str | None = UNKNOWN
) -> DataFrame:
    """Add ``organization_name``, using ``default`` for unknown branches."""
    names_df = warehouse.read(BRANCHES).select("organization_id", "organization_name")
    joined_df = df.join(names_df, "organization_id", "left")
    return (
        joined_df
        if default is None
        else joined_df.fillna({"organization_name": default})
    )


def with_catalog_names(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``product_name`` (``unknown`` if missing) and ``category_name`` from the product table."""
    names_df = warehouse.read(PRODUCTS).select(
        "product_id", "product_name", "category_name"
    )
    return df.join(names_df, "product_id", "left").fillna({"product_name": UNKNOWN})


def prefilter_by_orders(
    df: DataFrame, selected_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Filter ``df`` to the order IDs in ``selected_df``, unless the window covers all dates.

    An order and its child records can have different dates, so ``df`` cannot be filtered by date.
    A semi join on ``order_id`` keeps the remaining history out of the downstream shuffle.
    """
    return (
        df
        if window == ALL_DATES
        else df.join(selected_df.select("order_id"), "order_id", "left_semi")
    )
