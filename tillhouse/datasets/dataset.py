"""A dataset is a base table plus lookups that add columns without adding or dropping rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import named
from tillhouse.marts.mart import prefilter_by_orders
from tillhouse.operators.merge import drop_version_columns
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RelatedTables:
    """A reader for warehouse tables, scoped to the ``selected`` rows of a date window."""

    warehouse: Warehouse
    selected: DataFrame
    window: DateWindow

    def read(self, table: Table) -> DataFrame:
        """Read a table, prefiltering it by the selected orders if it has an ``order_id`` column."""
        df = self.warehouse.read(table)
        return (
            prefilter_by_orders(df, self.selected, self.window)
            if "order_id" in table.columns
            else df
        )


@dataclass(frozen=True)
class Lookup:
    """An enrichment step: ``attach`` adds ``columns`` to a DataFrame, which must have the ``via`` column."""

    via: str
    columns: tuple[str, ...]
    attach: Callable[[DataFrame, RelatedTables], DataFrame]

    @classmethod
    def into(cls, table: Table, *columns: str, **aliased_columns: str) -> Lookup:
        """Create a lookup that left-joins columns from ``table`` on its primary key."""
        (join_key,) = table.key

        def attach(df: DataFrame, tables: RelatedTables) -> DataFrame:
            return df.join(
                tables.read(table).select(
                    join_key, *columns, *named(**aliased_columns)
                ),
                join_key,
                "left",
            )

        return cls(join_key, (*columns, *aliased_columns), attach)


@dataclass(frozen=True)
class Dataset:
    """A denormalized table to query directly or publish. ``scope`` expands the refresh window, as for marts."""

    table: Table
    base: Callable[[Warehouse, DateWindow], DataFrame]
    lookups: tuple[Lookup, ...] = ()
    scope: Callable[[DateWindow], DateWindow] = lambda window: window

    def rows(
        self,
        warehouse: Warehouse,
        columns: Collection[str] | None = None,
        window: DateWindow = ALL_DATES,
    ) -> DataFrame:
        """Build the dataset from current data, optionally limited to the given columns and date window.

        Spark cannot know that the keys of Parquet tables are unique, so it cannot eliminate unused
        joins. Lookups that the requested columns do not depend on are pruned here instead.
        """
        required_lookups = list(self.lookups)
        if columns is not None:
            required_columns, required_lookups = set(columns), []
            for lookup in reversed(self.lookups):
                if required_columns.intersection(lookup.columns):
                    required_columns.add(lookup.via)
                    required_lookups.insert(0, lookup)
        df = drop_version_columns(self.base(warehouse, window))
        tables = RelatedTables(warehouse, df, window)
        output_columns = columns or [
            *df.columns,
            *(column for lookup in required_lookups for column in lookup.columns),
        ]
        for lookup in required_lookups:
            df = lookup.attach(df, tables)
        return df.selectExpr(*dict.fromkeys(output_columns))

    def publish(
        self,
        warehouse: Warehouse,
        columns: Collection[str] | None = None,
        window: DateWindow = ALL_DATES,
    ) -> None:
        """Write all or selected columns. An existing table with a date column can be refreshed for just a window."""
        refresh_window = (
            self.scope(window)
            if self.table.dated_by and warehouse.is_written(self.table)
            else ALL_DATES
        )
        warehouse.replace(
            self.table, self.rows(warehouse, columns, refresh_window), refresh_window
        )
