"""Table partitioning by date period or key hash."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from tillhouse.functions.date_ranges import DateSet, DateWindow, DateSelection
from tillhouse.functions.sql import is_in
from tillhouse.sources.tables import Table

# The name of the partition column.
PARTITION_COLUMN = "part"
# Supported partition periods, mapped to the date.replace() arguments that truncate a date to the period start.
PERIODS = {"day": {}, "month": {"day": 1}, "year": {"month": 1, "day": 1}}

Layout = str | int
# Layouts with few enough partitions that every task can write its own file to each.
COARSE_LAYOUTS = ("year", 1)


@dataclass(frozen=True)
class Shards:
    """A subset of a sharded table's hash partitions."""

    numbers: frozenset[int]

    def covers(self, shard_expr: str) -> str:
        """Return a SQL predicate that checks whether ``shard_expr`` is one of these shard numbers."""
        return is_in(shard_expr, sorted(self.numbers))


Selection = DateSelection | Shards


def partition_expr(table: Table, layout: Layout) -> str:
    """Return the SQL expression for a row's partition value."""
    if layout not in PERIODS:
        return f"pmod(hash({', '.join(table.key)}), {layout})"
    return table.dated_by if layout == "day" else f"trunc({table.dated_by}, '{layout}')"


def get_covering_partitions(selection: Selection, layout: Layout) -> Selection:
    """Return the partitions that overlap the selection."""

    def truncate_to_period(day: date | None) -> date | None:
        return day and day.replace(**PERIODS[layout])

    match selection:
        case DateWindow(start, end):
            return DateWindow(truncate_to_period(start), truncate_to_period(end))
        case DateSet(days):
            return DateSet(frozenset(map(truncate_to_period, days)))
    return selection


def folder_matches_partitions(folder: str, partitions: Selection) -> bool:
    """Return whether a Spark partition directory matches one of the given partitions."""
    partition_value = folder.rpartition("=")[2]
    if isinstance(partitions, Shards):
        return int(partition_value) in partitions.numbers
    return date.fromisoformat(partition_value) in partitions
