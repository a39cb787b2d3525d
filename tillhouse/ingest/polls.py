"""A common schema for poll responses from both source systems, and the feed and loader abstractions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import let, literal, named, is_in, struct_of
from tillhouse.functions.times import local_date, local_midnight
from tillhouse.operators.merge import LAST_WRITE_WINS, MergeRules, upsert
from tillhouse.operators.relations import repartition_if_small, union_all
from tillhouse.sources.partitions import Selection
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import API_POLLS, REPORT_POLLS, Table
from tillhouse.sources.warehouse import Warehouse

# The values of ``source_system``: the order source and the back office's report source.
ORDER_SYSTEM = "cloud"
REPORT_SYSTEM = "server_olap"

# The local date requested by a poll, falling back to its fetch date.
POLL_DAY = local_date("coalesce(window_from, fetched_at)")

# Keep a poll's validation error only on its first exploded row.
FIRST_ROW_ERROR = "IF(coalesce(position, 0) = 0, problem, NULL)"

LoadStep = Callable[[Warehouse, DataFrame], object]


def normalize_order_polls(df: DataFrame) -> DataFrame:
    """Convert order source polls to the common poll schema."""
    return df.select(*named(source_system=literal(ORDER_SYSTEM)), "*")


def normalize_report_polls(df: DataFrame) -> DataFrame:
    """Convert report source polls to the common poll schema, using the report type as ``dataset``."""
    labelled_df = df.select(
        *named(source_system=literal(REPORT_SYSTEM), org_filter="CAST(NULL AS string)"),
        "*",
    )
    return labelled_df.withColumnRenamed("report_type", "dataset")


def read_polls(warehouse: Warehouse, fetched_since: date | None = None) -> DataFrame:
    """Read and union the polls of both sources. Filtering on ``source_system`` prunes the other table's scan."""
    source_dfs = [
        normalize_order_polls(warehouse.read(API_POLLS)),
        normalize_report_polls(warehouse.read(REPORT_POLLS)),
    ]
    return union_all(source_dfs).filter(
        _local_date_predicate("fetched_at", DateWindow(start=fetched_since))
    )


def poll_window_predicate(window: DateWindow) -> str:
    """Return a predicate for polls whose date is in the window, in a form that allows file skipping."""
    request_predicate, fetch_predicate = (
        _local_date_predicate(column, window)
        for column in ("window_from", "fetched_at")
    )
    return f"({request_predicate} OR window_from IS NULL AND {fetch_predicate})"


def validation_error_expr(invalid_count: str = "0", **conditions: str) -> str:
    """Return an expression for a poll's quarantine record; null unless ``is_broken`` or a named condition holds.

    The conditions can use ``unusable`` to refer to ``invalid_count``, the number of records that cannot be loaded.
    """
    when_clauses = (
        f"WHEN {predicate} THEN {literal(name)}"
        for name, predicate in {"broken": "is_broken", **conditions}.items()
    )
    error_record = struct_of(
        source_system="source_system",
        poll_id="poll_id",
        problem="found",
        dataset_name="dataset",
        fetched_at="fetched_at",
        records="CASE WHEN unusable > 0 THEN CAST(unusable AS bigint) END",
        request_key="request_key",
        payload="payload",
    )
    return let(
        "unusable",
        invalid_count,
        let(
            "found",
            f"CASE {' '.join(when_clauses)} END",
            f"IF(found IS NULL, NULL, {error_record})",
        ),
    )


def _local_date_predicate(timestamp: str, window: DateWindow) -> str:
    lower_bound = (
        f"{timestamp} >= {local_midnight(window.start)}" if window.start else "true"
    )
    upper_bound = (
        f"{timestamp} < {local_midnight(window.end + timedelta(days=1))}"
        if window.end
        else "true"
    )
    return f"{lower_bound} AND {upper_bound}"


@dataclass(frozen=True)
class Feed:
    """A group of datasets from one source system, and the parser for their payloads.

    If ``finds_problems`` is set, the parser flags each row with ``is_usable`` and reports a poll's
    ``problem`` on one of its rows, so that a single parse serves both the load and the quarantine.

    Polls are not deduplicated before parsing: every merge is idempotent, and deduplicating
    would shuffle all payloads.
    """

    source_system: str
    datasets: tuple[str, ...]
    parser: Callable[[DataFrame], DataFrame]
    finds_problems: bool = False

    @property
    def condition(self) -> str:
        """The SQL predicate that selects this feed's polls."""
        return f"(source_system = {literal(self.source_system)} AND {is_in('dataset', self.datasets)})"

    def read(self, polls: DataFrame) -> DataFrame:
        """Parse this feed's polls and return all rows, including invalid ones."""
        return self.parser(repartition_if_small(polls.filter(self.condition)))

    def parse(self, polls: DataFrame) -> DataFrame:
        """Parse this feed's polls and return only the valid rows."""
        return (
            filter_valid_rows(self.read(polls))
            if self.finds_problems
            else self.read(polls)
        )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep the valid rows of a feed with ``finds_problems`` set, and drop the validation columns."""
    return df.filter("is_usable").drop("is_usable", "problem")


@dataclass(frozen=True)
class Loader:
    """A load step that derives records from a feed's rows and upserts them into a table.

    It never reads the ``ignored`` columns, so they can be pruned from its input.
    """

    table: Table
    records: Callable[[DataFrame], DataFrame]
    rules: MergeRules = LAST_WRITE_WINS
    ignored: frozenset[str] = frozenset()

    def __call__(self, warehouse: Warehouse, parsed_df: DataFrame) -> Selection:
        return upsert(warehouse, self.table, self.records(parsed_df), self.rules)


def load_parsed(
    warehouse: Warehouse, parsed_df: DataFrame, steps: Sequence[LoadStep]
) -> None:
    """Run load steps on a feed's rows. With multiple steps, stage the rows so that payloads are parsed once."""
    if len(steps) == 1:
        steps[0](warehouse, parsed_df)
        return
    with staged(parsed_df) as staged_df:
        warehouse.together(partial(step, warehouse, staged_df) for step in steps)
