"""Poll response validation. Invalid payloads are quarantined unchanged and never fail a load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.payloads import with_broken_flag
from tillhouse.functions.sql import literal, named
from tillhouse.functions.times import utc_date
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.order_payloads import with_order_list
from tillhouse.ingest.polls import (
    REPORT_SYSTEM,
    Feed,
    Loader,
    LoadStep,
    validation_error_expr,
    filter_valid_rows,
)
from tillhouse.ingest.report_rows import with_entries
from tillhouse.operators.merge import insert_new
from tillhouse.operators.relations import union_all
from tillhouse.sources.files import COMPRESSION
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

QUARANTINE = Table("quarantine", ("source_system", "poll_id", "problem"), "fetched_on")


def with_validation_errors(polls: DataFrame) -> DataFrame:
    """Add a ``problem`` column to polls of any dataset; it is null for fully valid polls.

    The error codes are ``broken`` (not one complete JSON value), ``no_order_list``,
    ``order_without_id`` and ``bad_date`` (report rows without a valid date).
    """
    is_report = f"source_system = {literal(REPORT_SYSTEM)}"
    orders_df = with_order_list(polls.filter(ORDER_FEED.condition))
    reports_df = with_entries(polls.filter(is_report))
    other_df = with_broken_flag(
        polls.filter(f"NOT {is_report} AND NOT {ORDER_FEED.condition}")
    )
    validated_dfs = (
        orders_df,
        reports_df,
        other_df.select("*", *named(problem=validation_error_expr())),
    )
    return union_all(df.select(*polls.columns, "problem") for df in validated_dfs)


def quarantine(warehouse: Warehouse, polls: DataFrame) -> None:
    """Validate polls without loading them, and quarantine those with errors."""
    set_aside(warehouse, with_validation_errors(polls))


def set_aside(warehouse: Warehouse, checked: DataFrame) -> None:
    """Insert each non-null ``problem`` into the quarantine table, skipping duplicates."""
    errors_df = checked.selectExpr("inline_outer(array(problem))").filter(
        "problem IS NOT NULL"
    )
    insert_new(
        warehouse,
        QUARANTINE,
        errors_df.select("*", *named(fetched_on=utc_date("fetched_at"))),
    )


def validate_and_load(
    warehouse: Warehouse,
    polls: DataFrame,
    feed: Feed,
    steps: Sequence[LoadStep],
    condition: str = "true",
) -> list:
    """Parse a feed's polls once, quarantine those with errors, and load the valid rows matching ``condition``.

    Runs in a single transaction and returns the result of each step.
    """
    ignored_column_sets = [
        step.ignored if isinstance(step, Loader) else frozenset() for step in steps
    ]
    with staged(
        feed.read(polls).drop(*frozenset.intersection(*ignored_column_sets)),
        COMPRESSION,
    ) as parsed_df:
        load_tasks = [
            partial(step, warehouse, filter_valid_rows(parsed_df).filter(condition))
            for step in steps
        ]
        return warehouse.together(
            [
                *load_tasks,
                partial(set_aside, warehouse, parsed_df.filter("problem IS NOT NULL")),
            ]
        )[:-1]
