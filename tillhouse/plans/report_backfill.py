"""Resumable backfill of report history in date chunks.

The summary is a JSON Lines dataset with one record per chunk attempt. A chunk is logged as done only
after its rows are committed, and loads are idempotent, so the backfill can safely be interrupted at any point.
Parsed rows are persisted, so a resumed run parses only newly arrived polls.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import MONEY_TYPE, money_sum, zero_if_null
from tillhouse.functions.date_ranges import (
    ALL_DATES,
    DateSet,
    DateWindow,
    bounding_window,
)
from tillhouse.functions.sql import literal, named, struct_of
from tillhouse.ingest.polls import LoadStep, read_polls
from tillhouse.ingest.report_marts import REPORT_MARTS, REPORTED_DAILY_SALES
from tillhouse.ingest.report_rows import REPORT_FEED
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.relations import prefilter_by_keys, union_all
from tillhouse.plans.refresh import refresh_from_reports
from tillhouse.sources.files import Location
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

CHUNK_DAYS = 31
# Number of chunks per batch. Loading one at a time would leave most of a cluster idle.
CHUNKS_PER_PASS = 24

SUMMARY_COLUMNS = {
    "chunk_index": "int",
    "date_from": "date",
    "date_to": "date",
    **dict.fromkeys(REPORT_MARTS, "bigint"),
    "net_revenue": MONEY_TYPE,
}
_LOG_COLUMNS = {
    **SUMMARY_COLUMNS,
    "status": "string",
    "error": "string",
    "logged_at": "timestamp",
}

PARSED_ROWS = Table("etl_parsed_report_rows", ("poll_id", "position"))
PARSED_POLLS = Table("etl_parsed_report_polls", ("poll_id",))

Chunks = dict[int, DateWindow]


class BackfillError(RuntimeError):
    """Raised when chunks fail to load. The rest stay committed, and the next run retries only the failed ones."""


def backfill_reports(
    warehouse: Warehouse,
    window: DateWindow = ALL_DATES,
    chunk_days: int = CHUNK_DAYS,
    *,
    resume: bool = True,
    chunks_per_pass: int = CHUNKS_PER_PASS,
    steps: Sequence[LoadStep] = tuple(REPORT_MARTS.values()),
) -> None:
    """Load the report rows in a date window into the report marts. Open bounds default to the data's date range.

    With ``resume``, chunks marked as done in the summary are skipped.
    """
    if chunk_days < 1 or chunks_per_pass < 1:
        raise ValueError(
            "a chunk must be at least one day long, and a pass at least one chunk"
        )
    _parse_new_polls(warehouse)
    df = warehouse.read(PARSED_ROWS).filter(window.covers("business_date"))
    data_window = DateWindow.spanning(df, "business_date") or window
    load_window = DateWindow(
        window.start or data_window.start, window.end or data_window.end
    )
    if not (load_window.start and load_window.end):
        return
    completed = _get_completed_chunks(warehouse) if resume else set()
    pending = [
        (index, chunk)
        for index, chunk in enumerate(load_window.chunks(chunk_days), 1)
        if chunk not in completed
    ]
    failed = []
    for offset in range(0, len(pending), chunks_per_pass):
        failed += _load_chunks(
            warehouse, df, dict(pending[offset : offset + chunks_per_pass]), steps
        )
    if failed:
        raise BackfillError(
            f"chunks {failed} failed; see {_summary_location(warehouse).uri}"
        )


def read_backfill_summary(warehouse: Warehouse) -> DataFrame:
    """Return the latest attempt for each chunk, with its ``status`` and, if it failed, its ``error``."""
    location = _summary_location(warehouse)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _LOG_COLUMNS.items()
    )
    if not location.exists():
        return warehouse.spark.createDataFrame([], schema).limit(0)
    attempts = warehouse.spark.read.json(location.uri, schema)
    return latest_per_key(attempts, ["date_from", "date_to"], ["logged_at"]).select(
        *_LOG_COLUMNS
    )


def _parse_new_polls(warehouse: Warehouse) -> None:
    polls = read_polls(warehouse).filter(REPORT_FEED.condition)
    new_poll_ids = polls.select("poll_id")
    if warehouse.is_written(PARSED_POLLS):
        new_poll_ids = new_poll_ids.join(
            warehouse.read(PARSED_POLLS), "poll_id", "left_anti"
        )
        polls = prefilter_by_keys(polls, new_poll_ids, ["poll_id"]).join(
            new_poll_ids, "poll_id", "left_semi"
        )
    new_rows_by_table = {
        PARSED_ROWS: REPORT_FEED.parse(polls),
        PARSED_POLLS: new_poll_ids,
    }
    warehouse.together(
        partial(warehouse.append, table, df) for table, df in new_rows_by_table.items()
    )


def _summary_location(warehouse: Warehouse) -> Location:
    return warehouse.root / "logs/report_backfill.jsonl"


def _get_completed_chunks(warehouse: Warehouse) -> set[DateWindow]:
    completed = (
        read_backfill_summary(warehouse)
        .filter("status = 'done'")
        .select("date_from", "date_to")
    )
    return {DateWindow(*bounds) for bounds in completed.collect()}


def _load_chunks(
    warehouse: Warehouse, df: DataFrame, chunks: Chunks, steps: Sequence[LoadStep]
) -> list[int]:
    """Load chunks in one transaction, bisecting on error to isolate failures. Return the failed chunk indexes."""
    days = DateSet.of(chunks.values())
    try:
        with warehouse.transaction():
            warehouse.together(
                partial(step, warehouse, df.filter(days.covers("business_date")))
                for step in steps
            )
            refresh_from_reports(warehouse, bounding_window(chunks.values()))
    except Exception as error:
        if len(chunks) == 1:
            _log_chunk_status(
                warehouse,
                _chunks_to_df(warehouse, chunks),
                "failed",
                f"{type(error).__name__}: {error}",
            )
            return list(chunks)
        entries = list(chunks.items())
        midpoint = len(chunks) // 2
        halves = (dict(entries[:midpoint]), dict(entries[midpoint:]))
        return [
            index
            for half in halves
            for index in _load_chunks(warehouse, df, half, steps)
        ]
    _log_chunk_status(warehouse, _compute_chunk_totals(warehouse, chunks, days), "done")
    return []


def _chunks_to_df(warehouse: Warehouse, chunks: Chunks) -> DataFrame:
    structs = (
        struct_of(
            chunk_index=literal(index),
            date_from=literal(chunk.start),
            date_to=literal(chunk.end),
        )
        for index, chunk in chunks.items()
    )
    return warehouse.spark.range(1, numPartitions=1).selectExpr(
        f"inline(array({', '.join(structs)}))"
    )


def _compute_chunk_totals(
    warehouse: Warehouse, chunks: Chunks, days: DateSet
) -> DataFrame:
    mart_rows = union_all(
        mart.rows(warehouse, days).select(
            "business_date",
            *named(
                mart=literal(name),
                net="net_revenue" if mart is REPORTED_DAILY_SALES else "NULL",
            ),
        )
        for name, mart in REPORT_MARTS.items()
    )
    daily_totals = mart_rows.groupBy("business_date", "mart").agg(
        *named(rows="count(*)", net=money_sum("net"))
    )
    date_spine = _chunks_to_df(warehouse, chunks).selectExpr(
        "*", "explode(sequence(date_from, date_to)) AS business_date"
    )
    count_exprs = {
        name: f"sum(IF(mart = {literal(name)}, rows, 0))" for name in REPORT_MARTS
    }
    return (
        date_spine.join(daily_totals, "business_date", "left")
        .groupBy("chunk_index", "date_from", "date_to")
        .agg(*named(**count_exprs, net_revenue=zero_if_null(money_sum("net"))))
    )


def _log_chunk_status(
    warehouse: Warehouse, chunks_df: DataFrame, status: str, error: str | None = None
) -> None:
    status_columns = named(
        status=literal(status),
        error=f"string({literal(error)})",
        logged_at="current_timestamp()",
    )
    chunks_df.select("*", *status_columns).repartition(1).write.mode("append").json(
        _summary_location(warehouse).uri
    )
