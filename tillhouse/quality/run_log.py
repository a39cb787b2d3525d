"""Audit log with one row per job run, including failed runs."""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.operators.relations import union_all
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

RUNS = Table("etl_runs", ("run_id",))


@contextmanager
def logged_run(
    warehouse: Warehouse, job: str, window: DateWindow = ALL_DATES
) -> Iterator[dict[str, int]]:
    """Run a block in a single transaction and log the run with any counters added to the yielded dict.

    If the block fails, none of its writes are committed, but the failure and its error are still logged.
    """
    start_ns, counters = time.time_ns(), {}

    def log_run(status: str, error: str | None = None) -> None:
        log_columns = named(
            run_id=literal(str(uuid4())),
            job=literal(job),
            date_from=f"CAST({literal(window.start)} AS date)",
            date_to=f"CAST({literal(window.end)} AS date)",
            status=literal(status),
            started_at=f"timestamp_micros({start_ns // 1000})",
            finished_at=f"timestamp_micros({time.time_ns() // 1000})",
            counters=f"from_json({literal(json.dumps(counters))}, 'map<string,bigint>')",
            error=f"CAST({literal(error)} AS string)",
        )
        warehouse.retrying(
            lambda: warehouse.append(
                RUNS, warehouse.spark.range(1, numPartitions=1).select(*log_columns)
            )
        )

    try:
        with warehouse.transaction():
            yield counters
    except Exception as error:
        log_run("failed", f"{type(error).__name__}: {error}")
        raise
    log_run("success")


def get_latest_runs(warehouse: Warehouse) -> DataFrame:
    """Return the latest run outcome and last success time for each job."""
    agg_exprs = named(
        last_finished_at="max(finished_at)",
        last_status="max_by(status, finished_at)",
        last_error="max_by(error, finished_at)",
        last_success_at="max(finished_at) FILTER (WHERE status = 'success')",
    )
    return warehouse.read(RUNS).groupBy("job").agg(*agg_exprs)


def count_table_rows(
    warehouse: Warehouse, tables: Iterable[Table], window: DateWindow = ALL_DATES
) -> dict[str, int]:
    """Count the rows of each table in a single action, applying ``window`` to tables with a date column."""
    counts_df = union_all(
        warehouse.read(table, window if table.dated_by else ALL_DATES).select(
            *named(name=literal(table.name), rows="count(*)")
        )
        for table in tables
    )
    return dict(counts_df.collect())
