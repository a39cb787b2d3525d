"""Monitor source health and the last successful run of each job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, named, struct_of
from tillhouse.ingest.polls import read_polls
from tillhouse.ingest.quarantine import with_validation_errors
from tillhouse.operators.relations import skewed_join
from tillhouse.quality.run_log import get_latest_runs, logged_run, count_table_rows
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

LOAD_STATUS = Table(
    "etl_load_status", ("source_system", "dataset_name", "organization_id")
)
JOB_STATUS = Table("etl_job_status", ("job",))


def monitor_loads(warehouse: Warehouse) -> None:
    """Write the load status per source, dataset and branch, then the status of each job, including this one.

    A poll fails if its payload is malformed or lacks the order list. Individual invalid records do not fail it.
    """
    with logged_run(warehouse, "monitor_loads") as counters:
        attempts = with_validation_errors(read_polls(warehouse)).select(
            *named(
                feed=struct_of(
                    source_system="source_system",
                    dataset_name="dataset",
                    organization_id="org_filter",
                ),
                turn="struct(fetched_at, poll_id)",
                has_failed="coalesce(problem.problem IN ('broken', 'no_order_list'), false)",
            )
        )
        with staged(attempts.distinct()) as attempts, staged(
            _aggregate_feed_attempts(attempts)
        ) as feed_stats:
            warehouse.replace(LOAD_STATUS, _build_load_status(attempts, feed_stats))
        counters.update(count_table_rows(warehouse, [LOAD_STATUS]))
    warehouse.replace(JOB_STATUS, get_latest_runs(warehouse))


def _aggregate_feed_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("feed").agg(
        *named(
            count="count(*)",
            failed_polls="count_if(has_failed)",
            last_attempt_at="max(turn.fetched_at)",
            last_good="max(turn) FILTER (WHERE NOT has_failed)",
        )
    )


def _build_load_status(attempts: DataFrame, feed_stats: DataFrame) -> DataFrame:
    (latest_micros,) = feed_stats.selectExpr(
        "unix_micros(max(last_attempt_at))"
    ).first()
    failures = skewed_join(
        attempts.filter("has_failed"), feed_stats, ["feed"], counts=feed_stats
    )
    consecutive_failures = (
        failures.filter("last_good IS NULL OR turn > last_good")
        .groupBy("feed")
        .agg(*named(failures="count(*)"))
    )
    return feed_stats.join(consecutive_failures, "feed", "left").select(
        "feed.*",
        *named(
            polls="count",
            failed_polls="failed_polls",
            last_attempt_at="last_attempt_at",
            last_good_at="last_good.fetched_at",
            failures_since_good="coalesce(failures, 0)",
            is_failing="failures IS NOT NULL",
            minutes_behind=f"({literal(latest_micros)} - unix_micros(last_good.fetched_at)) DIV 60000000",
        ),
    )
