"""Build stop-list intervals from snapshots, opening one when a product is added and closing it on removal.

A late-arriving snapshot is ordered by event time and may split or extend an interval. Each batch
therefore recomputes its branches from the date of its earliest snapshot. Intervals that ended before
that date are final. Intervals still open at the start of that date, together with each branch's stored
snapshot count, provide all the state needed from earlier history.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import literal, named, is_in
from tillhouse.functions.times import utc_date
from tillhouse.ingest.polls import normalize_order_polls
from tillhouse.ingest.quarantine import validate_and_load
from tillhouse.ingest.stop_lists import STOP_LIST_FEED, build_snapshots
from tillhouse.operators.merge import insert_new
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import API_POLLS, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

SNAPSHOTS = Table("live_stop_snapshots", ("organization_id", "poll_id"), "fetched_on")
SNAPSHOT_COUNTS = Table(
    "live_snapshot_counts",
    ("organization_id",),
    schema="organization_id string, count bigint",
)
# Intervals are partitioned by end date; open intervals use date.max as a sentinel.
INTERVALS = Table(
    "live_stop_intervals",
    ("organization_id", "product_id", "first_poll_id"),
    "ended_on",
    """organization_id string, product_id string, first_poll_id bigint, started_at timestamp,
        ended_at timestamp, snapshots bigint, first_snapshot bigint, ended_on date""",
)

_STOP_KEY = ["organization_id", "product_id"]


def update_intervals(warehouse: Warehouse, stop_lists: DataFrame) -> None:
    """Store a batch's snapshots and recompute the affected intervals."""
    with staged(
        build_snapshots(stop_lists).select(
            "*", *named(fetched_on=utc_date("fetched_at"))
        )
    ) as batch:
        batch_window = DateWindow.spanning(batch, "fetched_on")
        if batch_window is None:
            return
        recompute_window = DateWindow(start=batch_window.start)
        prior_counts = warehouse.read(SNAPSHOT_COUNTS)
        if warehouse.is_written(SNAPSHOTS):
            prior_counts = _adjust_snapshot_counts(
                prior_counts, warehouse.read(SNAPSHOTS, recompute_window), -1
            )
        insert_new(warehouse, SNAPSHOTS, batch, batch_window)
        recent_snapshots = warehouse.read(SNAPSHOTS, recompute_window)
        recent_intervals = warehouse.read(INTERVALS, recompute_window)
        carryover_intervals = recent_intervals.join(
            batch, "organization_id", "left_semi"
        ).filter(f"{utc_date('started_at')} < {literal(recompute_window.start)}")
        unaffected_intervals = recent_intervals.join(
            batch, "organization_id", "left_anti"
        )
        with (
            staged(
                _number_snapshots(
                    recent_snapshots.join(batch, "organization_id", "left_semi"),
                    prior_counts,
                )
            ) as snapshots,
            staged(
                _detect_stop_list_changes(snapshots, carryover_intervals)
            ) as changes,
        ):
            intervals = _build_intervals(changes, snapshots).unionByName(
                unaffected_intervals
            )
            write_counts = partial(
                warehouse.replace,
                SNAPSHOT_COUNTS,
                _adjust_snapshot_counts(prior_counts, recent_snapshots, 1),
            )
            warehouse.together(
                [
                    partial(warehouse.replace, INTERVALS, intervals, recompute_window),
                    write_counts,
                ]
            )


def _adjust_snapshot_counts(
    counts: DataFrame, snapshots: DataFrame, delta: int
) -> DataFrame:
    """Adjust each branch's count by `delta` for each of its rows in `snapshots`."""
    adjustments = snapshots.select("organization_id", *named(count=f"{delta}L"))
    return (
        counts.unionByName(adjustments)
        .groupBy("organization_id")
        .agg(*named(count="sum(count)"))
    )


def _number_snapshots(
    recent_snapshots: DataFrame, prior_counts: DataFrame
) -> DataFrame:
    """Assign sequence numbers to recent snapshots, continuing from each branch's prior count."""
    order_cols = ["fetched_at", "poll_id"]
    ranked = with_running_totals(
        recent_snapshots,
        group_by=["organization_id"],
        order_by=order_cols,
        sums={"polls": "1"},
    )
    return ranked.join(prior_counts, "organization_id", "left").select(
        "organization_id",
        "poll_id",
        "fetched_at",
        "products",
        *named(number="coalesce(count, 0) + polls_before + 1", place="polls_before"),
    )


def _detect_stop_list_changes(
    snapshots: DataFrame, carryover_intervals: DataFrame
) -> DataFrame:
    """Return one row per stop-list addition or removal, including a start event for each carryover interval."""
    initial_state = carryover_intervals.groupBy("organization_id").agg(
        *named(place="0L", before="collect_set(product_id)")
    )
    previous = snapshots.select(
        "organization_id", *named(place="place + 1", before="products")
    ).union(initial_state)
    previous_products = "coalesce(before, array())"
    changed_products = f"concat(array_except(products, {previous_products}), array_except({previous_products}, products))"
    changes = (
        snapshots.join(previous, ["organization_id", "place"], "left")
        .selectExpr("*", f"explode({changed_products}) AS product_id")
        .select(
            *_STOP_KEY,
            "number",
            "poll_id",
            "fetched_at",
            *named(is_start="array_contains(products, product_id)"),
        )
    )
    start_event_cols = named(
        number="first_snapshot",
        poll_id="first_poll_id",
        fetched_at="started_at",
        is_start="true",
    )
    return union_all(
        [changes, carryover_intervals.select(*_STOP_KEY, *start_event_cols)]
    )


def _build_intervals(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Pair start and end events into intervals. They alternate, so each end matches the preceding event."""
    with_previous = with_running_totals(
        changes, group_by=_STOP_KEY, order_by=["number"], maxima={"number": "number"}
    )
    intervals = with_previous.groupBy(
        *_STOP_KEY, *named(first_snapshot="IF(is_start, number, number_before)")
    ).agg(
        *named(
            first_poll_id="max(poll_id) FILTER (WHERE is_start)",
            started_at="max(fetched_at) FILTER (WHERE is_start)",
            ended_at="max(fetched_at) FILTER (WHERE NOT is_start)",
            end_snapshot="max(number) FILTER (WHERE NOT is_start)",
        )
    )
    next_snapshot_numbers = snapshots.groupBy("organization_id").agg(
        *named(next_snapshot="max(number) + 1")
    )
    return intervals.join(next_snapshot_numbers, "organization_id").select(
        *INTERVALS.key,
        "started_at",
        "ended_at",
        *named(
            snapshots="coalesce(end_snapshot, next_snapshot) - first_snapshot",
            first_snapshot="first_snapshot",
            ended_on=f"coalesce({utc_date('ended_at')}, {literal(date.max)})",
        ),
    )


def handle_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    """Load valid payloads and quarantine invalid ones, which do not count as snapshots or close intervals."""
    validate_and_load(
        warehouse, normalize_order_polls(batch), STOP_LIST_FEED, [update_intervals]
    )


STOP_INTERVALS = StreamJob(
    "stop_intervals", API_POLLS, handle_batch, is_in("dataset", STOP_LIST_FEED.datasets)
)
