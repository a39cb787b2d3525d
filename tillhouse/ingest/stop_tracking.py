"""Reconcile stored stops with stop list snapshots, which also determine when a stop has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.sql import named
from tillhouse.ingest.stop_lists import STOP_KEY, build_open_stops, build_snapshots
from tillhouse.operators.merge import record_version_expr, upsert
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import STOPS, Table
from tillhouse.sources.warehouse import Warehouse

# The latest snapshot for each branch.
STOP_CHECKS = Table(
    "stop_list_checks",
    ("organization_id",),
    schema="organization_id string, checked_poll_id bigint, stops_checked_at timestamp, products array<string>",
)

_PRODUCT_KEY = ["organization_id", "product_id"]


def track_stops(warehouse: Warehouse, stop_lists: DataFrame) -> None:
    """Insert newly listed stops and close those missing from their branch's latest snapshot.

    Each polled branch ends up with exactly one open stop per product in its latest snapshot. Every
    other stop is closed as of the first snapshot that omits it. Branches without a snapshot are left
    unchanged, and reloading the same polls is idempotent.
    """
    with warehouse.changing(STOPS), staged(build_snapshots(stop_lists)) as snapshots:
        check_columns = named(
            checked_poll_id="poll_id",
            stops_checked_at="fetched_at",
            age=record_version_expr(),
        )
        upsert(
            warehouse,
            STOP_CHECKS,
            snapshots.select("organization_id", "products", *check_columns),
        )
        latest_snapshots = warehouse.read(STOP_CHECKS).select(*STOP_CHECKS.columns)
        existing_stops = warehouse.read(STOPS)
        with staged(
            _summarize_listings(stop_lists, snapshots, latest_snapshots)
        ) as listings:
            stops = union_all(
                [
                    existing_stops,
                    build_open_stops(_find_new_listings(listings, existing_stops)),
                ]
            )
            warehouse.replace(
                STOPS, _close_ended_stops(stops, listings, snapshots, latest_snapshots)
            )


def _summarize_listings(
    stop_lists: DataFrame, snapshots: DataFrame, latest_snapshots: DataFrame
) -> DataFrame:
    """Return one row per listed stop with ``first_listed_at``, ``is_current`` and its removal time, ``gone_at``."""
    latest_first = [desc("fetched_at"), desc("poll_id")]
    with_next_poll = with_running_totals(
        snapshots.drop("products"),
        group_by=["organization_id"],
        order_by=latest_first,
        minima={"next": "fetched_at"},
    )
    polls = with_next_poll.join(
        latest_snapshots.drop("products"), "organization_id"
    ).drop("fetched_at")
    entries = stop_lists.join(polls, ["organization_id", "poll_id"]).selectExpr(
        "*", "inline(stops)"
    )
    return entries.groupBy(*STOP_KEY).agg(
        *named(
            first_listed_at="min(fetched_at)",
            is_current="bool_or(poll_id = checked_poll_id)",
            gone_at="max(coalesce(next_before, stops_checked_at))",
        )
    )


def _find_new_listings(listings: DataFrame, existing_stops: DataFrame) -> DataFrame:
    """Return listings that were never stored, or that are current but have no open stop for their product."""
    existing_counts = existing_stops.groupBy(*STOP_KEY).agg(*named(earlier="count(*)"))
    stopped_products = (
        existing_stops.filter("ended_at IS NULL")
        .select(*_PRODUCT_KEY, *named(is_stopped="true"))
        .distinct()
    )
    joined = listings.join(existing_counts, list(STOP_KEY), "left").join(
        stopped_products, _PRODUCT_KEY, "left"
    )
    return joined.filter("earlier IS NULL OR is_current AND is_stopped IS NULL")


def _close_ended_stops(
    stops: DataFrame,
    listings: DataFrame,
    snapshots: DataFrame,
    latest_snapshots: DataFrame,
) -> DataFrame:
    joined = stops.join(listings, list(STOP_KEY), "left")
    current_products = latest_snapshots.selectExpr(
        "organization_id", "explode(products) AS product_id"
    )
    candidates = joined.filter("ended_at IS NULL").join(
        current_products, _PRODUCT_KEY, "left_semi"
    )
    active_id_expr = "max_by(stoplist_id, struct(is_current, started_at, stoplist_id))"
    active_stops = (
        candidates.groupBy(*_PRODUCT_KEY)
        .agg(*named(stoplist_id=active_id_expr, lasts="true"))
        .drop(*_PRODUCT_KEY)
    )
    first_snapshots = snapshots.groupBy("organization_id").agg(
        *named(first_snapshot_at="min(fetched_at)")
    )
    flagged_stops = joined.join(active_stops, "stoplist_id", "left").join(
        first_snapshots, "organization_id", "left"
    )
    should_close = (
        "ended_at IS NULL AND lasts IS NULL AND first_snapshot_at IS NOT NULL"
    )
    end_time_expr = f"CASE WHEN {should_close} THEN greatest(started_at, coalesce(gone_at, first_snapshot_at)) END"
    updates = {
        "ended_at": f"coalesce(ended_at, {end_time_expr})",
        "updated_at": f"greatest(updated_at, {end_time_expr})",
    }
    return flagged_stops.select(
        *named(**{column: updates.get(column, column) for column in STOPS.columns})
    )
