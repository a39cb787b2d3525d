"""Test that streaming output matches a brute-force reference, regardless of micro-batch boundaries or restarts."""

import json
from dataclasses import replace
from datetime import UTC
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward_tables import write_table
from tests.support.plain_loading import stop_snapshots
from tests.support.plain_reading import minutes, order_copies, polls, ratio
from tests.support.results import assert_rows_equal, group_rows, stored, total
from tillhouse.ingest.landing import get_payload_versions
from tillhouse.ingest.quarantine import QUARANTINE
from tillhouse.sources.tables import DELIVERIES
from tillhouse.streaming import queries
from tillhouse.streaming.delivery_alerts import ALERTS, DELIVERY_ALERTS
from tillhouse.streaming.live_orders import DELIVERY_STATUS, HOURLY_SALES, LIVE_ORDERS
from tillhouse.streaming.raw_landing import RAW_LANDING
from tillhouse.streaming.stop_intervals import INTERVALS, STOP_INTERVALS

ACTIVE_STATUSES = {
    "unconfirmed",
    "waitcooking",
    "readyforcooking",
    "cookingstarted",
    "cookingcompleted",
    "waiting",
    "onway",
}


def latest_order_versions(folder):
    for version in {
        version["order_id"]: version for version in order_copies(folder)
    }.values():
        event_time = (
            version["closed_at"] or version["opened_at"] or version["updated_at"]
        )
        yield {**version, "moment": event_time, "hour": event_time.astimezone(UTC).hour}


def hourly_sales(folder):
    for orders in group_rows(
        latest_order_versions(folder), *HOURLY_SALES.table.key
    ).values():
        yield {
            **orders[0],
            "orders_count": len(orders),
            "net_revenue": total(orders, "net_revenue"),
            "discount_sum": total(orders, "discount_sum"),
            "avg_check": ratio(total(orders, "net_revenue"), len(orders), 2),
            "last_order_at": max(order["moment"] for order in orders),
            "updated_at": max(order["updated_at"] for order in orders),
        }


def delivery_statuses(folder):
    for orders in group_rows(
        latest_order_versions(folder), *DELIVERY_STATUS.table.key
    ).values():
        durations = (
            minutes(order["opened_at"], order["closed_at"]) for order in orders
        )
        valid_durations = [duration for duration in durations if duration is not None]
        yield {
            **orders[0],
            "delivery_orders": len(orders),
            "late_orders": total(orders, "is_late"),
            "late_rate": ratio(total(orders, "is_late"), len(orders), 6),
            "active_deliveries": sum(
                order["delivery_status"].lower() in ACTIVE_STATUSES for order in orders
            ),
            "avg_delivery_minutes": (
                float(mean(valid_durations)) if valid_durations else None
            ),
        }


def raw_versions(folder):
    valid_polls = [
        {**poll, "content": json.dumps(json.loads(poll["payload"]), sort_keys=True)}
        for poll in polls(folder)
        if poll["source_system"] == "cloud" and not poll["is_broken"]
    ]
    for request_polls in group_rows(valid_polls, "request_key").values():
        for version_polls in group_rows(request_polls, "content").values():
            yield {
                "first_poll_id": min(poll["poll_id"] for poll in version_polls),
                "request_key": version_polls[0]["request_key"],
                "first_seen_at": version_polls[0]["fetched_at"],
                "last_seen_at": version_polls[-1]["fetched_at"],
                "seen_count": len(version_polls),
                "is_latest": version_polls[-1] is request_polls[-1],
            }


def stop_intervals(folder):
    for (branch,), snapshots in group_rows(
        stop_snapshots(folder), "organization_id"
    ).items():
        open_intervals = {}
        for snapshot in snapshots:
            stopped_products = {product for product, _ in snapshot["stops"]}
            for product in set(open_intervals) - stopped_products:
                yield {
                    **open_intervals.pop(product),
                    "ended_at": snapshot["fetched_at"],
                }
            for product in stopped_products:
                start = {
                    "first_poll_id": snapshot["poll_id"],
                    "started_at": snapshot["fetched_at"],
                    "snapshots": 0,
                }
                open_intervals.setdefault(
                    product, {"organization_id": branch, "product_id": product, **start}
                )
                open_intervals[product]["snapshots"] += 1
        yield from (
            {**interval, "ended_at": None} for interval in open_intervals.values()
        )


def alerts(folder):
    for rows in group_rows(
        stored(folder, DELIVERIES), "business_date", "organization_id"
    ).values():
        base_row = {**rows[0], "deliveries": len(rows)}
        if 5 * total(rows, "is_late") > len(rows):
            yield {
                **base_row,
                "alert": "late_rate",
                "observed": total(rows, "is_late") / len(rows),
                "threshold": 0.2,
            }
        if values := sorted(
            row["delivery_minutes"]
            for row in rows
            if row["delivery_minutes"] is not None
        ):
            index, tenths = divmod(9 * (len(values) - 1), 10)
            p90 = (
                values[index]
                + (values[min(index + 1, len(values) - 1)] - values[index])
                * Decimal(tenths)
                / 10
            )
            if p90 > 75:
                yield {
                    **base_row,
                    "alert": "p90_minutes",
                    "observed": float(p90),
                    "threshold": 75.0,
                }


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.stream_hourly_sales, hourly_sales),
        (queries.stream_delivery_status, delivery_statuses),
        (queries.stream_raw_landing, raw_versions),
        (queries.stream_stop_intervals, stop_intervals),
        (queries.stream_delivery_alerts, alerts),
    ],
)
def test_micro_batch_replay_matches_reference(spark, tables, query, expected):
    assert_rows_equal(query(spark, tables), expected(tables))


def run_with_injected_failure(job, warehouse, source_dir, stream_dir, arrival_time_col):
    """Stream four files, one out of time order, fail once after a batch's writes are committed, and restart."""
    rows = sorted(stored(source_dir, job.source), key=lambda row: row[arrival_time_col])
    chunk_size = len(rows) // 4 + 1
    for part in (0, 2, 1, 3):
        write_table(
            stream_dir,
            job.source,
            rows[part * chunk_size : (part + 1) * chunk_size],
            f"part-{part}",
        )
    processed_batches = []

    def commit_then_fail(batch_warehouse, batch):
        processed_batches.append(batch)
        job.handle(batch_warehouse.reopened(), batch)
        if len(processed_batches) == 2:
            raise OSError("the process was lost")

    with pytest.raises(StreamingQueryException, match="the process was lost"):
        replace(job, handle=commit_then_fail).start(
            warehouse, str(stream_dir), files_per_batch=1
        ).awaitTermination()
    restarted_query = job.start(warehouse, str(stream_dir), files_per_batch=1)
    restarted_query.awaitTermination()
    assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
        1,
        2,
        3,
    ]


def test_live_orders_recover_after_restart(warehouse, awkward, tmp_path):
    run_with_injected_failure(
        LIVE_ORDERS, warehouse, awkward, tmp_path / "arrivals", "fetched_at"
    )
    assert_rows_equal(warehouse.read(HOURLY_SALES.table), hourly_sales(awkward))
    assert_rows_equal(warehouse.read(DELIVERY_STATUS.table), delivery_statuses(awkward))
    malformed_polls = [
        poll
        for poll in polls(awkward)
        if poll["is_broken"] and poll["dataset"] == "deliveries"
    ]
    assert_rows_equal(
        warehouse.read(QUARANTINE).filter("problem = 'broken'").select("poll_id"),
        malformed_polls,
    )


def test_raw_landing_recovers_after_restart(warehouse, awkward, tmp_path):
    run_with_injected_failure(
        RAW_LANDING, warehouse, awkward, tmp_path / "arrivals", "fetched_at"
    )
    assert_rows_equal(
        get_payload_versions(warehouse).drop("source_system", "payload_hash"),
        raw_versions(awkward),
    )


def test_stop_intervals_recover_after_restart(warehouse, tables, tmp_path):
    run_with_injected_failure(
        STOP_INTERVALS, warehouse, tables, tmp_path / "arrivals", "fetched_at"
    )
    assert_rows_equal(
        warehouse.read(INTERVALS).drop("first_snapshot", "ended_on"),
        stop_intervals(tables),
    )


def test_alerts_recover_after_restart(warehouse, awkward, tmp_path):
    run_with_injected_failure(
        DELIVERY_ALERTS, warehouse, awkward, tmp_path / "arrivals", "updated_at"
    )
    assert_rows_equal(warehouse.read(ALERTS), alerts(awkward))
