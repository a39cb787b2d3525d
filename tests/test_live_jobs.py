"""Tests for the per-minute live sync, the order backfill and its marts, load monitoring and employee losses."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import takewhile

from tests.support.plain_loading import merged_orders, stop_snapshots, upsert_rows
from tests.support.plain_reading import (
    LOCAL_TZ,
    as_uuid,
    field,
    order_copies,
    extract_orders,
    polls,
    read_dataset_polls,
    ratio,
    text,
)
from tests.support.results import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    stored,
    total,
)
from tillhouse import ALL_DATES
from tillhouse.analytics.queries import employee_manual_losses
from tillhouse.marts.report_first import COMBINED_SALES
from tillhouse.marts.today import LIVE_BOARD, TODAY_SALES
from tillhouse.plans import order_backfill, queries, refresh, sync
from tillhouse.quality.load_monitor import JOB_STATUS, monitor_loads
from tillhouse.quality.queries import monitor_last_good_loads
from tillhouse.sources.tables import DELIVERIES, LOSSES, ORDERS, STOPS


def expected_live_board(input_dir):
    orders = merged_orders(input_dir)
    today = max(order["business_date"] for order in orders)
    delivery_groups = group_rows(
        upsert_rows(input_dir, DELIVERIES, order_copies(input_dir)),
        "organization_id",
        "business_date",
    )
    snapshots = {
        snapshot["organization_id"]: snapshot for snapshot in stop_snapshots(input_dir)
    }
    open_stop_counts = Counter(
        stop["organization_id"]
        for stop in stored(input_dir, STOPS)
        if stop["ended_at"] is None
    )
    for (branch, day), branch_orders in group_rows(
        orders, "organization_id", "business_date"
    ).items():
        if day == today:
            snapshot, deliveries = snapshots.get(branch), delivery_groups.get(
                (branch, day), []
            )
            stop_count = (
                len({product for product, _ in snapshot["stops"]})
                if snapshot
                else open_stop_counts[branch]
            )
            late_rate = ratio(Decimal(total(deliveries, "is_late")), len(deliveries), 6)
            yield {
                **branch_orders[0],
                "orders_count": len(branch_orders),
                "net_revenue": total(branch_orders, "net_revenue"),
                "avg_check": ratio(
                    total(branch_orders, "net_revenue"), len(branch_orders), 2
                ),
                "delivery_orders": len(deliveries),
                "late_orders": total(deliveries, "is_late"),
                "late_rate": late_rate,
                "active_stoplist_items": stop_count,
                "health_score_today": round(
                    max(0, 100 - 40 * late_rate - 2 * stop_count), 2
                ),
                "updated_at": max(order["updated_at"] for order in branch_orders),
                "stops_checked_at": snapshot and snapshot["fetched_at"],
            }


def test_live_board_matches_reference(spark, tables):
    assert_rows_equal(
        queries.sync_live_board(spark, tables), expected_live_board(tables)
    )


def test_live_sync_reconciles_open_stops_with_latest_snapshot_and_is_idempotent(
    warehouse, awkward
):
    sync.sync_live(warehouse)
    stops = collect_rows(warehouse.read(STOPS))
    board_rows = collect_rows(warehouse.read(LIVE_BOARD.table))
    latest_stops = {
        snapshot["organization_id"]: snapshot["stops"]
        for snapshot in stop_snapshots(awkward)
    }
    open_stops = [
        stop
        for stop in stops
        if stop["ended_at"] is None and stop["organization_id"] in latest_stops
    ]
    expected_keys = {
        (branch, product)
        for branch, entries in latest_stops.items()
        for product, _ in entries
    }
    assert Counter(
        (stop["organization_id"], stop["product_id"]) for stop in open_stops
    ) == Counter(expected_keys)
    assert (
        len(group_rows(stops, "stoplist_id"))
        == len(stops)
        > len(stored(awkward, STOPS))
    )
    sync.sync_live(warehouse)
    assert_rows_equal(warehouse.read(STOPS), stops)
    assert_rows_equal(warehouse.read(LIVE_BOARD.table), board_rows)


def expected_metrics_by_chunk(input_dir, chunk_days):
    poll_times = {
        poll["poll_id"]: poll["window_from"] or poll["fetched_at"]
        for poll in read_dataset_polls(input_dir, "deliveries")
    }
    days = {
        poll_id: timestamp.astimezone(LOCAL_TZ).date()
        for poll_id, timestamp in poll_times.items()
    }
    chunk_by_poll = {
        poll_id: (day - min(days.values())).days // chunk_days + 1
        for poll_id, day in days.items()
    }
    for index in range(1, max(chunk_by_poll.values()) + 1):
        versions = [
            version
            for version in order_copies(input_dir)
            if chunk_by_poll[version["poll_id"]] <= index
        ]
        orders = upsert_rows(input_dir, ORDERS, versions)
        deliveries = Counter(
            delivery["business_date"]
            for delivery in upsert_rows(input_dir, DELIVERIES, versions)
        )
        customer_orders = (
            rows
            for (customer,), rows in group_rows(orders, "customer_id").items()
            if customer
        )
        new_customers = Counter(
            min(order["business_date"] for order in rows) for rows in customer_orders
        )
        for (day,), rows in group_rows(orders, "business_date").items():
            values = (
                len(rows),
                total(rows, "is_cancelled"),
                total(rows, "net_revenue"),
                new_customers[day],
                deliveries[day],
            )
            yield dict(
                zip(order_backfill.DAILY_METRICS_TABLE.columns, (index, day, *values))
            )


def test_marts_match_fact_tables_after_each_backfill_chunk(warehouse, awkward):
    order_backfill.catch_up(warehouse, chunk_days=50)
    assert_rows_equal(
        warehouse.read(order_backfill.DAILY_METRICS_TABLE),
        expected_metrics_by_chunk(awkward, 50),
    )
    for mart in refresh.HISTORY_MARTS:
        assert_rows_equal(mart.rows(warehouse), mart.build(warehouse, ALL_DATES))


def test_load_status_matches_reference(spark, tables):
    def has_failed(poll):
        return poll["is_broken"] or (
            poll["dataset"] == "deliveries" and extract_orders(poll["body"]) is None
        )

    attempts = [
        poll
        | {"dataset_name": poll["dataset"], "organization_id": poll.get("org_filter")}
        for poll in polls(tables)
    ]
    now, expected = attempts[-1]["fetched_at"], []
    for feed_polls in group_rows(
        attempts, "source_system", "dataset_name", "organization_id"
    ).values():
        last_success_at = max(
            (poll["fetched_at"] for poll in feed_polls if not has_failed(poll)),
            default=None,
        )
        status = {
            "polls": len(feed_polls),
            "failed_polls": sum(map(has_failed, feed_polls)),
            "last_attempt_at": feed_polls[-1]["fetched_at"],
            "last_good_at": last_success_at,
            "failures_since_good": len(
                list(takewhile(has_failed, reversed(feed_polls)))
            ),
            "is_failing": has_failed(feed_polls[-1]),
            "minutes_behind": last_success_at
            and (now - last_success_at) // timedelta(minutes=1),
        }
        expected.append(feed_polls[0] | status)
    assert_rows_equal(monitor_last_good_loads(spark, tables), expected)


def test_monitor_reports_its_own_run(warehouse):
    monitor_loads(warehouse)
    (run,) = warehouse.read(JOB_STATUS).collect()
    assert (run.job, run.last_status, run.last_success_at) == (
        "monitor_loads",
        "success",
        run.last_finished_at,
    )


def test_employee_manual_losses_match_reference(spark, tables):
    employees = {}
    for order in order_copies(tables):
        for role, paths in (
            ("operator", ["operator"]),
            ("courier", ["courierInfo", "courierInfo.courier"]),
        ):
            raw_id, name = (
                text(field(order["raw"], *(f"{path}.{key}" for path in paths))).strip()
                for key in ("id", "name")
            )
            if as_uuid(raw_id):
                employees[as_uuid(raw_id)] = {
                    "employee_role": role,
                    "employee_name": name or raw_id,
                }
    manual_losses = [
        loss for loss in stored(tables, LOSSES) if loss["loss_type"] != "delivery_late"
    ]
    groups = group_rows(manual_losses, "organization_id", "employee_id")
    expected = []
    for (branch, employee), losses in groups.items():
        peer_totals = [
            total(rows, "loss_sum")
            for key, rows in groups.items()
            if key[0] == branch and key[1]
        ]
        losses_by_type = group_rows(losses, "loss_type")
        row = {
            f"{kind}_sum": total(losses_by_type.get((kind,), []), "loss_sum")
            for kind in ("manual_discount", "deleted_item")
        }
        row |= employees.get(employee, {"employee_role": None, "employee_name": None})
        row |= {
            "operations": len(losses),
            "orders_affected": len({loss["order_id"] for loss in losses} - {None}),
        }
        row["loss_sum"] = total(losses, "loss_sum")
        row["loss_rank"] = employee and 1 + sum(
            peer_total > row["loss_sum"] for peer_total in peer_totals
        )
        expected.append(losses[0] | row)
    assert_rows_equal(employee_manual_losses(spark, tables), expected)
