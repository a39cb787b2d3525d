"""End-to-end job tests covering control totals, job options and failure handling."""

from datetime import date, timedelta

import pytest

from tests.support.awkward_payloads import make_uuid
from tests.support.plain_loading import merged_orders
from tests.support.plain_reading import (
    LOCAL_TZ,
    STAFF_REPORTS,
    latest_report_rows,
    order_copies,
    read_dataset_polls,
    ratio,
    round_half_up,
)
from tests.support.results import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    stored,
    total,
)
from tillhouse import DateWindow
from tillhouse.ingest.branches import BranchSelection
from tillhouse.ingest.catalog import PRICES
from tillhouse.ingest.report_marts import REPORT_MARTS, REPORTED_DAILY_SALES
from tillhouse.marts.sales import DAILY_SALES
from tillhouse.plans import order_backfill, queries, refresh, report_backfill, sync
from tillhouse.quality.queries import check_reload_stability
from tillhouse.quality.run_log import RUNS
from tillhouse.sources import tables as inputs
from tillhouse.sources.tables import BRANCHES, ORDERS

AMOUNTS = ("gross_revenue", "discount_sum", "net_revenue", "refund_sum")
ENTRY_KINDS = ("item", "payment", "discount")
SOURCE_DAY = ("business_date", "organization_id", "order_source")


def poll_days(input_dir):
    polls = read_dataset_polls(input_dir, "deliveries")
    return {
        poll["poll_id"]: (poll["window_from"] or poll["fetched_at"])
        .astimezone(LOCAL_TZ)
        .date()
        for poll in polls
    }


def expected_branch_counters(input_dir):
    versions, orders = (
        group_rows(rows, "organization_id")
        for rows in (order_copies(input_dir), merged_orders(input_dir))
    )
    for branch_key, polls in group_rows(
        read_dataset_polls(input_dir, "deliveries"), "org_filter"
    ).items():
        branch_versions = versions.get(branch_key, [])
        yield {
            "organization_id": branch_key[0],
            "raw_batches": len(polls),
            "broken_batches": total(polls, "is_broken"),
            "order_copies": len(branch_versions),
            **{
                f"{kind}_copies": sum(
                    len(version[f"{kind}s"]) for version in branch_versions
                )
                for kind in ENTRY_KINDS
            },
            "orders_after": len(orders.get(branch_key, [])),
            "net_revenue_after": total(orders.get(branch_key, []), "net_revenue"),
        }


def test_full_sync_counters_match_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_rows_equal(
        queries.sync_full_run(spark, input_dir), expected_branch_counters(input_dir)
    )


def test_full_sync_is_idempotent(warehouse, awkward):
    counts = sync.sync(warehouse)
    totals = collect_rows(refresh.compute_control_totals(warehouse))
    assert sync.sync(warehouse) == counts
    assert_rows_equal(refresh.compute_control_totals(warehouse), totals)
    assert_rows_equal(
        sync.compute_branch_counters(warehouse), expected_branch_counters(awkward)
    )
    assert [(run.status, run.counters) for run in warehouse.read(RUNS).collect()] == [
        ("success", counts)
    ] * 2


def test_catalog_sync_loads_only_catalogs_of_selected_branches(warehouse):
    selection = BranchSelection(24, 12)
    sync.sync(warehouse, sync.SyncOptions.only_catalog(selection))
    selected = {
        row.organization_id
        for row in selection.mark(warehouse.read(BRANCHES)).collect()
        if row.is_selected
    }
    polled = {make_uuid("branch", number) for number in range(3)}
    branches_with_prices = {
        row["organization_id"] for row in collect_rows(warehouse.read(PRICES))
    } - {None}
    assert branches_with_prices == polled & selected != polled
    assert not warehouse.is_written(ORDERS)
    assert not warehouse.is_written(REPORTED_DAILY_SALES.table)


def test_initial_windowed_sync_builds_full_marts_and_can_replace_child_rows(
    warehouse, awkward
):
    window = DateWindow(start=date(2025, 6, 18))
    sync.sync(
        warehouse,
        sync.SyncOptions(window, catalog=False, reports=False, replace_children=True),
    )
    assert (
        total(collect_rows(DAILY_SALES.rows(warehouse)), "orders_count")
        == warehouse.read(ORDERS).count()
    )
    window_poll_ids = {
        poll_id for poll_id, day in poll_days(awkward).items() if day >= window.start
    }
    latest_orders = {
        order["order_id"]: order
        for order in order_copies(awkward)
        if order["poll_id"] in window_poll_ids
    }
    expected = {
        (order_id, payment["payment_id"])
        for order_id, order in latest_orders.items()
        for payment in order["payments"]
    }
    payments = (
        warehouse.read(inputs.PAYMENTS).select("order_id", "payment_id").collect()
    )
    assert {
        tuple(payment) for payment in payments if payment.order_id in latest_orders
    } == expected


def expected_department_days(input_dir):
    latest_rows = latest_report_rows(input_dir, "SALES_DAILY")
    for rows in group_rows(
        latest_rows, "business_date", "department_code", "department_name"
    ).values():
        sums = {column: total(rows, column) for column in ("orders_count", *AMOUNTS)}
        discount_share = ratio(sums["discount_sum"], sums["gross_revenue"], 18)
        yield {
            **rows[0],
            **sums,
            "avg_check": ratio(sums["net_revenue"], sums["orders_count"], 2),
            "discount_share": round_half_up(discount_share, 6),
            "health_score": round_half_up(max(0, 100 - 20 * discount_share)),
        }


def test_report_sync_matches_reference(spark, tables):
    assert_rows_equal(
        queries.sync_reports_only(spark, tables), expected_department_days(tables)
    )


def test_report_sync_respects_date_window(warehouse, awkward):
    days = [date(2025, 6, 17), date(2025, 6, 18)]
    sync.sync(warehouse, sync.SyncOptions.only_reports(DateWindow(*days)))
    expected = [
        row for row in expected_department_days(awkward) if row["business_date"] in days
    ]
    assert_rows_equal(warehouse.read(sync.REPORTED_BRANCH_KPI.table), expected)


def test_reload_stability_matches_reference(spark, tables):
    before, after = (
        group_rows(rows, *SOURCE_DAY[:2])
        for rows in (stored(tables, ORDERS), merged_orders(tables))
    )
    expected = []
    for key in {*before, *after}:
        old, new = (
            (len(state.get(key, [])), total(state.get(key, []), "net_revenue"))
            for state in (before, after)
        )
        row = dict(zip(SOURCE_DAY, key), is_changed=old != new, is_stable=True)
        for state, (order_count, net_revenue) in {
            "before": old,
            "first": new,
            "second": new,
        }.items():
            row |= {f"orders_{state}": order_count, f"net_{state}": net_revenue}
        expected.append(row)
    assert_rows_equal(check_reload_stability(spark, tables), expected)


def chunks(days):
    starts = (
        min(days) + timedelta(offset)
        for offset in range(0, (max(days) - min(days)).days + 1, 31)
    )
    return [(start, min(start + timedelta(30), max(days))) for start in starts]


def expected_report_chunks(input_dir):
    reports = (
        ["SALES_DAILY"],
        ["SALES_PRODUCT"],
        ["SALES_PAYMENTS"],
        ["SALES_DISCOUNTS"],
        STAFF_REPORTS,
    )
    marts = {
        name: latest_report_rows(input_dir, *types)
        for name, types in zip(REPORT_MARTS, reports)
    }
    for index, (start, end) in enumerate(
        chunks({row["business_date"] for rows in marts.values() for row in rows}), 1
    ):
        chunk_rows = {
            name: [row for row in rows if start <= row["business_date"] <= end]
            for name, rows in marts.items()
        }
        yield {
            "chunk_index": index,
            "date_from": start,
            "date_to": end,
            **{name: len(rows) for name, rows in chunk_rows.items()},
            "net_revenue": total(chunk_rows["daily_sales"], "net_revenue"),
        }


def test_report_backfill_matches_reference(spark, tables):
    assert_rows_equal(
        queries.backfill_reports(spark, tables), expected_report_chunks(tables)
    )


def test_backfill_continues_after_failure_and_retries_only_failed_chunk(
    warehouse, awkward
):
    failure_day, loaded_days = date(2025, 3, 1), set()

    def inject_failure(warehouse, df):
        if not df.filter(df.business_date == failure_day).isEmpty():
            raise OSError("no space left")

    def record_loaded_days(warehouse, df):
        loaded_days.update(row.business_date for row in df.collect())

    with pytest.raises(report_backfill.BackfillError, match=r"\[1\]"):
        report_backfill.backfill_reports(
            warehouse, steps=(inject_failure, *REPORT_MARTS.values())
        )
    statuses = {
        row.chunk_index: row.status
        for row in report_backfill.read_backfill_summary(warehouse).collect()
    }
    assert statuses == {1: "failed", 2: "done", 3: "done", 4: "done"}
    assert REPORTED_DAILY_SALES.rows(
        warehouse, DateWindow(failure_day, failure_day)
    ).isEmpty()

    report_backfill.backfill_reports(
        warehouse, steps=(record_loaded_days, *REPORT_MARTS.values())
    )
    assert loaded_days == {failure_day}
    summary_df = report_backfill.read_backfill_summary(warehouse).select(
        *report_backfill.SUMMARY_COLUMNS
    )
    assert_rows_equal(summary_df, expected_report_chunks(awkward))


@pytest.mark.parametrize(
    "backfill", [report_backfill.backfill_reports, order_backfill.backfill_next_chunk]
)
def test_backfill_rejects_zero_chunk_days(warehouse, backfill):
    with pytest.raises(ValueError):
        backfill(warehouse, chunk_days=0)


def test_published_datasets_preserve_row_counts_and_totals(spark, tables):
    orders = stored(tables, ORDERS)
    order_ids = {order["order_id"] for order in orders}
    customer_ids = {
        customer["customer_id"] for customer in stored(tables, inputs.CUSTOMERS)
    }
    sales = [
        {**rows[0], "net_revenue": total(rows, "net_revenue")}
        for rows in group_rows(orders, *SOURCE_DAY).values()
    ]
    order_items = [
        item
        for item in stored(tables, inputs.ORDER_ITEMS)
        if item["order_id"] in order_ids
    ]
    datasets = {
        "sales": (sales, "net_revenue"),
        "orders": (orders, "net_revenue"),
        "products": (order_items, "net_revenue"),
        "payments": (stored(tables, inputs.PAYMENTS), "payment_sum"),
        "discounts": (stored(tables, inputs.DISCOUNTS), "discount_sum"),
        "delivery": (stored(tables, inputs.DELIVERIES), "delivery_minutes"),
        "customers": (
            [order for order in orders if order["customer_id"] in customer_ids],
            "net_revenue",
        ),
        "operations": (stored(tables, inputs.LOSSES), "loss_sum"),
        "staff": (latest_report_rows(tables, *STAFF_REPORTS), "net_revenue"),
    }
    rows = [
        {
            "dataset_name": name,
            "month_start": row["business_date"].replace(day=1),
            "amount": row[column],
        }
        for name, (dataset_rows, column) in datasets.items()
        for row in dataset_rows
    ]
    monthly_groups = group_rows(rows, "dataset_name", "month_start").values()
    expected = [
        {**group[0], "rows_count": len(group), "amount": total(group, "amount")}
        for group in monthly_groups
    ]
    assert_rows_equal(queries.publish_datasets(spark, tables), expected)
