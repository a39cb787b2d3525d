"""Tests comparing order payload loads with a row-by-row reference implementation on the same polls."""

from collections import Counter

import pytest

from tests.support import plain_reading as plain
from tests.support.plain_reading import field, order_copies, round_half_up, text
from tests.support.results import assert_rows_equal, collect_rows, stored, total
from tillhouse import Warehouse
from tillhouse.ingest import queries
from tillhouse.ingest.order_children import replace_children
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.polls import load_parsed, read_polls
from tillhouse.sources.tables import (
    CUSTOMERS,
    DELIVERIES,
    DISCOUNTS,
    LOSSES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)

PARENT_COLUMNS = ("order_id", "business_date", "organization_id")
CHILD_TABLES = {ORDER_ITEMS: "items", PAYMENTS: "payments", DISCOUNTS: "discounts"}


def minutes(start, end):
    return round_half_up(plain.minutes(start, end)) if start and end else None


def test_load_employees(spark, tables):
    observations = []
    for snapshot in order_copies(tables):
        operator = (
            field(snapshot["raw"], f"operator.{attr}") for attr in ("id", "name")
        )
        courier = (
            field(snapshot["raw"], f"courierInfo.{attr}", f"courierInfo.courier.{attr}")
            for attr in ("id", "name")
        )
        observations.append(
            (snapshot["updated_at"], plain.person("cloud", "operator", *operator))
        )
        observations.append(
            (snapshot["updated_at"], plain.person("cloud", "courier", *courier))
        )
    for row in plain.report_rows(tables, *plain.STAFF_REPORTS):
        role = plain.STAFF_REPORTS[row["report"]]
        observations.append(
            (row["fetched_at"], plain.person("server_olap", role, None, row["label"]))
        )
    employees = {}
    for seen_at, employee in observations:
        if employee:
            existing = employees.get(
                employee["employee_id"], {**employee, "first_seen_at": seen_at}
            )
            source_id = existing["source_employee_id"] or employee["source_employee_id"]
            employees[employee["employee_id"]] = (
                existing
                | employee
                | {"source_employee_id": source_id, "last_seen_at": seen_at}
            )
    assert_rows_equal(queries.load_employees(spark, tables), employees.values())


def test_replace_order_children(spark, tables):
    latest_snapshots = {
        snapshot["order_id"]: snapshot for snapshot in order_copies(tables)
    }
    latest_children = {
        (order_id, table): {
            child[table.key[0]]: child for child in snapshot[child_field]
        }
        for order_id, snapshot in latest_snapshots.items()
        for table, child_field in CHILD_TABLES.items()
    }
    removed_counts = Counter(
        row["order_id"]
        for table in CHILD_TABLES
        for row in stored(tables, table)
        if row[table.key[0]] not in latest_children.get((row["order_id"], table), {})
    )
    expected = [
        {
            "order_id": order_id,
            "lines": len(latest_children[order_id, ORDER_ITEMS]),
            "payments": len(latest_children[order_id, PAYMENTS]),
            "discounts": len(latest_children[order_id, DISCOUNTS]),
            "lines_gross": total(
                latest_children[order_id, ORDER_ITEMS].values(), "gross_revenue"
            ),
            "payment_sum": total(
                latest_children[order_id, PAYMENTS].values(), "payment_sum"
            ),
            "discount_sum": total(
                latest_children[order_id, DISCOUNTS].values(), "discount_sum"
            ),
            "removed_rows": removed_counts[order_id],
        }
        for order_id in latest_snapshots
    ]
    assert_rows_equal(queries.replace_order_children(spark, tables), expected)


@pytest.mark.parametrize(
    ("steps", "written"),
    [
        ((replace_children,), tuple(CHILD_TABLES)),
    ],
)
def test_overlapping_out_of_order_batches_match_full_load(
    warehouse, awkward, steps, written
):
    full_load_warehouse = Warehouse.temporary(warehouse.spark, awkward)
    polls_df = read_polls(warehouse)
    load_parsed(full_load_warehouse, ORDER_FEED.parse(polls_df), steps)
    for batch_filter in ("poll_id >= 80", "poll_id < 120"):
        load_parsed(warehouse, ORDER_FEED.parse(polls_df.filter(batch_filter)), steps)
    for table in written:
        assert_rows_equal(
            warehouse.read(table).select(*table.columns),
            full_load_warehouse.read(table),
        )


def test_parser_output_has_no_plaintext_phone_numbers(warehouse):
    assert "555 01" not in str(collect_rows(ORDER_FEED.parse(read_polls(warehouse))))
