"""Tests for windowed mart refreshes, audit checksums and registered views."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tests.support.interfaces import view_columns
from tests.support.results import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    stored,
    total,
)
from tillhouse import ALL_DATES, DateWindow, Warehouse
from tillhouse.datasets import analysis
from tillhouse.datasets.views import VIEWS, register_views
from tillhouse.ingest.employees import EMPLOYEES
from tillhouse.marts import customers
from tillhouse.marts.delivery import DELIVERY_MAP
from tillhouse.marts.report_first import COMBINED_MARTS
from tillhouse.marts.sales import BRANCH_KPI, DAILY_SALES, PAYMENT_MIX
from tillhouse.operators import ordering
from tillhouse.plans.refresh import HISTORY_MARTS
from tillhouse.quality.checksums import CHECKSUMS, content_digest
from tillhouse.quality.queries import load_checksums
from tillhouse.quality.reconciliation import SOURCE_RECONCILIATION
from tillhouse.sources.tables import DELIVERIES, LOSSES, ORDER_ITEMS, ORDERS

WINDOW = DateWindow(date(2025, 5, 21), date(2025, 6, 11))


@pytest.mark.parametrize(
    "mart",
    [
        *HISTORY_MARTS,
        DELIVERY_MAP,
        PAYMENT_MIX,
        *COMBINED_MARTS,
        SOURCE_RECONCILIATION,
        CHECKSUMS,
    ],
    ids=lambda mart: mart.table.name,
)
def test_windowed_refresh_matches_full_build_within_window(warehouse, mart):
    full_df = mart.build(warehouse, ALL_DATES)
    warehouse.replace(mart.table, full_df.limit(0))
    mart.refresh(warehouse, WINDOW)
    written_rows = collect_rows(warehouse.read(mart.table))
    assert_rows_equal(
        written_rows, full_df.filter(mart.scope(WINDOW).covers(mart.table.dated_by))
    )
    assert 0 < len(written_rows) == len(group_rows(written_rows, *mart.table.key))


def test_initial_windowed_refresh_builds_full_mart(warehouse):
    DAILY_SALES.refresh(warehouse, WINDOW)
    assert (
        total(collect_rows(DAILY_SALES.rows(warehouse)), "orders_count")
        == warehouse.read(ORDERS).count()
    )


def test_delivery_map_counts_every_delivery(warehouse):
    assert (
        total(collect_rows(DELIVERY_MAP.rows(warehouse)), "delivery_orders")
        == warehouse.read(DELIVERIES).count()
    )


def test_daily_sales_match_hand_calculated_metrics(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    date_expr = "DATE '2025-06-01' AS business_date"
    orders = "('a', false, 100, 10, 90), ('b', true, 50.01, 0, 50.01)"
    columns = "order_id, is_cancelled, gross_revenue, discount_sum, net_revenue"
    warehouse.append(
        ORDERS, spark.sql(f"SELECT *, {date_expr} FROM VALUES {orders} AS t({columns})")
    )
    items = "('a', 2), ('a', 0.5), ('no such order', 7)"
    warehouse.append(
        ORDER_ITEMS,
        spark.sql(
            f"SELECT *, {date_expr} FROM VALUES {items} AS t(order_id, quantity)"
        ),
    )
    expected = {
        "orders_count": "2",
        "net_revenue": "140.01",
        "avg_check": "70.01",
        "items_qty": "2.500",
    }
    expected |= {
        "discount_share": "0.066662",
        "cancel_rate": "0.500000",
        "organization_name": "unknown",
    }
    (row,) = DAILY_SALES.rows(warehouse).collect()
    assert {name: str(row[name]) for name in expected} == expected
    assert float(BRANCH_KPI.rows(warehouse).first().health_score) == round(
        100 - 30 * 0.5 - 20 * 0.066662, 2
    )


def test_skew_handling_preserves_customer_order_numbering(warehouse, monkeypatch):
    single_window_rows = collect_rows(customers.CUSTOMER_ORDERS.rows(warehouse))
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", 3)
    assert_rows_equal(customers.CUSTOMER_ORDERS.rows(warehouse), single_window_rows)


def test_refresh_deletes_days_without_orders_only_within_window(warehouse):
    DAILY_SALES.refresh(warehouse)
    rows_outside_window = collect_rows(
        DAILY_SALES.rows(warehouse).filter(f"NOT {WINDOW.covers('business_date')}")
    )
    warehouse.replace(ORDERS, warehouse.read(ORDERS).limit(0))
    DAILY_SALES.refresh(warehouse, WINDOW)
    assert_rows_equal(DAILY_SALES.rows(warehouse), rows_outside_window)


def test_publish_writes_only_window_unless_dataset_has_lifetime_metrics(warehouse):
    for dataset, days in (
        (analysis.ORDERS, WINDOW),
        (analysis.PRODUCTS, WINDOW),
        (analysis.CUSTOMERS, ALL_DATES),
    ):
        warehouse.replace(dataset.table, dataset.rows(warehouse).limit(0))
        dataset.publish(warehouse, window=WINDOW)
        assert_rows_equal(
            warehouse.read(dataset.table),
            dataset.rows(warehouse).filter(days.covers("business_date")),
        )


def test_customer_dataset_matches_customer_summary(warehouse):
    columns = [
        "customer_id",
        "first_order_date",
        "last_order_date",
        "days_since_last_order",
    ]
    assert_rows_equal(
        analysis.CUSTOMERS.rows(warehouse, columns).distinct(),
        customers.CUSTOMER_SUMMARY.rows(warehouse),
    )


def test_checksums_match_reference(spark, tables):
    expected = [
        {
            **rows[0],
            "dataset_name": name,
            "rows_count": len(rows),
            "orders_count": len(group_rows(rows, "order_id")),
            "items_qty": sum(row.get("quantity", 0) for row in rows),
            "gross_revenue": total(rows, "gross_revenue"),
            "net_revenue": total(rows, "net_revenue"),
        }
        for name, table in (("orders", ORDERS), ("order_items", ORDER_ITEMS))
        for rows in group_rows(
            stored(tables, table), "business_date", "organization_id"
        ).values()
    ]
    checksums_df = load_checksums(spark, tables)
    assert_rows_equal(checksums_df.drop("content_hash"), expected)
    assert checksums_df.select("content_hash").dropna().distinct().count() == len(
        expected
    )


def test_content_digest_detects_changes_and_ignores_row_order(spark):
    first, second = ("x", None), ("y", "z")
    variants = {
        "original": [first, second],
        "reordered": [second, first],
        "null to empty": [("x", ""), second],
        "null moved": [(None, "x"), second],
        "values swapped between rows": [("x", "z"), ("y", None)],
        "pair added": [first, second, first, first],
        "row removed": [first],
    }
    labelled_rows = [(name, *row) for name in variants for row in variants[name]]
    df = spark.createDataFrame(labelled_rows, "name string, a string, b string")
    digests = dict(df.groupBy("name").agg(expr(content_digest(["a", "b"]))).collect())
    assert digests.pop("reordered") == digests["original"]
    assert len(set(digests.values())) == len(digests)


def test_every_view_has_rows_and_its_declared_columns(warehouse):
    register_views(warehouse)
    assert {
        name: warehouse.spark.table(name).columns for name in VIEWS
    } == view_columns()
    assert [name for name in VIEWS if warehouse.spark.table(name).isEmpty()] == []


def test_operations_are_enriched_from_employee_dimension(warehouse, awkward):
    employee_key, employee_losses = next(
        item
        for item in group_rows(stored(awkward, LOSSES), "employee_id").items()
        if item[0][0]
    )
    schema = "employee_id string, employee_name string, role string"
    warehouse.replace(
        EMPLOYEES,
        warehouse.spark.createDataFrame([(*employee_key, "Ann", "operator")], schema),
    )
    enriched_rows = (
        analysis.OPERATIONS.rows(warehouse, ["employee_name", "employee_role"])
        .dropna()
        .collect()
    )
    assert [tuple(row) for row in enriched_rows] == [("Ann", "operator")] * len(
        employee_losses
    )
