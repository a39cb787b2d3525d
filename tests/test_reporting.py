"""Tests for the report builder, dashboard, segments, sorting and CSV export."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support.plain_reading import STAFF_REPORTS, latest_report_rows
from tests.support.results import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    stored,
    total,
)
from tillhouse import DateWindow
from tillhouse.marts.clock import loaded_days
from tillhouse.marts.customers import CUSTOMER_ORDERS
from tillhouse.reporting import dashboard, queries
from tillhouse.reporting.builder import ReportRequest, run_report, run_report_cases
from tillhouse.reporting.cube import build_cube_report
from tillhouse.reporting.dashboard import (
    clamp_period,
    compute_headline_metrics,
    resolve_date_presets,
)
from tillhouse.reporting.saved import SAVED_REPORTS
from tillhouse.reporting.segments import Segment, find_segment_customers
from tillhouse.reporting.sorting import sort_rows
from tillhouse.reporting.subjects import SUBJECTS
from tillhouse.sources import tables as inputs
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.tables import BRANCHES, ORDER_ITEMS, ORDERS, PRODUCTS


def test_request_without_valid_fields_uses_defaults():
    request = ReportRequest.parse(
        {"dimensions": "order_source", "metrics": [{}, "nothing"], "order_dir": "asc"}
    )
    assert request.subject is SUBJECTS["sales"]
    assert (request.dimensions, request.metrics) == (("business_date",), ("orders",))
    assert (request.order_by, request.descending, request.limit) == ("orders", True, 50)


@pytest.mark.parametrize(
    ("asked", "granted"), [(None, 50), (0, 50), (-3, 1), ("7", 7), (10**6, 1000)]
)
def test_limits_are_clamped(asked, granted):
    assert ReportRequest.parse({"limit": asked}).limit == granted


def test_unknown_subject_is_rejected():
    with pytest.raises(ValueError, match="unknown subject"):
        ReportRequest.parse({"subject": "fact_orders"})


def test_invalid_filters_are_skipped_and_listed():
    incomplete_range = {
        "field": "business_date",
        "op": "between",
        "value": "2025-01-01",
    }
    invalid = [*queries.FILTER_CASES["ignored"], incomplete_range, "no mapping"]
    valid = {"field": "is_cancelled", "op": "eq", "value": False}
    request = ReportRequest.parse({"subject": "orders", "filters": [*invalid, valid]})
    assert list(request.ignored_filters) == invalid
    assert [condition.field for condition in request.filters] == ["is_cancelled"]


@pytest.mark.parametrize("name", SAVED_REPORTS)
def test_saved_reports_use_only_allowed_fields(name):
    saved = SAVED_REPORTS[name]
    request = ReportRequest.parse(SAVED_REPORTS[name])
    assert [*request.dimensions, *request.metrics, request.order_by] == [
        *saved["dimensions"],
        *saved["metrics"],
        saved["order_by"],
    ]


@pytest.mark.parametrize("name", SUBJECTS)
def test_all_subject_fields_are_queryable(warehouse, name):
    subject = SUBJECTS[name]
    request = {
        "subject": name,
        "dimensions": subject.dimensions,
        "metrics": list(subject.metrics),
    }
    filters = [
        {"field": field, "op": "contains", "value": "%"} for field in subject.filters
    ]
    assert run_report(warehouse, {**request, "filters": filters}).count() <= 50
    rows = collect_rows(run_report(warehouse, request))
    assert list(rows[0]) == [*subject.dimensions, "position", *subject.metrics]


def test_filter_values_are_treated_as_literals(warehouse, awkward):
    def count_orders(**condition):
        request = {"subject": "orders", "grand_total": True, "filters": [condition]}
        return run_report(warehouse, request).first().orders

    assert count_orders() == len(stored(awkward, ORDERS))
    assert count_orders(field="is_cancelled", op="eq", value=True) == total(
        stored(awkward, ORDERS), "is_cancelled"
    )
    assert count_orders(field="order_source", op="eq", value="app' OR '1' = '1") == 0
    assert count_orders(field="business_date", op="gt", value="not a date") == 0


def test_single_pass_cases_match_separate_reports(warehouse):
    request = {"subject": "orders", "dimensions": ["status"]}
    cases = {name: queries.FILTER_CASES[name] for name in ("contains", "and")}
    combined_df = run_report_cases(warehouse, request, cases)
    for name, filters in cases.items():
        case_df = run_report(warehouse, {**request, "filters": filters}).drop(
            "position"
        )
        assert_rows_equal(case_df, combined_df.filter(combined_df.case_name == name))


def test_overview_totals_match_fact_tables(spark, awkward):
    rows_by_metric = group_rows(
        collect_rows(queries.report_builder_request(spark, awkward)),
        "subject",
        "metric",
    )
    assert rows_by_metric.keys() == {
        (name, metric) for name in SUBJECTS for metric in queries.OVERVIEW[name][1:]
    }
    orders = {order["order_id"]: order for order in stored(awkward, ORDERS)}
    customer_ids = {
        customer["customer_id"] for customer in stored(awkward, inputs.CUSTOMERS)
    }
    items = [
        item for item in stored(awkward, ORDER_ITEMS) if item["order_id"] in orders
    ]
    customer_orders = [
        order for order in orders.values() if order["customer_id"] in customer_ids
    ]
    expected = {
        ("sales", "net_revenue"): total(orders.values(), "net_revenue"),
        ("orders", "orders"): len(orders),
        ("products", "net_revenue"): total(items, "net_revenue"),
        ("payments", "payment_sum"): total(
            stored(awkward, inputs.PAYMENTS), "payment_sum"
        ),
        ("discounts", "discount_sum"): total(
            stored(awkward, inputs.DISCOUNTS), "discount_sum"
        ),
        ("delivery", "deliveries"): len(stored(awkward, inputs.DELIVERIES)),
        ("customers", "net_revenue"): total(customer_orders, "net_revenue"),
        ("operations", "operation_sum"): total(
            stored(awkward, inputs.LOSSES), "loss_sum"
        ),
        ("staff", "net_revenue"): total(
            latest_report_rows(awkward, *STAFF_REPORTS), "net_revenue"
        ),
    }
    assert {key: total(rows_by_metric[key], "value") for key in expected} == expected


def test_dashboard_metrics_are_unchanged_after_materializing_customer_orders(warehouse):
    periods = dashboard.resolve_date_presets(loaded_days(warehouse))
    expected = collect_rows(dashboard.compute_headline_metrics(warehouse, periods))
    CUSTOMER_ORDERS.refresh(warehouse)
    assert_rows_equal(dashboard.compute_headline_metrics(warehouse, periods), expected)


def test_dashboard_rankings(spark, tables):
    as_of_date = max(order["business_date"] for order in stored(tables, ORDERS))
    branches = {
        row["organization_id"]: row["organization_name"]
        for row in stored(tables, BRANCHES)
    }
    products = {row["product_id"]: row for row in stored(tables, PRODUCTS)}

    def filter_recent(rows):
        return [
            row for row in rows if 0 <= (as_of_date - row["business_date"]).days < 30
        ]

    entries = [
        (
            "branches",
            branches.get(order["organization_id"], "unknown"),
            None,
            order["net_revenue"],
            1,
        )
        for order in filter_recent(stored(tables, ORDERS))
    ]
    for item in filter_recent(stored(tables, ORDER_ITEMS)):
        product = products.get(item["product_id"], {})
        metrics = (item["net_revenue"], item["quantity"])
        category = product.get("category_name") or "Без категории"
        entries.append(("categories", category, None, *metrics))
        entries.append(
            ("products", product.get("product_name", "unknown"), category, *metrics)
        )
    for row in filter_recent(latest_report_rows(tables, "SALES_PAYMENTS")):
        entries.append(
            ("payments", row["label"], None, row["gross_revenue"], row["orders_count"])
        )

    columns = ("widget", "label", "sublabel", "amount", "volume")
    groups = group_rows(
        (dict(zip(columns, entry)) for entry in entries), *columns[:3]
    ).values()
    totals = [
        {**rows[0], "amount": total(rows, "amount"), "volume": total(rows, "volume")}
        for rows in groups
    ]
    totals.sort(key=lambda row: (-row["amount"], row["label"], row["sublabel"] or ""))
    expected = [
        {**row, "position": position}
        for rows in group_rows(totals, "widget").values()
        for position, row in enumerate(rows, 1)
        if position <= 10 or row["widget"] == "branches"
    ]
    assert_rows_equal(queries.dashboard_rankings(spark, tables), expected)


def test_periods_are_clamped_to_loaded_date_range():
    start, end = date(2025, 6, 16), date(2025, 6, 18)
    span = DateWindow(start, end)
    assert clamp_period(span, None, None) == DateWindow(end, end)
    assert (
        clamp_period(span, date.min, date.max)
        == resolve_date_presets(span)["30d"]
        == DateWindow(start, end)
    )
    assert clamp_period(span, end, start) == DateWindow(start, start)
    assert resolve_date_presets(DateWindow(end, end))["yesterday"] == DateWindow.ending(
        end - timedelta(days=1), 1
    )


def test_period_outside_loaded_range_has_null_metrics(warehouse):
    (row,) = compute_headline_metrics(
        warehouse, {"long ago": DateWindow.ending(date(2000, 1, 1), 7)}
    ).collect()
    assert set(row[3:]) == {None}


def test_cube_uses_fallback_fields_and_ignores_unknown_measures(warehouse, awkward):
    day = date(2025, 6, 18)
    fields = [["waiter"], ["channel", "order_source"]]
    measures = ["guests", "net_revenue"]
    report_df = build_cube_report(warehouse, fields, measures, DateWindow(day, day))
    items = [
        item for item in stored(awkward, ORDER_ITEMS) if item["business_date"] == day
    ]
    assert report_df.columns == ["order_source", "net_revenue"]
    assert total(collect_rows(report_df), "net_revenue") == total(items, "net_revenue")


@pytest.mark.parametrize(
    "wrong",
    [{"term": " "}, {"term": "x", "mode": "size"}, {"term": "x", "comparison": "like"}],
)
def test_invalid_segments_are_rejected(wrong):
    with pytest.raises(ValueError):
        Segment(**wrong)


def test_category_segment_respects_min_orders_and_limit(warehouse):
    members = collect_rows(
        find_segment_customers(
            warehouse, Segment(" ROLL ", "category", "gte", min_orders=4)
        )
    )
    assert len(members) > 1
    assert all(
        row["orders_in_period"] >= 4 and "rolls" in row["selected_categories"].lower()
        for row in members
    )
    assert (
        find_segment_customers(warehouse, Segment("roll", "category", limit=-5)).count()
        == 1
    )


def test_text_uses_natural_sort_order(spark):
    expected = [
        "-3",
        "9.5",
        "10",
        "арбуз",
        "Ёж",
        "ежевика",
        "Набор 2",
        "набор 010",
        f"Набор 1{'0' * 30}",
        "Яблоко",
    ]
    df = spark.createDataFrame(
        [(name,) for name in (None, *sorted(expected), "")], "name string"
    )
    assert [row.name for row in sort_rows(df, "name").collect()] == [
        *expected,
        "",
        None,
    ]
    assert [row.name for row in sort_rows(df, "name", descending=True).collect()] == [
        *expected[::-1],
        "",
        None,
    ]


def test_sort_is_stable_and_renumbers_positions(spark):
    ranked = [("a", 3, 5), ("b", 2, 5), ("c", 1, None), ("d", 4, 1)]
    df = spark.createDataFrame(ranked, "name string, position int, n int")
    assert [(row.name, row.position) for row in sort_rows(df, "n").collect()] == list(
        zip("dbac", range(1, 5))
    )


def test_sorted_product_list_is_complete(spark, tables):
    rows = collect_rows(queries.sort_report_rows(spark, tables))
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    assert total(rows, "net_revenue") == total(
        stored(tables, ORDER_ITEMS), "net_revenue"
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        'a, "b"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        " spaced ",
        " ",
        "back\\",
        '\\"',
    ]
    texts += ["#1 Щи 🍲", "", None]
    df = spark.createDataFrame(
        list(enumerate(texts, 1))[::-1], "position int, text string"
    ).selectExpr("*", "1 AS n")
    path = str(tmp_path / "report.csv")
    write_csv(df, path)
    assert Path(path).read_bytes().startswith(b"\xef\xbb\xbftext,n\n")
    with open(path, encoding="utf-8-sig", newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]
    reloaded_df = read_csv(spark, path, df.drop("position").schema)
    assert [row.text for row in reloaded_df.collect()] == [*texts[:-2], None, None]
    with pytest.raises(FileExistsError):
        write_csv(df, path)
