"""Tests comparing the marts and dashboard that prioritize back-office reports with a row-by-row reference."""

from datetime import date, timedelta

from tests.support.plain_loading import rows_with_department_codes
from tests.support.plain_reading import latest_report_rows, ratio
from tests.support.results import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    stored,
    total,
)
from tillhouse import DateWindow
from tillhouse.datasets.presets import REPORT_FIRST_PRESETS
from tillhouse.ingest.report_marts import REPORTED_DAILY_SALES
from tillhouse.marts import queries
from tillhouse.marts.report_first import COMBINED_SALES, load_and_combine
from tillhouse.plans.refresh import refresh_history
from tillhouse.plans.report_backfill import backfill_reports
from tillhouse.reporting.builder import run_report
from tillhouse.reporting.dashboard import dashboard
from tillhouse.reporting.queries import dashboard_report_first
from tillhouse.sources.tables import DISCOUNTS, ORDER_ITEMS, ORDERS, PRODUCTS

DEPARTMENT_DAY = ("business_date", "department_code")


def report_first(reported_rows, cloud_rows):
    reported_by_key = group_rows(reported_rows, *DEPARTMENT_DAY)
    fallback_rows = [
        row
        for row in cloud_rows
        if (row["business_date"], row["department_code"]) not in reported_by_key
    ]
    rows_by_source = {"server_olap": reported_rows, "cloud": fallback_rows}
    return [
        row | {"source_system": source}
        for source, rows in rows_by_source.items()
        for row in rows
    ]


def sum_columns(rows, *columns):
    return rows[-1] | {column: total(rows, column) for column in columns}


def test_product_sales(spark, tables):
    products = {row["product_id"]: row for row in stored(tables, PRODUCTS)}
    lines = [
        line | {"items_qty": line["quantity"], "orders_count": 0}
        for line in rows_with_department_codes(tables, ORDER_ITEMS)
    ]
    reported_rows = [
        row | {"product_id": row["label"]}
        for row in latest_report_rows(tables, "SALES_PRODUCT")
    ]
    expected = []
    for rows in group_rows(
        report_first(reported_rows, lines), *DEPARTMENT_DAY, "product_id"
    ).values():
        row = sum_columns(
            rows,
            "orders_count",
            "items_qty",
            "gross_revenue",
            "discount_sum",
            "net_revenue",
            "cost_sum",
        )
        if row["source_system"] == "cloud":
            product = products.get(row["product_id"], {"product_name": "unknown"})
            row |= {
                name: product.get(name) for name in ("product_name", "category_name")
            }
            row["orders_count"] = len(group_rows(rows, "order_id"))
        net_revenue = row["net_revenue"]
        cost = row["cost_sum"]
        ratios = {
            "food_cost_percent": ratio(cost, net_revenue, 6),
            "avg_price": ratio(net_revenue, row["items_qty"], 2),
        }
        expected.append({**row, **ratios, "profit_sum": net_revenue - cost})
    assert_rows_equal(queries.product_sales_report_first(spark, tables), expected)


def test_discounts(spark, tables):
    revenue_by_order = {
        order["order_id"]: order["net_revenue"] for order in stored(tables, ORDERS)
    }
    reported_rows = [
        row
        | {"discount_name": row["label"], "discount_type": "olap", "is_manual": False}
        for row in latest_report_rows(tables, "SALES_DISCOUNTS")
    ]
    combined_rows = report_first(
        reported_rows, rows_with_department_codes(tables, DISCOUNTS)
    )
    expected = []
    for rows in group_rows(
        combined_rows, *DEPARTMENT_DAY, "discount_name", "discount_type"
    ).values():
        if rows[0]["source_system"] == "cloud":
            order_revenues = [
                revenue_by_order.get(order_id, 0)
                for (order_id,) in group_rows(rows, "order_id")
            ]
            row = sum_columns(rows, "discount_sum") | {
                "orders_count": len(order_revenues),
                "net_revenue": sum(order_revenues),
            }
        else:
            row = sum_columns(rows, "discount_sum", "orders_count", "net_revenue")
        row["manual_discount_sum"] = total(
            (discount for discount in rows if discount["is_manual"]), "discount_sum"
        )
        expected.append(
            row
            | {
                "avg_discount_per_order": ratio(
                    row["discount_sum"], row["orders_count"], 2
                )
            }
        )
    assert_rows_equal(queries.discount_promo_report_first(spark, tables), expected)


def sales(data_path):
    orders = [
        order | {"orders_count": 1}
        for order in rows_with_department_codes(data_path, ORDERS)
    ]
    return report_first(latest_report_rows(data_path, "SALES_DAILY"), orders)


def figures(rows):
    totals = sum_columns(
        rows,
        "orders_count",
        "net_revenue",
        "refund_sum",
        "discount_sum",
        "gross_revenue",
    )
    return totals | {
        "report_net_revenue": total(
            (row for row in rows if row["source_system"] == "server_olap"),
            "net_revenue",
        ),
        "avg_check": ratio(totals["net_revenue"], totals["orders_count"], 2, None),
        "discount_share": ratio(
            totals["discount_sum"], totals["gross_revenue"], 6, None
        ),
    }


def test_dashboard(spark, tables):
    rows = sales(tables)
    min_date, max_date = (
        agg_func(row["business_date"] for row in rows) for agg_func in (min, max)
    )
    ranges = {
        "today": (0, 0),
        "yesterday": (1, 1),
        "7d": (6, 0),
        "30d": (29, 0),
        "all": ((max_date - min_date).days, 0),
    }
    expected = []
    for name, days_back in ranges.items():
        start, end = (max_date - timedelta(days) for days in days_back)
        rows_in_range = [row for row in rows if start <= row["business_date"] <= end]
        for (code,), group in {
            **group_rows(rows_in_range, "department_code"),
            (None,): rows_in_range,
        }.items():
            dimensions = {
                "range_name": name,
                "department_code": code,
                "date_from": max(start, min_date),
                "date_to": end,
            }
            expected.append(
                (figures(group) if group else dict.fromkeys(figures(rows))) | dimensions
            )
    assert_rows_equal(dashboard_report_first(spark, tables), expected)


def test_totals_match_across_outputs_and_orders_never_overwrite_reported_days(
    warehouse, awkward
):
    load_and_combine(warehouse, COMBINED_SALES)
    sections = dashboard(
        warehouse, date(2000, 1, 1), date(2100, 1, 1), report_first=True
    )
    output_dfs = (
        sections["headline"],
        sections["rankings"]
        .filter("widget = 'branches'")
        .withColumnRenamed("amount", "net_revenue"),
        REPORT_FIRST_PRESETS.branch_daily.rows(warehouse),
        run_report(
            warehouse,
            {
                "report_first": True,
                "dimensions": ["source_system"],
                "metrics": ["net_revenue"],
            },
        ),
    )
    assert {total(collect_rows(df), "net_revenue") for df in output_dfs} == {
        total(sales(awkward), "net_revenue")
    }

    reported_rows = collect_rows(
        COMBINED_SALES.rows(warehouse).filter("source_system = 'server_olap'")
    )
    warehouse.replace(ORDERS, warehouse.read(ORDERS).limit(0))
    refresh_history(warehouse, marts=[])
    assert_rows_equal(COMBINED_SALES.rows(warehouse), reported_rows)


def test_report_backfill_refreshes_combined_mart(warehouse, awkward):
    backfill_reports(
        warehouse, DateWindow(end=date(2025, 6, 1)), steps=[REPORTED_DAILY_SALES]
    )
    COMBINED_SALES.refresh(warehouse)
    partial_backfill_revenue = total(
        collect_rows(COMBINED_SALES.rows(warehouse)), "net_revenue"
    )
    backfill_reports(warehouse, steps=[REPORTED_DAILY_SALES])
    full_backfill_revenue = total(
        collect_rows(COMBINED_SALES.rows(warehouse)), "net_revenue"
    )
    assert (
        partial_backfill_revenue
        != full_backfill_revenue
        == total(sales(awkward), "net_revenue")
    )
