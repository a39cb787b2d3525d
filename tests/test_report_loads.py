"""Test back-office report loads and downstream queries against a plain-Python reference implementation."""

from datetime import timedelta
from decimal import Decimal

from tests.support.plain_loading import orders_with_codes
from tests.support.plain_reading import STAFF_REPORTS, latest_report_rows, person, ratio
from tests.support.results import assert_rows_equal, group_rows, stored, total
from tillhouse.ingest import queries
from tillhouse.ingest.report_marts import PAYMENT_CLASSES, payment_class
from tillhouse.marts.queries import daily_sales_report_first
from tillhouse.quality.queries import find_missing_days, reconcile_sources
from tillhouse.reporting.queries import report_staff
from tillhouse.sources.tables import PAYMENTS

DEPARTMENT_DAY = ("business_date", "department_code")


def test_daily_sales(spark, tables):
    rows = latest_report_rows(tables, "SALES_DAILY")
    for row in rows:
        row["order_source"] = row["label"]
        row["avg_check"] = ratio(row["net_revenue"], row["orders_count"], 2)
        row["discount_share"] = ratio(row["discount_sum"], row["gross_revenue"], 6)
    assert_rows_equal(queries.load_report_daily_sales(spark, tables), rows)


def test_product_sales(spark, tables):
    rows = latest_report_rows(tables, "SALES_PRODUCT")
    for row in rows:
        row["product_id"] = row["label"]
        row["profit_sum"] = row["net_revenue"] - row["cost_sum"]
        row["food_cost_percent"] = ratio(row["cost_sum"], row["net_revenue"], 6)
        row["avg_price"] = ratio(row["net_revenue"], row["items_qty"], 2)
    assert_rows_equal(queries.load_report_product_sales(spark, tables), rows)


def test_payments(spark, tables):
    rows = latest_report_rows(tables, "SALES_PAYMENTS")
    for row in rows:
        label = row["label"].lower()
        matching = (
            name
            for name, stems in PAYMENT_CLASSES.items()
            if any(stem in label for stem in stems)
        )
        row["payment_group"] = next(matching, "other" if label.strip() else "unknown")
        row["payment_type"], row["payment_sum"] = row["label"], row["gross_revenue"]
    assert_rows_equal(queries.load_report_payments(spark, tables), rows)


def test_classifies_sample_payment_types(spark):
    expected = {
        "Наличные": "cash",
        "VISA": "card",
        "Оплата онлайн": "online",
        "Яндекс Еда": "aggregator",
    }
    expected |= {
        "Bonus card": "card",
        "Бонусы": "bonus",
        "Сертификат": "other",
        " ": "unknown",
    }
    payment_types_df = spark.createDataFrame(
        [(name,) for name in expected], "name string"
    )
    assert (
        dict(payment_types_df.selectExpr("name", payment_class("name")).collect())
        == expected
    )


def test_cashless_is_classified_as_cash_without_custom_class(spark):
    classes = {"cashless": ("безнал",), **PAYMENT_CLASSES}
    row = (
        spark.range(1)
        .selectExpr(
            payment_class("'Безналичный'"), payment_class("'Безналичный'", classes)
        )
        .first()
    )
    assert tuple(row) == ("cash", "cashless")


def test_discounts(spark, tables):
    rows = latest_report_rows(tables, "SALES_DISCOUNTS")
    for row in rows:
        row["discount_name"], row["discount_type"] = row["label"], "olap"
        row["avg_discount_per_order"] = ratio(
            row["discount_sum"], row["orders_count"], 2
        )
    assert_rows_equal(queries.load_report_discounts(spark, tables), rows)


def expected_staff_rows(folder):
    rows = latest_report_rows(folder, *STAFF_REPORTS)
    for row in rows:
        row["staff_role"], row["staff_name"] = (
            STAFF_REPORTS[row["report"]],
            row["label"],
        )
        row["employee_id"] = (
            person("server_olap", row["staff_role"], None, row["label"]) or {}
        ).get("employee_id")
    return rows


def test_staff_sales(spark, tables):
    assert_rows_equal(
        queries.load_report_staff(spark, tables), expected_staff_rows(tables)
    )


def test_staff_ranking(spark, tables):
    rows_by_staff = group_rows(
        expected_staff_rows(tables), "department_name", "staff_role", "staff_name"
    )
    ranking = sorted(
        rows_by_staff, key=lambda key: (-total(rows_by_staff[key], "net_revenue"), key)
    )[:1000]
    expected = []
    for position, key in enumerate(ranking, 1):
        orders = total(rows_by_staff[key], "orders_count")
        net = total(rows_by_staff[key], "net_revenue")
        metrics = {
            "position": position,
            "orders": orders,
            "net_revenue": net,
            "avg_check": ratio(net, orders, 2, None),
        }
        expected.append(
            dict(zip(("organization_name", "staff_role", "staff_name"), key), **metrics)
        )
    assert_rows_equal(report_staff(spark, tables), expected)


def test_missing_days(spark, tables):
    rows = latest_report_rows(tables, "SALES_DAILY")
    expected = []
    for (code,), scope_rows in [
        ((None,), rows),
        *group_rows(rows, "department_code").items(),
    ]:
        days = {row["business_date"] for row in scope_rows}
        missing_days = {
            min(days) + timedelta(offset)
            for offset in range((max(days) - min(days)).days)
        } - days
        expected.append(
            {
                "scope": "all" if code is None else "department",
                "department_code": code,
                "date_from": min(days),
                "date_to": max(days),
                "loaded_days": len(days),
                "missing_days": len(missing_days),
                "first_missing": min(missing_days, default=None),
                "last_missing": max(missing_days, default=None),
            }
        )
    assert_rows_equal(find_missing_days(spark, tables), expected)


def test_report_takes_precedence_over_orders(spark, tables):
    report_rows = [
        {**row, "order_source": row["label"], "source_system": "server_olap"}
        for row in latest_report_rows(tables, "SALES_DAILY")
    ]
    reports_by_key = group_rows(report_rows, *DEPARTMENT_DAY)
    fallback_rows = [
        {**order, "orders_count": 1, "source_system": "cloud"}
        for order in orders_with_codes(tables)
        if (order["business_date"], order["department_code"]) not in reports_by_key
    ]
    measures = (
        "orders_count",
        "gross_revenue",
        "discount_sum",
        "net_revenue",
        "refund_sum",
    )
    groups = group_rows(
        report_rows + fallback_rows, *DEPARTMENT_DAY, "order_source"
    ).values()
    expected = [
        {**rows[0], **{measure: total(rows, measure) for measure in measures}}
        for rows in groups
    ]
    assert_rows_equal(daily_sales_report_first(spark, tables), expected)


def test_reconciliation(spark, tables):
    orders_by_key = group_rows(orders_with_codes(tables), *DEPARTMENT_DAY)
    as_of_date = max(orders_by_key)[0]
    payments = group_rows(stored(tables, PAYMENTS), "order_id")
    reports_by_key = group_rows(
        latest_report_rows(tables, "SALES_DAILY"), *DEPARTMENT_DAY
    )
    expected = []
    for key in {
        key for key in (*orders_by_key, *reports_by_key) if key[0] <= as_of_date
    }:
        orders, rows = orders_by_key.get(key, []), reports_by_key.get(key, [])
        delta = total(orders, "net_revenue") - total(rows, "net_revenue")
        gross = total(orders or rows, "gross_revenue")
        tolerance = Decimal("0.01") * sum(
            len(payments.get((order["order_id"],), [])) for order in orders
        )
        metrics = {
            "order_net": total(orders, "net_revenue") if orders else None,
            "report_net": total(rows, "net_revenue") if rows else None,
            "delta": delta,
            "delta_share": ratio(abs(delta), gross, 6, None),
            "rounding_allowance": tolerance,
            "is_alert": abs(delta) > tolerance and 100 * abs(delta) > gross,
        }
        expected.append(dict(zip(DEPARTMENT_DAY, key), **metrics))
    assert_rows_equal(reconcile_sources(spark, tables), expected)
