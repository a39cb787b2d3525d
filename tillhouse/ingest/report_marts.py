"""Data marts for back-office reports.

The back office does its own accounting and restates figures later, so they are stored separately from
the marts built from orders. The latest version of a row fully overwrites earlier versions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import MONEY_TYPE, SHARE_TYPE, safe_divide
from tillhouse.functions.date_ranges import ALL_DATES, DateSelection
from tillhouse.functions.payloads import finished
from tillhouse.functions.sql import literal, named, is_in
from tillhouse.functions.text import UNKNOWN, contains_any, trim_whitespace
from tillhouse.ingest.employees import employee_id, load_reported_staff
from tillhouse.ingest.polls import REPORT_SYSTEM, Feed, Loader, read_polls
from tillhouse.ingest.report_rows import (
    DAILY_REPORT,
    DISCOUNT_REPORT,
    PAYMENT_REPORT,
    PRODUCT_REPORT,
    STAFF_ROLE,
    STAFF_ROLES,
    report_feed,
)
from tillhouse.operators.merge import (
    MergeRules,
    record_version_expr,
    latest_per_key,
    upsert,
    with_latest_version,
)
from tillhouse.sources.tables import Table, daily_table
from tillhouse.sources.warehouse import Warehouse

DEPARTMENT_KEY = ("department_code", "department_name")

# Stems of payment type names by class. The first matching class takes precedence.
PAYMENT_CLASSES = {
    "cash": ("нал", "cash"),
    "card": ("card", "карт", "visa", "mastercard", "мир"),
    "online": ("online", "онлайн", "internet", "интернет"),
    "aggregator": (
        "yandex",
        "яндекс",
        "delivery",
        "деливери",
        "aggregator",
        "агрегатор",
    ),
    "bonus": ("bonus", "бонус"),
}


def payment_class(
    payment_type: str, classes: Mapping[str, tuple[str, ...]] = PAYMENT_CLASSES
) -> str:
    """Return an expression that classifies a payment type by substring match.

    The stem of "cash" is also part of the Russian word for "cashless", so that is classified as cash.
    To distinguish them, put a class with the stem ``безнал`` first.
    """
    when_clauses = (
        f"WHEN {contains_any(payment_type, stems)} THEN {literal(name)}"
        for name, stems in classes.items()
    )
    return f"CASE {' '.join(when_clauses)} WHEN {trim_whitespace(payment_type)} = '' THEN '{UNKNOWN}' ELSE 'other' END"


@dataclass(frozen=True)
class ReportMart:
    """A mart of the latest report rows by day and department. Calling it upserts parsed rows into its table."""

    table: Table
    feed: Feed
    columns: Mapping[str, str]

    def __call__(self, warehouse: Warehouse, report_rows: DataFrame) -> DateSelection:
        return upsert(warehouse, self.table, self._records(report_rows))

    def rows(self, warehouse: Warehouse, dates: DateSelection = ALL_DATES) -> DataFrame:
        """Read the mart, or compute its rows directly from the polls if it has never been loaded."""
        return self.aged_rows(warehouse, dates).drop("age")

    def aged_rows(
        self, warehouse: Warehouse, dates: DateSelection = ALL_DATES
    ) -> DataFrame:
        """Like :meth:`rows`, but include the record version, ``age``. Its fetch time is also the row's ``updated_at``."""
        if warehouse.is_written(self.table):
            latest_df = with_latest_version(warehouse.read(self.table, dates))
        else:
            records_df = self._records(
                self.feed.parse(read_polls(warehouse)).filter(
                    dates.covers("business_date")
                )
            )
            latest_df = latest_per_key(records_df, self.table.key, ["age"])
        return latest_df.select("*", *named(updated_at="age.fetched_at"))

    def _records(self, report_rows: DataFrame) -> DataFrame:
        feed_df = report_rows.filter(is_in("dataset", self.feed.datasets))
        return feed_df.select(
            "business_date",
            *DEPARTMENT_KEY,
            *named(**self.columns, age=record_version_expr("position")),
        )


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _ratio(numerator: str, denominator: str, data_type: str) -> str:
    return finished(safe_divide(numerator, denominator), data_type)


REPORTED_DAILY_SALES = ReportMart(
    daily_table("report_daily_sales", *DEPARTMENT_KEY, "order_source"),
    report_feed(DAILY_REPORT),
    {
        "order_source": "label",
        **_identity_mapping(
            "orders_count",
            "items_qty",
            "gross_revenue",
            "discount_sum",
            "net_revenue",
            "refund_sum",
        ),
        "avg_check": _ratio("net_revenue", "orders_count", MONEY_TYPE),
        "discount_share": _ratio("discount_sum", "gross_revenue", SHARE_TYPE),
    },
)

REPORTED_PRODUCT_SALES = ReportMart(
    daily_table("report_product_sales", *DEPARTMENT_KEY, "product_id"),
    report_feed(PRODUCT_REPORT),
    {
        "product_id": "label",
        **_identity_mapping(
            "product_name", "dish_name", "category_name", "orders_count", "items_qty"
        ),
        **_identity_mapping("gross_revenue", "discount_sum", "net_revenue", "cost_sum"),
        "profit_sum": finished("net_revenue - cost_sum", MONEY_TYPE),
        "food_cost_percent": _ratio("cost_sum", "net_revenue", SHARE_TYPE),
        "avg_price": _ratio("net_revenue", "items_qty", MONEY_TYPE),
    },
)

REPORTED_PAYMENTS = ReportMart(
    daily_table("report_payment_sales", *DEPARTMENT_KEY, "payment_type"),
    report_feed(PAYMENT_REPORT),
    {
        "payment_type": "label",
        "payment_group": payment_class("label"),
        "orders_count": "orders_count",
        "payment_sum": "gross_revenue",
    },
)

REPORTED_DISCOUNTS = ReportMart(
    daily_table("report_discount_sales", *DEPARTMENT_KEY, "discount_name"),
    report_feed(DISCOUNT_REPORT),
    {
        "discount_name": "label",
        "discount_type": "'olap'",
        **_identity_mapping("orders_count", "discount_sum", "net_revenue"),
        "avg_discount_per_order": _ratio("discount_sum", "orders_count", MONEY_TYPE),
    },
)

REPORTED_STAFF_SALES = ReportMart(
    daily_table("report_staff_sales", *DEPARTMENT_KEY, "staff_role", "staff_name"),
    report_feed(*STAFF_ROLES),
    {
        "staff_role": STAFF_ROLE,
        "staff_name": "label",
        "employee_id": employee_id(REPORT_SYSTEM, STAFF_ROLE, "''", "label"),
        **_identity_mapping("orders_count", "net_revenue"),
    },
)

REPORT_MARTS = {
    "daily_sales": REPORTED_DAILY_SALES,
    "product_sales": REPORTED_PRODUCT_SALES,
    "payment_sales": REPORTED_PAYMENTS,
    "discount_sales": REPORTED_DISCOUNTS,
    "staff_sales": REPORTED_STAFF_SALES,
}


def _build_department_records(report_rows: DataFrame) -> DataFrame:
    date_columns = named(
        first_business_date="business_date", last_business_date="business_date"
    )
    return report_rows.select(*DEPARTMENT_KEY, *date_columns)


def _build_product_records(report_rows: DataFrame) -> DataFrame:
    return report_rows.filter(f"dataset = {literal(PRODUCT_REPORT)}").select(
        *named(
            product_id="label",
            **_identity_mapping("product_name", "category_name"),
            age=record_version_expr("position"),
        )
    )


DEPARTMENTS = Table("dim_departments", DEPARTMENT_KEY)
REPORTED_PRODUCTS = Table("dim_report_products", ("product_id",))

load_departments = Loader(
    DEPARTMENTS,
    _build_department_records,
    MergeRules(least=("first_business_date",), greatest=("last_business_date",)),
)
load_reported_products = Loader(
    REPORTED_PRODUCTS,
    _build_product_records,
    MergeRules(newest_filled=("category_name",)),
)

REPORT_STEPS = (
    *REPORT_MARTS.values(),
    load_departments,
    load_reported_products,
    load_reported_staff,
)
