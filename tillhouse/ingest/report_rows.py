"""Parse back-office report payloads, which are lists of flat, pre-aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import MONEY_TYPE, QUANTITY_TYPE
from tillhouse.functions.ids import uuid_or_derived
from tillhouse.functions.payloads import (
    parse_leading_date,
    array_schema,
    number,
    filter_objects,
    struct_schema,
    with_parsed_body,
)
from tillhouse.functions.sql import literal, named
from tillhouse.functions.text import (
    UNKNOWN,
    null_if_empty,
    default_if_empty,
    or_empty,
    trim_whitespace,
)
from tillhouse.ingest.polls import (
    FIRST_ROW_ERROR,
    REPORT_SYSTEM,
    Feed,
    validation_error_expr,
)

DAILY_REPORT = "SALES_DAILY"
PRODUCT_REPORT = "SALES_PRODUCT"
PAYMENT_REPORT = "SALES_PAYMENTS"
DISCOUNT_REPORT = "SALES_DISCOUNTS"
STAFF_ROLES = {
    "SALES_STAFF_CASHIER": "cashier",
    "SALES_STAFF_WAITER": "waiter",
    "SALES_STAFF_COURIER": "courier",
}

_DATE_FIELD = "OpenDate.Typed"
# Maps each report type to its label field and the default label used when that field is empty.
_LABEL_FIELDS = {
    DAILY_REPORT: ("OriginName", "offline"),
    PAYMENT_REPORT: ("PayTypes", UNKNOWN),
    DISCOUNT_REPORT: ("OrderDiscount.Type", UNKNOWN),
    "SALES_STAFF_CASHIER": ("Cashier", UNKNOWN),
    "SALES_STAFF_WAITER": ("WaiterName", UNKNOWN),
    "SALES_STAFF_COURIER": ("Delivery.Courier", UNKNOWN),
}
# Maps each monetary output column to its source field in the reports.
_MONEY_FIELDS = {
    "gross_revenue": "DishSumInt",
    "discount_sum": "DiscountSum",
    "net_revenue": "DishDiscountSumInt",
    "refund_sum": "DishReturnSum",
    "cost_sum": "ProductCostBase.ProductCost",
}
_ROW_SCHEMA = struct_schema(
    _DATE_FIELD,
    "Department.Code",
    "Department",
    "DishId",
    "DishName",
    "DishCategory",
    "UniqOrderId.OrdersCount",
    "DishAmountInt",
    *_MONEY_FIELDS.values(),
    *(field for field, _ in _LABEL_FIELDS.values()),
)


def _case_by_report_type(exprs: dict[str, str]) -> str:
    return f"CASE dataset {' '.join(f'WHEN {literal(report)} THEN {value}' for report, value in exprs.items())} END"


STAFF_ROLE = _case_by_report_type(
    {report: literal(role) for report, role in STAFF_ROLES.items()}
)


def row_date_expr(entry: str) -> str:
    """Return a SQL expression for a report entry's date. Entries without a valid date are unusable."""
    return parse_leading_date(f"{entry}.`{_DATE_FIELD}`")


def with_entries(
    polls: DataFrame, entry_schema: str = struct_schema(_DATE_FIELD)
) -> DataFrame:
    """Add the parsed report objects as ``entries`` and any validation error as ``problem``."""
    parsed = with_parsed_body(
        polls, struct_schema(data=array_schema(entry_schema))
    ).select("*", *named(entries=filter_objects("body.data")))
    invalid_date_count = (
        f"size(filter(entries, entry -> {row_date_expr('entry')} IS NULL))"
    )
    return parsed.select(
        *polls.columns,
        "entries",
        *named(
            problem=validation_error_expr(invalid_date_count, bad_date="unusable > 0")
        ),
    )


def report_rows(polls: DataFrame) -> DataFrame:
    """Return one row per report entry, including superseded versions. Rows without a valid date are marked unusable."""
    poll_columns = ("poll_id", "fetched_at", "dataset")
    entries = with_entries(polls, _ROW_SCHEMA).selectExpr(
        *poll_columns, "problem", "posexplode_outer(entries) AS (position, entry)"
    )
    dish_key = f"coalesce({null_if_empty('entry.DishId')}, entry.DishName)"
    label_exprs = {
        report: default_if_empty(f"entry.`{field}`", default)
        for report, (field, default) in _LABEL_FIELDS.items()
    }
    label_exprs[PRODUCT_REPORT] = uuid_or_derived(
        dish_key, "olap-product", dish_key, "entry.DishName"
    )
    return entries.select(
        *poll_columns,
        "position",
        *named(
            problem=FIRST_ROW_ERROR,
            business_date=row_date_expr("entry"),
            is_usable="business_date IS NOT NULL",
            department_code=or_empty(trim_whitespace("entry.`Department.Code`")),
            department_name=or_empty(trim_whitespace("entry.Department")),
            label=_case_by_report_type(label_exprs),
            product_name=f"coalesce({null_if_empty('entry.DishName')}, {default_if_empty('entry.DishId', UNKNOWN)})",
            dish_name=or_empty("entry.DishName"),
            category_name=or_empty("entry.DishCategory"),
            orders_count=f"CAST({number('entry.`UniqOrderId.OrdersCount`')} AS bigint)",
            items_qty=number("entry.DishAmountInt", QUANTITY_TYPE),
            **{
                column: number(f"entry.`{field}`", MONEY_TYPE)
                for column, field in _MONEY_FIELDS.items()
            },
        ),
    )


def report_feed(*report_types: str) -> Feed:
    """Build a feed of the polls for the given report types."""
    return Feed(REPORT_SYSTEM, report_types, report_rows, finds_problems=True)


REPORT_FEED = report_feed(PRODUCT_REPORT, *_LABEL_FIELDS)
