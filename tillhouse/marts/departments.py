"""Marts keyed by department code, the only join key between branches and back-office reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    to_money,
    money_per_unit,
    money_sum,
    money_sums,
    zero_if_null,
    safe_divide,
    share,
)
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.ids import derived_id
from tillhouse.functions.sql import named
from tillhouse.functions.text import UNKNOWN, default_if_empty, trim_whitespace
from tillhouse.ingest.report_marts import DEPARTMENT_KEY, REPORTED_DAILY_SALES
from tillhouse.marts.mart import Mart
from tillhouse.sources.tables import BRANCHES, daily_table
from tillhouse.sources.warehouse import Warehouse

DEPARTMENT_DAY_KEY = ("business_date", "department_code")


def with_department_code(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the trimmed branch code as ``department_code``, defaulting to an empty string."""
    codes_df = warehouse.read(BRANCHES).select(
        "organization_id", *named(department_code=trim_whitespace("organization_code"))
    )
    return df.join(codes_df, "organization_id", "left").fillna({"department_code": ""})


def with_department_branch(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``organization_id`` and ``organization_name`` from the branch that uniquely matches the department code.

    If there is no unique match, fall back to a surrogate ID derived from the code and the department's own name or code.
    """
    branches_by_code = warehouse.read(BRANCHES).groupBy(
        *named(department_code=trim_whitespace("organization_code"))
    )
    branch_lookup_df = branches_by_code.agg(
        *named(
            _branch="IF(count(*) = 1, first(struct(organization_id, organization_name)), NULL)"
        )
    )
    fallback_name = default_if_empty(
        "department_name" if "department_name" in df.columns else "department_code",
        UNKNOWN,
    )
    return df.join(
        branch_lookup_df.filter("department_code <> ''"), "department_code", "left"
    ).select(
        *df.columns,
        *named(
            organization_id=f"coalesce(_branch.organization_id, {derived_id('department', 'department_code')})",
            organization_name=f"coalesce(_branch.organization_name, {fallback_name})",
        ),
    )


def reported_branch_kpi(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate daily back-office sales across order sources. Only discounts lower this health score."""
    discount_share = zero_if_null(
        safe_divide(money_sum("discount_sum"), money_sum("gross_revenue"))
    )
    grouped_sales = REPORTED_DAILY_SALES.rows(warehouse, window).groupBy(
        "business_date", *DEPARTMENT_KEY
    )
    return grouped_sales.agg(
        *named(
            orders_count="sum(orders_count)",
            **money_sums("net_revenue", "discount_sum", "refund_sum"),
            avg_check=zero_if_null(
                money_per_unit(money_sum("net_revenue"), "sum(orders_count)")
            ),
            discount_share=share(discount_share),
            health_score=to_money(f"greatest(0, 100 - 20 * {discount_share})"),
        )
    )


REPORTED_BRANCH_KPI = Mart(
    daily_table("report_branch_kpi", *DEPARTMENT_KEY), reported_branch_kpi
)
