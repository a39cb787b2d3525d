"""Reconcile orders against payments and back-office reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    to_money,
    money_sum,
    money_sums,
    zero_if_null,
    share_of,
)
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.ingest.report_marts import REPORTED_DAILY_SALES
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.departments import DEPARTMENT_DAY_KEY, with_department_code
from tillhouse.marts.mart import BRANCH_DAY_KEY, Mart, prefilter_by_orders
from tillhouse.sources.tables import ORDERS, PAYMENTS, daily_table
from tillhouse.sources.warehouse import Warehouse

# Split bills can introduce a rounding error of one cent per payment.
TOLERANCE_PER_PAYMENT = Decimal("0.01")
# The fraction of gross revenue by which the two sources may differ without triggering an alert.
ALERT_THRESHOLD_RATIO = Decimal("0.01")

_TOLERANCE_EXPR = f"{literal(TOLERANCE_PER_PAYMENT)} * payments"


def reconcile_payments(
    warehouse: Warehouse, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Compare payments with net revenue by day and branch, counting orders outside the rounding tolerance."""
    agg_exprs = named(
        orders_count="count(*)",
        **money_sums("net_revenue", "payment_sum"),
        difference=money_sum("payment_sum - net_revenue"),
        overpaid_orders=f"count_if(payment_sum > net_revenue + {_TOLERANCE_EXPR})",
        underpaid_orders=f"count_if(payment_sum < net_revenue - {_TOLERANCE_EXPR})",
        unpaid_orders="count_if(payments = 0)",
    )
    return (
        _join_order_payments(warehouse, window).groupBy(*BRANCH_DAY_KEY).agg(*agg_exprs)
    )


def source_differences(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Compare order and back-office net revenue by day and department, up to the latest order date."""
    branch_daily_df = (
        _join_order_payments(warehouse, window)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(
            *named(
                **money_sums("net_revenue", "gross_revenue"), payments="sum(payments)"
            )
        )
    )
    agg_exprs = named(
        order_net=money_sum("net_revenue"),
        order_gross=money_sum("gross_revenue"),
        payments="sum(payments)",
    )
    order_totals_df = (
        with_department_code(branch_daily_df, warehouse)
        .groupBy(*DEPARTMENT_DAY_KEY)
        .agg(*agg_exprs)
    )
    report_totals_df = (
        REPORTED_DAILY_SALES.rows(warehouse, window)
        .filter(f"business_date <= {literal(get_latest_order_date(warehouse))}")
        .groupBy(*DEPARTMENT_DAY_KEY)
        .agg(
            *named(
                report_net=money_sum("net_revenue"),
                report_gross=money_sum("gross_revenue"),
            )
        )
    )
    gross_expr = "coalesce(order_gross, report_gross)"
    return order_totals_df.join(
        report_totals_df, list(DEPARTMENT_DAY_KEY), "full"
    ).select(
        *DEPARTMENT_DAY_KEY,
        "order_net",
        "report_net",
        *named(
            delta=to_money(
                f"{zero_if_null('order_net')} - {zero_if_null('report_net')}"
            ),
            delta_share=share_of("abs(delta)", gross_expr),
            rounding_allowance=to_money(zero_if_null(_TOLERANCE_EXPR)),
            is_alert=f"abs(delta) > rounding_allowance AND abs(delta) > {literal(ALERT_THRESHOLD_RATIO)} * {gross_expr}",
        ),
    )


def _join_order_payments(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    orders_df = warehouse.read(ORDERS, window)
    payments_df = prefilter_by_orders(warehouse.read(PAYMENTS), orders_df, window)
    totals_df = payments_df.groupBy("order_id").agg(
        *named(payment_sum=money_sum("payment_sum"), payments="count(*)")
    )
    return orders_df.join(totals_df, "order_id", "left").fillna(
        0, ["payment_sum", "payments"]
    )


SOURCE_RECONCILIATION = Mart(
    daily_table("check_source_reconciliation", "department_code"), source_differences
)
