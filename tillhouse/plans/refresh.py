"""Refresh the marts. Each refresh runs in one transaction, so readers never see partial results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum, zero_if_null
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.marts.clock import get_trailing_window
from tillhouse.marts.customers import (
    CUSTOMER_ORDERS,
    CUSTOMER_RETENTION,
    CUSTOMER_SUMMARY,
)
from tillhouse.marts.deductions import DAILY_LOSSES, DISCOUNT_PROMO
from tillhouse.marts.delivery import DELIVERY_MAP, DELIVERY_SLA
from tillhouse.marts.departments import REPORTED_BRANCH_KPI
from tillhouse.marts.mart import Mart
from tillhouse.marts.report_first import COMBINED_MARTS
from tillhouse.marts.sales import (
    BRANCH_KPI,
    DAILY_SALES,
    ORDER_TOTALS,
    PAYMENT_MIX,
    PRODUCT_SALES,
)
from tillhouse.marts.today import LIVE_BOARD, TODAY_MARTS
from tillhouse.operators.relations import union_all
from tillhouse.sources.warehouse import Warehouse

# Maps each history mart to the column summed for its control total.
HISTORY_MARTS = {
    CUSTOMER_SUMMARY: "total_revenue",
    CUSTOMER_ORDERS: "net_revenue",
    CUSTOMER_RETENTION: "net_revenue",
    PRODUCT_SALES: "net_revenue",
    DAILY_SALES: "net_revenue",
    BRANCH_KPI: "net_revenue",
    DELIVERY_SLA: "delivery_orders",
    DISCOUNT_PROMO: "discount_sum",
    DAILY_LOSSES: "loss_sum",
}
# Marts built on demand. Once they exist, they are included in every history refresh.
OPTIONAL_MARTS = (DELIVERY_MAP, PAYMENT_MIX, ORDER_TOTALS, *COMBINED_MARTS)


def refresh_history(
    warehouse: Warehouse,
    window: DateWindow = ALL_DATES,
    marts: Sequence[Mart] = tuple(HISTORY_MARTS),
) -> None:
    """Rebuild the daily marts for the window's days, the cohorts for its months, and the customer marts in full.

    Existing history and optional marts are refreshed along with the given ones, so none goes stale.
    """
    _refresh_marts(
        warehouse, window, marts, if_written=(*HISTORY_MARTS, *OPTIONAL_MARTS)
    )


def refresh_from_reports(
    warehouse: Warehouse, window: DateWindow, marts: Sequence[Mart] = ()
) -> None:
    """Rebuild the window for the given marts and all existing marts that depend on back-office reports."""
    _refresh_marts(
        warehouse, window, marts, if_written=(REPORTED_BRANCH_KPI, *COMBINED_MARTS)
    )


def refresh_after_load(
    warehouse: Warehouse, window: DateWindow, marts: Sequence[Mart] = ()
) -> None:
    """Refresh the given marts and all existing ones, including the live marts."""
    tasks = [
        partial(
            refresh_history,
            warehouse,
            window,
            [mart for mart in marts if mart not in TODAY_MARTS],
        )
    ]
    if any(mart in marts or warehouse.is_written(mart.table) for mart in TODAY_MARTS):
        tasks.append(partial(refresh_today, warehouse))
    warehouse.together(tasks)


def refresh_today(warehouse: Warehouse, with_board: bool = False) -> DateWindow:
    """Rebuild the live marts for the latest loaded day, and return that day."""
    with warehouse.transaction():
        today = get_trailing_window(warehouse, 1)
        warehouse.together(
            partial(mart.refresh, warehouse, today) for mart in TODAY_MARTS
        )
        if with_board or warehouse.is_written(LIVE_BOARD.table):
            LIVE_BOARD.refresh(warehouse, today)
    return today


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each stored history mart."""
    return union_all(
        warehouse.read(mart.table).select(
            *named(
                mart_name=literal(mart.table.name.removeprefix("mart_")),
                rows_count="count(*)",
                amount=zero_if_null(money_sum(column)),
            )
        )
        for mart, column in HISTORY_MARTS.items()
    )


def _refresh_marts(
    warehouse: Warehouse,
    window: DateWindow,
    marts: Sequence[Mart],
    if_written: Sequence[Mart],
) -> None:
    existing_marts = (mart for mart in if_written if warehouse.is_written(mart.table))
    warehouse.together(
        partial(mart.refresh, warehouse, window)
        for mart in dict.fromkeys((*marts, *existing_marts))
    )
