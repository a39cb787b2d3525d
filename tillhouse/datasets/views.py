"""SQL views over the presets, reports and datasets, for ``spark.sql`` and dashboard tools."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tillhouse.datasets import analysis, presets
from tillhouse.datasets.books import REPORT_FIRST_SALES_DATASETS, dataset_with_branches
from tillhouse.datasets.customer_products import CUSTOMER_PRODUCTS, CUSTOMER_SEGMENTS
from tillhouse.datasets.dataset import Dataset, Lookup
from tillhouse.datasets.presets import ORDER_PRESETS, REPORT_FIRST_PRESETS
from tillhouse.ingest import report_marts
from tillhouse.marts.clock import get_trailing_window
from tillhouse.marts.customers import CUSTOMER_ATTRIBUTES, CUSTOMER_SUMMARY
from tillhouse.marts.deductions import DAILY_LOSSES, DISCOUNT_PROMO
from tillhouse.marts.report_first import COMBINED_DISCOUNTS
from tillhouse.marts.sales import BRANCH_KPI, DAILY_SALES, PRODUCT_SALES
from tillhouse.marts.today import live_board, build_today_overview
from tillhouse.sources.tables import CUSTOMERS, Table
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_DIRECTORY = Dataset(
    Table("dataset_customer_directory", CUSTOMERS.key),
    CUSTOMER_SUMMARY.rows,
    (Lookup.into(CUSTOMERS, *CUSTOMER_ATTRIBUTES),),
)

VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "preset_kpi_summary": ORDER_PRESETS.kpi_summary.rows,
    "preset_revenue_by_day": ORDER_PRESETS.branch_daily.rows,
    "preset_revenue_by_branch": ORDER_PRESETS.branch_daily.rows,
    "preset_branch_daily": ORDER_PRESETS.branch_daily.rows,
    "preset_revenue_by_source": ORDER_PRESETS.revenue_by_source.rows,
    "preset_top_products": ORDER_PRESETS.top_products.rows,
    "preset_product_daily": ORDER_PRESETS.product_daily.rows,
    "preset_branch_health": presets.BRANCH_HEALTH.rows,
    "report_revenue": DAILY_SALES.rows,
    "report_branch_performance": BRANCH_KPI.rows,
    "report_products": PRODUCT_SALES.rows,
    "report_order_detail": analysis.ORDERS.rows,
    "report_order_items": analysis.PRODUCTS.rows,
    "report_customers": CUSTOMER_DIRECTORY.rows,
    "report_customer_orders": analysis.CUSTOMERS.rows,
    "report_customer_products": CUSTOMER_PRODUCTS.rows,
    "report_customer_segments": CUSTOMER_SEGMENTS.rows,
    "report_delivery": analysis.DELIVERY.rows,
    "report_payments": dataset_with_branches(report_marts.REPORTED_PAYMENTS).rows,
    "report_discounts": DISCOUNT_PROMO.rows,
    "report_losses": DAILY_LOSSES.rows,
    "report_today": lambda warehouse: build_today_overview(
        warehouse, get_trailing_window(warehouse, 1)
    ),
    "dataset_sales": analysis.SALES.rows,
    "dataset_orders": analysis.ORDERS.rows,
    "dataset_products": analysis.PRODUCTS.rows,
    "dataset_payments": analysis.PAYMENTS.rows,
    "dataset_discounts": analysis.DISCOUNTS.rows,
    "dataset_delivery": analysis.DELIVERY.rows,
    "dataset_customers": analysis.CUSTOMERS.rows,
    "dataset_operations": analysis.OPERATIONS.rows,
    "dataset_staff": analysis.STAFF.rows,
    "live_board": lambda warehouse: live_board(
        warehouse, get_trailing_window(warehouse, 1)
    ),
    "back_office_sales": dataset_with_branches(report_marts.REPORTED_DAILY_SALES).rows,
    "back_office_products": dataset_with_branches(
        report_marts.REPORTED_PRODUCT_SALES
    ).rows,
    "back_office_discounts": dataset_with_branches(
        report_marts.REPORTED_DISCOUNTS
    ).rows,
    "back_office_staff": dataset_with_branches(report_marts.REPORTED_STAFF_SALES).rows,
    "sales_report_first": REPORT_FIRST_SALES_DATASETS.sales.rows,
    "products_report_first": REPORT_FIRST_SALES_DATASETS.products.rows,
    "discounts_report_first": dataset_with_branches(COMBINED_DISCOUNTS).rows,
    **{
        preset.table.name: preset.rows for preset in vars(REPORT_FIRST_PRESETS).values()
    },
}


def register_views(warehouse: Warehouse, view_names: Iterable[str] = VIEWS) -> None:
    """Register temporary views pinned to the same commit. Call again to pick up later commits."""
    with warehouse.transaction():
        for name in view_names:
            VIEWS[name](warehouse).createOrReplaceTempView(name)
