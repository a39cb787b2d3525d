"""Predefined summaries for the overview page, rolled up from the daily marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.datasets.books import (
    ORDER_SALES_DATASETS,
    REPORT_FIRST_SALES_DATASETS,
    SalesDatasets,
)
from tillhouse.datasets.dataset import Dataset
from tillhouse.functions.amounts import (
    money_per_unit,
    money_sum,
    money_sums,
    zero_if_null,
    quantity_sum,
    share_of_sums,
)
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import named
from tillhouse.functions.text import UNKNOWN, default_if_empty
from tillhouse.marts.mart import BRANCH_DAY_KEY
from tillhouse.marts.sales import BRANCH_KPI
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

REVENUE_MEASURES = {
    "date_from": "min(business_date)",
    "date_to": "max(business_date)",
    "orders_count": zero_if_null("sum(orders_count)"),
    **money_sums("net_revenue", "discount_sum", "refund_sum"),
    "avg_check": money_per_unit(money_sum("net_revenue"), "sum(orders_count)"),
    "discount_share": share_of_sums("discount_sum", "gross_revenue"),
}
PRODUCT_MEASURES = {
    "items_qty": quantity_sum("items_qty"),
    "net_revenue": money_sum("net_revenue"),
    "orders_count": "sum(orders_count)",
    "avg_price": money_per_unit(money_sum("net_revenue"), quantity_sum("items_qty")),
}


class Presets:
    """Revenue and product summaries built from one set of sales datasets."""

    def __init__(self, datasets: SalesDatasets, suffix: str = "") -> None:
        def build_revenue_summary(
            name: str, *group_keys: str, **derived_keys: str
        ) -> Dataset:
            return _summary_dataset(
                name + suffix,
                datasets.sales,
                REVENUE_MEASURES,
                *group_keys,
                **derived_keys,
            )

        def build_product_summary(name: str, *group_keys: str) -> Dataset:
            return _summary_dataset(
                name + suffix,
                datasets.products,
                PRODUCT_MEASURES,
                *group_keys,
                "product_name",
                "category_name",
            )

        self.kpi_summary = build_revenue_summary("kpi_summary")
        self.branch_daily = build_revenue_summary(
            "branch_daily", "business_date", "organization_name"
        )
        self.revenue_by_source = build_revenue_summary(
            "revenue_by_source", order_source=default_if_empty("order_source", UNKNOWN)
        )
        self.top_products = build_product_summary("top_products")
        self.product_daily = build_product_summary("product_daily", "business_date")


def _summary_dataset(
    name: str,
    source: Dataset,
    measures: dict[str, str],
    *group_keys: str,
    **derived_keys: str,
) -> Dataset:
    def aggregate(warehouse: Warehouse, window: DateWindow) -> DataFrame:
        grouped = source.rows(warehouse, window=window).groupBy(
            *group_keys, *named(**derived_keys)
        )
        return grouped.agg(*named(**measures))

    return Dataset(Table(f"preset_{name}", (*group_keys, *derived_keys)), aggregate)


def _build_branch_health(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    return BRANCH_KPI.rows(warehouse, window).select(
        *BRANCH_DAY_KEY,
        "organization_name",
        "orders_count",
        "net_revenue",
        "avg_check",
        "discount_sum",
        "discount_share",
        "refund_sum",
        "health_score",
    )


ORDER_PRESETS = Presets(ORDER_SALES_DATASETS)
REPORT_FIRST_PRESETS = Presets(REPORT_FIRST_SALES_DATASETS, "_report_first")
BRANCH_HEALTH = Dataset(
    Table("preset_branch_health", BRANCH_DAY_KEY), _build_branch_health
)
