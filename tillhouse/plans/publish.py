"""Publish the analysis datasets for a dashboard tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.datasets import analysis
from tillhouse.functions.amounts import to_money, money_sum, zero_if_null
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.operators.relations import union_all
from tillhouse.sources.warehouse import Warehouse

# Maps each published dataset to the column summed for its control total.
PUBLISHED_DATASETS = {
    analysis.STAFF: "net_revenue",
    analysis.CUSTOMERS: "net_revenue",
    analysis.PRODUCTS: "net_revenue",
    analysis.ORDERS: "net_revenue",
    analysis.SALES: "net_revenue",
    analysis.PAYMENTS: "payment_sum",
    analysis.DISCOUNTS: "discount_sum",
    analysis.DELIVERY: "delivery_minutes",
    analysis.OPERATIONS: "operation_sum",
}


def publish(warehouse: Warehouse, window: DateWindow = ALL_DATES) -> None:
    """Write all analysis datasets for a date window in one transaction to keep them consistent."""
    warehouse.together(
        partial(dataset.publish, warehouse, window=window)
        for dataset in PUBLISHED_DATASETS
    )


def compute_published_totals(warehouse: Warehouse) -> DataFrame:
    """Return monthly row counts and control totals per published dataset, to detect duplicated or dropped rows."""
    amounts = union_all(
        warehouse.read(dataset.table).select(
            *named(
                dataset_name=literal(dataset.table.name.removeprefix("dataset_")),
                amount=to_money(column),
            ),
            "month_start",
        )
        for dataset, column in PUBLISHED_DATASETS.items()
    )
    aggregations = named(
        rows_count="count(*)", amount=zero_if_null(money_sum("amount"))
    )
    return amounts.groupBy("dataset_name", "month_start").agg(*aggregations)
