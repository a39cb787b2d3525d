"""The two variants of sales data for dashboards: orders only, or with the back-office report taking precedence."""

from __future__ import annotations

from dataclasses import dataclass, replace

from tillhouse.datasets import analysis, lookups
from tillhouse.datasets.dataset import Dataset, Lookup
from tillhouse.ingest.report_marts import ReportMart
from tillhouse.marts.mart import Mart
from tillhouse.marts.report_first import COMBINED_PRODUCT_SALES, COMBINED_SALES
from tillhouse.marts.sales import PRODUCT_SALES


@dataclass(frozen=True)
class SalesDatasets:
    """Daily sales by source and by product, with the branch ID and name."""

    sales: Dataset
    products: Dataset


def dataset_with_branches(mart: Mart | ReportMart) -> Dataset:
    """Wrap a department-level mart in a dataset with branch and calendar lookups."""
    return _dataset_from_mart(mart, lookups.DEPARTMENT_BRANCH, lookups.CALENDAR)


def _dataset_from_mart(mart: Mart | ReportMart, *dataset_lookups: Lookup) -> Dataset:
    return Dataset(
        replace(mart.table, name=f"dataset_{mart.table.name.removeprefix('mart_')}"),
        mart.rows,
        dataset_lookups,
    )


ORDER_SALES_DATASETS = SalesDatasets(analysis.SALES, _dataset_from_mart(PRODUCT_SALES))
REPORT_FIRST_SALES_DATASETS = SalesDatasets(
    dataset_with_branches(COMBINED_SALES), dataset_with_branches(COMBINED_PRODUCT_SALES)
)
