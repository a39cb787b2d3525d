"""Standard report, dashboard and segment queries over a directory of tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, map_values

from tillhouse.datasets.presets import ORDER_PRESETS
from tillhouse.functions.sql import literal, named
from tillhouse.marts.clock import get_trailing_window, loaded_days
from tillhouse.marts.report_first import (
    COMBINED_PRODUCT_SALES,
    COMBINED_SALES,
    load_and_combine,
)
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.relations import union_all
from tillhouse.reporting import dashboard
from tillhouse.reporting.builder import (
    MAX_CSV_ROWS,
    MAX_ROWS,
    export_report,
    aggregate_report,
    run_report,
    run_report_cases,
)
from tillhouse.reporting.cube import MEASURES, build_cube_report
from tillhouse.reporting.saved import SAVED_REPORTS
from tillhouse.reporting.segments import Segment, find_segment_customers
from tillhouse.reporting.sorting import sort_rows
from tillhouse.reporting.subjects import SUBJECTS
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# The group-by dimension and two metrics shown for each subject in the overview.
OVERVIEW = {
    "sales": ("order_source", "net_revenue", "orders"),
    "orders": ("status", "orders", "avg_check"),
    "products": ("category_name", "net_revenue", "margin_rate"),
    "payments": ("payment_type", "payment_sum", "payments"),
    "discounts": ("discount_name", "discount_sum", "discount_rows"),
    "delivery": ("delivery_zone", "deliveries", "late_rate"),
    "customers": ("customer_type", "customers", "net_revenue"),
    "operations": ("operation_type", "operation_sum", "operations"),
    "staff": ("staff_role", "net_revenue", "orders"),
}

_APP_SOURCE_FILTER = {"field": "order_source", "op": "eq", "value": "app"}
_FIRST_QUARTER_FILTER = {
    "field": "business_date",
    "op": "between",
    "value": "2025-01-01",
    "value2": "2025-03-31",
}
FILTER_CASES = {
    "eq": [_APP_SOURCE_FILTER],
    "neq": [{"field": "status", "op": "neq", "value": "closed"}],
    **{
        op: [{"field": "business_date", "op": op, "value": "2025-03-01"}]
        for op in ("gt", "gte", "lt", "lte")
    },
    "between": [_FIRST_QUARTER_FILTER],
    "contains": [{"field": "organization_name", "op": "contains", "value": "КУХ_Я"}],
    "not_contains": [{"field": "order_type", "op": "not_contains", "value": "НА%НОС"}],
    **{op: [{"field": "customer_id", "op": op}] for op in ("is_null", "not_null")},
    "and": [_APP_SOURCE_FILTER, _FIRST_QUARTER_FILTER],
    "ignored": [
        {"field": "tips_sum", "op": "gt", "value": "0"},
        {"field": "status", "op": "sounds_like", "value": "closed"},
        {"field": "order_source", "op": "eq", "value": ""},
    ],
}


def report_builder_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize all nine subjects with one request each, returning a row per metric value, including nulls."""
    warehouse = Warehouse.temporary(spark, sf_dir)

    def build_overview(subject: str, dimension: str, *metrics: str) -> DataFrame:
        map_entries = ", ".join(
            f"{literal(metric)}, CAST({metric} AS decimal(24,6))" for metric in metrics
        )
        return aggregate_report(
            warehouse,
            {"subject": subject, "dimensions": [dimension], "metrics": metrics},
        ).select(
            *named(
                subject=literal(subject),
                dimension=literal(dimension),
                label=dimension,
                figures=f"map({map_entries})",
            )
        )

    overview_df = materialize(
        union_all(
            build_overview(subject, *fields) for subject, fields in OVERVIEW.items()
        )
    )
    sort_order = [map_values("figures")[0].desc_nulls_last(), asc_nulls_last("label")]
    return with_running_totals(
        overview_df, group_by=["subject"], order_by=sort_order, sums={"rows": "1"}
    ).selectExpr(
        "subject",
        "dimension",
        "label",
        "int(rows_before + 1) AS position",
        "explode(figures) AS (metric, value)",
    )


def report_revenue_by_branch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank branches by revenue."""
    return _run_with_all_metrics(spark, sf_dir, SAVED_REPORTS["revenue_by_branch"])


def report_revenue_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report revenue and orders for the latest 90 days, using a request with invalid fields the builder must drop."""
    request = {
        "dimensions": ["customer_id", "no such field"],
        "metrics": ["net_revenue", "sum(1); --", "orders"],
        "order_by": "business_date",
        "limit": 90,
    }
    return run_report(Warehouse.temporary(spark, sf_dir), request)


def report_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report orders, customers, amounts and late orders by month and payment group combination."""
    return _run_breakdown(
        spark, sf_dir, "orders", ["month_start", "payment_groups"], "orders"
    )


def report_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 200 products by revenue."""
    return _run_with_all_metrics(spark, sf_dir, SAVED_REPORTS["top_products"])


def report_top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank menu categories by revenue."""
    return run_report(
        Warehouse.temporary(spark, sf_dir), SAVED_REPORTS["top_categories"]
    )


def report_payments_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report payment totals by payment type and group."""
    return _run_with_all_metrics(spark, sf_dir, SAVED_REPORTS["payments_by_type"])


def report_discounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report discounts by order source, name and manual flag."""
    return _run_breakdown(
        spark,
        sf_dir,
        "discounts",
        ["order_source", "discount_name", "is_manual"],
        "discount_sum",
    )


def report_delivery_sla(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the branches and zones with the highest late delivery rate."""
    return _run_with_all_metrics(spark, sf_dir, SAVED_REPORTS["delivery_sla"])


def report_customer_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report new and repeat customers for the latest 90 days, with lifetime averages."""
    return _run_with_all_metrics(spark, sf_dir, SAVED_REPORTS["customer_repeat_orders"])


def report_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report cancellations, refunds and other losses by month, order source and type."""
    return _run_breakdown(
        spark,
        sf_dir,
        "operations",
        ["month_start", "order_source", "operation_type"],
        "operation_sum",
    )


def report_staff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank cashiers, waiters and couriers by revenue."""
    return _run_breakdown(
        spark,
        sf_dir,
        "staff",
        ["organization_name", "staff_role", "staff_name"],
        "net_revenue",
    )


def report_filter_operators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly orders and revenue for each filter operator, an AND combination, and invalid filters."""
    request = {
        "subject": "orders",
        "dimensions": ["month_start"],
        "metrics": ["orders", "net_revenue"],
    }
    return run_report_cases(Warehouse.temporary(spark, sf_dir), request, FILTER_CASES)


def export_report_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export monthly product sales by branch to CSV and read the file back."""
    request = {
        "subject": "products",
        "dimensions": ["month_start", "organization_name", "product_name"],
        "metrics": ["net_revenue", "quantity", "orders"],
        "limit": MAX_CSV_ROWS,
    }
    warehouse = Warehouse.temporary(spark, sf_dir)
    path = (warehouse.root / "exports/product_sales.csv").uri
    return read_csv(spark, path, export_report(warehouse, request, path))


def sort_report_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales for every product in natural sort order by name."""
    return sort_rows(
        ORDER_PRESETS.top_products.rows(Warehouse.temporary(spark, sf_dir)),
        "product_name",
    )


def sales_cube_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate order lines by day, branch and operator, trying the back-office field names first."""
    row_fields = [
        ["business_date"],
        ["department", "organization_id"],
        ["cashier", "operator_name"],
    ]
    return build_cube_report(
        Warehouse.temporary(spark, sf_dir), row_fields, list(MEASURES)
    )


def customer_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers active in the last 90 days who have ordered some roll product exactly once.

    The segment is also exported to CSV.
    """
    warehouse = Warehouse.temporary(spark, sf_dir)
    members_df = materialize(
        find_segment_customers(
            warehouse, Segment("ролл", period=get_trailing_window(warehouse, 90))
        )
    )
    write_csv(members_df, (warehouse.root / "exports/customer_segment.csv").uri)
    return members_df.select(
        "customer_id",
        "position",
        "guest_name",
        "selected_products_count",
        "selected_products",
        "selected_orders_lifetime",
        "selected_qty_lifetime",
        "selected_revenue_lifetime",
        "orders_in_period",
        "revenue_in_period",
    )


def period_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard's headline metrics for the four date presets."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    return dashboard.compute_headline_metrics(
        warehouse, dashboard.resolve_date_presets(loaded_days(warehouse))
    )


def dashboard_report_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report sales across all channels by department and in total, for each date preset and for all time."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    warehouse.together(
        partial(load_and_combine, warehouse, mart)
        for mart in (COMBINED_SALES, COMBINED_PRODUCT_SALES)
    )
    loaded_range = dashboard.get_sales_date_range(warehouse)
    return dashboard.compute_department_metrics(
        warehouse, {**dashboard.resolve_date_presets(loaded_range), "all": loaded_range}
    ).select(
        "range_name",
        "department_code",
        "date_from",
        "date_to",
        "orders_count",
        "net_revenue",
        "refund_sum",
        "report_net_revenue",
        "avg_check",
        "discount_share",
    )


def dashboard_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard's revenue widgets for the last 30 days."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    return dashboard.build_revenue_rankings(
        warehouse, get_trailing_window(warehouse, 30)
    )


def dashboard_late_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard's delivery widget for the last 30 days."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    return dashboard.late_branches(warehouse, get_trailing_window(warehouse, 30))


def _run_with_all_metrics(
    spark: SparkSession, sf_dir: str, request: Mapping[str, Any]
) -> DataFrame:
    metrics = list(SUBJECTS[request["subject"]].metrics)
    return run_report(
        Warehouse.temporary(spark, sf_dir), {**request, "metrics": metrics}
    )


def _run_breakdown(
    spark: SparkSession, sf_dir: str, subject: str, dimensions: list[str], order_by: str
) -> DataFrame:
    request = {
        "subject": subject,
        "dimensions": dimensions,
        "order_by": order_by,
        "limit": MAX_ROWS,
    }
    return _run_with_all_metrics(spark, sf_dir, request)
