"""Period dashboard with headline metrics and ranking widgets."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from tillhouse.datasets.books import (
    ORDER_SALES_DATASETS,
    REPORT_FIRST_SALES_DATASETS,
    SalesDatasets,
)
from tillhouse.functions.amounts import (
    mean,
    money_per_unit,
    money_sum,
    money_sums,
    zero_if_null,
    quantity_sum,
    share_of,
    share_of_sums,
)
from tillhouse.functions.date_ranges import (
    DateSet,
    DateWindow,
    DateSelection,
    bounding_window,
)
from tillhouse.functions.sql import literal, named, struct_of
from tillhouse.functions.text import default_if_empty
from tillhouse.ingest.polls import REPORT_SYSTEM
from tillhouse.ingest.report_marts import REPORTED_PAYMENTS
from tillhouse.marts.clock import loaded_days
from tillhouse.marts.customers import CUSTOMER_ORDERS, read_identified_orders
from tillhouse.marts.mart import BRANCH_DAY_KEY, with_branch_name
from tillhouse.marts.report_first import COMBINED_SALES
from tillhouse.operators.ordering import take_top_n
from tillhouse.operators.relations import union_all
from tillhouse.sources.tables import CUSTOMERS, DELIVERIES
from tillhouse.sources.warehouse import Warehouse

WIDGET_ROWS = 10
# Fallback label for products without a category.
NO_CATEGORY = "Без категории"
# Preset name -> (length in days, number of days it ends before the latest loaded date).
DATE_PRESETS = {"today": (1, 0), "yesterday": (1, 1), "7d": (7, 0), "30d": (30, 0)}

_SALES_AGGS = {
    "orders_count": "sum(orders_count)",
    **money_sums("net_revenue", "refund_sum"),
    "avg_check": money_per_unit(money_sum("net_revenue"), "sum(orders_count)"),
    "discount_share": share_of_sums("discount_sum", "gross_revenue"),
}


def resolve_date_presets(loaded_range: DateWindow) -> dict[str, DateWindow]:
    """Resolve the date presets relative to the latest loaded date."""
    windows = {
        name: DateWindow.ending(
            loaded_range.end - timedelta(days=offset_days), length_days
        )
        for name, (length_days, offset_days) in DATE_PRESETS.items()
    }
    return {
        name: clamp_period(loaded_range, window.start, window.end)
        for name, window in windows.items()
    }


def clamp_period(
    loaded_range: DateWindow, date_from: date | None, date_to: date | None
) -> DateWindow:
    """Clamp a period to the loaded date range.

    A missing bound defaults to the latest loaded date, and the start is capped at the end.
    """
    end = min(date_to or loaded_range.end, loaded_range.end)
    return DateWindow(
        min(max(date_from or loaded_range.end, loaded_range.start), end), end
    )


def dashboard(
    warehouse: Warehouse,
    date_from: date | None = None,
    date_to: date | None = None,
    report_first: bool = False,
) -> dict[str, DataFrame]:
    """Build all dashboard sections for a period, defaulting to the latest loaded date.

    With ``report_first``, sales come from the marts where the back-office report takes precedence,
    so they include dine-in sales.
    """
    datasets = REPORT_FIRST_SALES_DATASETS if report_first else ORDER_SALES_DATASETS
    period = clamp_period(
        get_sales_date_range(warehouse) if report_first else loaded_days(warehouse),
        date_from,
        date_to,
    )
    sections = {
        "headline": compute_headline_metrics(warehouse, {"period": period}, datasets),
        "rankings": build_revenue_rankings(warehouse, period, datasets),
        "late_branches": late_branches(warehouse, period),
    }
    if report_first:
        sections["departments"] = compute_department_metrics(
            warehouse, {"period": period}
        )
    return sections


def get_sales_date_range(warehouse: Warehouse) -> DateWindow:
    """Return the range from the earliest to the latest date with sales in either source."""
    if warehouse.is_written(COMBINED_SALES.table):
        return warehouse.span(COMBINED_SALES.table) or loaded_days(warehouse)
    return DateWindow.spanning(
        COMBINED_SALES.rows(warehouse), "business_date"
    ) or loaded_days(warehouse)


def compute_department_metrics(
    warehouse: Warehouse, periods: Mapping[str, DateWindow]
) -> DataFrame:
    """Aggregate report-first sales by named period and department. Period totals have a null department code."""
    reported_revenue = money_sum(
        f"IF(source_system = {literal(REPORT_SYSTEM)}, net_revenue, 0)"
    )
    agg_exprs = named(**_SALES_AGGS, report_net_revenue=reported_revenue)
    sales_df = _assign_periods(
        COMBINED_SALES.rows(warehouse, bounding_window(periods.values())), periods
    )
    grouped = sales_df.groupingSets(
        [["range_name", "department_code"], ["range_name"]],
        "range_name",
        "department_code",
    )
    return _explode_periods(warehouse.spark.range(1).select(), periods).join(
        grouped.agg(*agg_exprs), "range_name", "left"
    )


def compute_headline_metrics(
    warehouse: Warehouse,
    periods: Mapping[str, DateWindow],
    datasets: SalesDatasets = ORDER_SALES_DATASETS,
) -> DataFrame:
    """Compute sales and customer metrics for all named periods in a single pass.

    Customer metrics are null unless the period falls within the date range of known customers' orders.
    """
    daily_sales_df = _assign_periods(
        datasets.sales.rows(warehouse, window=bounding_window(periods.values())),
        periods,
    )
    sales_df = daily_sales_df.groupBy("range_name").agg(*named(**_SALES_AGGS))
    periods_df = _explode_periods(warehouse.spark.range(1).select(), periods)
    joined_df = periods_df.join(sales_df, "range_name", "left").join(
        _compute_customer_metrics(warehouse, periods), "range_name", "left"
    )
    is_covered = "date_from >= known_from AND date_to <= known_to"
    count_columns = ("customers", "new_customers", "repeat_customers")
    covered_counts = {name: f"IF({is_covered}, {name}, NULL)" for name in count_columns}
    return joined_df.select(*periods_df.columns, *_SALES_AGGS, *named(**covered_counts))


def _explode_periods(df: DataFrame, periods: Mapping[str, DateWindow]) -> DataFrame:
    period_structs = (
        struct_of(
            range_name=literal(name),
            date_from=literal(period.start),
            date_to=literal(period.end),
        )
        for name, period in periods.items()
    )
    return df.selectExpr(*df.columns, f"inline(array({', '.join(period_structs)}))")


def _assign_periods(df: DataFrame, periods: Mapping[str, DateWindow]) -> DataFrame:
    return _explode_periods(df, periods).filter(
        "business_date BETWEEN date_from AND date_to"
    )


def _compute_customer_metrics(
    warehouse: Warehouse, periods: Mapping[str, DateWindow]
) -> DataFrame:
    """Count customers per period: new if it contains their first order, repeat if it contains any later order."""
    known_customers_df = warehouse.read(CUSTOMERS).select("customer_id")
    count_exprs = {
        "customers": "count_if(orders > 0)",
        "new_customers": "count_if(is_new)",
        "repeat_customers": "count_if(orders > CAST(is_new AS int))",
    }
    if warehouse.is_written(CUSTOMER_ORDERS.table):
        visits_df = _get_visits_from_mart(warehouse, known_customers_df, periods)
    else:
        visits_df = _get_visits_from_orders(warehouse, known_customers_df, periods)
    return visits_df.groupBy("range_name").agg(
        *named(**count_exprs, known_from="min(first)", known_to="max(last)")
    )


def _get_visits_from_mart(
    warehouse: Warehouse,
    known_customers_df: DataFrame,
    periods: Mapping[str, DateWindow],
) -> DataFrame:
    """Count orders per customer and period from the materialized mart.

    The mart flags first orders, so only the requested periods and its first and last dates are read,
    provided both dates have orders from known customers.
    """

    def read_known_orders(dates: DateSelection) -> DataFrame:
        return warehouse.read(CUSTOMER_ORDERS.table, dates).join(
            known_customers_df, "customer_id", "left_semi"
        )

    date_range = warehouse.span(CUSTOMER_ORDERS.table)
    if (
        date_range
        and DateWindow.spanning(
            read_known_orders(DateSet(frozenset((date_range.start, date_range.end)))),
            "business_date",
        )
        != date_range
    ):
        date_range = DateWindow.spanning(read_known_orders(date_range), "business_date")
    date_bounds = named(
        first=f"date({literal(date_range and date_range.start)})",
        last=f"date({literal(date_range and date_range.end)})",
    )
    orders_df = _assign_periods(
        warehouse.read(CUSTOMER_ORDERS.table, bounding_window(periods.values())),
        periods,
    )
    visits_df = orders_df.groupBy("range_name", "customer_id").agg(
        *named(orders="count(*)", is_new="any(is_first_order)")
    )
    return union_all(
        [
            visits_df.join(known_customers_df, "customer_id"),
            _explode_periods(warehouse.spark.range(1).select(*date_bounds), periods),
        ]
    )


def _get_visits_from_orders(
    warehouse: Warehouse,
    known_customers_df: DataFrame,
    periods: Mapping[str, DateWindow],
) -> DataFrame:
    visit_structs = (
        struct_of(
            range_name=literal(name),
            orders=f"count_if({period.covers('business_date')})",
            is_new=period.covers("min(business_date)"),
        )
        for name, period in periods.items()
    )
    return (
        read_identified_orders(warehouse)
        .groupBy("customer_id")
        .agg(
            *named(
                first="min(business_date)",
                last="max(business_date)",
                visits=f"array({', '.join(visit_structs)})",
            )
        )
        .join(known_customers_df, "customer_id")
        .selectExpr("first", "last", "inline_outer(visits)")
    )


def build_revenue_rankings(
    warehouse: Warehouse,
    period: DateWindow,
    datasets: SalesDatasets = ORDER_SALES_DATASETS,
) -> DataFrame:
    """Rank all branches and the top categories, products and payment types by amount."""
    products_df = datasets.products.rows(warehouse, window=period)
    category_expr = default_if_empty("category_name", NO_CATEGORY)
    branches_df = _aggregate_widget(
        "branches",
        datasets.sales.rows(warehouse, window=period),
        "organization_name",
        "orders_count",
    )
    top_n_inputs = (
        _aggregate_widget("categories", products_df, category_expr, "items_qty"),
        _aggregate_widget(
            "products", products_df, "product_name", "items_qty", sublabel=category_expr
        ),
        _aggregate_widget(
            "payments",
            REPORTED_PAYMENTS.rows(warehouse, period),
            "payment_type",
            "orders_count",
            "payment_sum",
        ),
    )
    sort_order = [desc("amount"), asc("label"), asc("sublabel")]
    # This single window partition is bounded by the branch dimension: it has one row per branch name.
    ranked_df = branches_df.withColumn(
        "position", row_number().over(Window.partitionBy("widget").orderBy(*sort_order))
    )
    widgets_df = union_all(
        [ranked_df, *(take_top_n(df, sort_order, WIDGET_ROWS) for df in top_n_inputs)]
    )
    return widgets_df.select(
        "widget", "position", "label", "sublabel", "amount", "volume"
    )


def _aggregate_widget(
    name: str,
    df: DataFrame,
    label: str,
    volume_col: str,
    amount_col: str = "net_revenue",
    sublabel: str = "string(NULL)",
) -> DataFrame:
    labelled_df = df.select(
        amount_col,
        volume_col,
        *named(widget=literal(name), label=label, sublabel=sublabel),
    )
    agg_exprs = named(amount=money_sum(amount_col), volume=quantity_sum(volume_col))
    return labelled_df.groupBy("widget", "label", "sublabel").agg(*agg_exprs)


def late_branches(warehouse: Warehouse, period: DateWindow) -> DataFrame:
    """Return the branches with the highest late delivery rate.

    ``avg_delivery_minutes`` is the unweighted mean of the per-zone daily means, matching the
    daily mart; ``weighted_delivery_minutes`` weights every delivery equally.
    """
    zone_daily_df = (
        warehouse.read(DELIVERIES, period)
        .groupBy(*BRANCH_DAY_KEY, "delivery_zone")
        .agg(
            *named(
                runs="count(*)",
                late="count_if(is_late)",
                minutes="sum(delivery_minutes)",
                timed="count(delivery_minutes)",
            )
        )
    )
    agg_exprs = {
        "deliveries": "sum(runs)",
        "late_deliveries": "sum(late)",
        "late_rate": zero_if_null(share_of("sum(late)", "sum(runs)")),
        "avg_delivery_minutes": mean(money_per_unit("minutes", "timed")),
        "weighted_delivery_minutes": money_per_unit("sum(minutes)", "sum(timed)"),
    }
    branches_df = (
        with_branch_name(zone_daily_df, warehouse)
        .groupBy("organization_name")
        .agg(*named(**agg_exprs))
    )
    ranked_df = take_top_n(
        branches_df, [desc("late_rate"), asc("organization_name")], WIDGET_ROWS
    )
    return ranked_df.select("organization_name", "position", *agg_exprs)
