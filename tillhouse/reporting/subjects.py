"""Report subject definitions: the allowed dimensions, metrics and filters for each of the nine subjects."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from tillhouse.datasets import analysis
from tillhouse.datasets.books import REPORT_FIRST_SALES_DATASETS
from tillhouse.datasets.dataset import Dataset
from tillhouse.functions.amounts import (
    mean,
    money_per_unit,
    money_sum,
    quantity_sum,
    share_of,
    share_of_sums,
)


@dataclass(frozen=True)
class Metric:
    """An aggregate SQL expression and the dataset columns it depends on."""

    expression: str
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Subject:
    """A dataset and the dimensions, filters and metrics a request may use. The first metric is the default."""

    dataset: Dataset
    dimensions: tuple[str, ...]
    filters: tuple[str, ...]
    metrics: Mapping[str, Metric]


def _make_subject(
    dataset: Dataset,
    attributes: tuple[str, ...],
    *,
    hourly: bool = False,
    by_customer: bool = False,
    **metrics: Metric,
) -> Subject:
    """Build a subject whose attributes serve as both dimensions and filters.

    Time buckets are dimensions only, and customer identifiers are filters only.
    """
    shared_columns = ("business_date", "organization_name", *attributes)
    time_dimensions = (
        "week_start",
        "month_start",
        "iso_weekday",
        *(("open_hour",) if hourly else ()),
    )
    customer_filters = ("customer_id", "phone_hash") if by_customer else ()
    return Subject(
        dataset,
        shared_columns + time_dimensions,
        shared_columns + customer_filters,
        metrics,
    )


def _money_metrics(*columns: str) -> dict[str, Metric]:
    return {column: Metric(money_sum(column), (column,)) for column in columns}


def _mean_metric(column: str) -> Metric:
    return Metric(mean(column), (column,))


def _customer_count_metric(flag_column: str) -> Metric:
    return Metric(
        f"count(DISTINCT customer_id) FILTER (WHERE {flag_column})",
        ("customer_id", flag_column),
    )


_ROW_COUNT = Metric("count(*)")
_DISTINCT_ORDERS = Metric("count(DISTINCT order_id)", ("order_id",))
_DISTINCT_CUSTOMERS = Metric("count(DISTINCT customer_id)", ("customer_id",))
_SUMMED_ORDERS = Metric("sum(orders_count)", ("orders_count",))
_AVG_CHECK_FROM_ROWS = Metric(
    money_per_unit(money_sum("net_revenue"), "count(*)"), ("net_revenue",)
)
_AVG_CHECK_FROM_TOTALS = Metric(
    money_per_unit(money_sum("net_revenue"), "sum(orders_count)"),
    ("net_revenue", "orders_count"),
)

SUBJECTS = {
    "sales": _make_subject(
        analysis.SALES,
        ("order_source",),
        orders=_SUMMED_ORDERS,
        **_money_metrics("gross_revenue", "net_revenue", "discount_sum", "refund_sum"),
        items_qty=Metric(quantity_sum("items_qty"), ("items_qty",)),
        avg_check=_AVG_CHECK_FROM_TOTALS,
        discount_share=Metric(
            share_of_sums("discount_sum", "gross_revenue"),
            ("discount_sum", "gross_revenue"),
        ),
    ),
    "orders": _make_subject(
        analysis.ORDERS,
        (
            "order_source",
            "order_type",
            "status",
            "is_delivery",
            "is_cancelled",
            "payment_groups",
            "delivery_status",
        ),
        hourly=True,
        by_customer=True,
        orders=_ROW_COUNT,
        customers=_DISTINCT_CUSTOMERS,
        **_money_metrics("gross_revenue", "net_revenue", "discount_sum"),
        avg_check=_AVG_CHECK_FROM_ROWS,
        **_money_metrics("payment_sum"),
        late_orders=Metric("count_if(is_late)", ("is_late",)),
    ),
    "products": _make_subject(
        analysis.PRODUCTS,
        (
            "order_source",
            "product_name",
            "category_name",
            "size_name",
            "is_delivery",
            "is_modifier",
        ),
        hourly=True,
        by_customer=True,
        item_lines=_ROW_COUNT,
        orders=_DISTINCT_ORDERS,
        customers=_DISTINCT_CUSTOMERS,
        quantity=Metric(quantity_sum("quantity"), ("quantity",)),
        **_money_metrics(
            "gross_revenue", "net_revenue", "discount_sum", "cost_sum", "profit_sum"
        ),
        avg_price=Metric(
            money_per_unit(money_sum("net_revenue"), quantity_sum("quantity")),
            ("net_revenue", "quantity"),
        ),
        margin_rate=Metric(
            share_of_sums("profit_sum", "net_revenue"), ("profit_sum", "net_revenue")
        ),
    ),
    "payments": _make_subject(
        analysis.PAYMENTS,
        ("order_source", "payment_type", "payment_group", "is_external", "is_prepay"),
        payments=_ROW_COUNT,
        orders=_DISTINCT_ORDERS,
        **_money_metrics("payment_sum"),
    ),
    "discounts": _make_subject(
        analysis.DISCOUNTS,
        ("order_source", "discount_name", "discount_type", "is_manual"),
        discount_rows=_ROW_COUNT,
        orders=_DISTINCT_ORDERS,
        **_money_metrics("discount_sum"),
    ),
    "delivery": _make_subject(
        analysis.DELIVERY,
        (
            "order_source",
            "delivery_zone",
            "delivery_status",
            "courier_name",
            "is_late",
            "is_active",
        ),
        deliveries=_ROW_COUNT,
        orders=_DISTINCT_ORDERS,
        late_deliveries=Metric("count_if(is_late)", ("is_late",)),
        late_rate=Metric(share_of("count_if(is_late)", "count(*)"), ("is_late",)),
        avg_delivery_minutes=_mean_metric("delivery_minutes"),
        avg_delay_minutes=_mean_metric("delay_minutes"),
        avg_cooking_minutes=_mean_metric("cooking_minutes"),
    ),
    "customers": _make_subject(
        analysis.CUSTOMERS,
        (
            "order_source",
            "customer_type",
            "gender",
            "is_first_order",
            "is_repeat_order",
            "is_delivery",
        ),
        by_customer=True,
        customers=_DISTINCT_CUSTOMERS,
        orders=_ROW_COUNT,
        **_money_metrics("net_revenue"),
        avg_check=_AVG_CHECK_FROM_ROWS,
        new_customers=_customer_count_metric("is_first_order"),
        repeat_customers=_customer_count_metric("is_repeat_order"),
        avg_lifetime_orders=_mean_metric("customer_orders_lifetime"),
        avg_lifetime_revenue=_mean_metric("customer_revenue_lifetime"),
    ),
    "operations": _make_subject(
        analysis.OPERATIONS,
        (
            "order_source",
            "operation_type",
            "operation_reason",
            "employee_name",
            "employee_role",
        ),
        operations=_ROW_COUNT,
        orders=_DISTINCT_ORDERS,
        **_money_metrics("operation_sum"),
    ),
    "staff": _make_subject(
        analysis.STAFF,
        ("staff_role", "staff_name"),
        orders=_SUMMED_ORDERS,
        **_money_metrics("net_revenue"),
        avg_check=_AVG_CHECK_FROM_TOTALS,
    ),
}

# Subjects that can also be queried from the report-first marts, where the back-office report takes precedence.
REPORT_FIRST_SUBJECTS = {
    "sales": replace(
        SUBJECTS["sales"],
        dataset=REPORT_FIRST_SALES_DATASETS.sales,
        dimensions=(*SUBJECTS["sales"].dimensions, "source_system"),
        metrics={
            name: metric
            for name, metric in SUBJECTS["sales"].metrics.items()
            if name != "items_qty"
        },
    )
}
