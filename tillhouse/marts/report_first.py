"""Marts covering all sales channels, where back-office reports take precedence over order data.

Reports also include dine-in sales. To avoid double counting, a department-day with any report rows uses
only the report; all others fall back to order data. Each source is stored in a separate mart,
so a refresh from order data can never overwrite a reported day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    to_money,
    money_per_unit,
    money_sum,
    money_sums,
    zero_if_null,
    quantity_sum,
    share_of,
)
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.ingest.polls import ORDER_SYSTEM, REPORT_SYSTEM, read_polls
from tillhouse.ingest.report_marts import (
    REPORTED_DAILY_SALES,
    REPORTED_DISCOUNTS,
    REPORTED_PRODUCT_SALES,
)
from tillhouse.marts.deductions import get_order_revenue
from tillhouse.marts.departments import DEPARTMENT_DAY_KEY, with_department_code
from tillhouse.marts.mart import UPDATED_AT_AGG, Mart, with_catalog_names
from tillhouse.marts.sales import LINE_AMOUNTS, ORDER_AMOUNTS, order_totals
from tillhouse.operators.relations import split_by_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DISCOUNTS, ORDER_ITEMS, Table, daily_table
from tillhouse.sources.warehouse import Warehouse

_MartBuilder = Callable[[Warehouse, DateWindow], DataFrame]

_SALES_TABLE = daily_table("mart_combined_sales", "department_code", "order_source")
_PRODUCTS_TABLE = daily_table(
    "mart_combined_product_sales", "department_code", "product_id"
)
_DISCOUNTS_TABLE = daily_table(
    "mart_combined_discounts", "department_code", "discount_name", "discount_type"
)


def _make_combined_mart(
    table: Table, build_from_reports: _MartBuilder, build_from_orders: _MartBuilder
) -> Mart:
    order_mart = Mart(
        replace(table, name=table.name.replace("combined", "department_order")),
        build_from_orders,
    )

    def with_source_system(df: DataFrame, source_system: str) -> DataFrame:
        value_cols = (column for column in df.columns if column not in table.key)
        return df.select(
            *table.key, *named(source_system=literal(source_system)), *value_cols
        )

    def build(warehouse: Warehouse, window: DateWindow) -> DataFrame:
        report_df = build_from_reports(warehouse, window)
        reported_keys_df = report_df.select(*DEPARTMENT_DAY_KEY).distinct()
        if warehouse.is_written(order_mart.table):
            # Materialize the keys so Spark knows their size and can broadcast them instead of shuffling the order mart.
            reported_keys_df = materialize(
                reported_keys_df.sortWithinPartitions(*DEPARTMENT_DAY_KEY)
            )
        unreported_df = order_mart.rows(warehouse, window).join(
            reported_keys_df, list(DEPARTMENT_DAY_KEY), "left_anti"
        )
        return with_source_system(report_df, REPORT_SYSTEM).unionByName(
            with_source_system(unreported_df, ORDER_SYSTEM)
        )

    return Mart(table, build, after=(order_mart,))


def _aggregate_sales(df: DataFrame) -> DataFrame:
    agg_exprs = named(
        orders_count="sum(orders_count)", **money_sums(*ORDER_AMOUNTS), **UPDATED_AT_AGG
    )
    return df.groupBy(*_SALES_TABLE.key).agg(*agg_exprs)


def _build_sales_from_reports(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    return _aggregate_sales(REPORTED_DAILY_SALES.rows(warehouse, window))


def _build_sales_from_orders(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    return _aggregate_sales(
        with_department_code(order_totals(warehouse, window), warehouse)
    )


def _select_product_metrics(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(
        *_PRODUCTS_TABLE.key,
        "product_name",
        "category_name",
        "orders_count",
        "items_qty",
        *LINE_AMOUNTS,
        *named(
            profit_sum=to_money("net_revenue - cost_sum"),
            food_cost_percent=zero_if_null(share_of("cost_sum", "net_revenue")),
            avg_price=zero_if_null(money_per_unit("net_revenue", "items_qty")),
        ),
        *UPDATED_AT_AGG,
    )


def _aggregate_products(df: DataFrame, **agg_exprs: str) -> DataFrame:
    return df.groupBy(*_PRODUCTS_TABLE.key).agg(
        *named(**agg_exprs, **money_sums(*LINE_AMOUNTS), **UPDATED_AT_AGG)
    )


def _build_products_from_reports(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Build product sales by department code from the report.

    Report rows are keyed by department name, so only department-days with multiple names need re-aggregation.
    """
    report_df = REPORTED_PRODUCT_SALES.aged_rows(warehouse, window)
    if not warehouse.is_written(REPORTED_PRODUCT_SALES.table):
        return _aggregate_across_department_names(report_df)
    name_counts_df = report_df.groupBy(*DEPARTMENT_DAY_KEY).agg(
        *named(names="count(DISTINCT department_name)")
    )
    multi_name_df, single_name_df = split_by_keys(
        report_df, name_counts_df.filter("names > 1"), DEPARTMENT_DAY_KEY
    )
    return _aggregate_across_department_names(multi_name_df).unionByName(
        _select_product_metrics(single_name_df)
    )


def _aggregate_across_department_names(df: DataFrame) -> DataFrame:
    totals_df = _aggregate_products(
        df,
        orders_count="sum(orders_count)",
        items_qty=quantity_sum("items_qty"),
        product_name="max_by(product_name, age)",
        category_name="max_by(category_name, age)",
    )
    return _select_product_metrics(totals_df)


def _build_products_from_orders(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate order items, repartitioning by the grouping key so sums and distinct counts share one shuffle."""
    items_df = with_department_code(
        warehouse.read(ORDER_ITEMS, window), warehouse
    ).repartition(*_PRODUCTS_TABLE.key)
    totals_df = _aggregate_products(
        items_df,
        orders_count="count(DISTINCT order_id)",
        items_qty=quantity_sum("quantity"),
    )
    return _select_product_metrics(with_catalog_names(totals_df, warehouse))


def _aggregate_discounts(df: DataFrame, orders: str, manual: str) -> DataFrame:
    return df.groupBy(*_DISCOUNTS_TABLE.key).agg(
        *named(
            orders_count=orders,
            discount_sum=money_sum("discount_sum"),
            net_revenue=zero_if_null(money_sum("net_revenue")),
            manual_discount_sum=money_sum(manual),
            avg_discount_per_order=zero_if_null(
                money_per_unit(money_sum("discount_sum"), orders)
            ),
            **UPDATED_AT_AGG,
        )
    )


def _build_discounts_from_reports(
    warehouse: Warehouse, window: DateWindow
) -> DataFrame:
    return _aggregate_discounts(
        REPORTED_DISCOUNTS.rows(warehouse, window),
        orders="sum(orders_count)",
        manual="0",
    )


def _build_discounts_from_orders(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Build discount totals, pre-aggregating per order to avoid double counting order revenue."""
    discounts_df = warehouse.read(DISCOUNTS, window)
    agg_exprs = named(
        **money_sums("discount_sum"),
        manual=money_sum("IF(is_manual, discount_sum, 0)"),
        **UPDATED_AT_AGG,
    )
    per_order_df = (
        with_department_code(discounts_df, warehouse)
        .groupBy(*_DISCOUNTS_TABLE.key, "order_id")
        .agg(*agg_exprs)
    )
    joined_df = per_order_df.join(
        get_order_revenue(warehouse, discounts_df, window), "order_id", "left"
    )
    return _aggregate_discounts(joined_df, orders="count(*)", manual="manual")


COMBINED_SALES = _make_combined_mart(
    _SALES_TABLE, _build_sales_from_reports, _build_sales_from_orders
)
COMBINED_PRODUCT_SALES = _make_combined_mart(
    _PRODUCTS_TABLE, _build_products_from_reports, _build_products_from_orders
)
COMBINED_DISCOUNTS = _make_combined_mart(
    _DISCOUNTS_TABLE, _build_discounts_from_reports, _build_discounts_from_orders
)

# Maps each combined mart to the report that takes precedence in it.
COMBINED_MARTS = {
    COMBINED_SALES: REPORTED_DAILY_SALES,
    COMBINED_PRODUCT_SALES: REPORTED_PRODUCT_SALES,
    COMBINED_DISCOUNTS: REPORTED_DISCOUNTS,
}


def load_and_combine(warehouse: Warehouse, mart: Mart) -> None:
    """Load a combined mart's source report and refresh the mart in one transaction."""
    report_mart = COMBINED_MARTS[mart]
    with warehouse.transaction():
        report_mart(warehouse, report_mart.feed.parse(read_polls(warehouse)))
        mart.refresh(warehouse)
