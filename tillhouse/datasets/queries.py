"""Dataset jobs. Each reads a directory of tables, publishes to a temporary warehouse and returns the result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import analysis, presets
from tillhouse.datasets.customer_products import (
    CUSTOMER_PRODUCTS,
    CUSTOMER_SEGMENTS,
    PURCHASE_KEY,
)
from tillhouse.datasets.dataset import Dataset
from tillhouse.datasets.presets import ORDER_PRESETS
from tillhouse.datasets.views import CUSTOMER_DIRECTORY
from tillhouse.functions.sql import literal, named
from tillhouse.operators.relations import union_all
from tillhouse.sources.warehouse import Warehouse

_CALENDAR_COLUMNS = ("business_date", "week_start", "month_start", "iso_weekday")
_ORDER_CONTEXT_COLUMNS = (
    "order_id",
    *_CALENDAR_COLUMNS,
    "organization_name",
    "customer_id",
    "phone_hash",
    "order_source",
    "order_type",
    "order_status",
)


def dataset_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per order, with its payments, discounts and latest delivery."""
    columns = (
        "order_id",
        *_CALENDAR_COLUMNS,
        "open_hour",
        "organization_name",
        "phone_hash",
        "order_source",
        "status",
        "is_cancelled",
        "gross_revenue",
        "discount_sum",
        "net_revenue",
        "payment_sum",
        "payment_types",
        "payment_groups",
        "item_discount_sum",
        "has_manual_discount",
        "discount_names",
        "delivery_zone",
        "delivery_status",
        "delivery_minutes",
        "courier_name",
        "is_late",
        "is_active_delivery",
    )
    return _publish_and_read(spark, sf_dir, analysis.ORDERS, columns)


def dataset_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per order line, with order, customer and product attributes, profit and margin."""
    columns = (
        "order_item_id",
        "order_id",
        *_CALENDAR_COLUMNS,
        "open_hour",
        "organization_name",
        "customer_id",
        "phone_hash",
        "order_source",
        "order_status",
        "is_cancelled",
        "product_id",
        "product_name",
        "category_name",
        "quantity",
        "net_revenue",
        "cost_sum",
        "profit_sum",
        "margin_rate",
        "is_deleted",
        "is_modifier",
    )
    return _publish_and_read(spark, sf_dir, analysis.PRODUCTS, columns)


def dataset_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per payment, with its order's attributes."""
    payment_columns = (
        "payment_type",
        "payment_group",
        "payment_sum",
        "is_prepay",
        "is_external",
    )
    return _publish_and_read(
        spark,
        sf_dir,
        analysis.PAYMENTS,
        ("payment_id", *_ORDER_CONTEXT_COLUMNS, *payment_columns),
    )


def dataset_discounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per discount, with its order's attributes."""
    discount_columns = ("discount_name", "discount_type", "discount_sum", "is_manual")
    return _publish_and_read(
        spark,
        sf_dir,
        analysis.DISCOUNTS,
        ("discount_id", *_ORDER_CONTEXT_COLUMNS, *discount_columns),
    )


def dataset_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per delivery, with its order's attributes."""
    delivery_columns = (
        "delivery_zone",
        "delivery_status",
        "delivery_minutes",
        "delay_minutes",
        "cooking_minutes",
        "courier_waiting_minutes",
        "is_late",
        "is_active",
        "courier_name",
        "latitude",
        "longitude",
    )
    return _publish_and_read(
        spark,
        sf_dir,
        analysis.DELIVERY,
        ("delivery_id", *_ORDER_CONTEXT_COLUMNS, *delivery_columns),
    )


def dataset_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per loss event, with its order's attributes."""
    operation_columns = (
        "operation_type",
        "operation_reason",
        "operation_sum",
        "employee_id",
        "operation_comment",
    )
    return _publish_and_read(
        spark,
        sf_dir,
        analysis.OPERATIONS,
        ("operation_id", *_ORDER_CONTEXT_COLUMNS, *operation_columns),
    )


def dataset_customer_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per customer who has ordered, with their attributes and lifetime metrics."""
    return _publish_and_read(spark, sf_dir, CUSTOMER_DIRECTORY).drop("updated_at")


def dataset_customer_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per customer order, with its sequence number and the customer's lifetime metrics."""
    columns = (
        "order_id",
        "customer_id",
        "business_date",
        "organization_name",
        "order_source",
        "is_cancelled",
        "net_revenue",
        "phone_hash",
        "gender",
        "customer_type",
        "in_blacklist",
        "order_number_by_customer",
        "days_since_previous_order",
        "customer_orders_lifetime",
        "customer_revenue_lifetime",
        "customer_avg_check_lifetime",
        "last_order_date",
        "days_since_last_order",
    )
    return _publish_and_read(spark, sf_dir, analysis.CUSTOMERS, columns)


def dataset_customer_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per customer and purchased product, with lifetime metrics."""
    columns = (
        *PURCHASE_KEY,
        "phone_hash",
        "product_orders_lifetime",
        "items_qty_lifetime",
        "product_revenue_lifetime",
        "first_product_order_date",
        "last_product_order_date",
        "customer_orders_lifetime",
        "customer_revenue_lifetime",
        "customer_last_order_date",
    )
    return _publish_and_read(spark, sf_dir, CUSTOMER_PRODUCTS, columns)


def dataset_customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's lifetime product metrics joined to each of their orders."""
    value_columns = (
        "product_orders_lifetime",
        "product_revenue_lifetime",
        "business_date",
        "period_order_revenue",
    )
    return _publish_and_read(
        spark, sf_dir, CUSTOMER_SEGMENTS, (*CUSTOMER_SEGMENTS.table.key, *value_columns)
    )


def preset_revenue_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of the revenue presets: grand total, by day and branch name, and by source."""
    summaries = _publish_and_union(
        spark,
        sf_dir,
        ORDER_PRESETS.kpi_summary,
        ORDER_PRESETS.branch_daily,
        ORDER_PRESETS.revenue_by_source,
    )
    label = named(label="coalesce(organization_name, order_source)")
    return summaries.select(
        "preset", "business_date", *label, *presets.REVENUE_MEASURES
    )


def preset_product_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of the product presets: all-time and daily sales by product name."""
    summaries = _publish_and_union(
        spark, sf_dir, ORDER_PRESETS.top_products, ORDER_PRESETS.product_daily
    )
    return summaries.select(
        "preset", *ORDER_PRESETS.product_daily.table.key, *presets.PRODUCT_MEASURES
    )


def preset_branch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the KPIs and health score per branch and day."""
    return _publish_and_read(spark, sf_dir, presets.BRANCH_HEALTH)


def _publish_and_read(
    spark: SparkSession,
    input_dir: str,
    dataset: Dataset,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, input_dir)
    dataset.publish(warehouse, columns)
    return warehouse.read(dataset.table)


def _publish_and_union(
    spark: SparkSession, input_dir: str, *datasets: Dataset
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, input_dir)
    warehouse.together(partial(dataset.publish, warehouse) for dataset in datasets)
    return union_all(
        warehouse.read(dataset.table).select(
            "*", *named(preset=literal(dataset.table.name.removeprefix("preset_")))
        )
        for dataset in datasets
    )
