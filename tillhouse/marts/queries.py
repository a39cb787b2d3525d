"""Job entry points. Each builds a mart from a source directory in a temporary warehouse and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import customers, deductions, delivery, report_first, sales, today
from tillhouse.marts.clock import get_trailing_window
from tillhouse.marts.mart import UPDATED_AT_AGG, Mart, refresh_in_temp_warehouse
from tillhouse.sources.warehouse import Warehouse


def customer_order_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's orders numbered chronologically, with the days since the previous order."""
    return refresh_in_temp_warehouse(spark, sf_dir, customers.CUSTOMER_ORDERS).select(
        "order_id",
        "customer_id",
        "organization_id",
        "business_date",
        "order_source",
        "net_revenue",
        "order_number_by_customer",
        "days_since_previous_order",
        "is_first_order",
        "is_repeat_order",
    )


def mart_customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lifetime metrics and recency for customers with at least one order."""
    return refresh_in_temp_warehouse(spark, sf_dir, customers.CUSTOMER_SUMMARY)


def mart_customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly retention cohorts by order source."""
    return refresh_in_temp_warehouse(spark, sf_dir, customers.CUSTOMER_RETENTION)


def mart_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily sales by branch and order source."""
    return refresh_in_temp_warehouse(spark, sf_dir, sales.DAILY_SALES)


def mart_branch_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily KPIs by branch."""
    return refresh_in_temp_warehouse(spark, sf_dir, sales.BRANCH_KPI)


def mart_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily product sales by branch."""
    return refresh_in_temp_warehouse(spark, sf_dir, sales.PRODUCT_SALES)


def mart_delivery_sla(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily delivery metrics by branch and zone."""
    return refresh_in_temp_warehouse(spark, sf_dir, delivery.DELIVERY_SLA)


def mart_delivery_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly delivery metrics by branch and grid cell."""
    return refresh_in_temp_warehouse(spark, sf_dir, delivery.DELIVERY_MAP)


def mart_payment_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily payments by branch and payment class: cash, card, online, aggregator or bonus."""
    return refresh_in_temp_warehouse(spark, sf_dir, sales.PAYMENT_MIX)


def mart_discount_promo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily usage of each discount by branch."""
    return refresh_in_temp_warehouse(spark, sf_dir, deductions.DISCOUNT_PROMO)


def mart_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily losses by branch, type and reason."""
    return refresh_in_temp_warehouse(spark, sf_dir, deductions.DAILY_LOSSES)


def mart_today_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return today's sales by hour, branch and order source."""
    return _run_today_mart(spark, sf_dir, today.TODAY_SALES)


def mart_today_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return today's delivery metrics by branch and status."""
    return _run_today_mart(spark, sf_dir, today.TODAY_DELIVERY)


def mart_today_branch_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status and health score of each branch with orders today."""
    return _run_today_mart(spark, sf_dir, today.TODAY_BRANCH_STATUS)


def mart_today_stoplists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stop-list entries that are active or ended today."""
    return refresh_in_temp_warehouse(spark, sf_dir, today.TODAY_STOPS)


def daily_sales_report_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily sales, preferring reports over orders per department and day to avoid double counting."""
    return _run_combined_mart(spark, sf_dir, report_first.COMBINED_SALES)


def product_sales_report_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily product sales from back-office reports, falling back to order items."""
    return _run_combined_mart(spark, sf_dir, report_first.COMBINED_PRODUCT_SALES)


def discount_promo_report_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily discounts from back-office reports, falling back to order discounts."""
    return _run_combined_mart(spark, sf_dir, report_first.COMBINED_DISCOUNTS)


def _run_combined_mart(spark: SparkSession, source_dir: str, mart: Mart) -> DataFrame:
    warehouse = Warehouse.temporary(spark, source_dir)
    report_first.load_and_combine(warehouse, mart)
    return warehouse.read(mart.table).drop(*UPDATED_AT_AGG)


def _run_today_mart(spark: SparkSession, source_dir: str, mart: Mart) -> DataFrame:
    warehouse = Warehouse.temporary(spark, source_dir)
    mart.refresh(warehouse, get_trailing_window(warehouse, 1))
    return warehouse.read(mart.table).drop(*UPDATED_AT_AGG)
