"""Entry points that run each analysis on a directory of tables. All writes go to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    customer_value,
    menu,
    operations,
    repeat_orders,
    revenue,
    sketches,
)
from tillhouse.analytics.employee_losses import rank_employees_by_losses
from tillhouse.analytics.identities import link_identities
from tillhouse.ingest.catalog import CATALOG_FEED, CATEGORY_TREE, category_tree_records
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.polls import read_polls
from tillhouse.marts.clock import get_trailing_window
from tillhouse.marts.mart import refresh_in_temp_warehouse
from tillhouse.operators.merge import merge_records
from tillhouse.sources.tables import LOSSES
from tillhouse.sources.warehouse import Warehouse


def revenue_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a gap-filled calendar with daily, trailing and prior-year revenue."""
    return refresh_in_temp_warehouse(spark, sf_dir, revenue.REVENUE_CALENDAR)


def revenue_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare monthly branch revenue month over month and year over year."""
    return revenue.compare_months(Warehouse.temporary(spark, sf_dir))


def branch_period_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each branch's sales in the last four weeks with the preceding four weeks."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    return revenue.compare_periods(warehouse, get_trailing_window(warehouse, 28))


def weekday_hour_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour, for planning staffing and opening hours."""
    return revenue.build_weekly_heatmap(Warehouse.temporary(spark, sf_dir))


def product_abc_xyz(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify products by revenue share and demand variability."""
    return menu.classify_abc_xyz(Warehouse.temporary(spark, sf_dir))


def menu_engineering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's profit and revenue share, for deciding what to promote or drop."""
    return menu.compute_menu_shares(Warehouse.temporary(spark, sf_dir))


def category_tree_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog's category tree with revenue rolled up to every ancestor."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    category_records = category_tree_records(CATALOG_FEED.parse(read_polls(warehouse)))
    return menu.roll_up_category_revenue(
        warehouse, merge_records(category_records, CATEGORY_TREE.key)
    )


def deleted_items_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize deleted order items and their lost revenue by product."""
    return menu.summarize_deleted_items(Warehouse.temporary(spark, sf_dir))


def stop_list_lost_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the revenue lost to each stop from the product's recent sales."""
    return menu.estimate_stop_lost_revenue(Warehouse.temporary(spark, sf_dir))


def courier_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank couriers by punctuality within each branch."""
    return operations.rank_couriers(Warehouse.temporary(spark, sf_dir))


def loss_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate losses by branch, type and reason, with subtotals."""
    return operations.compute_loss_breakdown(Warehouse.temporary(spark, sf_dir))


def employee_manual_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each branch's employees with their names, ranked by the losses they entered."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    return rank_employees_by_losses(
        warehouse.read(LOSSES), ORDER_FEED.parse(read_polls(warehouse))
    )


def discount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days when a branch's discount share is far above its rolling baseline."""
    return operations.score_discount_outliers(Warehouse.temporary(spark, sf_dir))


def today_sales_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return today's alerts for low revenue, high discounts and long-running stops."""
    return refresh_in_temp_warehouse(spark, sf_dir, operations.SALES_ALERTS)


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customer_value.compute_rfm_scores(Warehouse.temporary(spark, sf_dir))


def ltv_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 30-, 60- and 90-day customer lifetime value by acquisition source."""
    return customer_value.compute_ltv_by_acquisition(Warehouse.temporary(spark, sf_dir))


def customer_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize customers and their revenue by gender and age."""
    return customer_value.summarize_demographics(Warehouse.temporary(spark, sf_dir))


def one_time_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers who never placed a second order, for win-back campaigns."""
    return customer_value.find_single_order_customers(
        Warehouse.temporary(spark, sf_dir)
    )


def customer_favorites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's favorite product and category, and typical number of days between orders."""
    return customer_value.compute_customer_favorites(Warehouse.temporary(spark, sf_dir))


def retention_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that orders again within 7, 14 and 30 days."""
    return repeat_orders.compute_second_order_rates(Warehouse.temporary(spark, sf_dir))


def promo_effectiveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each promotion's discount cost, revenue, first orders and repeat rate."""
    return repeat_orders.summarize_promotions(Warehouse.temporary(spark, sf_dir))


def repeat_by_delivery_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the repeat order rate by delivery time bucket."""
    return repeat_orders.compute_repeat_rate_by_delivery_time(
        Warehouse.temporary(spark, sf_dir)
    )


def link_customer_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customer IDs that are linked by shared phone numbers or accounts."""
    return link_identities(
        ORDER_FEED.parse(read_polls(Warehouse.temporary(spark, sf_dir)))
    )


def approx_delivery_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median, 90th and 95th percentile delivery times for coarse-grained groups."""
    return sketches.estimate_delivery_time_percentiles(
        Warehouse.temporary(spark, sf_dir)
    )


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers."""
    return sketches.estimate_active_customers(Warehouse.temporary(spark, sf_dir))
