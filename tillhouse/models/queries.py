"""Entry points that train and apply each model on a directory of tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.date_ranges import DateWindow
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.models.anomalies import score_branch_anomalies
from tillhouse.models.forecast import backtest
from tillhouse.models.late_delivery_cost import compute_late_delivery_losses
from tillhouse.models.recommendations import get_purchases, recommend_products
from tillhouse.models.repeat_chance import score_holdout
from tillhouse.sources.warehouse import Warehouse

HOLDOUT_DAYS = 28


def forecast_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's forecast, actual and naive baseline revenue for the last two full weeks."""
    return backtest(Warehouse.temporary(spark, data_dir))


def recommend_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not bought, holding out the last four weeks from training."""
    warehouse = Warehouse.temporary(spark, data_dir)
    training_window = DateWindow(
        end=get_latest_order_date(warehouse) - timedelta(days=HOLDOUT_DAYS)
    )
    return recommend_products(get_purchases(warehouse, training_window))


def predict_repeat_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day repeat purchase probability for recent delivered orders with a known outcome."""
    return score_holdout(Warehouse.temporary(spark, data_dir))


def detect_branch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each branch's daily orders, revenue, average check, refunds and lateness against its baseline."""
    return score_branch_anomalies(Warehouse.temporary(spark, data_dir))


def estimate_late_delivery_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the future revenue each branch loses to late deliveries."""
    return compute_late_delivery_losses(Warehouse.temporary(spark, data_dir))
