"""End-to-end jobs over a directory of tables. Each writes to a temporary warehouse and returns rows for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import named
from tillhouse.marts.departments import REPORTED_BRANCH_KPI
from tillhouse.marts.sales import ORDER_TOTALS
from tillhouse.marts.today import LIVE_BOARD, build_today_overview
from tillhouse.plans import order_backfill, publish, refresh, report_backfill, sync
from tillhouse.sources.warehouse import Warehouse


def sync_full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full load, refresh all marts and return the run's counters for each branch."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    sync.sync(warehouse)
    return sync.compute_branch_counters(warehouse)


def sync_reports_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only the reports and return their daily metrics for each department."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    sync.sync(warehouse, sync.SyncOptions.only_reports())
    return warehouse.read(REPORTED_BRANCH_KPI.table)


def sync_live_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the per-minute sync and return today's health metrics and data freshness for each trading branch."""
    warehouse = Warehouse.temporary(spark, sf_dir, period="month")
    today = sync.sync_live(warehouse)
    return warehouse.read(LIVE_BOARD.table, today).select(
        "organization_id",
        "business_date",
        "orders_count",
        "net_revenue",
        "avg_check",
        "delivery_orders",
        "late_orders",
        "late_rate",
        "active_stoplist_items",
        "health_score_today",
        "updated_at",
        "stops_checked_at",
    )


def refresh_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all history marts and return a row count and control total for each."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    refresh.refresh_history(warehouse)
    return refresh.compute_control_totals(warehouse)


def refresh_today_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the live marts and return today's hourly sales with each branch's status."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    return build_today_overview(warehouse, refresh.refresh_today(warehouse)).drop(
        "updated_at"
    )


def backfill_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the full report history in 31-day chunks and return a summary of each chunk."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    report_backfill.backfill_reports(warehouse)
    return report_backfill.read_backfill_summary(warehouse).select(
        *report_backfill.SUMMARY_COLUMNS
    )


def backfill_with_mart_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill orders and refresh the marts chunk by chunk. Return the daily metrics recorded after each chunk."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    order_backfill.catch_up(warehouse)
    return warehouse.read(order_backfill.DAILY_METRICS_TABLE)


def publish_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the nine analysis datasets and return their monthly row counts and control totals."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    publish.publish(warehouse)
    return publish.compute_published_totals(warehouse)
