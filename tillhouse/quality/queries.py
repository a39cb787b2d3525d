"""Data quality jobs over a directory of tables. All writes go to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.polls import read_polls
from tillhouse.ingest.report_marts import REPORTED_DAILY_SALES
from tillhouse.marts.mart import refresh_in_temp_warehouse
from tillhouse.quality.checksums import CHECKSUMS, record_checksums
from tillhouse.quality.completeness import compute_freshness, missing_days
from tillhouse.quality.duplicates import check_key_uniqueness, check_reload_idempotency
from tillhouse.quality.load_monitor import LOAD_STATUS, monitor_loads
from tillhouse.quality.reconciliation import SOURCE_RECONCILIATION, reconcile_payments
from tillhouse.sources.warehouse import Warehouse


def find_missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date gaps in the daily report history, overall and for each department code."""
    return missing_days(
        REPORTED_DAILY_SALES.feed.parse(read_polls(Warehouse.temporary(spark, sf_dir)))
    )


def data_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return data freshness for each fact table and branch."""
    return compute_freshness(Warehouse.temporary(spark, sf_dir))


def monitor_last_good_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last attempt, last successful poll and subsequent failure count per source, dataset and branch."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    monitor_loads(warehouse)
    return warehouse.read(LOAD_STATUS)


def reconcile_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily net revenue between orders and back-office reports, flagging differences above 1% of gross."""
    return refresh_in_temp_warehouse(spark, sf_dir, SOURCE_RECONCILIATION)


def payments_vs_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile payments against net revenue for each day and branch."""
    return reconcile_payments(Warehouse.temporary(spark, sf_dir))


def check_duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate IDs and business keys duplicated under different IDs."""
    return check_key_uniqueness(Warehouse.temporary(spark, sf_dir))


def check_reload_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per day and branch, whether a load changes the totals and whether reloading is idempotent."""
    return check_reload_idempotency(Warehouse.temporary(spark, sf_dir))


def load_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record and return audit checksums for orders and line items, by day and branch."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    record_checksums(warehouse)
    return warehouse.read(CHECKSUMS.table)
