"""Queries that replay each streaming job over a table directory into a temporary warehouse and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest.landing import get_payload_versions
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.delivery_alerts import ALERTS, DELIVERY_ALERTS
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.live_orders import (
    DELIVERY_STATUS,
    HOURLY_SALES,
    build_order_summary_job,
)
from tillhouse.streaming.raw_landing import RAW_LANDING
from tillhouse.streaming.stop_intervals import INTERVALS, STOP_INTERVALS


def stream_raw_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct payload per request, with its occurrence count and a latest-version flag."""
    versions = get_payload_versions(_replay_job(spark, sf_dir, RAW_LANDING))
    return versions.select(
        "first_poll_id",
        "request_key",
        "first_seen_at",
        "last_seen_at",
        "seen_count",
        "is_latest",
    )


def stream_hourly_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly sales, applying resent or updated orders without double counting."""
    warehouse = _replay_job(
        spark, sf_dir, build_order_summary_job("live_orders", HOURLY_SALES)
    )
    return warehouse.read(HOURLY_SALES.table).drop("updated_at")


def stream_delivery_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deliveries aggregated by branch and status, using each order's latest status."""
    return _replay_job(
        spark, sf_dir, build_order_summary_job("live_orders", DELIVERY_STATUS)
    ).read(DELIVERY_STATUS.table)


def stream_stop_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals during which each product was on a branch's stop list."""
    return (
        _replay_job(spark, sf_dir, STOP_INTERVALS)
        .read(INTERVALS)
        .drop("first_snapshot", "ended_on")
    )


def stream_delivery_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the branch-days whose late rate or 90th percentile delivery time breaches its alert threshold."""
    return _replay_job(spark, sf_dir, DELIVERY_ALERTS).read(ALERTS)


def _replay_job(spark: SparkSession, source_dir: str, job: StreamJob) -> Warehouse:
    warehouse = Warehouse.temporary(spark, source_dir, period="month")
    job.replay(warehouse)
    return warehouse
