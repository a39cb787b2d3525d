"""Streaming summary tables built from the latest version of each order.

An updated order must be retracted from its previous hour, day or status, which a running sum cannot
do. Each micro-batch is upserted into a narrow state table with one row per order, and the summaries
are recomputed for both the current and previous dates of the orders in the batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import share_of
from tillhouse.functions.sql import named, is_in
from tillhouse.functions.times import elapsed_micros
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.polls import normalize_order_polls
from tillhouse.ingest.quarantine import validate_and_load
from tillhouse.marts.mart import BRANCH_DAY_KEY
from tillhouse.marts.today import HOURLY_KEY, hourly_sales
from tillhouse.operators.merge import record_version_expr, upsert
from tillhouse.sources.tables import API_POLLS, Table, daily_table, fact_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

_TRACKED_COLUMNS = (
    "order_id",
    *BRANCH_DAY_KEY,
    "order_source",
    "opened_at",
    "closed_at",
    "net_revenue",
    "discount_sum",
    "delivery_status",
    "is_late",
    "is_active",
)


@dataclass(frozen=True)
class SummaryTable:
    """A date-partitioned summary table and the aggregation that builds it from live orders."""

    table: Table
    summarize: Callable[[DataFrame], DataFrame]


def delivery_statuses(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, lateness and mean open-to-close duration by day, branch and delivery status."""
    duration_micros = (
        f"CAST({elapsed_micros('opened_at', 'closed_at')} AS decimal(20,0))"
    )
    return orders.groupBy(*BRANCH_DAY_KEY, "delivery_status").agg(
        *named(
            delivery_orders="count(*)",
            late_orders="count_if(is_late)",
            late_rate=share_of("count_if(is_late)", "count(*)"),
            active_deliveries="count_if(is_active)",
            avg_delivery_minutes=f"try_divide(CAST(sum({duration_micros}) AS double), count({duration_micros}) * 60e6)",
        )
    )


HOURLY_SALES = SummaryTable(
    Table("live_hourly_sales", HOURLY_KEY, "business_date"), hourly_sales
)
DELIVERY_STATUS = SummaryTable(
    daily_table("live_delivery_status", "organization_id", "delivery_status"),
    delivery_statuses,
)


def build_order_summary_job(name: str, *summaries: SummaryTable) -> StreamJob:
    """Build a streaming job that maintains the given summaries from a shared order state table called ``name``."""
    state_table = fact_table(name, "order_id")

    def update_summaries(warehouse: Warehouse, order_versions_df: DataFrame) -> None:
        updates_df = order_versions_df.select(
            *_TRACKED_COLUMNS,
            *named(updated_at="fetched_at", age=record_version_expr("position")),
        )
        affected_dates = upsert(warehouse, state_table, updates_df)
        orders_df = warehouse.read(state_table, affected_dates)
        warehouse.together(
            partial(
                warehouse.replace,
                summary.table,
                summary.summarize(orders_df),
                affected_dates,
            )
            for summary in summaries
        )

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        validate_and_load(
            warehouse, normalize_order_polls(batch_df), ORDER_FEED, [update_summaries]
        )

    return StreamJob(
        name, API_POLLS, process_batch, is_in("dataset", ORDER_FEED.datasets)
    )


LIVE_ORDERS = build_order_summary_job("live_orders", HOURLY_SALES, DELIVERY_STATUS)
