"""Incremental backfill of order history, one chunk per call, resuming from a saved cursor."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum, zero_if_null
from tillhouse.functions.date_ranges import (
    ALL_DATES,
    DateWindow,
    DateSelection,
    bounding_window,
)
from tillhouse.functions.sql import literal, named
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.order_facts import ORDER_STEPS
from tillhouse.ingest.polls import POLL_DAY, LoadStep, poll_window_predicate, read_polls
from tillhouse.ingest.quarantine import validate_and_load
from tillhouse.marts.customers import CUSTOMER_ORDERS
from tillhouse.marts.delivery import DELIVERY_SLA
from tillhouse.marts.mart import Mart
from tillhouse.marts.sales import DAILY_SALES
from tillhouse.marts.today import TODAY_MARTS
from tillhouse.operators.merge import get_affected_days
from tillhouse.operators.relations import union_all
from tillhouse.plans.refresh import HISTORY_MARTS, refresh_after_load
from tillhouse.sources.tables import DISCOUNTS, LOSSES, ORDERS, Table
from tillhouse.sources.warehouse import Warehouse

CHUNK_DAYS = 31

# One row per completed chunk. The current cursor is the maximum ``next_cursor``.
PROGRESS_TABLE = Table(
    "etl_order_backfill",
    ("date_from",),
    schema="date_from date, date_to date, next_cursor date, polls bigint, orders_loaded bigint, orders_after bigint",
)
# Snapshot of the marts' daily metrics after each chunk loaded by ``catch_up``.
DAILY_METRICS_TABLE = Table(
    "etl_order_backfill_days",
    ("chunk_index", "business_date"),
    schema="""chunk_index int, business_date date, orders_count bigint, cancelled_orders bigint,
        net_revenue decimal(18,2), new_customers bigint, delivery_orders bigint""",
)


def read_cursor(warehouse: Warehouse) -> date | None:
    """Return the first day not yet loaded, or None if the backfill has not started."""
    return warehouse.read(PROGRESS_TABLE).selectExpr("max(next_cursor)").first()[0]


def backfill_next_chunk(
    warehouse: Warehouse,
    chunk_days: int = CHUNK_DAYS,
    steps: Sequence[LoadStep] = ORDER_STEPS,
    marts: Sequence[Mart] = (),
) -> DateWindow | None:
    """Load the next chunk of order polls and advance the cursor. Return the chunk, or None when done.

    The given marts and all existing ones are refreshed for every affected day, including days outside
    the chunk. Facts, marts and the cursor are committed atomically, so they stay consistent.
    """
    if chunk_days < 1:
        raise ValueError("a chunk must be at least one day long")
    with warehouse.transaction():
        all_polls = read_polls(warehouse).filter(ORDER_FEED.condition)
        poll_window = DateWindow.spanning(all_polls, POLL_DAY)
        cursor = read_cursor(warehouse)
        if poll_window is None or (cursor and cursor > poll_window.end):
            return None
        chunk = DateWindow(cursor or poll_window.start, poll_window.end).chunks(
            chunk_days
        )[0]
        polls = all_polls.filter(poll_window_predicate(chunk))
        counts = {
            "polls": polls.select("poll_id").distinct().count(),
            "orders_loaded": 0,
        }

        def track_loaded_orders(
            warehouse: Warehouse, copies: DataFrame
        ) -> DateWindow | None:
            """Record the distinct order count and return the window covering the orders' discounts and losses.

            The marts also use the orders' revenue on those days, so they need refreshing too.
            """
            counts["orders_loaded"] = copies.select("order_id").distinct().count()
            return bounding_window(
                get_affected_days(warehouse, table, copies, ["order_id"])
                for table in (DISCOUNTS, LOSSES)
            )

        affected = (
            validate_and_load(
                warehouse, polls, ORDER_FEED, [*steps, track_loaded_orders]
            )
            if counts["polls"]
            else []
        )
        affected += [
            ALL_DATES for mart in marts if not warehouse.is_written(mart.table)
        ]
        if window := bounding_window(
            days for days in affected if isinstance(days, DateSelection)
        ):
            refresh_after_load(warehouse, window, marts)
        progress_columns = named(
            date_from=literal(chunk.start),
            date_to=literal(chunk.end),
            next_cursor=literal(chunk.end + timedelta(days=1)),
            **{name: f"bigint({count})" for name, count in counts.items()},
            orders_after="count(*)",
        )
        warehouse.append(
            PROGRESS_TABLE, warehouse.read(ORDERS).select(*progress_columns)
        )
    return chunk


def catch_up(warehouse: Warehouse, chunk_days: int = CHUNK_DAYS) -> None:
    """Load all remaining chunks, refreshing the history and live marts and recording daily metrics after each."""
    for index in count(warehouse.read(PROGRESS_TABLE).count() + 1):
        with warehouse.transaction():
            if not backfill_next_chunk(
                warehouse, chunk_days, marts=(*HISTORY_MARTS, *TODAY_MARTS)
            ):
                return
            warehouse.append(
                DAILY_METRICS_TABLE,
                _compute_daily_metrics(warehouse).select(
                    *named(chunk_index=str(index)), "*"
                ),
            )


def _compute_daily_metrics(warehouse: Warehouse) -> DataFrame:
    mart_columns = {
        DAILY_SALES: ("orders_count", "cancelled_orders", "net_revenue"),
        CUSTOMER_ORDERS: ("is_first_order",),
        DELIVERY_SLA: ("delivery_orders",),
    }
    df = union_all(
        warehouse.read(mart.table).select("business_date", *cols)
        for mart, cols in mart_columns.items()
    )
    aggregations = named(
        orders_count="sum(orders_count)",
        cancelled_orders="sum(cancelled_orders)",
        net_revenue=money_sum("net_revenue"),
        new_customers="count_if(is_first_order)",
        delivery_orders=zero_if_null("sum(delivery_orders)"),
    )
    return df.groupBy("business_date").agg(*aggregations).filter("orders_count > 0")
