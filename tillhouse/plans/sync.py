"""The sync pipeline, from polled API responses to refreshed marts.

Each run is one logged transaction, and every step is idempotent. An interrupted run
commits nothing and can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum, zero_if_null
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.ingest.branches import (
    ALL_BRANCHES,
    BRANCH_FEED,
    BranchSelection,
    load_branches,
)
from tillhouse.ingest.catalog import CATALOG_FEED, CATALOG_LOADERS
from tillhouse.ingest.landing import RAW_PAYLOADS, land
from tillhouse.ingest.menus import MENU_FEED, MENU_STEPS
from tillhouse.ingest.order_children import REPLACING_ORDER_STEPS
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.order_facts import ORDER_STEPS, load_deliveries, load_orders
from tillhouse.ingest.polls import (
    ORDER_SYSTEM,
    REPORT_SYSTEM,
    Feed,
    LoadStep,
    poll_window_predicate,
    load_parsed,
    read_polls,
)
from tillhouse.ingest.products import merge_product_sources
from tillhouse.ingest.quarantine import QUARANTINE, validate_and_load
from tillhouse.ingest.report_marts import REPORT_MARTS, REPORT_STEPS
from tillhouse.ingest.report_rows import REPORT_FEED
from tillhouse.ingest.stop_lists import STOP_LIST_FEED
from tillhouse.ingest.stop_tracking import track_stops
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.delivery import DELIVERY_MAP
from tillhouse.marts.departments import REPORTED_BRANCH_KPI
from tillhouse.marts.mart import Mart
from tillhouse.marts.report_first import COMBINED_MARTS
from tillhouse.marts.sales import PAYMENT_MIX
from tillhouse.marts.today import LIVE_BOARD, TODAY_MARTS
from tillhouse.operators.merge import insert_new
from tillhouse.operators.relations import null_safe_join
from tillhouse.plans.refresh import (
    HISTORY_MARTS,
    refresh_after_load,
    refresh_from_reports,
    refresh_today,
)
from tillhouse.quality.run_log import logged_run, count_table_rows
from tillhouse.sources.tables import (
    BRANCHES,
    DELIVERIES,
    FACTS,
    ORDERS,
    PRODUCTS,
    STOPS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

RECENT_DAYS = 7

# Counts of order snapshots and their child records in each loaded poll.
ORDER_POLL_COUNTS = Table("etl_order_poll_contents", ("poll_id",))
_RECORD_COUNT_COLUMNS = {
    "item_copies": "items",
    "payment_copies": "payments",
    "discount_copies": "discounts",
}


@dataclass(frozen=True)
class SyncOptions:
    """Options that control what a sync run loads.

    ``window`` filters order polls by requested date and report rows by business date, and sets
    the mart days to refresh. ``branches`` filters only branch-specific polls.
    ``operations`` enables orders, menus, stop lists and their downstream marts. Scheduled runs
    set ``fetched_since`` to skip older polls; polls can arrive days late, so allow a lookback margin.
    With ``replace_children``, line items, payments and discounts no longer present in an order are deleted.
    """

    window: DateWindow = ALL_DATES
    branches: BranchSelection = ALL_BRANCHES
    catalog: bool = True
    operations: bool = True
    reports: bool = True
    fetched_since: date | None = None
    replace_children: bool = False

    @classmethod
    def only_catalog(cls, branches: BranchSelection = ALL_BRANCHES) -> SyncOptions:
        """Return options that load only the branches and their catalogs."""
        return cls(branches=branches, operations=False, reports=False)

    @classmethod
    def only_reports(cls, window: DateWindow = ALL_DATES) -> SyncOptions:
        """Return options that load only the back-office reports."""
        return cls(window, catalog=False, operations=False)


def sync(warehouse: Warehouse, options: SyncOptions = SyncOptions()) -> dict[str, int]:
    """Land, validate and merge the polls, then refresh the marts. Return the logged row counts."""
    with logged_run(warehouse, "sync", options.window) as counters:
        if options.catalog or options.operations:
            load_branches(
                warehouse,
                BRANCH_FEED.parse(read_polls(warehouse, options.fetched_since)),
            )
        _load_polls(warehouse, _select_polls(warehouse, options), options)
        _refresh_marts(warehouse, options)
        counters.update(
            count_table_rows(warehouse, _get_tables_to_count(options), options.window)
        )
    return counters


def sync_live(warehouse: Warehouse, fetched_since: date | None = None) -> DateWindow:
    """Run the per-minute sync: merge orders, deliveries and stop lists, then rebuild the live marts and board.

    Return the refreshed day. History marts are refreshed separately by :func:`reload_recent_days`.
    """
    with logged_run(warehouse, "sync_live") as counters:
        load_feed = partial(
            validate_and_load, warehouse, read_polls(warehouse, fetched_since)
        )
        warehouse.together(
            [
                partial(load_feed, ORDER_FEED, [load_orders, load_deliveries]),
                partial(load_feed, STOP_LIST_FEED, [track_stops]),
            ]
        )
        today = refresh_today(warehouse, with_board=True)
        counters.update(
            count_table_rows(
                warehouse, [ORDERS, DELIVERIES, STOPS, LIVE_BOARD.table], today
            )
        )
    return today


def reload_recent_days(
    warehouse: Warehouse,
    lookback_days: int = RECENT_DAYS,
    steps: Sequence[LoadStep] = ORDER_STEPS,
    marts: Sequence[Mart] = tuple(HISTORY_MARTS),
    fetched_since: date | None = None,
) -> DateWindow:
    """Merge the order polls, then rebuild the marts starting ``lookback_days`` before the latest stored day.

    Orders can be updated for days after they are placed. Earlier mart days stay unchanged until a wider
    refresh. All existing marts are rebuilt along with the given ones. Return the rebuilt window.
    """
    window = DateWindow(
        start=get_latest_order_date(warehouse) - timedelta(days=lookback_days)
    )
    with logged_run(warehouse, "reload_recent_days", window):
        validate_and_load(
            warehouse, read_polls(warehouse, fetched_since), ORDER_FEED, steps
        )
        refresh_after_load(warehouse, window, marts)
    return window


def compute_branch_counters(warehouse: Warehouse) -> DataFrame:
    """Return each polled branch's order poll and record counts, with its post-load order count and revenue."""
    polls = (
        read_polls(warehouse)
        .filter(ORDER_FEED.condition)
        .select("poll_id", *named(organization_id="org_filter"))
    )
    malformed = warehouse.read(QUARANTINE).filter(
        f"source_system = {literal(ORDER_SYSTEM)} AND problem = 'broken'"
    )
    sum_exprs = {
        name: zero_if_null(f"sum({name})")
        for name in ("order_copies", *_RECORD_COUNT_COLUMNS)
    }
    poll_totals = (
        polls.distinct()
        .join(malformed.select("poll_id", "problem"), "poll_id", "left")
        .join(warehouse.read(ORDER_POLL_COUNTS), "poll_id", "left")
        .groupBy("organization_id")
        .agg(
            *named(raw_batches="count(*)", broken_batches="count(problem)", **sum_exprs)
        )
    )
    post_load_exprs = {
        "orders_after": "count(*)",
        "net_revenue_after": money_sum("net_revenue"),
    }
    order_totals = (
        warehouse.read(ORDERS).groupBy("organization_id").agg(*named(**post_load_exprs))
    )
    return null_safe_join(
        poll_totals, order_totals, ["organization_id"], "left"
    ).fillna(0, list(post_load_exprs))


def _select_polls(warehouse: Warehouse, options: SyncOptions) -> DataFrame:
    feed_filters = {
        f"source_system = {literal(REPORT_SYSTEM)}": options.reports,
        BRANCH_FEED.condition: options.catalog or options.operations,
        CATALOG_FEED.condition: options.catalog,
        ORDER_FEED.condition: options.operations
        and poll_window_predicate(options.window),
    }
    is_other_feed = f"NOT ({' OR '.join(feed_filters)})"
    feed_filters[is_other_feed] = options.operations
    predicate = " OR ".join(
        f"{condition} AND {include}" for condition, include in feed_filters.items()
    )
    polls = read_polls(warehouse, options.fetched_since).filter(predicate)
    if options.branches.select_all:
        return polls
    branch_flags = options.branches.mark(warehouse.read(BRANCHES)).select(
        *named(org_filter="organization_id"), "is_selected"
    )
    joined = polls.join(branch_flags, "org_filter", "left")
    return joined.filter(
        f"is_selected OR org_filter IS NULL OR {BRANCH_FEED.condition}"
    ).select(*polls.columns)


def _load_polls(warehouse: Warehouse, polls: DataFrame, options: SyncOptions) -> None:
    """Land the polls and load the enabled feeds.

    Landing quarantines malformed payloads from every feed, so the small feeds need no separate validation.
    """

    def load_feed(feed: Feed, steps: Sequence[LoadStep]) -> None:
        load_parsed(warehouse, feed.parse(polls), steps)

    load_with_validation = partial(validate_and_load, warehouse, polls)
    tasks = [partial(land, warehouse, polls)]
    if options.operations:
        order_steps = REPLACING_ORDER_STEPS if options.replace_children else ORDER_STEPS
        tasks.append(
            partial(load_with_validation, ORDER_FEED, (*order_steps, _save_poll_counts))
        )
        tasks += [
            partial(load_feed, MENU_FEED, MENU_STEPS),
            partial(load_with_validation, STOP_LIST_FEED, [track_stops]),
        ]
    if options.catalog:
        tasks.append(partial(load_feed, CATALOG_FEED, CATALOG_LOADERS))
    if options.reports:
        tasks.append(
            partial(
                load_with_validation,
                REPORT_FEED,
                REPORT_STEPS,
                options.window.covers("business_date"),
            )
        )
    existing_products = warehouse.read(PRODUCTS)
    warehouse.together(tasks)
    if options.catalog or options.operations:
        merge_product_sources(warehouse, existing_products)


def _save_poll_counts(warehouse: Warehouse, copies: DataFrame) -> None:
    size_exprs = {
        name: f"size({array_column})"
        for name, array_column in _RECORD_COUNT_COLUMNS.items()
    }
    deduplicated = copies.select("poll_id", "position", *named(**size_exprs)).distinct()
    aggregations = named(
        order_copies="count(*)", **{name: f"sum({name})" for name in size_exprs}
    )
    insert_new(
        warehouse, ORDER_POLL_COUNTS, deduplicated.groupBy("poll_id").agg(*aggregations)
    )


def _refresh_marts(warehouse: Warehouse, options: SyncOptions) -> None:
    """Refresh the marts that depend on the loaded sources.

    Combined marts are created by a run that loads both sources, then refreshed whenever either is loaded.
    """
    if options.operations:
        report_marts = [REPORTED_BRANCH_KPI, *COMBINED_MARTS] if options.reports else []
        order_marts = [*HISTORY_MARTS, DELIVERY_MAP, PAYMENT_MIX, *TODAY_MARTS]
        refresh_after_load(warehouse, options.window, order_marts + report_marts)
    elif options.reports:
        refresh_from_reports(warehouse, options.window, [REPORTED_BRANCH_KPI])


def _get_tables_to_count(options: SyncOptions) -> list[Table]:
    tables = [RAW_PAYLOADS, QUARANTINE, BRANCHES, PRODUCTS]
    if options.operations:
        tables += [*FACTS, *(mart.table for mart in HISTORY_MARTS)]
    if options.reports:
        tables += [
            *(mart.table for mart in REPORT_MARTS.values()),
            REPORTED_BRANCH_KPI.table,
        ]
    return tables
