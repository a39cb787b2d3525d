"""Ingest stop lists: the products that are currently unavailable at a branch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.ids import derived_id, entity_id
from tillhouse.functions.payloads import (
    parse_timestamp,
    array_schema,
    filter_objects,
    struct_schema,
    with_parsed_body,
)
from tillhouse.functions.sql import named, struct_of
from tillhouse.ingest.polls import ORDER_SYSTEM, Feed, validation_error_expr
from tillhouse.sources.tables import STOPS
from tillhouse.sources.warehouse import Warehouse

STOP_KEY = ("organization_id", "product_id", "started_at")

_ENTRIES_SCHEMA = array_schema(struct_schema("productId", "id", "dateAdd"))
_STOP_LISTS_SCHEMA = struct_schema(
    terminalGroupStopLists=array_schema(
        struct_schema(
            "organizationId",
            items=array_schema(
                struct_schema(items=_ENTRIES_SCHEMA, stopList=_ENTRIES_SCHEMA)
            ),
        )
    )
)


def branch_stop_lists(polls: DataFrame) -> DataFrame:
    """Return one row per branch entry in each payload, with any ``stops`` from all of its terminals."""
    explode_branches = f"explode_outer({filter_objects('body.terminalGroupStopLists')})"
    validated = with_parsed_body(polls, _STOP_LISTS_SCHEMA).select(
        "poll_id", "fetched_at", "body", *named(problem=validation_error_expr())
    )
    branches = validated.select(
        "poll_id", "fetched_at", "problem", *named(branch=explode_branches)
    )
    terminal_entries = filter_objects("coalesce(terminal.items, terminal.stopList)")
    entries = f"flatten(transform({filter_objects('branch.items')}, terminal -> {terminal_entries}))"
    stop_struct = struct_of(
        product_id=entity_id("coalesce(entry.productId, entry.id)", "product"),
        started_at=f"coalesce({parse_timestamp('entry.dateAdd')}, fetched_at)",
    )
    return branches.select(
        "poll_id",
        "fetched_at",
        "problem",
        *named(
            is_usable="branch.organizationId <> ''",
            organization_id=entity_id("branch.organizationId", "org"),
            stops=f"filter(transform({entries}, entry -> {stop_struct}), stop -> stop.product_id IS NOT NULL)",
        ),
    )


STOP_LIST_FEED = Feed(
    ORDER_SYSTEM, ("stop_lists",), branch_stop_lists, finds_problems=True
)


def build_snapshots(stop_lists: DataFrame) -> DataFrame:
    """Collect the distinct ``products`` per poll and branch. Each array is bounded by the size of one payload."""
    products_expr = "array_distinct(flatten(collect_set(stops.product_id)))"
    return stop_lists.groupBy("organization_id", "poll_id", "fetched_at").agg(
        *named(products=products_expr)
    )


def insert_new_stops(warehouse: Warehouse, stop_lists: DataFrame) -> None:
    """Insert each listed stop unless an open stop with the same key exists. Does not close any stops.

    A closed stop can be listed again, so the new row's id also derives from the number of earlier rows for its key.
    """
    entries = stop_lists.selectExpr(
        "organization_id", "fetched_at", "inline_outer(stops)"
    )
    listings = (
        entries.filter("product_id IS NOT NULL")
        .groupBy(*STOP_KEY)
        .agg(*named(first_listed_at="min(fetched_at)"))
    )
    with warehouse.changing(STOPS):
        existing_by_key = warehouse.read(STOPS).groupBy(*STOP_KEY)
        existing_summary = existing_by_key.agg(
            *named(earlier="count(*)", is_open="bool_or(ended_at IS NULL)")
        )
        new_listings = listings.join(existing_summary, list(STOP_KEY), "left").filter(
            "NOT coalesce(is_open, false)"
        )
        warehouse.append(STOPS, build_open_stops(new_listings))


def build_open_stops(listings: DataFrame) -> DataFrame:
    """Build open stop rows from the stop key, ``first_listed_at`` and the nullable ``earlier`` row count."""
    start_micros = "string(unix_micros(started_at))"
    occurrence = "string(coalesce(earlier, 0))"
    return listings.select(
        *STOP_KEY,
        *named(
            stoplist_id=derived_id(
                "stoplist", "organization_id", "product_id", start_micros, occurrence
            ),
            avg_revenue_per_hour="CAST(0 AS decimal(14,2))",
            updated_at="first_listed_at",
        ),
    )
