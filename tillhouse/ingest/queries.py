"""Ingest jobs over a directory of tables. Each writes to a temporary warehouse and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import named
from tillhouse.ingest import catalog, landing, products, report_marts
from tillhouse.ingest.branches import BRANCH_FEED, BranchSelection, load_branches
from tillhouse.ingest.employees import (
    EMPLOYEE_MERGE_RULES,
    EMPLOYEES,
    order_sightings,
    report_sightings,
)
from tillhouse.ingest.menus import MENU_FEED, MENU_STEPS, get_menu_offers
from tillhouse.ingest.order_children import get_reloaded_order_totals, replace_children
from tillhouse.ingest.order_copies import ORDER_FEED
from tillhouse.ingest.polls import Feed, Loader, LoadStep, load_parsed, read_polls
from tillhouse.ingest.quarantine import QUARANTINE, quarantine, validate_and_load
from tillhouse.ingest.report_marts import ReportMart
from tillhouse.ingest.stop_lists import STOP_KEY, STOP_LIST_FEED, insert_new_stops
from tillhouse.operators.merge import upsert
from tillhouse.sources.tables import BRANCHES, PRODUCTS, STOPS
from tillhouse.sources.warehouse import Warehouse


def land_raw_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land raw payloads and return each distinct response per request, its hash, and when and how often it was seen."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    landing.land(warehouse, read_polls(warehouse))
    return landing.get_payload_versions(warehouse).drop("first_poll_id", "is_latest")


def quarantine_bad_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the responses that are malformed or contain invalid records."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    quarantine(warehouse, read_polls(warehouse))
    return warehouse.read(QUARANTINE).select(
        *QUARANTINE.key, "dataset_name", "fetched_at", "records"
    )


def prune_raw_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the retention policy and return the decision and byte count for each raw response."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    landing.prune(warehouse)
    return warehouse.read(landing.RETENTION_DECISIONS)


def load_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the employee directory from order operators and couriers, and from the staff reports."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    polls = read_polls(warehouse)
    order_employees_df = order_sightings(ORDER_FEED.parse(polls))
    report_employees_df = report_sightings(
        report_marts.REPORTED_STAFF_SALES.feed.parse(polls)
    )
    upsert(
        warehouse,
        EMPLOYEES,
        order_employees_df.unionByName(report_employees_df),
        EMPLOYEE_MERGE_RULES,
    )
    return warehouse.read(EMPLOYEES).select(*EMPLOYEES.columns)


def replace_order_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace all line items, payments and discounts of each polled order, and return their totals per order."""
    return get_reloaded_order_totals(
        _load_feed(spark, sf_dir, ORDER_FEED, replace_children)
    )


def load_organizations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the merged branch directory and flag branches numbered 10 to 24 as selected."""
    branches_df = _load_feed(spark, sf_dir, BRANCH_FEED, load_branches).read(BRANCHES)
    return BranchSelection().mark(
        branches_df.select(*BRANCHES.columns).drop("updated_at")
    )


def load_catalog_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the dishes from all catalogues into the product table and return it."""
    warehouse = _load_feed(
        spark,
        sf_dir,
        catalog.CATALOG_FEED,
        catalog.load_products,
        catalog.load_dish_categories,
    )
    return warehouse.read(PRODUCTS).select(*PRODUCTS.columns).drop("updated_at")


def sync_product_directory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge catalogue, menu and report products, and return each product with the source it was first seen in."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    products.load_product_directory(warehouse, read_polls(warehouse))
    merged_df = warehouse.read(PRODUCTS).join(
        warehouse.read(products.PRODUCT_ORIGINS), "product_id"
    )
    return merged_df.select(
        "product_id",
        "product_name",
        "category_name",
        "sku",
        "is_active",
        "is_deleted",
        "origin",
    )


def match_report_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each back-office report product with its catalogue match, if the match is unambiguous."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    products.link_reported_products(warehouse)
    return warehouse.read(products.PRODUCT_LINKS)


def load_catalog_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each branch's current dish prices by price category and size."""
    prices_df = _load_feed(
        spark, sf_dir, catalog.CATALOG_FEED, catalog.load_prices
    ).read(catalog.PRICES)
    return prices_df.select(*catalog.PRICES.key, "price", "updated_at")


def choose_catalog_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalogue poll history, flagging the earliest poll that contains a dish as the master."""
    return catalog.mark_source_catalog(read_polls(Warehouse.temporary(spark, sf_dir)))


def load_external_menus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the availability and price of each product and size, per branch and published menu."""
    return get_menu_offers(_load_feed(spark, sf_dir, MENU_FEED, *MENU_STEPS))


def load_stop_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new stop-list entries and return all entries; ``is_new`` flags the inserted rows."""
    warehouse = Warehouse.temporary(spark, sf_dir)
    existing_df = warehouse.read(STOPS).select("stoplist_id", *named(was_stored="true"))
    insert_new_stops(warehouse, STOP_LIST_FEED.parse(read_polls(warehouse)))
    stops_df = warehouse.read(STOPS).join(existing_df, "stoplist_id", "left")
    return stops_df.select(
        *STOP_KEY,
        "ended_at",
        "avg_revenue_per_hour",
        *named(is_new="was_stored IS NULL"),
    )


def load_report_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load back-office sales by day, department and source."""
    return _load_report_mart(
        spark, sf_dir, report_marts.REPORTED_DAILY_SALES, report_marts.load_departments
    )


def load_report_product_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load back-office product sales, with profit, cost share and average price."""
    return _load_report_mart(
        spark,
        sf_dir,
        report_marts.REPORTED_PRODUCT_SALES,
        report_marts.load_reported_products,
    )


def load_report_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load back-office payments by type, classified as cash, card, online, aggregator or bonus."""
    return _load_report_mart(spark, sf_dir, report_marts.REPORTED_PAYMENTS)


def load_report_discounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load back-office discounts, which cover all sales channels."""
    return _load_report_mart(spark, sf_dir, report_marts.REPORTED_DISCOUNTS)


def load_report_staff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load back-office sales by cashier, waiter and courier, linked to employee ids."""
    return _load_report_mart(spark, sf_dir, report_marts.REPORTED_STAFF_SALES)


def _load_feed(
    spark: SparkSession, input_dir: str, feed: Feed, *steps: LoadStep
) -> Warehouse:
    warehouse = Warehouse.temporary(spark, input_dir)
    load_parsed(warehouse, feed.parse(read_polls(warehouse)), steps)
    return warehouse


def _load_order_table(
    spark: SparkSession, input_dir: str, loader: Loader, *other_steps: LoadStep
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, input_dir)
    validate_and_load(
        warehouse, read_polls(warehouse), ORDER_FEED, (loader, *other_steps)
    )
    return warehouse.read(loader.table).select(*loader.table.columns)


def _load_report_mart(
    spark: SparkSession, input_dir: str, mart: ReportMart, *other_steps: LoadStep
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, input_dir)
    validate_and_load(warehouse, read_polls(warehouse), mart.feed, (mart, *other_steps))
    return mart.rows(warehouse).drop("dish_name", "updated_at")
