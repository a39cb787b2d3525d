"""Merge catalogue, menu and report products into one table, and link reported products to the catalogue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame

from tillhouse.functions.amounts import money_sum
from tillhouse.functions.sql import literal, named
from tillhouse.functions.text import null_if_empty, normalized_name, or_empty
from tillhouse.ingest.catalog import CATALOG_FEED, load_products
from tillhouse.ingest.menus import MENU_FEED, MENU_PRODUCTS, load_menu_products
from tillhouse.ingest.polls import ORDER_SYSTEM, REPORT_SYSTEM
from tillhouse.ingest.report_marts import (
    REPORTED_PRODUCT_SALES,
    REPORTED_PRODUCTS,
    load_reported_products,
)
from tillhouse.operators.merge import insert_new
from tillhouse.operators.relations import union_all
from tillhouse.sources.tables import PRODUCTS, Table
from tillhouse.sources.warehouse import Warehouse

# The source in which each product was first seen.
PRODUCT_ORIGINS = Table("dim_product_origins", PRODUCTS.key)
PRODUCT_LINKS = Table("report_product_links", ("report_product_id",))

_CATEGORY = (
    f"coalesce({null_if_empty('given.category_name')}, IF(is_new, '', category_name))"
)
# Sources that override the catalogue, in the order applied: table -> (origin, column overrides).
_SOURCE_OVERRIDES = {
    MENU_PRODUCTS: (
        "cloud_menu",
        {
            "category_name": _CATEGORY,
            "sku": f"coalesce({null_if_empty('given.sku')}, IF(is_new, '', sku))",
            "is_active": "given.is_active",
            "is_deleted": "false",
        },
    ),
    REPORTED_PRODUCTS: (
        REPORT_SYSTEM,
        {
            "category_name": _CATEGORY,
            "is_active": "is_new OR is_active",
            "is_deleted": "NOT is_new AND is_deleted",
        },
    ),
}
# Matching rules for reported products, in priority order, with their join keys.
_MATCH_RULES = {
    "id": ["id_key"],
    "name_category": ["name_key", "category_key"],
    "name": ["name_key"],
}


def load_product_directory(warehouse: Warehouse, polls: DataFrame) -> None:
    """Load products from catalogues, menus and reports, and merge them into the product table."""
    loaders = {
        CATALOG_FEED: load_products,
        MENU_FEED: load_menu_products,
        REPORTED_PRODUCT_SALES.feed: load_reported_products,
    }
    with warehouse.transaction():
        existing_df = warehouse.read(PRODUCTS)
        warehouse.together(
            partial(loader, warehouse, feed.parse(polls))
            for feed, loader in loaders.items()
        )
        merge_product_sources(warehouse, existing_df)


def merge_product_sources(warehouse: Warehouse, existing_df: DataFrame) -> None:
    """Merge the loaded menu products, then the reported products, into the product table.

    ``existing_df`` is a snapshot of that table from before the load; its products have the origin ``stored``.
    """
    with warehouse.changing(PRODUCTS):
        products_df = warehouse.read(PRODUCTS)
        sources = {"stored": existing_df, ORDER_SYSTEM: products_df}
        for table, (origin, overrides) in _SOURCE_OVERRIDES.items():
            if warehouse.is_written(table):
                sources[origin] = warehouse.read(table)
                products_df = _apply_overrides(
                    products_df,
                    sources[origin],
                    {"product_name": "given.product_name", **overrides},
                )
        all_origins_df = union_all(
            source_df.select(
                "product_id", *named(turn=str(priority), origin=literal(origin))
            )
            for priority, (origin, source_df) in enumerate(sources.items())
        )
        origins_df = all_origins_df.groupBy("product_id").agg(
            *named(origin="min_by(origin, turn)")
        )
        warehouse.together(
            [
                partial(warehouse.replace, PRODUCTS, products_df),
                partial(insert_new, warehouse, PRODUCT_ORIGINS, origins_df),
            ]
        )


def link_reported_products(warehouse: Warehouse) -> None:
    """Write links from reported products to the product table, matching by id, then name and category, then name.

    The first rule with any ``candidates`` is used. If it finds more than one, ``product_id`` is left null.
    """
    aggregations = named(
        newest="max_by(struct(dish_name, category_name), age)",
        net_revenue=money_sum("net_revenue"),
    )
    reported_df = (
        REPORTED_PRODUCT_SALES.aged_rows(warehouse)
        .groupBy("product_id")
        .agg(*aggregations)
    )
    links_df = reported_df.select(
        "*", *_match_keys("newest.dish_name", "newest.category_name")
    )
    products_df = warehouse.read(PRODUCTS).select(
        *_match_keys("product_name", "category_name")
    )
    for rule, join_keys in _MATCH_RULES.items():
        match = f"struct({literal(rule)} AS rule, count(*) AS candidates, min(id_key) AS product_id)"
        links_df = links_df.join(
            products_df.groupBy(*join_keys).agg(*named(**{f"by_{rule}": match})),
            join_keys,
            "left",
        )
    best_match = f"coalesce({', '.join(f'by_{rule}' for rule in _MATCH_RULES)})"
    columns = named(
        report_product_id="id_key",
        report_name="newest.dish_name",
        report_category="newest.category_name",
        match_rule=f"coalesce({best_match}.rule, 'none')",
        candidates=f"coalesce({best_match}.candidates, 0)",
        product_id=f"CASE WHEN {best_match}.candidates = 1 THEN {best_match}.product_id END",
        net_revenue="net_revenue",
    )
    warehouse.replace(PRODUCT_LINKS, links_df.select(*columns))


def _apply_overrides(
    products_df: DataFrame, source_df: DataFrame, overrides: dict[str, str]
) -> DataFrame:
    existing_df = products_df.select("*", *named(is_known="true"))
    joined_df = existing_df.join(
        source_df.select("product_id", *named(given="struct(*)")), "product_id", "full"
    )
    merge_exprs = {
        name: f"IF(given IS NULL, {name}, {overrides.get(name, name)})"
        for name in products_df.columns
    }
    return joined_df.select("*", *named(is_new="is_known IS NULL")).select(
        *named(**merge_exprs)
    )


def _match_keys(name: str, category: str) -> list[Column]:
    category_key = normalized_name(or_empty(category))
    return named(
        id_key="product_id",
        name_key=null_if_empty(normalized_name(name)),
        category_key=category_key,
    )
