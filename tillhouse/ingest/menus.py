"""Load product availability and prices by branch and size from published menus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.ids import entity_id
from tillhouse.functions.payloads import (
    FLAG_TYPE,
    TEXT_TYPE,
    finished,
    parse_flag,
    array_schema,
    number,
    filter_objects,
    struct_schema,
    with_parsed_body,
)
from tillhouse.functions.sql import named, struct_of
from tillhouse.functions.text import null_if_empty, or_empty
from tillhouse.ingest.polls import ORDER_SYSTEM, Feed, Loader
from tillhouse.operators.merge import MergeRules, record_version_expr
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

MENU_AVAILABILITY = Table(
    "dim_product_availability",
    ("product_id", "organization_id", "menu_id", "size_name"),
)
MENU_PRICES = Table("dim_menu_prices", ("product_id", "organization_id", "size_name"))
MENU_PRODUCTS = Table("dim_menu_products", ("product_id",))

# A menu request key contains the menu id and a comma-separated list of the requested branches.
_REQUEST_KEY_PATTERN = r"r'(?s)^external_menu:by_id:([^:]*):(.*)'"

_PRICES_SCHEMA = array_schema(
    struct_schema("price", organizations=array_schema(TEXT_TYPE))
)
_ITEM_SCHEMA = struct_schema(
    "itemId",
    "id",
    "sku",
    "name",
    "price",
    isHidden=FLAG_TYPE,
    prices=_PRICES_SCHEMA,
    itemSizes=array_schema(
        struct_schema("sizeName", isHidden=FLAG_TYPE, prices=_PRICES_SCHEMA)
    ),
)
_MENU_SCHEMA = struct_schema(
    itemCategories=array_schema(struct_schema("name", items=array_schema(_ITEM_SCHEMA)))
)


def menu_sizes(polls: DataFrame) -> DataFrame:
    """Parse menus into one row per item and size, with its ``requested`` branches and ``price_rows``.

    An item without sizes defaults to one unnamed size, and a size without price rows defaults to one
    row with the item's price. A price row without branches applies to all requested branches.
    """
    requests = polls.select(
        "poll_id",
        "fetched_at",
        "payload",
        *named(
            menu_id=f"get(regexp_extract_all(request_key, {_REQUEST_KEY_PATTERN}, 1), 0)",
            requested=_branch_ids_expr(
                f"split(regexp_extract(request_key, {_REQUEST_KEY_PATTERN}, 2), ',')"
            ),
        ),
    )
    source_product_id = "coalesce(item.itemId, item.id, item.sku)"
    default_size = struct_of(
        sizeName="''", isHidden="item.isHidden", prices="item.prices"
    )
    default_price_row = struct_of(
        price="item.price", organizations="CAST(NULL AS array<string>)"
    )
    sizes = (
        with_parsed_body(requests, _MENU_SCHEMA)
        .selectExpr(
            "*",
            f"posexplode({filter_objects('body.itemCategories')}) AS (section_place, section)",
        )
        .selectExpr("*", "section.name AS section_name")
        .selectExpr(
            "*", f"posexplode({filter_objects('section.items')}) AS (item_place, item)"
        )
        .filter(f"{source_product_id} <> ''")
        .selectExpr(
            "*",
            f"posexplode({_array_or_default('item.itemSizes', default_size)}) AS (size_place, portion)",
        )
    )
    price_row = struct_of(
        price=number("entry.price"), branches=_branch_ids_expr("entry.organizations")
    )
    return sizes.select(
        "menu_id",
        "requested",
        *named(
            product_id=entity_id(source_product_id, "product"),
            product_name=f"coalesce({null_if_empty('item.name')}, {null_if_empty('item.sku')}, product_id)",
            sku=or_empty("item.sku"),
            is_active=f"NOT {parse_flag('item.isHidden')}",
            category_name=or_empty("section_name"),
            size_name=or_empty("portion.sizeName"),
            is_available=f"NOT ({parse_flag('item.isHidden')} OR {parse_flag('portion.isHidden')})",
            price_rows=f"transform({_array_or_default('portion.prices', default_price_row)}, entry -> {price_row})",
            updated_at="fetched_at",
            age=record_version_expr("section_place", "item_place", "size_place"),
        ),
    )


MENU_FEED = Feed(ORDER_SYSTEM, ("external_menus",), menu_sizes)


def availability_records(sizes: DataFrame) -> DataFrame:
    """Build one availability record per item size and applicable branch."""
    return _explode_branches(sizes).select(
        *MENU_AVAILABILITY.key, "is_available", "updated_at", "age"
    )


def menu_price_records(sizes: DataFrame) -> DataFrame:
    """Return the last applicable non-zero price for each item size and branch."""
    applies_to_branch = "array_contains(IF(size(entry.branches) > 0, entry.branches, requested), organization_id)"
    last_price = f"try_element_at(filter(price_rows, entry -> entry.price <> 0 AND {applies_to_branch}), -1).price"
    prices = (
        _explode_branches(sizes)
        .select("*", *named(last_price=last_price))
        .filter("last_price IS NOT NULL")
    )
    return prices.select(
        *MENU_PRICES.key, *named(price=finished("last_price")), "updated_at", "age"
    )


def menu_product_records(sizes: DataFrame) -> DataFrame:
    """Select the name, menu category, SKU and active flag of each product."""
    return sizes.select(
        "product_id",
        "product_name",
        "category_name",
        "sku",
        "is_active",
        "updated_at",
        "age",
    )


def get_menu_offers(warehouse: Warehouse) -> DataFrame:
    """Return stored availability and price by product, branch, menu and size. Prices are shared across menus."""
    prices = warehouse.read(MENU_PRICES).select(*MENU_PRICES.key, "price")
    offers = warehouse.read(MENU_AVAILABILITY).join(
        prices, list(MENU_PRICES.key), "left"
    )
    return offers.select(*MENU_AVAILABILITY.key, "is_available", "price")


def _explode_branches(sizes: DataFrame) -> DataFrame:
    """Explode each size that has a menu id into one row per branch requested or listed in its price rows."""
    branch_ids = "array_union(requested, flatten(price_rows.branches))"
    return sizes.filter("menu_id IS NOT NULL").selectExpr(
        "*", f"explode({branch_ids}) AS organization_id"
    )


def _branch_ids_expr(source_ids: str) -> str:
    return f"transform(filter({filter_objects(source_ids)}, branch -> branch <> ''), branch -> {entity_id('branch', 'org')})"


def _array_or_default(array_expr: str, default: str) -> str:
    return f"IF(size({filter_objects(array_expr)}) > 0, {filter_objects(array_expr)}, array({default}))"


load_menu_products = Loader(
    MENU_PRODUCTS,
    menu_product_records,
    MergeRules(newest_filled=("category_name", "sku")),
)

MENU_STEPS = (
    Loader(MENU_AVAILABILITY, availability_records),
    Loader(MENU_PRICES, menu_price_records),
    load_menu_products,
)
