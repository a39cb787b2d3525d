"""Load dishes, categories and prices from branch catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.ids import entity_id
from tillhouse.functions.payloads import (
    FLAG_TYPE,
    amount,
    parse_flag,
    array_schema,
    number,
    filter_objects,
    struct_schema,
    with_parsed_body,
)
from tillhouse.functions.sql import literal, named, struct_of
from tillhouse.functions.text import null_if_empty, default_if_empty, or_empty
from tillhouse.ingest.polls import ORDER_SYSTEM, Feed, Loader
from tillhouse.operators.merge import MergeRules, record_version_expr
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.tables import PRODUCTS, Table

DISH_CATEGORIES = Table("dim_categories", ("category_id",))
CATEGORY_TREE = Table("dim_category_tree", ("category_id",))
PRICES = Table(
    "dim_product_prices",
    ("product_id", "organization_id", "price_category", "size_name"),
)

DEFAULT_PRICE_CATEGORY = "default"

_CATALOG_SCHEMA = struct_schema(
    productCategories=array_schema(struct_schema("id", "name", "parentId")),
    products=array_schema(
        struct_schema(
            "id",
            "name",
            "type",
            "productCategoryId",
            "parentGroup",
            "categoryName",
            "sku",
            "article",
            "cost",
            "costPrice",
            "price",
            "defaultSalePrice",
            isDeleted=FLAG_TYPE,
            sizePrices=array_schema(struct_schema("price", size=struct_schema("name"))),
            priceCategories=array_schema(struct_schema("name", "price")),
        )
    ),
)
_POLL_COLUMNS = ("poll_id", "fetched_at", "organization_id")


def catalogs(polls: DataFrame) -> DataFrame:
    """Parse each poll into one row with its raw ``categories`` and normalized ``dishes``.

    A dish is a product with an id and the type ``Dish``. A missing category name is looked up by
    category id in the same payload, using the last matching entry.
    """
    source_category_id = "coalesce(dish.productCategoryId, dish.parentGroup)"
    fallback_category_name = f"get(last_first, CAST(array_position(listed_ids, {null_if_empty(source_category_id)}) AS int) - 1).name"
    dish = struct_of(
        product_id=entity_id("dish.id", "product"),
        name=null_if_empty("dish.name"),
        category_id=entity_id(source_category_id, "category"),
        category_name=f"coalesce({null_if_empty('dish.categoryName')}, {fallback_category_name}, '')",
        cost_price=amount("coalesce(dish.cost, dish.costPrice)"),
        sku=or_empty("coalesce(dish.sku, dish.article)"),
        is_deleted=parse_flag("dish.isDeleted"),
        offers=_price_candidates(),
    )
    dishes = f"filter({filter_objects('body.products')}, dish -> dish.id <> '' AND dish.type = 'Dish')"
    parsed = with_parsed_body(polls, _CATALOG_SCHEMA).select(
        "*",
        *named(
            categories=filter_objects("body.productCategories"),
            last_first="reverse(body.productCategories)",
            listed_ids="reverse(body.productCategories.id)",
        ),
    )
    return parsed.select(
        "poll_id",
        "fetched_at",
        "is_broken",
        "categories",
        *named(
            organization_id="org_filter", dishes=f"transform({dishes}, dish -> {dish})"
        ),
    )


CATALOG_FEED = Feed(ORDER_SYSTEM, ("nomenclature",), catalogs)


def product_records(parsed: DataFrame) -> DataFrame:
    """Build one product record per dish."""
    return _explode_dishes(parsed).select(
        "product_id",
        "category_id",
        "category_name",
        "cost_price",
        "sku",
        "is_deleted",
        *named(
            product_name="coalesce(name, product_id)",
            product_type="'Dish'",
            is_active="NOT is_deleted",
            updated_at="fetched_at",
            age=record_version_expr("position"),
        ),
    )


def dish_category_records(parsed: DataFrame) -> DataFrame:
    """Build one category record per dish that has a category id."""
    categorized_dishes = _explode_dishes(parsed).filter("category_id IS NOT NULL")
    return categorized_dishes.select(
        "category_id",
        "category_name",
        *named(updated_at="fetched_at", age=record_version_expr("position")),
    )


def category_tree_records(parsed: DataFrame) -> DataFrame:
    """Build one record per catalog category that has an id, including its parent id."""
    categories = parsed.selectExpr(
        *_POLL_COLUMNS, "posexplode_outer(categories) AS (position, entry)"
    ).filter("entry.id <> ''")
    return categories.select(
        *named(
            category_id=entity_id("entry.id", "category"),
            category_name=or_empty("entry.name"),
            parent_category_id=entity_id("entry.parentId", "category"),
            age=record_version_expr("position"),
        )
    )


def price_records(parsed: DataFrame) -> DataFrame:
    """Build one record per non-zero dish price. Zero prices are skipped and never overwrite stored prices."""
    prices = _explode_dishes(parsed).selectExpr(
        *_POLL_COLUMNS, "position", "product_id", "posexplode(offers) AS (place, offer)"
    )
    return prices.filter(f"{number('offer.price')} <> 0").select(
        "product_id",
        "organization_id",
        "offer.price_category",
        "offer.size_name",
        *named(
            price=amount("offer.price"),
            updated_at="fetched_at",
            age=record_version_expr("position", "place"),
        ),
    )


def mark_source_catalog(
    polls: DataFrame, preferred_branch: str | None = None
) -> DataFrame:
    """Number catalog polls chronologically and set ``is_source`` on the first that contains a dish.

    If the preferred branch has any catalog polls, only those are considered.
    """
    if preferred_branch is not None:
        preferred_polls = polls.filter(
            f"{CATALOG_FEED.condition} AND org_filter = {literal(preferred_branch)}"
        )
        polls = polls if preferred_polls.isEmpty() else preferred_polls
    dish_count = "CASE WHEN NOT is_broken THEN CAST(size(dishes) AS bigint) END"
    candidates = with_running_totals(
        CATALOG_FEED.parse(polls)
        .select(*_POLL_COLUMNS, *named(dishes=dish_count))
        .distinct(),
        order_by=["fetched_at", "poll_id"],
        sums={"probes": "1", "successes": "IF(dishes > 0, 1, 0)"},
    )
    return candidates.select(
        "poll_id",
        "organization_id",
        *named(
            probe_number="probes_before + 1",
            dishes="dishes",
            is_source="coalesce(dishes > 0 AND successes_before = 0, false)",
        ),
    )


def _price_candidates() -> str:
    """Build an array of a dish's prices in ascending precedence: base, per size, then per price category."""
    default_category = literal(DEFAULT_PRICE_CATEGORY)
    base_price = struct_of(
        price_category=default_category,
        size_name="''",
        price="coalesce(dish.price, dish.defaultSalePrice)",
    )
    size_price = struct_of(
        price_category=default_category,
        size_name=or_empty("entry.size.name"),
        price="entry.price",
    )
    category_price = struct_of(
        price_category=default_if_empty("entry.name", DEFAULT_PRICE_CATEGORY),
        size_name="''",
        price="entry.price",
    )
    return (
        f"concat(array({base_price}), transform({filter_objects('dish.sizePrices')}, entry -> {size_price}), "
        f"transform({filter_objects('dish.priceCategories')}, entry -> {category_price}))"
    )


def _explode_dishes(parsed: DataFrame) -> DataFrame:
    exploded = parsed.selectExpr(
        *_POLL_COLUMNS, "posexplode_outer(dishes) AS (position, dish)"
    )
    return exploded.filter("position IS NOT NULL").selectExpr(
        *_POLL_COLUMNS, "position", "dish.*"
    )


load_products = Loader(PRODUCTS, product_records, MergeRules(newest_filled=("sku",)))
load_dish_categories = Loader(
    DISH_CATEGORIES, dish_category_records, MergeRules(newest_filled=("category_name",))
)
load_category_tree = Loader(CATEGORY_TREE, category_tree_records)
load_prices = Loader(PRICES, price_records)

CATALOG_LOADERS = (load_products, load_dish_categories, load_category_tree, load_prices)
