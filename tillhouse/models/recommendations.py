"""Menu recommendations using item-based collaborative filtering (Deshpande and Karypis, 2004).

Products are compared by the cosine similarity of their sets of buyers. Each customer is recommended the
unpurchased products with the highest total similarity to those they have bought. Both steps are sparse
matrix multiplications, written as joins and sums, so only co-occurring product pairs are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import named
from tillhouse.marts.customers import read_identified_orders
from tillhouse.operators.ordering import with_position
from tillhouse.operators.relations import repartition_by_keys, skewed_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import ORDER_ITEMS
from tillhouse.sources.warehouse import Warehouse

NUM_RECOMMENDATIONS = 5
# Baskets are expanded into pairs in chunks of this many products, each with its own partitioning key.
PRODUCTS_PER_RUN = 64
# Similarities are scaled to integers by this factor so that their sums do not depend on row order.
_SCALE = 10**12


def get_purchases(warehouse: Warehouse, window: DateWindow = ALL_DATES) -> DataFrame:
    """Return the distinct customer-product pairs ordered in ``window``, excluding deleted and modifier lines."""
    order_items = warehouse.read(ORDER_ITEMS).filter(
        "NOT is_deleted AND NOT is_modifier AND product_id IS NOT NULL"
    )
    order_customers = read_identified_orders(warehouse, window).select(
        "order_id", "customer_id"
    )
    return (
        order_items.join(order_customers, "order_id")
        .select("customer_id", "product_id")
        .distinct()
    )


def recommend_products(
    bought: DataFrame, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer in ``bought``, or all if fewer exist.

    Ties are broken by popularity, so best sellers are the fallback when there are too few similar products.
    """
    bought = materialize(bought)
    by_popularity = with_position(
        bought.groupBy("product_id").count(), [desc("count"), asc("product_id")]
    )
    products = materialize(
        by_popularity.select("product_id", "count", *named(product="position"))
    )
    # Basket size is bounded by the catalogue size, regardless of how many orders the customer has.
    by_customer = skewed_join(
        bought, products, ["product_id"], counts=products
    ).groupBy("customer_id")
    baskets = by_customer.agg(*named(basket="sort_array(collect_list(product))"))
    baskets = materialize(
        baskets.select("*", *named(customer="monotonically_increasing_id()"))
    )

    basket_items = repartition_by_keys(baskets, ["customer"]).select(
        "customer", *named(source="explode(basket)")
    )
    similar_items = basket_items.join(
        materialize(_compute_item_similarities(baskets, products)), "source"
    )
    scores = similar_items.groupBy("customer", "product").agg(
        *named(appeal="sum(weight)", is_tried="any(source = product)")
    )
    best_sellers = (
        f"slice(array_except(sequence(1L, size(basket) + {count}), basket), 1, {count})"
    )
    fallbacks = baskets.select(
        "customer", *named(product=f"explode({best_sellers})", appeal="0L")
    )
    candidates = (
        _select_top_candidates(scores.filter("NOT is_tried"), count)
        .select(*fallbacks.columns)
        .union(fallbacks)
    )
    recommendations = _select_top_candidates(
        candidates.groupBy("customer", "product").agg(*named(appeal="max(appeal)")),
        count,
    )
    with_ids = recommendations.join(products, "product").join(baskets, "customer")
    return with_ids.select(
        "customer_id", "position", "product_id", *named(score=f"appeal / {_SCALE}D")
    )


def _compute_item_similarities(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the scaled cosine similarity of each ``(source, product)`` pair, expanding identical baskets once."""
    basket_counts = baskets.groupBy("basket").count()
    chunks = basket_counts.select(
        "*", *named(run=f"explode(sequence(1, size(basket), {PRODUCTS_PER_RUN}))")
    )
    pair_counts = (
        repartition_by_keys(chunks, ["basket", "run"])
        .select(
            "count",
            "basket",
            *named(source=f"explode(slice(basket, run, {PRODUCTS_PER_RUN}))"),
        )
        .select("count", "source", *named(product="explode(basket)"))
        .groupBy("source", "product")
        .agg(*named(both="sum(count)"))
    )
    for side in ("source", "product"):
        pair_counts = pair_counts.join(
            products.select(*named(**{side: "product", f"{side}_buyers": "count"})),
            side,
        )
    cosine = "both / sqrt(source_buyers) / sqrt(product_buyers)"
    return pair_counts.select(
        "source", "product", *named(weight=f"bigint({cosine} * {_SCALE})")
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    position = "row_number() OVER (PARTITION BY customer ORDER BY appeal DESC, product)"
    return candidates.select("*", *named(position=position)).filter(
        f"position <= {count}"
    )
