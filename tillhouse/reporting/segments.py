"""Customer segmentation for campaigns, based on product purchase frequency and activity in a period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc

from tillhouse.datasets.customer_products import (
    aggregate_lifetime_purchases,
    read_purchased_lines,
)
from tillhouse.datasets.lookups import concat_distinct
from tillhouse.functions.amounts import money_sum, quantity_sum
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import named
from tillhouse.functions.text import default_if_empty, matches_search, or_empty
from tillhouse.marts.customers import read_identified_orders
from tillhouse.operators.ordering import take_top_n
from tillhouse.reporting.builder import clamp_limit
from tillhouse.reporting.filters import COMPARISONS
from tillhouse.sources.tables import CUSTOMERS
from tillhouse.sources.warehouse import Warehouse

MAX_SEGMENT_ROWS = 5_000
SEARCH_COLUMNS = {"product": "product_name", "category": "category_name"}
# Fallback label for customers without a name.
DEFAULT_CUSTOMER_NAME = "Без имени"


@dataclass(frozen=True)
class Segment:
    """Criteria for selecting customers by how many of their orders contain a product matching ``term``.

    ``mode`` selects whether to search product or category names. ``comparison`` and ``count``
    apply to each product's lifetime order count separately. The customer must also have at
    least ``min_orders`` orders, for any products, within ``period``.
    """

    term: str
    mode: str = "product"
    comparison: str = "eq"
    count: int = 1
    period: DateWindow = ALL_DATES
    min_orders: int = 1
    limit: int = 500

    def __post_init__(self) -> None:
        if not self.term.strip():
            raise ValueError("a segment needs a product or category to search for")
        if self.mode not in SEARCH_COLUMNS:
            raise ValueError(f"the mode must be one of {', '.join(SEARCH_COLUMNS)}")
        if self.comparison not in COMPARISONS:
            raise ValueError(f"the comparison must be one of {', '.join(COMPARISONS)}")


def find_segment_customers(warehouse: Warehouse, segment: Segment) -> DataFrame:
    """Return the segment's customers with their ``position``, ranked by descending order count in the period.

    Purchases and orders are each aggregated to one row per customer before the join.
    """
    matching_lines_df = read_purchased_lines(warehouse).filter(
        matches_search(col(SEARCH_COLUMNS[segment.mode]), segment.term.strip())
    )
    product_aggs = {
        "selected_products_count": "CAST(size(collect_set(product_id)) AS bigint)",
        "selected_products": concat_distinct("product_name"),
        "selected_categories": concat_distinct(or_empty("category_name")),
        "selected_orders_lifetime": "sum(product_orders_lifetime)",
        "selected_qty_lifetime": quantity_sum("items_qty_lifetime"),
        "selected_revenue_lifetime": money_sum("product_revenue_lifetime"),
    }
    buyers_df = (
        aggregate_lifetime_purchases(matching_lines_df)
        .filter(
            COMPARISONS[segment.comparison](
                col("product_orders_lifetime"), segment.count
            )
        )
        .groupBy("customer_id")
        .agg(*named(**product_aggs))
    )

    in_period = segment.period.covers("business_date")
    activity_aggs = {
        "orders_in_period": f"count_if({in_period})",
        "revenue_in_period": money_sum(f"IF({in_period}, net_revenue, NULL)"),
        "first_order_in_period": f"min(business_date) FILTER (WHERE {in_period})",
        "last_order_in_period": f"max(business_date) FILTER (WHERE {in_period})",
        "customer_orders_lifetime": "count(*)",
        "customer_revenue_lifetime": money_sum("net_revenue"),
    }
    active_customers_df = (
        read_identified_orders(warehouse)
        .groupBy("customer_id")
        .agg(*named(**activity_aggs))
        .filter(col("orders_in_period") >= max(segment.min_orders, 1))
    )

    members_df = buyers_df.join(active_customers_df, "customer_id").join(
        warehouse.read(CUSTOMERS), "customer_id", "left"
    )
    name_expr = default_if_empty(
        "trim(concat_ws(' ', customer_name, customer_surname))", DEFAULT_CUSTOMER_NAME
    )
    profiles_df = members_df.select(
        "customer_id",
        *named(guest_name=name_expr),
        "customer_type",
        "birthdate",
        "gender",
        *product_aggs,
        *activity_aggs,
    )
    sort_order = [
        desc("orders_in_period"),
        desc("revenue_in_period"),
        asc("customer_id"),
    ]
    return take_top_n(
        profiles_df, sort_order, clamp_limit(segment.limit, MAX_SEGMENT_ROWS)
    )
