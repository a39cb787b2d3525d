"""Menu analytics: product revenue and profit, and revenue lost to deleted items and stop lists."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.amounts import (
    to_money,
    money_sum,
    zero_if_null,
    quantity_sum,
    share_of,
)
from tillhouse.functions.sql import literal, named
from tillhouse.functions.text import UNKNOWN, default_if_empty
from tillhouse.functions.times import days_until, local_date
from tillhouse.ingest.stop_lists import STOP_KEY
from tillhouse.marts.mart import with_catalog_names
from tillhouse.operators.graphs import roll_up_tree
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import ORDER_ITEMS, PRODUCTS, STOPS
from tillhouse.sources.warehouse import Warehouse

# Exclusive upper bound on the cumulative revenue share of higher-ranked products, per ABC class.
ABC_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}
# Maximum coefficient of variation of weekly demand, per XYZ class.
XYZ_THRESHOLDS = {"X": Decimal("0.25"), "Y": Decimal("0.5")}
DEMAND_WEEKS = 12
STOP_BASELINE_DAYS = 28


def classify_abc_xyz(warehouse: Warehouse) -> DataFrame:
    """Classify products by revenue share (ABC) and weekly demand variability (XYZ)."""
    order_items = warehouse.read(ORDER_ITEMS)
    (latest_date,) = order_items.selectExpr("max(business_date)").first()
    weeks_ago = (
        f"least({days_until(latest_date, 'business_date')} DIV 7, {DEMAND_WEEKS})"
    )
    weekly_totals = (
        order_items.filter("product_id IS NOT NULL")
        .groupBy("product_id", *named(week=weeks_ago))
        .agg(
            *named(
                revenue=money_sum("net_revenue"),
                demand="CAST(sum(quantity) AS decimal(16,3))",
            )
        )
    )
    recent_demand = f"IF(week < {DEMAND_WEEKS}, demand, 0)"
    product_totals = weekly_totals.groupBy("product_id").agg(
        *named(
            net_revenue=money_sum("revenue"),
            demand=f"CAST(sum({recent_demand}) AS decimal(16,3))",
            squares=f"CAST(sum({recent_demand} * {recent_demand}) AS decimal(33,6))",
        )
    )
    ranked_products = with_running_totals(
        product_totals,
        order_by=[desc("net_revenue"), "product_id"],
        sums={"products": "1", "revenue": "net_revenue"},
    )
    # Compare the squared coefficient of variation (scaled_variance / demand^2) to keep decimal arithmetic exact.
    scaled_variance = f"({DEMAND_WEEKS} * squares - demand * demand)"
    abc_cases = (
        f"WHEN revenue_before < {threshold} * revenue_overall THEN '{name}'"
        for name, threshold in ABC_THRESHOLDS.items()
    )
    xyz_cases = (
        f"WHEN demand > 0 AND {scaled_variance} <= {threshold**2} * demand * demand THEN '{name}'"
        for name, threshold in XYZ_THRESHOLDS.items()
    )
    return ranked_products.select(
        "product_id",
        "net_revenue",
        *named(
            revenue_rank="products_before + 1",
            cumulative_share=share_of(
                "revenue_before + net_revenue", "revenue_overall"
            ),
            abc_class=f"CASE {' '.join(abc_cases)} ELSE 'C' END",
            demand_variation=f"CASE WHEN demand > 0 THEN sqrt({scaled_variance}) / demand END",
            xyz_class=f"CASE {' '.join(xyz_cases)} ELSE 'Z' END",
        ),
    )


def compute_menu_shares(warehouse: Warehouse) -> DataFrame:
    """Compute each product's revenue, profit, margin and share of category and total menu revenue."""
    product_totals = (
        warehouse.read(ORDER_ITEMS)
        .groupBy("product_id")
        .agg(
            *named(
                product_qty=quantity_sum("quantity"),
                product_revenue=money_sum("net_revenue"),
                product_profit=money_sum("net_revenue - cost_sum"),
            )
        )
    )
    category_columns = named(category_name=default_if_empty("category_name", UNKNOWN))
    products = materialize(
        with_catalog_names(product_totals, warehouse).select(
            "product_id", "product_name", *category_columns, *product_totals.columns[1:]
        )
    )
    menu_revenue = literal(products.selectExpr("sum(product_revenue)").first()[0])
    category_revenue = "sum(product_revenue) OVER (PARTITION BY category_name)"
    return products.select(
        "*",
        *named(
            product_margin=share_of("product_profit", "product_revenue"),
            product_share=share_of("product_revenue", menu_revenue),
            share_in_category=share_of("product_revenue", category_revenue),
            category_share=share_of(category_revenue, menu_revenue),
            profit_rank="CAST(rank() OVER (PARTITION BY category_name ORDER BY product_profit DESC) AS bigint)",
        ),
    )


def roll_up_category_revenue(warehouse: Warehouse, categories: DataFrame) -> DataFrame:
    """Return the root, depth and rolled-up revenue of each ``(category_id, category_name, parent_category_id)`` row."""
    product_revenue = (
        warehouse.read(ORDER_ITEMS)
        .groupBy("product_id")
        .agg(*named(revenue=money_sum("net_revenue")))
    )
    category_revenue = (
        product_revenue.join(
            warehouse.read(PRODUCTS).select("product_id", "category_id"), "product_id"
        )
        .groupBy("category_id")
        .agg(*named(revenue=money_sum("revenue")))
    )
    nodes = materialize(
        categories.join(category_revenue, "category_id", "left").select(
            "category_name",
            *named(
                node="category_id",
                parent="parent_category_id",
                amount=zero_if_null("revenue"),
            ),
        )
    )
    return nodes.join(roll_up_tree(nodes), "node").select(
        *named(
            category_id="node",
            category_name="category_name",
            root_id="root",
            depth="depth",
            subtree_categories="subtree_nodes",
            own_revenue="amount",
            subtree_revenue=to_money("subtree_amount"),
        )
    )


def summarize_deleted_items(warehouse: Warehouse) -> DataFrame:
    """Summarize deleted order items by product, including the deletion rate and lost gross revenue."""
    metrics = {
        "lines": "count(*)",
        "deleted_lines": "count_if(is_deleted)",
        "deletion_rate": share_of("count_if(is_deleted)", "count(*)"),
        "deleted_qty": quantity_sum("IF(is_deleted, quantity, 0)"),
        "deleted_gross": money_sum("IF(is_deleted, gross_revenue, 0)"),
    }
    product_metrics = (
        warehouse.read(ORDER_ITEMS)
        .groupBy("product_id")
        .agg(*named(**metrics))
        .filter("deleted_lines > 0")
    )
    return with_catalog_names(product_metrics, warehouse).select(
        "product_id", "product_name", "category_name", *metrics
    )


def estimate_stop_lost_revenue(warehouse: Warehouse) -> DataFrame:
    """Estimate lost revenue per stop from the product's average hourly branch revenue over the prior four weeks.

    Stop start dates are unioned into each product's daily revenue, so a single window function
    replaces a range join between stops and order items.
    """
    all_stops = warehouse.read(STOPS)
    (as_of_micros,) = all_stops.selectExpr("unix_micros(max(updated_at))").first()
    valid_stops = all_stops.dropna(subset=list(STOP_KEY)).select(
        "*", *named(business_date=local_date("started_at"))
    )
    product_day_key = ["organization_id", "product_id", "business_date"]
    order_items = warehouse.read(ORDER_ITEMS).select(*product_day_key, "net_revenue")
    baseline_window = (
        "PARTITION BY organization_id, product_id ORDER BY unix_date(business_date) "
        f"RANGE BETWEEN {STOP_BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    )
    baselines = (
        union_all([order_items, valid_stops.select(*product_day_key)])
        .groupBy(*product_day_key)
        .agg(
            *named(
                revenue=money_sum("net_revenue"),
                has_stop="bool_or(net_revenue IS NULL)",
            )
        )
        .select(
            "*",
            *named(
                revenue_28d=zero_if_null(
                    to_money(f"sum(revenue) OVER ({baseline_window})")
                )
            ),
        )
        .filter("has_stop")
    )
    duration_micros = f"coalesce(unix_micros(ended_at), {literal(as_of_micros)}) - unix_micros(started_at)"
    latest_stops = latest_per_key(valid_stops, STOP_KEY, ["updated_at", "stoplist_id"])
    return latest_stops.join(baselines, product_day_key).select(
        *STOP_KEY,
        "revenue_28d",
        *named(
            stop_hours=f"greatest({duration_micros}, 0) / 3600e6",
            revenue_per_hour=f"CAST(revenue_28d AS double) / {STOP_BASELINE_DAYS * 24}",
            lost_revenue_estimate="revenue_per_hour * stop_hours",
        ),
    )
