"""Customer value and preference analytics.

Orders are aggregated per customer, or per customer and day, before any window function runs. This limits
skew: even the placeholder customer contributes at most one row per calendar day to a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    mean,
    money_per_unit,
    money_sum,
    quantity,
    quantity_sum,
)
from tillhouse.functions.sql import literal, named
from tillhouse.functions.text import UNKNOWN, default_if_empty
from tillhouse.functions.times import days_until
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.customers import (
    CUSTOMER_PROFILES,
    ORDER_SORT_KEY,
    read_identified_orders,
)
from tillhouse.marts.mart import with_branch_name
from tillhouse.operators.ordering import with_running_totals
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import CUSTOMERS, ORDER_ITEMS, PRODUCTS
from tillhouse.sources.warehouse import Warehouse

SCORE_LEVELS = 5
VALUE_WINDOW_DAYS = (30, 60, 90)

# The metric behind each score. Recency is negated so that higher is always better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def compute_rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Compute 1-5 recency, frequency and monetary scores from the share of customers ranked strictly lower."""
    recency = days_until(get_latest_order_date(warehouse), "max(business_date)")
    customers_df = materialize(
        read_identified_orders(warehouse)
        .groupBy("customer_id")
        .agg(
            *named(
                recency_days=recency,
                frequency="count(*)",
                monetary=money_sum("net_revenue"),
            )
        )
    )
    cutoffs = _compute_score_thresholds(customers_df)
    score_exprs = {
        score: " + ".join(
            [
                "1",
                *(
                    f"CAST({metric} >= {literal(cutoff)} AS int)"
                    for cutoff in cutoffs.get(score, [])
                ),
            ]
        )
        for score, metric in _RFM_METRICS.items()
    }
    return customers_df.select(
        "*", *named(**score_exprs, rfm_segment=f"concat({', '.join(score_exprs)})")
    )


def _compute_score_thresholds(customers_df: DataFrame) -> dict[str, list]:
    """Return the exact minimum metric value for each score above 1.

    Collecting these thresholds (at most 12) avoids three global sorts.
    """
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS decimal(21,2))"
        for score, metric in _RFM_METRICS.items()
    )
    unpivoted_df = customers_df.selectExpr(
        f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, merit)"
    )
    histogram_df = materialize(unpivoted_df.groupBy("score", "merit").count())
    cumulative_df = with_running_totals(
        histogram_df, group_by=["score"], order_by=["merit"], sums={"people": "count"}
    )
    cutoff_exprs = {
        f"level_{level}": f"min(merit) FILTER (WHERE {SCORE_LEVELS} * people_before >= {level} * people_overall)"
        for level in range(1, SCORE_LEVELS)
    }
    rows = cumulative_df.groupBy("score").agg(*named(**cutoff_exprs)).collect()
    return {
        score: [cutoff for cutoff in cutoffs if cutoff is not None]
        for score, *cutoffs in rows
    }


def compute_ltv_by_acquisition(warehouse: Warehouse) -> DataFrame:
    """Compute mean 30/60/90-day and all-time LTV, grouped separately by first-order source and branch.

    A customer is included in a window's mean only after that window has fully elapsed.
    """
    as_of_date = get_latest_order_date(warehouse)
    acquisition_expr = (
        f"min_by(struct(order_source, organization_id), {ORDER_SORT_KEY})"
    )
    daily_df = (
        read_identified_orders(warehouse)
        .groupBy("customer_id", "business_date")
        .agg(*named(revenue=money_sum("net_revenue"), origin=acquisition_expr))
        .select(
            "*",
            *named(
                day="datediff(business_date, min(business_date) OVER (PARTITION BY customer_id))"
            ),
        )
    )
    tenure = days_until(as_of_date, "min(business_date)")
    ltv_exprs = {
        f"ltv_{days}d": f"CASE WHEN {tenure} >= {days} THEN {money_sum(f'IF(day <= {days}, revenue, 0)')} END"
        for days in VALUE_WINDOW_DAYS
    }
    ltv_df = daily_df.groupBy("customer_id").agg(
        *named(origin="min_by(origin, day)", ltv=money_sum("revenue"), **ltv_exprs)
    )
    unpivoted_df = ltv_df.selectExpr(
        "*",
        "stack(2, 'source', origin.order_source, 'branch', origin.organization_id) AS (group_kind, group_value)",
    )
    metrics = named(
        customers="count(*)",
        avg_ltv=mean("ltv"),
        **{name: mean(name) for name in ltv_exprs},
    )
    return unpivoted_df.groupBy("group_kind", "group_value").agg(*metrics)


def summarize_demographics(warehouse: Warehouse) -> DataFrame:
    """Aggregate customer and order metrics by gender and 10-year age bucket. Future birthdates get a null bucket."""
    as_of = literal(get_latest_order_date(warehouse))
    group_cols = named(
        gender=default_if_empty("lower(trim(gender))", UNKNOWN),
        age_from=f"CASE WHEN birthdate <= {as_of} THEN CAST(months_between({as_of}, birthdate) / 120 AS int) * 10 END",
    )
    metrics = named(
        customers="count(*)",
        ordering_customers="count_if(orders_count > 0)",
        blacklisted_customers="count_if(in_blacklist)",
        orders_count="sum(orders_count)",
        net_revenue=money_sum("total_revenue"),
        avg_check=money_per_unit(money_sum("total_revenue"), "sum(orders_count)"),
    )
    return CUSTOMER_PROFILES.rows(warehouse).groupBy(*group_cols).agg(*metrics)


def find_single_order_customers(warehouse: Warehouse) -> DataFrame:
    """Return known customers with exactly one order, along with that order's details."""
    order_expr = "any_value(struct(business_date, order_source, organization_id, net_revenue, is_cancelled))"
    single_order_df = (
        read_identified_orders(warehouse)
        .groupBy("customer_id")
        .agg(*named(orders="count(*)", only_order=order_expr))
        .filter("orders = 1")
        .select("customer_id", "only_order.*")
    )
    customers_df = single_order_df.join(warehouse.read(CUSTOMERS), "customer_id")
    return with_branch_name(customers_df, warehouse, default=None).select(
        "customer_id",
        "phone_hash",
        "customer_name",
        "in_blacklist",
        *named(
            known_before="coalesce(first_order_date < business_date, false)",
            last_order_date="business_date",
        ),
        "order_source",
        "organization_name",
        "net_revenue",
        "is_cancelled",
        *named(
            days_since_last_order=days_until(
                get_latest_order_date(warehouse), "business_date"
            )
        ),
    )


def compute_customer_favorites(warehouse: Warehouse) -> DataFrame:
    """Compute each customer's average days between orders and their top product and category by quantity."""
    orders_df = read_identified_orders(warehouse)
    avg_gap = money_per_unit(
        "datediff(max(business_date), min(business_date))", "count(*) - 1"
    )
    stats_df = orders_df.groupBy("customer_id").agg(
        *named(orders_count="count(*)", avg_days_between_orders=avg_gap)
    )
    by_product_df = (
        warehouse.read(ORDER_ITEMS)
        .filter("NOT is_deleted AND NOT is_modifier AND product_id IS NOT NULL")
        .join(orders_df.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(*named(bought=quantity_sum("quantity")))
    )
    # min(struct(-quantity, key)) selects the highest quantity, breaking ties by lowest product ID or category name.
    by_category_df = (
        by_product_df.join(
            warehouse.read(PRODUCTS).select("product_id", "category_name"),
            "product_id",
            "left",
        )
        .groupBy("customer_id", "category_name")
        .agg(
            *named(
                product="min(struct(-bought AS negated, product_id))",
                bought=quantity_sum("bought"),
            )
        )
    )
    favorites_df = by_category_df.groupBy("customer_id").agg(
        *named(
            favorite_product_id="min(product).product_id",
            favorite_product_qty=quantity("-min(product).negated"),
            favorite_category="min(IF(category_name <> '', struct(-bought, category_name), NULL)).category_name",
        )
    )
    return stats_df.join(favorites_df, "customer_id", "left")
