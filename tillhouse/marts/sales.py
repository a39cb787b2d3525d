"""Daily sales marts by order source, product and payment class, plus daily branch KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    to_money,
    money_per_unit,
    money_sum,
    money_sums,
    zero_if_null,
    quantity_sum,
    safe_divide,
    share,
    share_of,
)
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import named
from tillhouse.functions.text import or_empty
from tillhouse.ingest.report_marts import payment_class
from tillhouse.marts.mart import (
    BRANCH_DAY_KEY,
    UPDATED_AT_AGG,
    Mart,
    prefilter_by_orders,
    with_branch_name,
    with_catalog_names,
)
from tillhouse.operators.relations import null_safe_join
from tillhouse.sources.tables import (
    DELIVERIES,
    LOSSES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    daily_table,
)
from tillhouse.sources.warehouse import Warehouse

ORDER_AMOUNTS = ("gross_revenue", "discount_sum", "net_revenue", "refund_sum")
LINE_AMOUNTS = ("gross_revenue", "discount_sum", "net_revenue", "cost_sum")

# Points deducted from a branch's health score (out of 100) when the corresponding rate is 1.
HEALTH_PENALTIES = {
    "late_rate": 30,
    "cancel_rate": 30,
    "discount_share": 20,
    "refund_share": 20,
}

_SOURCE_DAY_KEY = (*BRANCH_DAY_KEY, "order_source")
_ORDER_AGGS = {
    "orders_count": "count(*)",
    "cancelled_orders": "count_if(is_cancelled)",
    **money_sums(*ORDER_AMOUNTS),
    **UPDATED_AT_AGG,
}
_ORDER_RATIOS = {
    "avg_check": zero_if_null(money_per_unit("net_revenue", "orders_count")),
    "discount_share": zero_if_null(share_of("discount_sum", "gross_revenue")),
    "cancel_rate": zero_if_null(share_of("cancelled_orders", "orders_count")),
}


def order_totals(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate order counts and amounts by day, branch and source. Includes cancelled orders, as all marts do."""
    return (
        warehouse.read(ORDERS, window)
        .groupBy(*_SOURCE_DAY_KEY)
        .agg(*named(**_ORDER_AGGS))
    )


def daily_sales(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Compute order totals with quantities and ratios. Items are pre-aggregated per order to avoid join fan-out."""
    orders_df = warehouse.read(ORDERS, window)
    items_df = prefilter_by_orders(warehouse.read(ORDER_ITEMS), orders_df, window)
    quantities_df = items_df.groupBy("order_id").agg(
        *named(quantity=quantity_sum("quantity"))
    )
    totals_df = (
        orders_df.join(quantities_df, "order_id", "left")
        .groupBy(*_SOURCE_DAY_KEY)
        .agg(*named(**_ORDER_AGGS, items_qty=zero_if_null(quantity_sum("quantity"))))
    )
    return with_branch_name(totals_df, warehouse).select(
        *_SOURCE_DAY_KEY,
        "organization_name",
        *_ORDER_AGGS,
        "items_qty",
        *named(**_ORDER_RATIOS),
    )


def branch_kpi(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Compute sales, delivery and loss metrics and a health score for each branch-day with orders."""
    orders_df = (
        warehouse.read(ORDERS, window)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(*named(**_ORDER_AGGS))
    )
    deliveries_df = (
        warehouse.read(DELIVERIES, window)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(*named(delivery_orders="count(*)", late_orders="count_if(is_late)"))
    )
    losses_df = (
        warehouse.read(LOSSES, window)
        .groupBy(*BRANCH_DAY_KEY)
        .agg(*named(total_losses=money_sum("loss_sum")))
    )
    joined_df = null_safe_join(
        null_safe_join(orders_df, deliveries_df, BRANCH_DAY_KEY, "left"),
        losses_df,
        BRANCH_DAY_KEY,
        "left",
    )
    metrics_df = joined_df.fillna(
        0, ["delivery_orders", "late_orders", "total_losses"]
    ).select(
        "*",
        *named(
            **_ORDER_RATIOS,
            late_rate=zero_if_null(share_of("late_orders", "delivery_orders")),
            refund_share=zero_if_null(safe_divide("refund_sum", "net_revenue")),
        ),
    )
    penalty = " + ".join(
        f"{weight} * {rate}" for rate, weight in HEALTH_PENALTIES.items()
    )
    return with_branch_name(metrics_df, warehouse).select(
        *BRANCH_DAY_KEY,
        "organization_name",
        "orders_count",
        "net_revenue",
        "discount_sum",
        "refund_sum",
        *_ORDER_RATIOS,
        "delivery_orders",
        "late_orders",
        "late_rate",
        "updated_at",
        *named(
            sla_rate=share("1 - late_rate"),
            total_losses="total_losses",
            loss_share=share_of("total_losses", "net_revenue"),
            health_score=to_money(f"greatest(0, 100 - ({penalty}))"),
        ),
    )


def product_sales(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate quantity, amounts and margin for all order items by day, branch and product.

    Groups are small, so partial aggregation barely reduces the row count. Repartitioning by the
    grouping key first takes one shuffle instead of the two the distinct order count would need.
    """
    group_cols = (*BRANCH_DAY_KEY, "product_id")
    agg_exprs = named(
        items_qty=quantity_sum("quantity"),
        **money_sums(*LINE_AMOUNTS),
        orders_count="count(DISTINCT order_id)",
    )
    items_df = warehouse.read(ORDER_ITEMS, window).repartition(*group_cols)
    totals_df = items_df.groupBy(*group_cols).agg(*agg_exprs, *named(**UPDATED_AT_AGG))
    return with_catalog_names(with_branch_name(totals_df, warehouse), warehouse).select(
        *group_cols,
        "organization_name",
        "product_name",
        "category_name",
        "items_qty",
        *LINE_AMOUNTS,
        "updated_at",
        *named(
            profit_sum=to_money("net_revenue - cost_sum"),
            orders_count="orders_count",
            food_cost_percent=zero_if_null(share_of("cost_sum", "net_revenue")),
            avg_price=zero_if_null(money_per_unit("net_revenue", "items_qty")),
            margin_rate=share_of("net_revenue - cost_sum", "net_revenue"),
        ),
    )


def payment_mix(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate order payments and refunds by day and branch, using the back-office payment classes."""
    totals_by_type_df = (
        warehouse.read(PAYMENTS, window)
        .groupBy(*BRANCH_DAY_KEY, "payment_type")
        .agg(
            *named(
                rows="count(*)",
                paid=money_sum("payment_sum"),
                paid_back=money_sum("greatest(-payment_sum, 0)"),
            )
        )
    )
    return totals_by_type_df.groupBy(
        *BRANCH_DAY_KEY, *named(payment_class=payment_class(or_empty("payment_type")))
    ).agg(
        *named(
            payments="sum(rows)",
            payment_sum=money_sum("paid"),
            paid_back_sum=money_sum("paid_back"),
        )
    )


PAYMENT_MIX = Mart(
    daily_table("mart_payment_mix", "organization_id", "payment_class"), payment_mix
)
ORDER_TOTALS = Mart(
    daily_table("mart_order_totals", "organization_id", "order_source"), order_totals
)
DAILY_SALES = Mart(
    daily_table("mart_daily_sales", "organization_id", "order_source"), daily_sales
)
BRANCH_KPI = Mart(daily_table("mart_branch_kpi", "organization_id"), branch_kpi)
PRODUCT_SALES = Mart(
    daily_table("mart_product_sales", "organization_id", "product_id"), product_sales
)
