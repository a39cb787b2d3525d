"""Daily revenue deduction marts: discounts and losses.

An order can have several discounts or losses in one group. Each mart counts order revenue in two
ways: once per discount or loss row, and once per order in the ``distinct_`` columns. Rows are
pre-aggregated by group and order before the join, so both are computed in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import (
    money_per_unit,
    money_sum,
    zero_if_null,
    share_of,
    share_of_sums,
)
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import named
from tillhouse.marts.mart import (
    UPDATED_AT_AGG,
    Mart,
    prefilter_by_orders,
    with_branch_name,
)
from tillhouse.sources.tables import DISCOUNTS, LOSSES, ORDERS, daily_table
from tillhouse.sources.warehouse import Warehouse

_PROMO_TABLE = daily_table(
    "mart_discount_promo", "organization_id", "discount_name", "discount_type"
)
_LOSS_TABLE = daily_table("mart_losses", "organization_id", "loss_type", "loss_reason")


def discount_promo(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate usage of each discount by day and branch."""
    discounts = warehouse.read(DISCOUNTS, window)
    per_order = discounts.groupBy(*_PROMO_TABLE.key, "order_id").agg(
        *named(
            uses="count(*)",
            given=money_sum("discount_sum"),
            manual=money_sum("IF(is_manual, discount_sum, NULL)"),
        ),
        *named(**UPDATED_AT_AGG),
    )
    measures = {
        "orders_count": "count(*)",
        "discount_sum": money_sum("given"),
        "manual_discount_sum": zero_if_null(money_sum("manual")),
        "manual_discount_orders": "count(manual)",
        "gross_revenue": zero_if_null(money_sum("uses * gross_revenue")),
        "net_revenue": zero_if_null(money_sum("uses * net_revenue")),
        "distinct_gross_revenue": zero_if_null(money_sum("gross_revenue")),
        "distinct_net_revenue": zero_if_null(money_sum("net_revenue")),
        **UPDATED_AT_AGG,
    }
    joined = per_order.join(
        get_order_revenue(warehouse, discounts, window), "order_id", "left"
    )
    return with_branch_name(
        joined.groupBy(*_PROMO_TABLE.key).agg(*named(**measures)), warehouse
    ).select(
        *_PROMO_TABLE.key,
        "organization_name",
        *measures,
        *named(
            avg_discount_per_order=money_per_unit("discount_sum", "orders_count"),
            discount_share=zero_if_null(share_of("discount_sum", "gross_revenue")),
            distinct_discount_share=zero_if_null(
                share_of("discount_sum", "distinct_gross_revenue")
            ),
        ),
    )


def daily_losses(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate losses by day, branch, type and reason, including their share of the affected orders' revenue."""
    losses = warehouse.read(LOSSES, window)
    per_order = losses.groupBy(*_LOSS_TABLE.key, "order_id").agg(
        *named(events="count(*)", lost=money_sum("loss_sum"), **UPDATED_AT_AGG)
    )
    measures = {
        "loss_sum": money_sum("lost"),
        "orders_affected": "count(order_id)",
        "loss_share": zero_if_null(share_of_sums("lost", "events * net_revenue")),
        "distinct_loss_share": zero_if_null(share_of_sums("lost", "net_revenue")),
        **UPDATED_AT_AGG,
    }
    joined = per_order.join(
        get_order_revenue(warehouse, losses, window), "order_id", "left"
    )
    totals = joined.groupBy(*_LOSS_TABLE.key).agg(*named(**measures))
    return with_branch_name(totals, warehouse).select(
        *_LOSS_TABLE.key, "organization_name", *measures
    )


def get_order_revenue(
    warehouse: Warehouse, facts: DataFrame, window: DateWindow
) -> DataFrame:
    """Return gross and net revenue for the orders that the window's ``facts`` may reference."""
    return prefilter_by_orders(
        warehouse.read(ORDERS).select("order_id", "gross_revenue", "net_revenue"),
        facts,
        window,
    )


DISCOUNT_PROMO = Mart(_PROMO_TABLE, discount_promo)
DAILY_LOSSES = Mart(_LOSS_TABLE, daily_losses)
