"""Estimate the revenue that branches lose because late deliveries reduce repeat purchases.

Late and on-time orders are compared within strata of similar customer order frequency, and the strata
are pooled into one odds ratio (Peto's method). The cost of a late order is the drop in repeat
probability times the average spend of repeat customers served on time in the same stratum.
The estimate is observational, and covers only the ``REPEAT_WINDOW_DAYS`` after each order.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import to_money, zero_if_null
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import named
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.models.delivered_orders import REPEAT_WINDOW_DAYS, delivered_orders
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def compute_late_delivery_losses(warehouse: Warehouse) -> DataFrame:
    """Return each branch's late orders, lost repeat purchases and lost revenue, with a confidence interval."""
    training_window = DateWindow(
        end=get_latest_order_date(warehouse) - timedelta(days=REPEAT_WINDOW_DAYS)
    )
    return estimate_losses(delivered_orders(warehouse), training_window)


def estimate_losses(orders: DataFrame, training_window: DateWindow) -> DataFrame:
    """Estimate the effect of lateness in ``training_window``, where outcomes are known, and apply it to all orders."""
    is_late, is_on_time = (
        f"{training_window.covers('business_date')} AND {condition}"
        for condition in ("is_late", "NOT is_late")
    )
    outcome_aggs = {
        "late": f"count_if({is_late})",
        "late_back": f"count_if({is_late} AND came_back)",
        "punctual": f"count_if({is_on_time})",
        "punctual_back": f"count_if({is_on_time} AND came_back)",
        "punctual_revenue": f"sum(IF({is_on_time}, revenue_after, 0))",
    }
    branch_strata = materialize(
        orders.groupBy(
            "organization_id", *named(habit="floor(2 * log2(recent_orders))")
        ).agg(
            *named(
                delivered_orders="count(*)",
                late_orders="count_if(is_late)",
                **outcome_aggs,
            )
        )
    )
    strata = branch_strata.groupBy("habit").agg(
        *named(**{name: f"CAST(sum({name}) AS double)" for name in outcome_aggs})
    )
    effect, std_error = _pooled_log_odds_ratio(strata)
    baselines = strata.select(
        "habit",
        *named(
            chance="try_divide(punctual_back, punctual)",
            worth="try_divide(punctual_revenue, punctual_back)",
        ),
    )

    def lost_repeats_expr(log_odds_ratio: float) -> str:
        odds_ratio = f"{math.exp(log_odds_ratio)}D"
        return f"late_orders * (chance - chance * {odds_ratio} / (1 - chance + chance * {odds_ratio}))"

    def lost_revenue_expr(log_odds_ratio: float) -> str:
        return zero_if_null(
            to_money(f"sum({to_money(f'{lost_repeats_expr(log_odds_ratio)} * worth')})")
        )

    return (
        branch_strata.join(baselines, "habit")
        .groupBy("organization_id")
        .agg(
            *named(
                delivered_orders="sum(delivered_orders)",
                late_orders="sum(late_orders)",
                return_odds_ratio=f"round({math.exp(effect)}D, 4)",
                lost_returns=zero_if_null(
                    f"round(sum({lost_repeats_expr(effect)}), 2)"
                ),
                lost_revenue_estimate=lost_revenue_expr(effect),
                lost_revenue_low=lost_revenue_expr(effect + CONFIDENCE_Z * std_error),
                lost_revenue_high=lost_revenue_expr(effect - CONFIDENCE_Z * std_error),
            )
        )
    )


def _pooled_log_odds_ratio(strata: DataFrame) -> tuple[float, float]:
    """Return the log odds ratio of reordering after a late order and its standard error, or zeros if not estimable."""
    order_count = "(late + punctual)"
    repeat_count = "(late_back + punctual_back)"
    observed_minus_expected, variance = (
        strata.filter(f"{order_count} > 1")
        .selectExpr(
            f"sum(late_back - late * {repeat_count} / {order_count})",
            f"sum(late * punctual * {repeat_count} * ({order_count} - {repeat_count}) / pow({order_count}, 2) / ({order_count} - 1))",
        )
        .first()
    )
    return (
        (round(observed_minus_expected / variance, 6), round(variance**-0.5, 6))
        if variance
        else (0.0, 0.0)
    )
