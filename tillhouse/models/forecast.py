"""Daily revenue forecasts: a branch's recent level times its weekday seasonality and the chain-wide trend.

Every parameter is derived from exponentially weighted sums, so fitting all branches at once takes
one aggregation of the orders and a few window functions over seven rows per branch.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sum, zero_if_null
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.functions.times import days_until
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.mart import BRANCH_DAY_KEY
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import ORDERS
from tillhouse.sources.warehouse import Warehouse

HORIZON_DAYS = 14
# Exponential decay half-life, in weeks, for each model component.
HALF_LIVES = {"level": 4, "growth": 8, "pattern": 26}
# Order count at which branch-level and chain-wide seasonality get equal weight.
SEASONALITY_PRIOR_ORDERS = 3_000
# Standard deviation of the prior that shrinks the weekly growth rate towards 0.
GROWTH_PRIOR = 0.03

_BRANCH_WINDOW = "OVER (PARTITION BY organization_id)"


def get_daily_branch_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the order count and revenue for each branch and trading day."""
    orders = warehouse.read(ORDERS).filter("organization_id IS NOT NULL")
    return orders.groupBy(*BRANCH_DAY_KEY).agg(
        *named(orders="count(*)", revenue=money_sum("net_revenue"))
    )


def forecast_revenue(
    daily_revenue: DataFrame, cutoff_date: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each branch's revenue for ``horizon`` days after ``cutoff_date``, using data up to that date."""
    history = _fill_missing_days(
        daily_revenue.filter(DateWindow(end=cutoff_date).covers("business_date")),
        cutoff_date,
    )
    trend = f"exp({_estimate_weekly_growth(history)}D * datediff(business_date, {literal(cutoff_date)}) / 7)"
    # Exposure scales each open day by the trend, to adjust for growth between that day and the cutoff.
    measures = {
        "exposure": f"is_open * {trend}",
        "orders": "orders",
        "revenue": "revenue",
    }
    weighted_sums = {
        f"{component}_{name}": zero_if_null(
            f"sum({measure} * {_decay_weight(component)})"
        )
        for component in ("level", "pattern")
        for name, measure in measures.items()
    }
    weekday_totals = history.groupBy(
        "organization_id", *named(weekday="weekday(business_date)")
    ).agg(*named(**weighted_sums))
    level = f"try_divide(sum(level_revenue) {_BRANCH_WINDOW}, sum(level_exposure * pattern) {_BRANCH_WINDOW})"
    forecast_dates = (
        f"sequence({literal(cutoff_date)} + 1, {literal(cutoff_date)} + {horizon})"
    )
    return (
        _with_weekday_seasonality(materialize(weekday_totals))
        .select("*", *named(level=level))
        .select(
            "*",
            *named(
                business_date=f"explode(filter({forecast_dates}, day -> weekday(day) = weekday))"
            ),
        )
        .select(
            *BRANCH_DAY_KEY,
            *named(
                forecast_revenue=f"round(greatest(level * pattern * {trend}, 0), 2)"
            ),
        )
    )


def backtest(warehouse: Warehouse, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return forecast, actual and baseline revenue for a holdout of the last ``horizon`` complete days.

    The latest day is incomplete and is excluded. The seasonal naive baseline repeats the last training week.
    """
    cutoff_date = get_latest_order_date(warehouse) - timedelta(days=horizon + 1)
    daily_revenue = materialize(get_daily_branch_revenue(warehouse))
    actual = daily_revenue.select(*BRANCH_DAY_KEY, *named(actual="revenue"))
    last_week = daily_revenue.filter(
        DateWindow.ending(cutoff_date, 7).covers("business_date")
    ).select(
        "organization_id", *named(weekday="weekday(business_date)", baseline="revenue")
    )
    comparison = (
        forecast_revenue(daily_revenue, cutoff_date, horizon)
        .select("*", *named(weekday="weekday(business_date)"))
        .join(actual, list(BRANCH_DAY_KEY), "left")
        .join(last_week, ["organization_id", "weekday"], "left")
    )
    revenue_columns = named(
        actual_revenue=zero_if_null("actual"), baseline_revenue=zero_if_null("baseline")
    )
    return comparison.select(
        "organization_id", "business_date", *revenue_columns, "forecast_revenue"
    )


def _decay_weight(component: str) -> str:
    return f"pow(0.5, weeks_ago / {HALF_LIVES[component]})"


def _fill_missing_days(daily_revenue: DataFrame, cutoff_date: date) -> DataFrame:
    """Union the trading days with a date spine where ``is_open`` is 1 from each branch's first order onwards."""
    opening_dates = daily_revenue.groupBy("organization_id").agg(
        *named(opened="min(business_date)")
    )
    # Cover at least a week so that even a new branch has a row for every weekday.
    date_range = (
        f"sequence(least(opened, {literal(cutoff_date)} - 6), {literal(cutoff_date)})"
    )
    date_spine = opening_dates.selectExpr(
        "*", f"explode({date_range}) AS business_date"
    ).select(*BRANCH_DAY_KEY, *named(is_open="CAST(business_date >= opened AS int)"))
    history = date_spine.unionByName(daily_revenue, allowMissingColumns=True)
    return history.select(
        "*", *named(weeks_ago=f"{days_until(cutoff_date, 'business_date')} DIV 7")
    )


def _estimate_weekly_growth(history: DataFrame) -> float:
    """Estimate the weekly slope of log revenue per open branch day using weighted ridge regression."""
    weekly_stats = history.groupBy("weeks_ago").agg(
        *named(
            x="-weeks_ago",
            y="ln(try_divide(sum(revenue), sum(is_open)))",
            w=f"sum(orders) * {_decay_weight('growth')}",
        )
    )
    covariance = "sum(w * x * y) - sum(w * x) * sum(w * y) / sum(w)"
    variance = "sum(w * x * x) - sum(w * x) * sum(w * x) / sum(w)"
    slope = f"({covariance}) / ({variance} + {GROWTH_PRIOR**-2})"
    (growth,) = (
        weekly_stats.filter("y IS NOT NULL AND w > 0")
        .selectExpr(zero_if_null(slope))
        .first()
    )
    return round(growth, 6)


def _with_weekday_seasonality(weekday_totals: DataFrame) -> DataFrame:
    """Add each weekday's revenue relative to an average day, blending chain-wide and branch-level estimates."""

    def daily_mean_expr(over_clause: str) -> str:
        return f"try_divide(sum(pattern_revenue) {over_clause}, sum(pattern_exposure) {over_clause})"

    (chain_mean,) = weekday_totals.selectExpr(zero_if_null(daily_mean_expr(""))).first()
    branch_orders = f"sum(pattern_orders) {_BRANCH_WINDOW}"
    blend_columns = named(
        shared=f"coalesce(try_divide({daily_mean_expr('OVER (PARTITION BY weekday)')}, {chain_mean}D), 1)",
        own=f"try_divide(pattern_revenue, pattern_exposure * {daily_mean_expr(_BRANCH_WINDOW)})",
        trust=f"{branch_orders} / ({branch_orders} + {SEASONALITY_PRIOR_ORDERS})",
    )
    return weekday_totals.select("*", *blend_columns).select(
        "*", *named(pattern="shared + trust * coalesce(own - shared, 0)")
    )
