"""Anomaly detection for daily branch metrics.

Each branch's baseline is estimated from its previous eight weeks and adjusted for chain-wide weekly
seasonality and recent trend. Small branches have few daily orders, so each metric uses its own noise model.
Deviations are expressed as deviance residuals (the signed square root of the deviance), comparable to z-scores.
If a branch's past residuals are overdispersed, its new scores are scaled down accordingly.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import zero_if_null
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.marts.mart import BRANCH_DAY_KEY
from tillhouse.operators.relations import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DELIVERIES, LOSSES, ORDERS
from tillhouse.sources.warehouse import Warehouse

BASELINE_DAYS = 56
CHAIN_LEVEL_DAYS = 14
MIN_BASELINE_DAYS = 14
MIN_BASELINE_ORDERS = 10
ANOMALY_THRESHOLD = 3.5

_TOTAL_COLUMNS = (
    "orders",
    "revenue",
    "revenue_squares",
    "refunds",
    "deliveries",
    "late",
)
_BASELINE_WINDOW = f"ORDER BY unix_date(business_date) RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING"


def score_branch_anomalies(
    warehouse: Warehouse, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return observed and expected values, a score and an anomaly flag per branch, completed day and metric.

    Rows that cannot be scored have a null score and a ``not_scored`` reason. Scoring never uses future data.
    """
    branch_window = f"OVER (PARTITION BY organization_id {_BASELINE_WINDOW})"
    daily_totals_df = _build_daily_branch_totals(
        warehouse, DateWindow(end=get_latest_order_date(warehouse) - timedelta(days=1))
    )
    baseline_df = (
        daily_totals_df.join(_estimate_chain_baseline(daily_totals_df), "business_date")
        .select("*", *named(past_days=f"count(*) {branch_window}"))
        .select(
            "*",
            *named(
                **{
                    f"past_{column}": f"sum({column}) {branch_window}"
                    for column in (*_TOTAL_COLUMNS, "pattern")
                }
            ),
        )
        .select(
            "*",
            *named(
                has_normal=f"past_days >= {MIN_BASELINE_DAYS} AND past_orders >= {MIN_BASELINE_ORDERS}"
            ),
        )
    )
    metric_exprs = _build_metric_exprs()
    stack_args = ", ".join(
        f"{literal(name)}, {observed}, IF(has_normal, {expected}, NULL), IF(has_normal, {deviance}, NULL)"
        for name, (observed, expected, deviance) in metric_exprs.items()
    )
    unpivot_expr = f"stack({len(metric_exprs)}, {stack_args}) AS (metric, observed, expected, deviance)"
    residuals_df = baseline_df.selectExpr(
        *BRANCH_DAY_KEY, "has_normal", unpivot_expr
    ).select("*", *named(departure="IF(observed IS NULL, NULL, sqrt(abs(deviance)))"))
    # Estimate dispersion from the mean absolute residual, which is less sensitive to outliers than the variance.
    metric_window = f"OVER (PARTITION BY organization_id, metric {_BASELINE_WINDOW})"
    dispersion = f"greatest(1, pi() / 2 * pow(avg(departure) {metric_window}, 2))"
    scored_df = residuals_df.select(
        "*",
        *named(
            score=f"round(sign(observed - expected) * departure / sqrt({dispersion}), 4)"
        ),
    )
    return scored_df.select(
        *BRANCH_DAY_KEY,
        "metric",
        *named(
            observed="round(observed, 4)",
            expected="round(expected, 4)",
            score="score",
            is_anomaly=f"coalesce(abs(score) >= {threshold}, false)",
            not_scored="CASE WHEN NOT has_normal THEN 'short history' WHEN score IS NULL THEN 'nothing to compare' END",
        ),
    )


def _build_daily_branch_totals(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate daily totals since each branch's first order, zero-filling days with no activity."""
    orders_df = warehouse.read(ORDERS, window)
    first_order_dates_df = orders_df.groupBy("organization_id").agg(
        *named(opened="min(business_date)")
    )
    sales_exprs = named(
        orders="1", revenue="net_revenue", revenue_squares="net_revenue * net_revenue"
    )
    input_dfs = [
        orders_df.select(*BRANCH_DAY_KEY, *sales_exprs),
        warehouse.read(DELIVERIES, window).select(
            *BRANCH_DAY_KEY, *named(deliveries="1", late="CAST(is_late AS int)")
        ),
        warehouse.read(LOSSES, window)
        .filter("loss_type = 'refund'")
        .select(*BRANCH_DAY_KEY, *named(refunds="1")),
        first_order_dates_df.selectExpr(
            "organization_id",
            f"explode(sequence(opened, {literal(window.end)})) AS business_date",
        ),
    ]
    agg_exprs = {
        column: f"CAST({zero_if_null(f'sum({column})')} AS double)"
        for column in _TOTAL_COLUMNS
    }
    by_branch_day = union_all(input_dfs).groupBy(*BRANCH_DAY_KEY)
    return materialize(by_branch_day.agg(*named(**agg_exprs)))


def _estimate_chain_baseline(daily_totals_df: DataFrame) -> DataFrame:
    """Estimate relative daily order volume as the weekday seasonal factor times the chain-wide trailing average."""
    chain_daily_df = daily_totals_df.groupBy("business_date").agg(
        *named(per_branch="(sum(orders) + 1) / count(*)")
    )
    trailing_avg = f"avg(per_branch) OVER (ORDER BY business_date ROWS BETWEEN {CHAIN_LEVEL_DAYS} PRECEDING AND 1 PRECEDING)"
    chain_level_df = chain_daily_df.select(
        "*", *named(level=f"coalesce({trailing_avg}, per_branch)")
    )
    expanding_window = (
        "ORDER BY business_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    weekday_window = f"OVER (PARTITION BY weekday(business_date) {expanding_window})"
    # Add a pseudo-observation at the current level to shrink the factor towards 1 when history is short.
    seasonal_factor = f"coalesce((sum(per_branch) {weekday_window} + level) / (sum(level) {weekday_window} + level), 1)"
    return chain_level_df.select(
        "business_date", *named(pattern=f"{seasonal_factor} * level")
    )


def _build_metric_exprs() -> dict[str, tuple[str, str, str]]:
    """Return SQL expressions for each metric's observed value, expected value and deviance."""
    expected_orders, expected_revenue = (
        f"(past_{column} * pattern / past_pattern)" for column in ("orders", "revenue")
    )
    avg_check = "try_divide(revenue, orders)"
    expected_avg_check = "(past_revenue / past_orders)"
    check_ratio = f"greatest(try_divide({avg_check}, {expected_avg_check}), 0.01)"
    check_dispersion = f"greatest(try_divide(past_revenue_squares / past_orders, pow({expected_avg_check}, 2)) - 1, 0.01)"
    expected_refunds = (
        f"(greatest(orders, {expected_orders}) * (past_refunds + 0.5) / past_orders)"
    )
    expected_late_rate = "((past_late + 0.5) / (past_deliveries + 1))"
    late_deviance = _poisson_deviance("late", f"deliveries * {expected_late_rate}")
    on_time_deviance = _poisson_deviance(
        "(deliveries - late)", f"deliveries * (1 - {expected_late_rate})"
    )
    # Revenue is a compound Poisson sum of order values, so its variance is its mean times this factor.
    revenue_dispersion = "try_divide(past_revenue_squares, past_revenue)"
    return {
        "orders": (
            "orders",
            expected_orders,
            _poisson_deviance("orders", expected_orders),
        ),
        "net_revenue": (
            "revenue",
            expected_revenue,
            f"try_divide({_poisson_deviance('revenue', expected_revenue)}, {revenue_dispersion})",
        ),
        "avg_check": (
            avg_check,
            expected_avg_check,
            f"2 * orders * ({check_ratio} - 1 - ln({check_ratio})) / {check_dispersion}",
        ),
        "refunds": (
            "refunds",
            expected_refunds,
            _poisson_deviance("refunds", expected_refunds),
        ),
        "late_rate": (
            "try_divide(late, deliveries)",
            expected_late_rate,
            f"{late_deviance} + {on_time_deviance}",
        ),
    }


def _poisson_deviance(observed: str, expected: str) -> str:
    """Return a SQL expression for the Poisson deviance."""
    return f"2 * ({zero_if_null(f'{observed} * ln(try_divide({observed}, {expected}))')} - {observed} + {expected})"
