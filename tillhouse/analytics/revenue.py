"""Revenue trends. All window functions run on aggregates, so input size is bounded by the date or branch count."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import to_money, money_sum, zero_if_null, share_of
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import literal, named
from tillhouse.functions.times import (
    calendar_columns,
    local_date,
    local_hour,
    month_start,
)
from tillhouse.marts.clock import loaded_days
from tillhouse.marts.mart import Mart, whole_history
from tillhouse.operators.relations import union_all
from tillhouse.sources.tables import ORDERS, Table
from tillhouse.sources.warehouse import Warehouse

# 52 weeks, so that the prior-year date falls on the same weekday.
YOY_OFFSET_DAYS = 364
HOURS_PER_WEEK = 7 * 24


def _aggregate_and_fill_gaps(
    orders: DataFrame,
    group_columns: list[str],
    bucket_column: str,
    all_buckets_expr: str,
) -> DataFrame:
    """Aggregate orders and revenue by group and time bucket, filling missing buckets with zeros.

    ``all_buckets_expr`` is a SQL array expression, which may aggregate over the buckets present in the group.
    """
    totals = orders.groupBy(*group_columns, bucket_column).agg(
        *named(orders_count="count(*)", net_revenue=money_sum("net_revenue"))
    )
    totals_map_expr = f"map_from_entries(collect_list(struct({bucket_column}, struct(orders_count, net_revenue))))"
    totals_by_group = totals.groupBy(*group_columns).agg(
        *named(slots=all_buckets_expr, totals=totals_map_expr)
    )
    return totals_by_group.selectExpr(
        *group_columns, "totals", f"explode(slots) AS {bucket_column}"
    ).select(
        *group_columns,
        bucket_column,
        *named(
            **{
                name: zero_if_null(f"totals[{bucket_column}].{name}")
                for name in ("orders_count", "net_revenue")
            }
        ),
    )


def revenue_by_calendar_day(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return daily, trailing 7-day and prior-year revenue for every calendar date in the sales history."""
    orders = warehouse.read(ORDERS, window).withColumnRenamed(
        "business_date", "calendar_date"
    )
    daily_totals = _aggregate_and_fill_gaps(
        orders, [], "calendar_date", "sequence(min(calendar_date), max(calendar_date))"
    )
    return daily_totals.select(
        "calendar_date",
        *named(
            **calendar_columns("calendar_date"),
            is_weekend="weekday(calendar_date) >= 5",
            orders_count="orders_count",
            net_revenue="net_revenue",
            revenue_7d=to_money(
                "sum(net_revenue) OVER (ORDER BY calendar_date ROWS 6 PRECEDING)"
            ),
            revenue_year_before=f"lag(net_revenue, {YOY_OFFSET_DAYS}) OVER (ORDER BY calendar_date)",
        ),
    )


REVENUE_CALENDAR = Mart(
    Table("mart_revenue_calendar", ("calendar_date",)),
    revenue_by_calendar_day,
    whole_history,
)


def compare_months(warehouse: Warehouse) -> DataFrame:
    """Compute each branch's month-over-month and year-over-year revenue change, and its share of chain growth."""
    loaded_range = loaded_days(warehouse)
    all_months_expr = f"sequence({month_start(literal(loaded_range.start))}, {literal(loaded_range.end)}, INTERVAL 1 MONTH)"
    orders = warehouse.read(ORDERS).select(
        "*", *named(month_start=month_start("business_date"))
    )
    branch_window = "OVER (PARTITION BY organization_id ORDER BY month_start)"
    monthly_totals = _aggregate_and_fill_gaps(
        orders, ["organization_id"], "month_start", all_months_expr
    ).select(
        "organization_id",
        "month_start",
        "net_revenue",
        *named(
            previous_month_revenue=f"lag(net_revenue) {branch_window}",
            previous_year_revenue=f"lag(net_revenue, 12) {branch_window}",
        ),
    )
    month_delta = "net_revenue - previous_month_revenue"
    year_delta = "net_revenue - previous_year_revenue"
    return monthly_totals.select(
        "*",
        *named(
            month_delta=to_money(month_delta),
            year_delta=to_money(year_delta),
            year_growth=share_of(year_delta, "previous_year_revenue"),
            growth_contribution=share_of(
                month_delta, f"sum({month_delta}) OVER (PARTITION BY month_start)"
            ),
        ),
    )


def compare_periods(warehouse: Warehouse, period: DateWindow) -> DataFrame:
    """Compare branch sales in a bounded period with the preceding period of equal length, to detect declines."""
    combined_period = DateWindow(
        period.start - (period.end - period.start) - timedelta(days=1), period.end
    )
    is_current = period.covers("business_date")
    metrics = named(
        orders_count=f"count_if({is_current})",
        previous_orders=f"count_if(NOT {is_current})",
        net_revenue=money_sum(f"IF({is_current}, net_revenue, 0)"),
        previous_revenue=money_sum(f"IF({is_current}, 0, net_revenue)"),
    )
    growth_metrics = named(
        revenue_delta=to_money("net_revenue - previous_revenue"),
        revenue_growth=share_of("net_revenue - previous_revenue", "previous_revenue"),
    )
    return (
        warehouse.read(ORDERS, combined_period)
        .groupBy("organization_id")
        .agg(*metrics)
        .select("*", *growth_metrics)
    )


def build_weekly_heatmap(warehouse: Warehouse) -> DataFrame:
    """Aggregate each branch's orders and revenue for every hour of the week, using ``opened_at`` in local time."""
    week_hour = f"weekday({local_date('opened_at')}) * 24 + {local_hour('opened_at')}"
    orders = (
        warehouse.read(ORDERS)
        .filter("opened_at IS NOT NULL")
        .select("*", *named(week_hour=week_hour))
    )
    hourly_totals = _aggregate_and_fill_gaps(
        orders, ["organization_id"], "week_hour", f"sequence(0, {HOURS_PER_WEEK - 1})"
    )
    return hourly_totals.select(
        "organization_id",
        *named(
            iso_weekday="CAST(week_hour DIV 24 + 1 AS int)",
            open_hour="pmod(week_hour, 24)",
            orders_count="orders_count",
            net_revenue="net_revenue",
            revenue_share=share_of(
                "net_revenue", "sum(net_revenue) OVER (PARTITION BY organization_id)"
            ),
        ),
    )


def compare_with_targets(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare monthly branch revenue with ``(organization_id, month_start, target_revenue)`` rows.

    Targets without sales and sales without targets are both kept.
    """
    sales = orders.select(
        "organization_id",
        "net_revenue",
        *named(month_start=month_start("business_date")),
    )
    monthly_totals = (
        union_all([sales, targets])
        .groupBy("organization_id", "month_start")
        .agg(
            *named(
                target_revenue=money_sum("target_revenue"),
                actual_revenue=money_sum("net_revenue"),
            )
        )
    )
    return monthly_totals.select(
        "*",
        *named(
            gap=to_money(
                f"{zero_if_null('actual_revenue')} - {zero_if_null('target_revenue')}"
            ),
            attainment=share_of(zero_if_null("actual_revenue"), "target_revenue"),
            outcome="CASE WHEN target_revenue IS NULL THEN 'no_target' WHEN actual_revenue IS NULL THEN 'no_sales' "
            "WHEN actual_revenue >= target_revenue THEN 'met' ELSE 'missed' END",
        ),
    )
