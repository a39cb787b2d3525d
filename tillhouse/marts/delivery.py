"""Delivery performance marts, aggregated daily by zone and monthly by grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_per_unit, share_of
from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import named
from tillhouse.functions.times import month_start
from tillhouse.marts.mart import BRANCH_DAY_KEY, Mart, with_branch_name
from tillhouse.operators.percentiles import aggregate_with_percentiles
from tillhouse.sources.tables import DELIVERIES, Table, daily_table
from tillhouse.sources.warehouse import Warehouse

# A precision of 0.01 degrees gives grid cells of about 1 km from north to south.
GRID_DECIMAL_PLACES = 2

_COORDINATE_COLUMNS = ("latitude", "longitude")
_MAP_KEY = ("month_start", "organization_id", "cell_latitude", "cell_longitude")
_DURATION_COLUMNS = ("delay_minutes", "cooking_minutes", "courier_waiting_minutes")


def aggregate_delivery_metrics(
    deliveries_df: DataFrame, group_cols: tuple[str, ...]
) -> DataFrame:
    """Compute counts, late and SLA rates, mean durations and exact delivery time percentiles per group."""
    duration_cols = ("delivery_minutes", *_DURATION_COLUMNS)
    agg_exprs = {
        "delivery_orders": "count(*)",
        "late_orders": "count_if(is_late)",
        "active_deliveries": "count_if(is_active)",
        **{f"sum_{column}": f"sum({column})" for column in duration_cols},
        **{f"count_{column}": f"count({column})" for column in duration_cols},
    }
    return aggregate_with_percentiles(
        deliveries_df, group_cols, "delivery_minutes", {"p90": 90, "p95": 95}, agg_exprs
    ).select(
        *group_cols,
        "delivery_orders",
        "late_orders",
        "active_deliveries",
        *named(
            late_rate=share_of("late_orders", "delivery_orders"),
            sla_rate=share_of("delivery_orders - late_orders", "delivery_orders"),
            p90_delivery_minutes="CAST(p90 AS double)",
            p95_delivery_minutes="CAST(p95 AS double)",
            **{
                f"avg_{column}": money_per_unit(f"sum_{column}", f"count_{column}")
                for column in duration_cols
            },
        ),
    )


def delivery_sla(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate delivery metrics by day, branch and zone, including redeliveries and deliveries without an order."""
    group_cols = (*BRANCH_DAY_KEY, "delivery_zone")
    return with_branch_name(
        aggregate_delivery_metrics(warehouse.read(DELIVERIES, window), group_cols),
        warehouse,
    ).select(
        *group_cols,
        "organization_name",
        "delivery_orders",
        "late_orders",
        "late_rate",
        "sla_rate",
        "avg_delivery_minutes",
        "p90_delivery_minutes",
        "p95_delivery_minutes",
        *(f"avg_{column}" for column in _DURATION_COLUMNS),
    )


def delivery_map(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Aggregate delivery metrics by month, branch and grid cell.

    Each cell is keyed by its south-west corner. Deliveries without valid coordinates get null cell coordinates.
    """
    has_valid_coordinates = "abs(latitude) <= 90 AND abs(longitude) <= 180"
    cell_exprs = {
        f"cell_{axis}": f"CAST(IF({has_valid_coordinates}, floor({axis}, {GRID_DECIMAL_PLACES}), NULL) AS decimal(12,8))"
        for axis in _COORDINATE_COLUMNS
    }
    binned_df = warehouse.read(DELIVERIES, window).select(
        "*", *named(month_start=month_start("business_date"), **cell_exprs)
    )
    return aggregate_delivery_metrics(binned_df, _MAP_KEY).select(
        *_MAP_KEY,
        "delivery_orders",
        "late_orders",
        "late_rate",
        "avg_delivery_minutes",
        "p90_delivery_minutes",
    )


DELIVERY_MAP = Mart(
    Table("mart_delivery_map", _MAP_KEY, "month_start"),
    delivery_map,
    DateWindow.whole_months,
)
DELIVERY_SLA = Mart(
    daily_table("mart_delivery_sla", "organization_id", "delivery_zone"), delivery_sla
)
