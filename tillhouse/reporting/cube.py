"""Back-office-style OLAP reports computed from the fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import money_sums, quantity_sum
from tillhouse.functions.date_ranges import ALL_DATES, DateWindow
from tillhouse.functions.sql import named
from tillhouse.functions.text import UNKNOWN, default_if_empty
from tillhouse.marts.mart import prefilter_by_orders
from tillhouse.marts.sales import LINE_AMOUNTS
from tillhouse.sources.tables import ORDER_ITEMS, ORDERS
from tillhouse.sources.warehouse import Warehouse

MEASURES = {
    "orders_count": "count(DISTINCT order_id)",
    "items_qty": quantity_sum("quantity"),
    **money_sums(*LINE_AMOUNTS),
}


def build_cube_report(
    warehouse: Warehouse,
    row_fields: Sequence[Sequence[str]],
    measures: Sequence[str],
    window: DateWindow = ALL_DATES,
) -> DataFrame:
    """Aggregate the order lines in ``window``, grouping by the first available field in each candidate list.

    Fields are resolved against order lines first, then orders. Lists with no available field and
    unknown measures are ignored. Null or empty strings are reported as ``unknown``, except in ID columns.
    """
    available_columns = {*ORDER_ITEMS.columns, *ORDERS.columns}
    resolved_fields = (
        next((name for name in candidates if name in available_columns), None)
        for candidates in row_fields
    )
    dimensions = list(dict.fromkeys(name for name in resolved_fields if name))
    agg_exprs = {
        name: MEASURES[name]
        for name in measures
        if name in MEASURES and name not in dimensions
    }
    if not agg_exprs:
        raise ValueError(
            f"no available measure was requested; the measures are {', '.join(MEASURES)}"
        )

    lines_df = warehouse.read(ORDER_ITEMS, window)
    if order_columns := [
        name for name in dimensions if name not in ORDER_ITEMS.columns
    ]:
        orders_df = warehouse.read(ORDERS).select("order_id", *order_columns)
        lines_df = lines_df.join(
            prefilter_by_orders(orders_df, lines_df, window), "order_id", "left"
        )
    label_columns = {
        name
        for name, data_type in lines_df.dtypes
        if data_type == "string" and not name.endswith("_id")
    }
    group_exprs = {
        name: default_if_empty(name, UNKNOWN) if name in label_columns else name
        for name in dimensions
    }
    return lines_df.groupBy(*named(**group_exprs)).agg(*named(**agg_exprs))
