"""Ranks and running totals that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tillhouse.functions.sql import named
from tillhouse.operators.relations import null_safe_join
from tillhouse.sources.scratch import materialize

# Maximum number of rows from one group to sort in a single window partition.
ROWS_PER_WINDOW = 10_000

Order = Sequence[str | Column]
# Maps each measure name to its (aggregate function, value expression).
_Measures = Mapping[str, tuple[str, str]]
_COMBINE_TEMPLATES = {
    "sum": "{} + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_running_totals(
    rows: DataFrame,
    *,
    group_by: Sequence[str] = (),
    order_by: Order,
    sums: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``NAME_before`` (over preceding rows) and ``NAME_overall`` (over the whole group) for each measure.

    With no preceding rows, a sum is 0 and a min or max is null. A plain window sends each group to a
    single task however skewed the data is, so it is used only for small groups. Large groups are
    split into slices.
    """
    exprs_by_function = {"sum": sums or {}, "min": minima or {}, "max": maxima or {}}
    measures = {
        name: (function, value)
        for function, values in exprs_by_function.items()
        for name, value in values.items()
    }
    if not group_by:
        return _running_totals_sliced(rows, group_by, order_by, measures)
    large_groups = (
        rows.groupBy(*group_by)
        .count()
        .filter(f"count > {ROWS_PER_WINDOW}")
        .drop("count")
    )
    if large_groups.isEmpty():
        return _running_totals_single_window(rows, group_by, order_by, measures)
    large_groups = materialize(large_groups)
    small_group_rows, large_group_rows = (
        null_safe_join(rows, large_groups, group_by, how)
        for how in ("left_anti", "left_semi")
    )
    small_group_totals = _running_totals_single_window(
        small_group_rows, group_by, order_by, measures
    )
    return small_group_totals.unionByName(
        _running_totals_sliced(large_group_rows, group_by, order_by, measures)
    )


def with_position(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``position``, the 1-based row number in the given order."""
    ranked = with_running_totals(rows, order_by=order, sums={"rows": "1"})
    return ranked.select(*rows.columns, *named(position="rows_before + 1"))


def take_top_n(rows: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a 1-based ``position``. Each task emits only its local top rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def _running_totals_single_window(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, measures: _Measures
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, (function, value) in measures.items():
        measure = expr(f"{function}({value})")
        running_value = measure.over(preceding_frame)
        columns[f"{name}_before"] = (
            coalesce(running_value, lit(0)) if function == "sum" else running_value
        )
        columns[f"{name}_overall"] = measure.over(full_frame)
    return rows.withColumns(columns)


def _running_totals_sliced(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, measures: _Measures
) -> DataFrame:
    """Compute running totals by combining a window within each slice with a window over the slice totals.

    After a distributed sort, Spark's row ids increase in sort order, so an id range is a slice of
    bounded size regardless of skew. The ids are materialized so that retries cannot change them.
    """
    indexed = materialize(
        rows.orderBy(*group_by, *order_by).withColumn(
            "_mark", monotonically_increasing_id()
        )
    )
    group_key = f"struct({', '.join(group_by) or 0})"
    sliced = indexed.select(
        "*",
        *named(
            _slice=f"struct({group_key} AS owner, _mark DIV {ROWS_PER_WINDOW} AS place)"
        ),
    )
    within_slice = _running_totals_single_window(
        sliced,
        ["_slice"],
        ["_mark"],
        {f"_inside_{name}": measures[name] for name in measures},
    )
    slice_totals = sliced.groupBy("_slice").agg(
        *named(
            **{
                f"_total_{name}": f"{function}({value})"
                for name, (function, value) in measures.items()
            }
        )
    )
    slice_measures = {
        name: (function, f"_total_{name}") for name, (function, _) in measures.items()
    }
    across_slices = _running_totals_single_window(
        slice_totals, ["_slice.owner"], ["_slice.place"], slice_measures
    )
    before_exprs = {
        f"{name}_before": _COMBINE_TEMPLATES[function].format(
            f"{name}_before", f"_inside_{name}_before"
        )
        for name, (function, _) in measures.items()
    }
    overall_columns = [f"{name}_overall" for name in measures]
    return within_slice.join(across_slices, "_slice").select(
        *rows.columns, *named(**before_exprs), *overall_columns
    )
