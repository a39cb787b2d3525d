"""Exact percentiles computed without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, named


def aggregate_with_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    totals: Mapping[str, str],
) -> DataFrame:
    """Return one row per group, with additive ``totals`` and the interpolated ``percentiles`` of ``value_column``.

    Percentile p of n sorted non-null values lies at the 0-based position ``p / 100 * (n - 1)``.
    Each group is first reduced to a histogram with one bin per distinct value. Each bin's value is
    then weighted by the overlap of its rank range with the unit interval starting at that position.
    Decimal arithmetic is used so that results can be compared exactly with a threshold.
    """
    histogram = rows.groupBy(*keys, value_column).agg(
        *named(_weight=f"count({value_column})", **totals)
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value_column} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_histogram = histogram.select(
        "*",
        *named(
            _end=f"sum(_weight) OVER ({window_prefix} CURRENT ROW)",
            _size=f"sum(_weight) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
        ),
    )

    def percentile_expr(percent: int) -> str:
        position = f"{literal(Decimal(percent) / 100)} * (_size - 1)"
        overlap = f"least(_end, {position} + 1) - greatest(_end - _weight, {position})"
        return f"sum({value_column} * CAST(greatest({overlap}, 0) AS decimal(3,2)))"

    return cumulative_histogram.groupBy(*keys).agg(
        *named(**{name: f"sum({name})" for name in totals}),
        *named(
            **{name: percentile_expr(percent) for name, percent in percentiles.items()}
        ),
    )
