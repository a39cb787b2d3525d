"""Natural, locale-aware sorting of report results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.types import StringType

from tillhouse.functions.sql import let
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.ordering import with_position

# Case- and accent-insensitive Russian collation.
DICTIONARY_COLLATION = "ru_CI_AI"


def sort_rows(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Sort rows by one column and assign a new ``position``.

    Numbers, including numeric strings, sort by value and come before other text. Other text uses
    natural sort order, so "Set 2" precedes "Set 10". Null and empty values sort last in both
    directions. Ties are broken by the previous position, if any, then by the other columns.
    """
    if column not in df.columns:
        raise ValueError(
            f"cannot sort by {column!r}; the columns are {', '.join(df.columns)}"
        )
    is_string = isinstance(df.schema[column].dataType, StringType)
    sort_keys = (
        _build_text_sort_keys(null_if_empty(f"`{column}`"))
        if is_string
        else [col(column)]
    )
    sort_order = [
        key.desc_nulls_last() if descending else key.asc_nulls_last()
        for key in sort_keys
    ]
    renamed_df = df.withColumnRenamed("position", "_earlier")
    tiebreakers = [
        asc_nulls_last(name)
        for name in sorted(renamed_df.columns, key=lambda name: name != "_earlier")
    ]
    return (
        with_position(renamed_df, sort_order + tiebreakers)
        .drop("_earlier")
        .orderBy("position")
    )


def _build_text_sort_keys(text_expr: str) -> list[Column]:
    is_number = rf"{text_expr} RLIKE r'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"
    # Prefix each digit sequence with its length so that numbers of any size sort numerically.
    length_prefixed = let(
        "digits",
        "trim(LEADING '0' FROM run)",
        "concat(lpad(length(digits), 10, '0'), digits)",
    )
    tokens = f"regexp_extract_all({text_expr}, '[0-9]+|[^0-9]+', 0)"
    natural_sort_key = f"array_join(transform({tokens}, run -> IF(run RLIKE '^[0-9]', {length_prefixed}, run)), '')"
    return [
        expr(f"NOT {is_number}"),
        expr(f"CASE WHEN {is_number} THEN try_cast({text_expr} AS double) END"),
        expr(f"collate({natural_sort_key}, '{DICTIONARY_COLLATION}')"),
    ]
