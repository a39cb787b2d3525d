"""Helpers for running queries and reading and comparing their results."""

from __future__ import annotations

import importlib
import inspect
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.tables import INPUTS, Table

Row = dict[str, object]

_PACKAGES = (
    "ingest",
    "marts",
    "datasets",
    "reporting",
    "quality",
    "analytics",
    "models",
    "plans",
    "streaming",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"tillhouse.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_queries(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run the named queries and return their completed futures.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), queries[name]
            )
            for name in names
        }


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def stored(folder: str, table: Table) -> list[Row]:
    """Read the rows of an input table from Parquet."""
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in INPUTS:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def group_rows(rows: Iterable[Row], *key_columns: str) -> dict[tuple, list[Row]]:
    """Group rows by the key columns, preserving their order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return dict(groups)


def total(rows: Iterable[Row], column: str) -> Decimal | int:
    """Sum a column's non-null values."""
    return sum(row[column] or 0 for row in rows)


def assert_rows_equal(
    actual: DataFrame | list[Row], expected: DataFrame | Iterable[Row]
) -> None:
    """Assert that rows match on the columns of ``actual``, ignoring row order. Only floats get a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    columns = list((actual or expected or [{}])[0])
    left, right = (
        sorted(([row[name] for name in columns] for row in rows), key=_rank)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"got and expected {differences} in {dict(zip(columns, actual_row))}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def _rank(values: list) -> list[str]:
    def normalize(value: object) -> str:
        if isinstance(value, datetime):
            return str(value.timestamp())
        return (
            f"{float(value) + 0.0:.6f}"
            if isinstance(value, int | Decimal | float)
            else repr(value)
        )

    return [
        normalize(value)
        for value in sorted(values, key=lambda value: isinstance(value, float))
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
