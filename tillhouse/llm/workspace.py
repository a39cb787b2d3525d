"""Intermediate table management for multi-step operators."""

from __future__ import annotations

from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import overridden
from tillhouse.sources.scratch import staged

_SETTINGS = {
    # Every step writes its output to a table, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join when the narrow side turns out to be small, to avoid sorting the texts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class Workspace(ExitStack):
    """Context manager that stages intermediate tables in the shared checkpoint directory and deletes them on exit.

    If an executor is lost, only its share of the current step is recomputed. Tables that the
    operator's result reads must outlive the context, so write those with ``materialize`` instead.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._spark = spark

    def __enter__(self) -> Self:
        self.enter_context(overridden(self._spark, _SETTINGS))
        return self

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a staging table and read it back. The result is valid until the context exits."""
        return self.enter_context(staged(df))
