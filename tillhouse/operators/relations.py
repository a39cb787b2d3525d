"""Shared union, join and repartitioning helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, greatest, lit, struct

# A hot key has more than 1 / MAX_HOT_KEYS of all rows, which caps the number of hot keys at this value.
MAX_HOT_KEYS = 50_000
# A key with fewer rows cannot overload a task, so it is never hot, even in a small table.
MIN_HOT_ROWS = 100
# Number of 64-bit words in the prefilter bitmap. Only non-zero words are broadcast, one row each.
_BITMAP_CELLS = 1 << 20
# An input below this size per core is split into too few scan tasks to keep the cores busy.
_NARROW_SCAN_BYTES_PER_CORE = 8 << 20
# Minimum input size that justifies the overhead of a separate task.
_REPARTITION_BYTES_PER_TASK = 256 << 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def skewed_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a ``lookup`` with one narrow row per key, spreading hot keys across tasks.

    Rows with a hot key (at most ``MAX_HOT_KEYS`` keys) get their values from a broadcast join and are
    salted so that they do not skew the regular join used for the other keys. ``counts`` provides each
    key's row ``count``. If omitted, it is computed here, which scans ``rows`` more than once.
    """
    keys = list(keys)
    value_columns = [column for column in lookup.columns if column not in keys]
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_threshold = greatest(
        counts.agg(F.sum("count")).scalar() / MAX_HOT_KEYS, lit(MIN_HOT_ROWS)
    )
    packed_lookup = lookup.select(*keys, struct(*value_columns).alias("_found"))
    hot_keys = counts.filter(col("count") > hot_threshold).select(
        *keys, lit(True).alias("_is_hot")
    )
    hot_keys = hot_keys.join(
        packed_lookup.withColumnRenamed("_found", "_broadcast"), keys, "left"
    )

    flagged = null_safe_join(rows, broadcast(hot_keys), keys, "left")
    salted = flagged.withColumn("_salt", expr("IF(_is_hot, spark_partition_id(), -1)"))
    # Wrap the constant salt in explode() so that the optimizer does not remove it from the join key.
    joined = salted.join(
        packed_lookup.selectExpr("*", "explode(array(-1)) AS _salt"),
        [*keys, "_salt"],
        "left",
    )
    joined = joined.withColumn("_found", coalesce("_broadcast", "_found"))
    result = {"inner": joined.filter("_found IS NOT NULL"), "left": joined}[how]
    return result.select(
        *keys, *(column for column in rows.columns if column not in keys), "_found.*"
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``lookup``, plus a few false positives, without shuffling ``rows``.

    The lookup keys are hashed into a bitmap of bounded size, which is broadcast. Use this before a
    join to reduce the shuffle of a wide or large table. Both sides' keys must have the same types.
    """
    return split_by_keys(rows, lookup, keys)[0]


def split_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see :func:`prefilter_by_keys`) and definite non-matches."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"(shiftright({key_hash}, 6) & {_BITMAP_CELLS - 1})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = lookup.groupBy(expr(f"{word_index} AS _cell")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_bit_set = expr(f"{word_index} = _cell AND _bits & {bit_mask} <> 0")
    return tuple(
        rows.join(broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key before a fan-out. An explicit partition count stops AQE from coalescing small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for a scan is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Payloads compress so well that a file read by a single scan task can be expensive to parse.
    A large input already has enough tasks and is not shuffled.
    """
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _REPARTITION_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _NARROW_SCAN_BYTES_PER_CORE
        else rows
    )
