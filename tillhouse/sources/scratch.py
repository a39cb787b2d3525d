"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Location


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return Location(spark, configured_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Location(spark, Path(tempfile.mkdtemp(prefix="tillhouse-")).as_uri())
    temp_dir.file_system.deleteOnExit(temp_dir.path)
    sc.setCheckpointDir(temp_dir.uri)
    return Location(spark, sc.getCheckpointDir())


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = get_checkpoint_dir(spark) / f"tillhouse-{uuid4().hex}"
    scratch_dir.file_system.mkdirs(scratch_dir.path)
    scratch_dir.file_system.deleteOnExit(scratch_dir.path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The files are kept until the application exits."""
    return _written(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Yield a materialized copy of a DataFrame and delete its files when the context exits."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    try:
        yield _written(rows, scratch_dir, compression)
    finally:
        scratch_dir.file_system.delete(scratch_dir.path, True)
        scratch_dir.file_system.cancelDeleteOnExit(scratch_dir.path)


def _written(
    rows: DataFrame, scratch_dir: Location, compression: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(scratch_dir.uri, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.uri)
