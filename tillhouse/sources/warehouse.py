"""Transactional Parquet tables using copy-on-write and a commit log.

Parquet cannot be updated in place, and an overwrite that fails midway loses the table. Instead, each
write goes to a new directory with one subdirectory per partition, and a small commit file lists the
directories that make up each table. Nothing is overwritten or deleted, readers see only complete
commits, and updating selected dates rewrites only the affected partitions. Concurrent writers require
a file system with atomic renames, such as HDFS; on other file systems, run one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from threading import RLock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.date_ranges import ALL_DATES, DateSet, DateWindow
from tillhouse.session import configure
from tillhouse.sources.commits import CommitLog, ConflictError, TableVersion
from tillhouse.sources.files import COMPRESSION, Location
from tillhouse.sources.partitions import (
    COARSE_LAYOUTS,
    PARTITION_COLUMN,
    PERIODS,
    Selection,
    Shards,
    folder_matches_partitions,
    partition_expr,
    get_covering_partitions,
)
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import Table

DEFAULT_PERIOD = "day"
DEFAULT_SHARDS = 1024
MAX_CONCURRENT_STEPS = 8
MAX_ATTEMPTS = 5
# Parquet Bloom filters let a lookup of a few thousand IDs skip nearly all non-matching row groups.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.fpp#{}": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{}": "8",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}


class Warehouse:
    """Writable tables under ``root``, layered over the read-only ``NAME.parquet`` tables in ``source``.

    A table is read from ``source`` until it is first written. For new tables, ``period`` sets the date
    partition granularity (``day``, ``month`` or ``year``) and ``shards`` the number of hash partitions.
    An instance supports one job at a time; use :meth:`reopened` to create one per concurrent job.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        period: str = DEFAULT_PERIOD,
        shards: int = DEFAULT_SHARDS,
    ) -> None:
        if period not in PERIODS or shards < 1:
            raise ValueError(
                f"the period must be one of {', '.join(PERIODS)}, and there must be a shard"
            )
        self.spark = configure(spark)
        self.root = Location(spark, root)
        self.source = Location(spark, source) if source else None
        if self.source and not self.source.exists():
            raise FileNotFoundError(source)
        self._period = period
        self._shards = shards
        self._commits = CommitLog(self.root / "commits")
        self._pending: dict[str, TableVersion] | None = None
        self._turns: dict[str, RLock] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, source: str, period: str = "year"
    ) -> Warehouse:
        """Create a warehouse over ``source`` whose written tables are deleted when the application exits.

        Partitioning is coarse because tables written once and read in full gain nothing from fine partitions.
        """
        return cls(spark, create_scratch_dir(spark).uri, source, period, shards=1)

    def reopened(self) -> Warehouse:
        """Return a new instance over the same tables, with independent transaction state."""
        return Warehouse(
            self.spark,
            self.root.uri,
            self.source and self.source.uri,
            self._period,
            self._shards,
        )

    def is_written(self, table: Table) -> bool:
        """Return whether the table has been written under ``root``."""
        return self._version(table) is not None

    def read(self, table: Table, selection: Selection = ALL_DATES) -> DataFrame:
        """Read the selected dates or shards of a table. An input table that does not exist yet is read as empty."""
        version = self._version(table)
        if version:
            df = self._scan(table, version, selection)
        elif table.schema:
            source_path = self.source and self.source / f"{table.name}.parquet"
            df = self._parquet(
                table.schema,
                [source_path] if source_path and source_path.exists() else [],
            )
        else:
            raise LookupError(f"{table.name} has not been written to {self.root.uri}")
        return (
            df.filter(selection.covers(table.dated_by))
            if table.dated_by and selection != ALL_DATES
            else df
        )

    def span(self, table: Table) -> DateWindow | None:
        """Return the table's date range, or None if it is empty.

        For a table written under ``root``, only the first and last partitions are scanned.
        """
        partition_dates = sorted(
            date.fromisoformat(folder.rpartition("=")[2])
            for folder in self.folders(table)
        )
        if not partition_dates:
            return DateWindow.spanning(self.read(table), table.dated_by)
        boundary_dates = DateSet(frozenset((partition_dates[0], partition_dates[-1])))
        return DateWindow.spanning(
            self._scan(table, self._version(table), boundary_dates), table.dated_by
        )

    def shards_of(self, table: Table, rows: DataFrame) -> Shards:
        """Return the shards that the keys in ``rows`` hash to. The table must be sharded and already written."""
        shard_rows = (
            rows.selectExpr(partition_expr(table, self._version(table).layout))
            .distinct()
            .collect()
        )
        return Shards(frozenset(shard for (shard,) in shard_rows))

    def replace(
        self, table: Table, rows: DataFrame, selection: Selection = ALL_DATES
    ) -> None:
        """Overwrite the selected dates or shards with ``rows``, leaving the rest of the table unchanged."""
        if selection == ALL_DATES:
            self._write(table, rows)
            return
        version = self._version(table)
        predicate = selection.covers(
            table.dated_by or partition_expr(table, version.layout)
        )
        rows = rows.filter(predicate)
        if version:
            affected_partitions = get_covering_partitions(selection, version.layout)
            retained_df = self._scan(table, version, selection).filter(
                f"NOT {predicate}"
            )
            retained_dirs = [
                folder
                for folder in version.folders
                if not folder_matches_partitions(folder, affected_partitions)
            ]
            self._write(
                table,
                rows.unionByName(retained_df, allowMissingColumns=True),
                version.layout,
                retained_dirs,
            )
        elif table.schema:
            self._write(
                table,
                rows.unionByName(
                    self.read(table).filter(f"NOT {predicate}"),
                    allowMissingColumns=True,
                ),
            )
        else:
            self._write(table, rows)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without rewriting the data already under ``root``."""
        version = self._version(table)
        if version:
            aligned_df = self._parquet(
                StructType.fromJson(version.schema), []
            ).unionByName(rows, allowMissingColumns=True)
            self._write(table, aligned_df, version.layout, version.folders)
        elif table.schema:
            self._write(
                table, self.read(table).unionByName(rows, allowMissingColumns=True)
            )
        else:
            self._write(table, rows)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or none if it fails. Nested transactions join the outer one."""
        if self._pending is not None:
            yield
            return
        self._commits.catch_up()
        self._pending = {}
        try:
            yield
            self._commits.commit(self._pending)
        finally:
            self._pending = None

    def retrying(self, step: Callable[[], object]) -> None:
        """Run a step in a transaction, retrying on commit conflicts."""
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                with self.transaction():
                    step()
                return
            except ConflictError:
                if attempt == MAX_ATTEMPTS:
                    raise

    @contextmanager
    def changing(self, table: Table) -> Iterator[None]:
        """Open a read-modify-write transaction, using a per-table lock to serialize concurrent steps."""
        with self.transaction(), self._turns.setdefault(table.name, RLock()):
            yield

    def together(self, steps: Iterable[Callable[[], object]]) -> list:
        """Run independent steps as concurrent Spark jobs, in one transaction, and return their results."""
        with self.transaction(), ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
            return [future.result() for future in futures]

    def folders(self, table: Table) -> list[str]:
        """Return the Parquet directories of the table's current version, for tools that read files directly."""
        version = self._version(table)
        return (
            [(self.root / folder).uri for folder in version.folders] if version else []
        )

    def unused_folders(self) -> list[str]:
        """Return the directories not referenced by the latest commit.

        They are safe to delete once no job or reader is running.
        """
        self._commits.catch_up()
        used_dirs = {
            folder
            for version in self._commits.tables.values()
            for folder in version.folders
        }
        write_dirs = [
            f"{name}/{write_dir}"
            for name in self._commits.tables
            for write_dir in (self.root / name).names()
        ]
        used_parent_dirs = {
            folder.rpartition("/")[0] for folder in used_dirs
        }.intersection(write_dirs)
        partition_dirs = [
            f"{write_dir}/{partition}"
            for write_dir in used_parent_dirs
            for partition in (self.root / write_dir).names()
        ]
        return sorted(
            (self.root / folder).uri
            for folder in {*write_dirs, *partition_dirs} - used_dirs - used_parent_dirs
        )

    def _version(self, table: Table) -> TableVersion | None:
        if self._pending is None:
            self._commits.catch_up()
        return (self._pending or {}).get(table.name) or self._commits.tables.get(
            table.name
        )

    def _scan(
        self, table: Table, version: TableVersion, selection: Selection
    ) -> DataFrame:
        """Read all rows in the partitions that overlap the selection. Partition pruning skips the rest."""
        schema = StructType.fromJson(version.schema)
        locations = [self.root / folder for folder in version.folders]
        if not (version.layout and locations):
            return self._parquet(schema, locations)
        df = self._parquet(schema, locations, basePath=(self.root / table.name).uri)
        if selection != ALL_DATES:
            df = df.filter(
                get_covering_partitions(selection, version.layout).covers(
                    PARTITION_COLUMN
                )
            )
        if version.layout == "day":
            # Use the partition column as the date so downstream filters prune partitions, including in SQL views.
            df = df.withColumn(table.dated_by, col(PARTITION_COLUMN))
        return df.drop("write", PARTITION_COLUMN)

    def _parquet(
        self, schema: StructType | str, locations: list[Location], **options: str
    ) -> DataFrame:
        if not locations:
            # limit(0) tells the optimizer that the DataFrame is empty.
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*(location.uri for location in locations))
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        layout: str | int | None = None,
        retained_dirs: Iterable[str] = (),
    ) -> None:
        write_dir = f"{table.name}/write=w{uuid4().hex}"
        target = self.root / write_dir
        layout = layout or (
            self._period
            if table.dated_by
            else self._shards if table.is_sharded else None
        )
        if layout:
            output_df = rows.selectExpr(
                "*", f"{partition_expr(table, layout)} AS {PARTITION_COLUMN}"
            )
            if layout not in COARSE_LAYOUTS:
                # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
                output_df = output_df.hint("rebalance", PARTITION_COLUMN)
            writer = output_df.sortWithinPartitions(
                PARTITION_COLUMN, table.dated_by or table.key[0]
            ).write.partitionBy(PARTITION_COLUMN)
            if table.is_searched_by_id:
                writer.options(
                    **{
                        option.format(*table.key): value
                        for option, value in _BLOOM_FILTER_OPTIONS.items()
                    }
                )
            writer.parquet(target.uri, compression=COMPRESSION)
            new_dirs = [f"{write_dir}/{folder}" for folder in target.names()]
        else:
            rows.write.parquet(target.uri, compression=COMPRESSION)
            new_dirs = [write_dir]
        new_versions = {
            table.name: TableVersion(
                rows.schema.jsonValue(), layout, [*retained_dirs, *new_dirs]
            )
        }
        if self._pending is None:
            self._commits.commit(new_versions)
        else:
            self._pending.update(new_versions)
