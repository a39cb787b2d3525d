"""Upserts whose result is independent of record order and batching.

Every incoming record has a version in its ``age`` column, and a stored row tracks the source version
of each of its values. Merging is therefore a plain aggregation: duplicate keys are combined on the
map side, the merge is idempotent, and a late-arriving record never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.date_ranges import ALL_DATES, DateSet, DateSelection
from tillhouse.functions.sql import named, is_in, struct_of
from tillhouse.operators.relations import (
    estimate_size_bytes,
    null_safe_join,
    prefilter_by_keys,
    split_by_keys,
    union_all,
)
from tillhouse.sources.partitions import Selection
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Up to this many ids are pushed down to the scan, where Bloom filters skip files with no matches.
MAX_LISTED_IDS = 10_000
# Smaller tables are joined directly, which is cheaper than the extra stages that build bitmaps.
MIN_BITMAP_BYTES = 2 << 20

_VERSION_PREFIX = "_age_"


def record_version_expr(
    *places: str, fetched_at: str = "fetched_at", poll_id: str = "poll_id"
) -> str:
    """Build a record version that sorts by fetch time, then poll id, then position in the payload."""
    return struct_of(
        fetched_at=f"CAST({fetched_at} AS timestamp)",
        poll_id=f"CAST({poll_id} AS bigint)",
        place=f"CAST(array({', '.join(places)}) AS array<int>)",
    )


# Null timestamps sort first, so rows stored before any merge rank below every incoming record. An empty
# incoming value ranks lower still, so it is used only when the row has no other value.
_STORED_VERSION = record_version_expr(fetched_at="NULL", poll_id="0")
_EMPTY_VERSION = record_version_expr(fetched_at="NULL", poll_id="-1")


@dataclass(frozen=True)
class MergeRules:
    """Per-column rules for merging records with the same key. Unlisted columns come from the newest record."""

    oldest: tuple[str, ...] = ()
    """Columns that keep the values of the stored row, or of the oldest record if there is no stored row."""
    oldest_known: tuple[str, ...] = ()
    """Columns that each keep their first non-null value."""
    newest_filled: tuple[str, ...] = ()
    """String columns that each take their newest non-empty value."""
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()


LAST_WRITE_WINS = MergeRules()


@dataclass(frozen=True)
class _ColumnGroup:
    """Columns whose merged values all come from the same record."""

    name: str
    columns: tuple[str, ...]
    pick: str
    record_age: str = "age"
    eligible: str = "true"

    @property
    def stamp(self) -> str:
        return _VERSION_PREFIX + self.name

    @property
    def winner(self) -> str:
        sort_key = f"CASE WHEN {self.eligible} THEN coalesce({self.stamp}, {_STORED_VERSION}) END"
        return (
            f"{self.pick}(struct({', '.join(self.columns)}, {self.stamp}), {sort_key})"
        )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by the ``order`` columns."""
    value_columns = ", ".join(column for column in rows.columns if column not in key)
    latest = rows.groupBy(*key).agg(
        *named(latest=f"max_by(struct({value_columns}), struct({', '.join(order)}))")
    )
    return latest.selectExpr(*key, "latest.*")


def drop_version_columns(rows: DataFrame) -> DataFrame:
    """Drop the internal version columns from a merged table."""
    return rows.drop(
        *(column for column in rows.columns if column.startswith(_VERSION_PREFIX))
    )


def with_latest_version(rows: DataFrame) -> DataFrame:
    """Replace a merged table's version columns with ``age``, the version of each row's newest record."""
    return drop_version_columns(
        rows.withColumnRenamed(f"{_VERSION_PREFIX}newest", "age")
    )


def merge_records(
    records: DataFrame, key: Sequence[str], rules: MergeRules = LAST_WRITE_WINS
) -> DataFrame:
    """Merge records, versioned by their ``age`` column, into one row per key."""
    columns = [column for column in records.columns if column != "age"]
    version_exprs = {
        group.stamp: group.record_age
        for group in _build_column_groups(columns, key, rules)
    }
    return _collapse_by_key(
        records.select("*", *named(**version_exprs)), columns, key, rules
    )


def upsert(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    rules: MergeRules = LAST_WRITE_WINS,
) -> Selection:
    """Upsert records, versioned by ``age``, into a table by its key. Returns the days or shards rewritten.

    Only rows whose key may exist on both sides are joined and grouped. Partitions that contain none of
    the incoming keys are not rewritten.
    """
    columns = [column for column in records.columns if column != "age"]
    incoming = merge_records(records, table.key, rules)
    with warehouse.changing(table):
        if not (table.schema or warehouse.is_written(table)):
            warehouse.replace(table, incoming)
            return ALL_DATES
        with staged(incoming) as incoming:
            is_sharded = table.is_sharded and warehouse.is_written(table)
            affected_partitions = (
                warehouse.shards_of(table, incoming)
                if is_sharded
                else get_affected_days(warehouse, table, incoming)
            )
            stored = warehouse.read(table, affected_partitions)
            warehouse.replace(
                table,
                _upsert_rows(stored, incoming, columns, table.key, rules),
                affected_partitions,
            )
        return affected_partitions


def insert_new(
    warehouse: Warehouse, table: Table, rows: DataFrame, days: DateSelection = ALL_DATES
) -> None:
    """Append one row for each key that is not yet in the table. Stored rows are not rewritten.

    If a key always has the same date, pass the rows' ``days`` to avoid scanning other dates.
    """
    with warehouse.changing(table):
        if table.schema or warehouse.is_written(table):
            rows = null_safe_join(
                rows,
                warehouse.read(table, days).select(*table.key),
                table.key,
                "left_anti",
            )
        warehouse.append(table, rows.dropDuplicates(list(table.key)))


def get_affected_days(
    warehouse: Warehouse, table: Table, incoming: DataFrame, key: Sequence[str] = ()
) -> DateSelection:
    """Return the dates of the incoming rows and of any stored rows with the same keys."""
    if not (table.dated_by and warehouse.is_written(table)):
        return ALL_DATES
    key = key or table.key
    days = incoming.select(table.dated_by)
    if table.dated_by not in key:
        days = days.union(
            filter_by_batch_ids(warehouse.read(table), incoming, *key).select(
                table.dated_by
            )
        )
    return DateSet.found_in(days, table.dated_by)


def filter_by_batch_ids(
    stored: DataFrame, batch: DataFrame, id_column: str
) -> DataFrame:
    """Return the stored rows whose id is in ``batch``, pruning other rows at the scan or before the shuffle."""
    ids = batch.select(id_column)
    collected_ids = ids.distinct().limit(MAX_LISTED_IDS + 1).collect()
    if len(collected_ids) <= MAX_LISTED_IDS:
        return stored.filter(is_in(id_column, (value for (value,) in collected_ids)))
    return prefilter_by_keys(stored, ids, [id_column]).join(ids, id_column, "left_semi")


def _upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    rules: MergeRules,
) -> DataFrame:
    """Merge stored rows with one incoming row per key. Rows that the bitmap filter rules out skip the shuffle."""
    if estimate_size_bytes(stored) < MIN_BITMAP_BYTES:
        return _upsert_with_join(stored, incoming, columns, key, rules)
    # The empty unions coerce both sides' keys to the same types, so that equal keys have equal hashes.
    stored = union_all([stored, incoming.select(*key).limit(0)])
    incoming = union_all([incoming, stored.select(*key).limit(0)])
    candidates, unmatched = split_by_keys(stored, incoming, key)
    updates, inserts = split_by_keys(incoming, candidates, key)
    return union_all(
        [
            unmatched,
            _upsert_with_join(candidates, updates, columns, key, rules),
            inserts,
        ]
    )


def _upsert_with_join(
    stored: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    rules: MergeRules,
) -> DataFrame:
    incoming_keys = incoming.select(*key)
    unmatched = null_safe_join(stored, incoming_keys, key, "left_anti")
    rows_to_merge = union_all(
        [null_safe_join(stored, incoming_keys, key, "left_semi"), incoming]
    )
    return union_all([unmatched, _collapse_by_key(rows_to_merge, columns, key, rules)])


def _collapse_by_key(
    rows: DataFrame, columns: Sequence[str], key: Sequence[str], rules: MergeRules
) -> DataFrame:
    column_groups = _build_column_groups(columns, key, rules)
    merged = rows.groupBy(*key).agg(
        *named(**{f"_won_{group.name}": group.winner for group in column_groups}),
        *named(**{column: f"min({column})" for column in rules.least}),
        *named(**{column: f"max({column})" for column in rules.greatest}),
    )
    select_exprs = {column: column for column in columns}
    for group in column_groups:
        select_exprs |= {
            column: f"_won_{group.name}.{column}"
            for column in (*group.columns, group.stamp)
        }
    return merged.selectExpr(*select_exprs.values())


def _build_column_groups(
    columns: Sequence[str], key: Sequence[str], rules: MergeRules
) -> list[_ColumnGroup]:
    key_and_rule_columns = set(key).union(*astuple(rules))
    column_groups = [
        _ColumnGroup(
            "newest",
            tuple(column for column in columns if column not in key_and_rule_columns),
            "max_by",
        ),
        _ColumnGroup("oldest", rules.oldest, "min_by"),
        *(
            _ColumnGroup(column, (column,), "min_by", eligible=f"{column} IS NOT NULL")
            for column in rules.oldest_known
        ),
        *(
            _ColumnGroup(
                column,
                (column,),
                "max_by",
                record_age=f"IF({column} <> '', age, {_EMPTY_VERSION})",
            )
            for column in rules.newest_filled
        ),
    ]
    return [group for group in column_groups if group.columns]
