"""Tests for warehouse writes: partition overwrites, upserts, transactions and staging."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.metrics import measured
from tillhouse import DateWindow, Warehouse
from tillhouse.operators import merge
from tillhouse.operators.merge import record_version_expr, upsert
from tillhouse.session import overridden
from tillhouse.sources.commits import ConflictError
from tillhouse.sources.partitions import PERIODS
from tillhouse.sources.scratch import get_checkpoint_dir, staged
from tillhouse.sources.tables import ORDERS, Table, fact_table

SALES = Table("sales", ("id",), "day")
OTHER = Table("other", ("id",))
MAY_1 = date(2025, 5, 1)
MAY_2 = date(2025, 5, 2)
JUNE_1 = date(2025, 6, 1)
NEW_YEAR = date(2026, 1, 1)


def make_sales_df(spark, **days):
    return spark.createDataFrame(list(days.items()), "id string, day date")


def content(warehouse, table=SALES):
    return {row.id: row.day for row in warehouse.read(table).collect()}


@pytest.mark.parametrize("period", PERIODS)
def test_replace_overwrites_only_dates_in_window(spark, tmp_path, period):
    warehouse = Warehouse(spark, str(tmp_path), period=period)
    warehouse.replace(
        SALES, make_sales_df(spark, a=MAY_1, b=MAY_2, c=JUNE_1, d=NEW_YEAR)
    )
    folders = set(warehouse.folders(SALES))
    files = set(tmp_path.rglob("*.parquet"))
    warehouse.replace(
        SALES,
        make_sales_df(spark, e=MAY_2, outside=NEW_YEAR),
        DateWindow(MAY_2, JUNE_1),
    )
    assert content(warehouse.reopened()) == {"a": MAY_1, "e": MAY_2, "d": NEW_YEAR}
    assert {folder for folder in folders if folder.endswith(str(NEW_YEAR))} <= set(
        warehouse.folders(SALES)
    )
    assert files <= set(tmp_path.rglob("*.parquet"))
    assert set(warehouse.unused_folders()) == folders - set(warehouse.folders(SALES))
    assert warehouse.span(SALES) == DateWindow(MAY_1, NEW_YEAR)


def test_read_prunes_partitions_by_date_window_or_filter(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), period="day")
    warehouse.replace(SALES, make_sales_df(spark, a=MAY_1, b=MAY_2, c=JUNE_1))
    for df in (
        warehouse.read(SALES, DateWindow(JUNE_1)),
        warehouse.read(SALES).filter(f"day >= '{JUNE_1}'"),
    ):
        with overridden(spark, {"spark.sql.parquet.filterPushdown": "false"}), measured(
            spark
        ) as metrics:
            assert df.collect() == [("c", JUNE_1)]
        assert metrics["inputRecords"] == 1


def numbered_records(spark, num_rows, poll_id):
    version = record_version_expr(fetched_at="0", poll_id=str(poll_id))
    day = f"DATE '2025-01-01' + int((id + {poll_id}) % 20)"
    return spark.range(num_rows).selectExpr(
        "md5(string(id)) AS code", f"{day} AS business_date", f"{version} AS age"
    )


@pytest.mark.parametrize(
    ("listed_ids", "most_rows_read"), [(merge.MAX_LISTED_IDS, 1_100), (0, 21_000)]
)
def test_get_affected_days_avoids_shuffling_history_for_small_batch(
    spark, tmp_path, monkeypatch, listed_ids, most_rows_read
):
    monkeypatch.setattr(merge, "MAX_LISTED_IDS", listed_ids)
    warehouse = Warehouse(spark, str(tmp_path))
    table = fact_table("events", "code")
    upsert(warehouse, table, numbered_records(spark, 20_000, poll_id=0))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        affected_days = merge.get_affected_days(
            warehouse, table, numbered_records(spark, 1, poll_id=1)
        )
    assert affected_days.days == {date(2025, 1, 1), date(2025, 1, 2)}
    assert (
        metrics["inputRecords"] < most_rows_read
        and metrics["shuffleWriteBytes"] < 5_000
    )


def test_upsert_rewrites_only_affected_shards(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), shards=8)
    table = Table("people", ("code",), is_sharded=True)
    upsert(warehouse, table, numbered_records(spark, 400, poll_id=0))
    folders_before = set(warehouse.folders(table))
    upsert(warehouse, table, numbered_records(spark, 1, poll_id=1))
    assert len(folders_before & set(warehouse.folders(table))) == 7
    counts = dict(warehouse.read(table).groupBy("business_date").count().collect())
    assert (
        counts[date(2025, 1, 1)],
        counts[date(2025, 1, 2)],
        sum(counts.values()),
    ) == (19, 21, 400)


def test_opening_warehouse_preserves_session_tuning_config(spark, tmp_path):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        Warehouse(spark, str(tmp_path))
        assert spark.conf.get("spark.sql.adaptive.enabled") == "false"


def test_upsert_rewrites_only_old_and_new_partitions_of_moved_key(spark, tmp_path):
    def make_batch(poll_id, **days):
        return make_sales_df(spark, **days).selectExpr(
            "*", f"{record_version_expr(fetched_at='0', poll_id=str(poll_id))} AS age"
        )

    warehouse = Warehouse(spark, str(tmp_path), period="day")
    upsert(warehouse, SALES, make_batch(5, a=MAY_1, b=MAY_2))
    assert upsert(warehouse, SALES, make_batch(6, a=JUNE_1)).days == {MAY_1, JUNE_1}
    upsert(warehouse, SALES, make_batch(4, a=NEW_YEAR))
    assert content(warehouse) == {"a": JUNE_1, "b": MAY_2}


def test_transaction_is_atomic(spark, warehouse):
    reader = warehouse.reopened()
    with warehouse.transaction():
        warehouse.replace(SALES, make_sales_df(spark, a=MAY_1))
        warehouse.append(SALES, make_sales_df(spark, b=MAY_1))
        assert len(content(warehouse)) == 2
        assert not reader.is_written(SALES)
    with pytest.raises(OSError), warehouse.transaction():
        warehouse.replace(SALES, make_sales_df(spark))
        raise OSError("the process was lost")
    assert content(reader) == content(warehouse) == {"a": MAY_1, "b": MAY_1}


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction():
        warehouse.replace(SALES, make_sales_df(spark, a=MAY_1))
        warehouse.reopened().replace(OTHER, make_sales_df(spark, b=MAY_2))
    with pytest.raises(ConflictError), warehouse.transaction():
        warehouse.replace(SALES, make_sales_df(spark, lost=MAY_1))
        warehouse.reopened().append(SALES, make_sales_df(spark, c=JUNE_1))
    assert (content(warehouse), content(warehouse, OTHER)) == (
        {"a": MAY_1, "c": JUNE_1},
        {"b": MAY_2},
    )


def test_conflicting_step_is_retried_on_latest_table_version(spark, warehouse):
    concurrent_writers = [warehouse.reopened()]

    def append_with_conflict():
        warehouse.append(SALES, make_sales_df(spark, mine=MAY_1))
        if concurrent_writers:
            concurrent_writers.pop().append(SALES, make_sales_df(spark, theirs=MAY_2))

    warehouse.retrying(append_with_conflict)
    assert sorted(row.id for row in warehouse.read(SALES).collect()) == [
        "mine",
        "theirs",
    ]


def test_first_write_to_source_table_preserves_rows_outside_window(warehouse):
    orders_df = warehouse.read(ORDERS)
    day = date(2025, 6, 18)
    warehouse.replace(ORDERS, orders_df.limit(0), DateWindow(day, day))
    assert (
        0
        < warehouse.read(ORDERS).count()
        == orders_df.filter(orders_df.business_date != day).count()
    )


def test_missing_tables_and_source_directory(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read(ORDERS).isEmpty()
    with pytest.raises(LookupError):
        warehouse.read(SALES)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), str(tmp_path / "mistyped"))


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file:")) for file in staged_df.inputFiles()]
        assert all(
            file.is_relative_to(get_checkpoint_dir(spark).uri.removeprefix("file:"))
            for file in files
        )
        assert staged_df.count() == 3
    assert not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
