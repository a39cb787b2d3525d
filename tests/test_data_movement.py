"""Tests that loads and refreshes limit shuffle volume without changing their results.

All IDs and payloads, including the malformed ones, are synthetic.
"""

import hashlib
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.support.metrics import measured
from tillhouse import Warehouse
from tillhouse.ingest import landing
from tillhouse.ingest.polls import read_polls
from tillhouse.ingest.quarantine import QUARANTINE
from tillhouse.ingest.report_marts import REPORTED_PRODUCT_SALES
from tillhouse.marts.report_first import COMBINED_PRODUCT_SALES
from tillhouse.marts.sales import LINE_AMOUNTS
from tillhouse.operators import merge, relations
from tillhouse.operators.merge import MergeRules, record_version_expr, upsert
from tillhouse.session import overridden
from tillhouse.sources.tables import API_POLLS, Table

NOTES = Table("notes", ("id",), "day")
AMOUNTS = [f"CAST(1 AS decimal(14,2)) AS {name}" for name in LINE_AMOUNTS]


@contextmanager
def measured_as_if_large(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        yield metrics


def notes(spark, start, end, poll_id=None):
    """Generate rows with 256 characters of high-entropy text, plus a record version if ``poll_id`` is set."""
    text_expr = " || ".join(
        f"sha2(concat(id, '/{poll_id}/{part}'), 512)" for part in range(2)
    )
    version_exprs = (
        [f"{record_version_expr(fetched_at='0', poll_id=str(poll_id))} AS age"]
        if poll_id
        else []
    )
    return spark.range(start, end).selectExpr(
        "id",
        "DATE '2025-01-01' + int(id % 500) AS day",
        f"{text_expr} AS text",
        *version_exprs,
    )


@pytest.mark.parametrize("table", [NOTES, Table("notes", ("id",), is_sharded=True)])
def test_write_with_few_partitions_uses_zstd_and_avoids_shuffle(spark, tmp_path, table):
    warehouse = Warehouse(spark, str(tmp_path), period="year", shards=1)
    with measured(spark) as metrics:
        warehouse.replace(table, notes(spark, 0, 1_000))
    assert metrics["shuffleWriteBytes"] == 0
    assert sorted(warehouse.read(table).collect()) == notes(spark, 0, 1_000).collect()
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("part-*")
    } == {"ZSTD"}


def test_upsert_does_not_shuffle_unmatched_target_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), period="year")
    warehouse.replace(NOTES, notes(spark, 0, 40_000))
    with measured_as_if_large(spark) as metrics:
        upsert(warehouse, NOTES, notes(spark, 39_700, 40_300, poll_id=1))
    assert metrics["shuffleWriteBytes"] < 40_000 * 256 / 10
    expected_df = notes(spark, 0, 39_700).union(
        notes(spark, 39_700, 40_300, poll_id=1).drop("age")
    )
    assert (
        sorted(merge.drop_version_columns(warehouse.read(NOTES)).collect())
        == expected_df.collect()
    )


@pytest.mark.parametrize("cells", [2, 1 << 20])
def test_bitmap_filter_preserves_upsert_results_for_null_duplicate_and_narrower_type_keys(
    spark, tmp_path, monkeypatch, cells
):
    monkeypatch.setattr(relations, "_BITMAP_CELLS", cells)
    target_df = notes(spark, 0, 200).selectExpr(
        "int(nullif(id, 170)) AS id", "day", "IF(id % 3 = 0, NULL, text) AS text"
    )
    updates_df = notes(spark, 160, 240, poll_id=1).selectExpr(
        "nullif(id, 170) AS id", "day + 400 AS day", "text", "age"
    )
    results = []
    for min_bytes in (0, 1 << 40):
        monkeypatch.setattr(merge, "MIN_BITMAP_BYTES", min_bytes)
        warehouse = Warehouse(spark, str(tmp_path / str(min_bytes)))
        table = Table("notes", ("id",))
        warehouse.replace(table, target_df.union(target_df))
        upsert(
            warehouse,
            table,
            updates_df.union(updates_df),
            MergeRules(oldest_known=("text",)),
        )
        results.append(Counter(map(str, warehouse.read(table).collect())))
    assert results[0] == results[1] and results[0].total() == 2 * 160 + 80


@pytest.mark.parametrize(("cells", "most_shuffled"), [(1, 40), (1 << 20, 10)])
def test_landing_does_not_shuffle_new_unique_payloads(
    spark, tmp_path, monkeypatch, cells, most_shuffled
):
    monkeypatch.setattr(relations, "_BITMAP_CELLS", cells)
    payload_size = 50_000
    now = datetime(2025, 6, 1, tzinfo=UTC)
    payloads = [
        json.dumps(hashlib.shake_128(b"%d" % n).hexdigest(payload_size // 2))
        for n in range(60)
    ]
    polls = [
        (n, "other", "key", None, None, None, now, text)
        for n, text in enumerate([*payloads, *payloads[:15], "{"])
    ]
    warehouse = Warehouse(spark, str(tmp_path), period="year")
    warehouse.append(
        API_POLLS,
        spark.createDataFrame([*polls, polls[0], polls[-1]], API_POLLS.schema),
    )
    with measured_as_if_large(spark) as metrics:
        landing.land(warehouse, read_polls(warehouse))
    assert metrics["shuffleWriteBytes"] < most_shuffled * payload_size
    landed = (
        warehouse.read(landing.RAW_PAYLOADS)
        .select("poll_id", "payload", "payload_hash")
        .collect()
    )
    assert sorted(landed) == [
        (n, text, hashlib.sha256(text.encode()).hexdigest())
        for n, text in enumerate(payloads)
    ]
    assert warehouse.read(QUARANTINE).select(
        "poll_id", "problem", "payload"
    ).collect() == [(75, "broken", "{")]


def test_combined_product_sales_shuffles_only_days_with_renamed_department(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), period="year")
    report_df = spark.range(5_000).selectExpr(
        "1 AS poll_id",
        "timestamp(0) AS fetched_at",
        "id AS position",
        "'SALES_PRODUCT' AS dataset",
        "DATE '2025-01-01' + int(id % 100) AS business_date",
        "'10' AS department_code",
        "'Old' AS department_name",
        "sha2(string(id), 512) AS label",
        "'Soup' AS product_name",
        "'' AS dish_name",
        "'' AS category_name",
        "1L AS orders_count",
        "CAST(1 AS decimal(18,3)) AS items_qty",
        *AMOUNTS,
    )
    renamed_df = (
        report_df.filter("position = 0")
        .replace({"Old": "New", "Soup": "Broth"})
        .replace(1, 2, "poll_id")
    )
    REPORTED_PRODUCT_SALES(warehouse, report_df.union(renamed_df))
    with measured_as_if_large(spark) as metrics:
        COMBINED_PRODUCT_SALES.refresh(warehouse)
    assert metrics["shuffleWriteBytes"] < 5_000 * 128 / 3
    sales = (
        COMBINED_PRODUCT_SALES.rows(warehouse)
        .select("product_name", "orders_count", "net_revenue")
        .collect()
    )
    assert Counter(map(tuple, sales)) == {("Soup", 1, 1): 4_999, ("Broth", 2, 2): 1}
