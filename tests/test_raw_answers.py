"""Tests for landing, quarantining and pruning raw API responses."""

import hashlib
import json
from datetime import timedelta

from tests.support.metrics import measured
from tests.support.plain_reading import (
    field,
    id_text,
    objects,
    extract_orders,
    polls,
    report_date,
)
from tests.support.results import assert_rows_equal, group_rows, collect_rows
from tillhouse import Warehouse
from tillhouse.functions.content_hash import content_hash
from tillhouse.ingest import landing, queries
from tillhouse.ingest.polls import (
    normalize_order_polls,
    read_polls,
    normalize_report_polls,
)
from tillhouse.ingest.quarantine import QUARANTINE, quarantine
from tillhouse.session import overridden
from tillhouse.sources.tables import API_POLLS, ORDERS


def canonical_hash(payload):
    def serialize(value):
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{serialize(key)}:{serialize(value[key])}" for key in sorted(value)
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        return (
            value.decode()
            if isinstance(value, bytes)
            else json.dumps(value, ensure_ascii=False)
        )

    value = json.loads(payload, parse_int=str.encode, parse_float=str.encode)
    return hashlib.sha256(serialize(value).encode()).hexdigest()


def expected_versions(data_path):
    valid_polls = [poll for poll in polls(data_path) if not poll["is_broken"]]
    hashed_polls = [
        {**poll, "payload_hash": canonical_hash(poll["payload"])}
        for poll in valid_polls
    ]
    for version_polls in group_rows(
        hashed_polls, "source_system", "request_key", "payload_hash"
    ).values():
        timestamps = {
            "first_seen_at": version_polls[0]["fetched_at"],
            "last_seen_at": version_polls[-1]["fetched_at"],
        }
        yield {**version_polls[0], **timestamps, "seen_count": len(version_polls)}


def test_content_hash_uses_canonical_json(spark):
    payload = r' { "😀": null, "～": [12.50, 1E3, -0], "b": "ж\/\u000a\u001F\"", "a": {"z": 1, "Z": true} } '
    canonical = (
        r'{"a":{"Z":true,"z":1},"b":"ж/\n\u001f\"","～":[12.50,1E3,-0],"😀":null}'
    )
    # The malformed payloads are synthetic test data.
    payloads = [payload, canonical, '{"a": NaN}', '{"a": 1} x', ""]
    hashes_df = spark.createDataFrame(
        [(text,) for text in payloads], "payload string"
    ).select(content_hash("payload"))
    assert [row[0] for row in hashes_df.collect()] == [
        hashlib.sha256(canonical.encode()).hexdigest()
    ] * 2 + [None] * 3


def test_land_raw_payloads(spark, tables):
    assert_rows_equal(
        queries.land_raw_payloads(spark, tables), expected_versions(tables)
    )


def test_landing_deduplicates_payloads_across_overlapping_batches(warehouse, awkward):
    for batch_filter in ("poll_id >= 50", "poll_id < 100"):
        landing.land(warehouse, read_polls(warehouse).filter(batch_filter))
    assert_rows_equal(
        landing.get_payload_versions(warehouse).drop("first_poll_id", "is_latest"),
        expected_versions(awkward),
    )
    payloads_df = warehouse.read(landing.RAW_PAYLOADS)
    assert_rows_equal(
        payloads_df.select(*landing.RAW_PAYLOADS.key), expected_versions(awkward)
    )
    assert all(
        canonical_hash(row["payload"]) == row["payload_hash"]
        for row in collect_rows(payloads_df)
    )
    malformed_polls = [poll for poll in polls(awkward) if poll["is_broken"]]
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("source_system", "poll_id", "payload"),
        malformed_polls,
    )


def warehouse_with_polls(spark, warehouse_path, payloads):
    warehouse = Warehouse(spark, str(warehouse_path))
    polls_df = spark.createDataFrame(
        list(enumerate(payloads)), "poll_id long, payload string"
    )
    metadata_exprs = (
        "'deliveries' AS dataset",
        "'all' AS request_key",
        "timestamp_seconds(poll_id) AS fetched_at",
    )
    warehouse.append(API_POLLS, polls_df.selectExpr("*", *metadata_exprs))
    return warehouse


def test_existing_and_pruned_payloads_are_not_shuffled(spark, tmp_path):
    payload_size = 200_000
    random_payloads = [
        json.dumps(hashlib.shake_128(b"%d" % n).hexdigest(payload_size // 2))
        for n in range(20)
    ]
    warehouse = warehouse_with_polls(spark, tmp_path, random_payloads)
    landing.land(warehouse, read_polls(warehouse))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with measured(spark) as landing_metrics:
            landing.land(warehouse, read_polls(warehouse))
        with measured(spark) as pruning_metrics:
            landing.prune(warehouse, days=0)
    assert landing_metrics["shuffleWriteBytes"] < payload_size / 4
    assert payload_size / 2 < pruning_metrics["shuffleWriteBytes"] < 2 * payload_size


def expected_poll_errors(data_path):
    for poll in polls(data_path):
        error_type, invalid_count = None, None
        if poll["is_broken"]:
            error_type = "broken"
        elif poll["dataset"] == "deliveries" and extract_orders(poll["body"]) is None:
            error_type = "no_order_list"
        elif poll["dataset"] == "deliveries":
            invalid_count = sum(
                not id_text(element) for element in extract_orders(poll["body"])
            )
            error_type = invalid_count and "order_without_id"
        elif poll["source_system"] == "server_olap":
            invalid_count = sum(
                not report_date(entry) for entry in objects(field(poll["body"], "data"))
            )
            error_type = invalid_count and "bad_date"
        if error_type:
            yield {
                **poll,
                "problem": error_type,
                "records": invalid_count,
                "dataset_name": poll["dataset"],
            }


def test_quarantine(spark, tables):
    assert_rows_equal(
        queries.quarantine_bad_payloads(spark, tables), expected_poll_errors(tables)
    )


def test_quarantine_is_idempotent_and_preserves_payloads(warehouse, awkward):
    for _ in range(2):
        quarantine(warehouse, read_polls(warehouse))
    assert_rows_equal(
        warehouse.read(QUARANTINE).select(*QUARANTINE.key, "payload"),
        expected_poll_errors(awkward),
    )


def test_retention_decisions(spark, tables):
    now = polls(tables)[-1]["fetched_at"]
    polls_by_request = group_rows(
        (poll for poll in polls(tables) if not poll["is_broken"]),
        "source_system",
        "request_key",
    )

    def get_retention_decision(poll):
        if poll["is_broken"]:
            return "keep_broken"
        if poll is polls_by_request[poll["source_system"], poll["request_key"]][-1]:
            return "keep_latest"
        return (
            "keep_recent" if now - poll["fetched_at"] <= timedelta(days=14) else "drop"
        )

    expected = [
        {
            **poll,
            "verdict": get_retention_decision(poll),
            "payload_bytes": len(poll["payload"].encode()),
        }
        for poll in polls(tables)
    ]
    assert_rows_equal(queries.prune_raw_payloads(spark, tables), expected)


def test_pruning_is_idempotent(warehouse):
    landing.prune(warehouse, days=3)
    retained_df = normalize_order_polls(
        warehouse.read(landing.RETAINED_API_POLLS)
    ).unionByName(normalize_report_polls(warehouse.read(landing.RETAINED_REPORT_POLLS)))
    decisions_df = warehouse.read(landing.RETENTION_DECISIONS)
    assert (
        retained_df.count()
        == decisions_df.filter("verdict <> 'drop'").count()
        < decisions_df.count()
    )
    assert (
        landing.evaluate_retention_policy(retained_df, days=3)
        .filter("verdict = 'drop'")
        .isEmpty()
    )
