"""Deduplicate raw responses on landing and apply the retention policy.

Most polls return unchanged data. A payload is stored the first time its content is seen for a
request; subsequent polls only add a narrow row to the fetch log. Both tables are append-only,
so landing a batch never rewrites a payload.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.content_hash import content_hash
from tillhouse.functions.date_ranges import ALL_DATES, DateSet, DateSelection
from tillhouse.functions.payloads import with_broken_flag
from tillhouse.functions.sql import literal, named
from tillhouse.functions.times import utc_date
from tillhouse.ingest.polls import (
    ORDER_SYSTEM,
    REPORT_SYSTEM,
    validation_error_expr,
    read_polls,
)
from tillhouse.ingest.quarantine import QUARANTINE, set_aside
from tillhouse.operators.merge import insert_new, latest_per_key, filter_by_batch_ids
from tillhouse.operators.relations import prefilter_by_keys, split_by_keys
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.tables import API_POLLS, REPORT_POLLS, Table
from tillhouse.sources.warehouse import Warehouse

_POLL_KEY = ["source_system", "poll_id"]
_REQUEST_KEY = ["source_system", "request_key"]
_VERSION_KEY = [*_REQUEST_KEY, "payload_hash"]

RAW_PAYLOADS = Table(
    "raw_payloads",
    ("payload_hash", *_REQUEST_KEY),
    "fetched_on",
    is_searched_by_id=True,
)
RAW_FETCH_LOG = Table("raw_sightings", tuple(_POLL_KEY), "fetched_on")
RETENTION_DECISIONS = Table("raw_retention_verdicts", tuple(_POLL_KEY))
RETAINED_API_POLLS = Table("retained_api_polls", API_POLLS.key)
RETAINED_REPORT_POLLS = Table("retained_report_polls", REPORT_POLLS.key)

RETENTION_DAYS = 14


def land(warehouse: Warehouse, polls: DataFrame) -> None:
    """Store new payloads, log new fetches and quarantine malformed payloads.

    New payloads are detected by content hash. Polls are then prefiltered with a bitmap of the
    selected keys, so payloads that are already stored are not shuffled.
    """
    validated = with_broken_flag(polls).withColumn(
        "payload", expr("IF(is_broken, NULL, payload)")
    )
    hashed = validated.select(
        *_POLL_KEY,
        "request_key",
        "fetched_at",
        *named(fetched_on=utc_date("fetched_at")),
        content_hash("payload").alias("payload_hash"),
    )
    with staged(hashed) as hashed:
        fetch_log = hashed.filter("payload_hash IS NOT NULL")
        malformed = hashed.filter("payload_hash IS NULL")
        days = (
            DateSet.found_in(hashed, "fetched_on")
            if warehouse.is_written(RAW_FETCH_LOG)
            else ALL_DATES
        )
        warehouse.together(
            [
                partial(insert_new, warehouse, RAW_FETCH_LOG, fetch_log, days),
                partial(
                    _store_new_payloads,
                    warehouse,
                    polls,
                    hashed.select(*_POLL_KEY),
                    fetch_log,
                ),
                partial(_quarantine_new_payloads, warehouse, polls, malformed, days),
            ]
        )


def _store_new_payloads(
    warehouse: Warehouse, polls: DataFrame, poll_keys: DataFrame, sightings: DataFrame
) -> None:
    """Append payload versions that are not yet stored.

    Polls known to be selected and unique in the batch are rehashed so that their payloads skip the join.
    """
    if warehouse.is_written(RAW_PAYLOADS):
        existing_versions = filter_by_batch_ids(
            warehouse.read(RAW_PAYLOADS).select(*_VERSION_KEY),
            sightings,
            "payload_hash",
        )
        sightings = sightings.join(existing_versions, _VERSION_KEY, "left_anti")
    with staged(
        sightings.groupBy(*_VERSION_KEY)
        .agg(*named(poll_id="min(poll_id)"))
        .drop("request_key")
    ) as selected:
        excluded_keys = poll_keys.exceptAll(selected.select(*_POLL_KEY).distinct())
        polls_to_join, polls_to_rehash = split_by_keys(polls, excluded_keys, _POLL_KEY)
        rehashed = polls_to_rehash.withColumn("payload_hash", content_hash("payload"))
        payloads = _join_selected_polls(polls_to_join, selected, _POLL_KEY).unionByName(
            rehashed
        )
        warehouse.append(
            RAW_PAYLOADS,
            payloads.select("*", *named(fetched_on=utc_date("fetched_at"))),
        )


def _quarantine_new_payloads(
    warehouse: Warehouse, polls: DataFrame, broken: DataFrame, days: DateSelection
) -> None:
    if warehouse.is_written(QUARANTINE):
        broken = broken.join(
            warehouse.read(QUARANTINE, days).select(*_POLL_KEY), _POLL_KEY, "left_anti"
        )
    with staged(broken.select(*_POLL_KEY)) as broken:
        payloads = prefilter_by_keys(polls, broken, _POLL_KEY).join(
            broken, _POLL_KEY, "left_semi"
        )
        set_aside(
            warehouse,
            payloads.select("*", *named(is_broken="true")).select(
                *named(problem=validation_error_expr())
            ),
        )


def _join_selected_polls(
    polls: DataFrame, selected: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join polls to the selected rows and deduplicate on the join keys."""
    return (
        prefilter_by_keys(polls, selected, join_keys)
        .join(selected, join_keys)
        .dropDuplicates(join_keys)
    )


def get_payload_versions(warehouse: Warehouse) -> DataFrame:
    """Return each stored payload's key, fetch times and fetch count, flagging the latest for each request."""
    fetch_log = warehouse.read(RAW_FETCH_LOG)
    versions = fetch_log.groupBy(*_VERSION_KEY).agg(
        *named(
            first_seen_at="min(fetched_at)",
            last_seen_at="max(fetched_at)",
            seen_count="count(*)",
            first_poll_id="min(poll_id)",
        )
    )
    latest = latest_per_key(fetch_log, _REQUEST_KEY, ["fetched_at", "poll_id"]).select(
        *_VERSION_KEY, *named(found="true")
    )
    return versions.join(latest, _VERSION_KEY, "left").select(
        *versions.columns, *named(is_latest="found IS NOT NULL")
    )


def evaluate_retention_policy(
    polls: DataFrame, days: int = RETENTION_DAYS
) -> DataFrame:
    """Label each poll with the first retention rule it matches, or ``drop``.

    The rules keep malformed polls for inspection, the latest valid response to each request regardless
    of age, and all polls fetched at most ``days`` days before the latest poll.
    """
    if days < 0:
        raise ValueError("the number of days to keep cannot be negative")
    validated = materialize(
        with_broken_flag(polls)
        .select(
            *_POLL_KEY,
            "request_key",
            "fetched_at",
            "is_broken",
            *named(payload_bytes="bigint(octet_length(payload))"),
        )
        .distinct()
    )
    (latest_fetch_micros,) = validated.selectExpr(
        "unix_micros(max(fetched_at))"
    ).first()
    valid_polls = validated.filter("NOT is_broken").select(
        *_REQUEST_KEY, "fetched_at", "poll_id"
    )
    latest = latest_per_key(
        valid_polls, _REQUEST_KEY, ["fetched_at", "poll_id"]
    ).select(*_POLL_KEY, *named(is_latest="true"))
    is_recent = f"{literal(latest_fetch_micros)} - unix_micros(fetched_at) <= {days * 86_400_000_000}"
    decision = (
        "CASE WHEN is_broken THEN 'keep_broken' WHEN is_latest THEN 'keep_latest' "
        f"WHEN {is_recent} THEN 'keep_recent' ELSE 'drop' END"
    )
    return validated.join(latest, _POLL_KEY, "left").select(
        *_POLL_KEY,
        "request_key",
        "fetched_at",
        *named(verdict=decision),
        "payload_bytes",
    )


def prune(warehouse: Warehouse, days: int = RETENTION_DAYS) -> None:
    """Write retention decisions and retained polls to separate tables, leaving the source tables unchanged."""

    def write_retained_polls(source_system: str, source: Table, target: Table) -> None:
        retained = warehouse.read(RETENTION_DECISIONS).filter(
            f"source_system = '{source_system}' AND verdict <> 'drop'"
        )
        warehouse.replace(
            target,
            _join_selected_polls(
                warehouse.read(source), retained.select("poll_id"), ["poll_id"]
            ),
        )

    with warehouse.transaction():
        warehouse.replace(
            RETENTION_DECISIONS, evaluate_retention_policy(read_polls(warehouse), days)
        )
        warehouse.together(
            [
                partial(
                    write_retained_polls, ORDER_SYSTEM, API_POLLS, RETAINED_API_POLLS
                ),
                partial(
                    write_retained_polls,
                    REPORT_SYSTEM,
                    REPORT_POLLS,
                    RETAINED_REPORT_POLLS,
                ),
            ]
        )
