"""Tests for byte-level deduplication, checked against a brute-force scan for previously seen substrings."""

import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    edge_case_documents,
    documents,
    consecutive_ranges,
    read_corpus_rows,
)
from tests.support.results import assert_rows_equal
from tillhouse.llm import queries, suffix_dedup
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.suffix_sort import Suffixes
from tillhouse.llm.text_arrays import GOLDEN_RATIO_64


def brute_force(ordered_rows, window=100):
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        data, removed_positions = (text or "").encode(), set()
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_positions.update(range(start, start + window))
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in removed_positions
        )
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": consecutive_ranges(removed_positions),
            "kept": retained_bytes,
        }
    return [results[row] for row in ordered_rows]


@pytest.mark.parametrize(
    "base", [GOLDEN_RATIO_64, 0, 1], ids=["sound", "all collide", "anagrams collide"]
)
@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 9, b"ab" * 9]), min_size=8),
    st.integers(8, 40),
)
def test_suffixes_are_sorted_and_distinct_despite_hash_collisions(base, parts, depth):
    data = b"".join(parts)
    starts = np.arange(len(data) - 7)
    groups = starts % 2
    first_offsets = {}
    for start in starts:
        first_offsets.setdefault((groups[start], data[start : start + depth]), start)
    suffixes = Suffixes(
        np.frombuffer(data, np.uint8),
        starts,
        np.minimum(len(data) - starts, depth),
        base,
    )
    assert suffixes.distinct(groups).tolist() == [
        first_offsets[suffix] for suffix in sorted(first_offsets)
    ]


@pytest.mark.parametrize(
    ("window", "anchor_bytes", "crowd"), [(100, 32, 1024), (40, 8, 2)]
)
def test_edge_cases_match_brute_force(spark, monkeypatch, window, anchor_bytes, crowd):
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_ANCHOR", crowd)
    monkeypatch.setattr(suffix_dedup, "TASKS_PER_MERGE", 1)
    docs = documents(spark, edge_case_documents())
    hashed_rows = docs.selectExpr(
        "doc_id", "text", "xxhash64(coalesce(text, '')) AS tie"
    ).collect()
    ordered_rows = sorted(
        hashed_rows,
        key=lambda row: (math.inf if row.doc_id is None else row.doc_id, row.tie),
    )
    actual = remove_repeated_bytes(docs, window=window, anchor_bytes=anchor_bytes)
    assert_rows_equal(actual, brute_force([row[:2] for row in ordered_rows], window))


def test_query_matches_brute_force(spark, corpus):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force(
            sorted(
                (row["doc_id"], row["text"])
                for row in read_corpus_rows(corpus, "documents")
            )
        )
    ]
    assert_rows_equal(queries.suffix_dedup(spark, corpus), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
