"""Tests for benchmark overlap detection, checked against a brute-force n-gram lookup."""

import re
from collections import defaultdict

import pytest

from tests.llm.corpus import edge_case_documents, documents, random_text, run_corpus_sql
from tests.support.results import assert_rows_equal
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tillhouse.llm.plain_sql import BENCHMARK_OVERLAP_SQL

BENCHMARK_ITEMS = [
    (1, random_text(2, 60).upper().replace(" ", ", ")),
    (10, random_text(1, 40)),
    (2, random_text(1, 25)),
    (2, random_text(1, 25)),
    (3, None),
    (4, "?!"),
    (5, "É"),
    (6, "Two-three"),
    (7, "ab " * 13),
    (None, random_text(8, 10)),
    *((20 + length, random_text(5, length)) for length in range(3, 12)),
    *((40 + seed, random_text(50 + seed, 14, vocabulary=2)) for seed in range(5)),
]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in range(1, 11):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "hit_words": sorted(matched_positions),
            "item_ids": sorted(matched_ids),
        }


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS words", "2 AS doc_id"
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [decontamination.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_edge_cases_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rows = edge_case_documents()
    assert_rows_equal(
        find_benchmark_overlap(
            documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
        ),
        brute_force(rows, BENCHMARK_ITEMS),
    )


def test_drops_ten_word_overlaps_at_any_offset_but_keeps_nine_word_overlaps(spark):
    item_words = random_text(1, 40).split()
    excerpts = [
        (100 * length + start, item_words[start : start + length])
        for length in (9, 10)
        for start in range(31)
    ]
    docs = documents(
        spark, [(doc_id, f"Before: {' '.join(words)}.") for doc_id, words in excerpts]
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark(spark, [(1, " ".join(item_words))])),
        docs.filter("doc_id < 1000"),
    )


def test_query_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.decontamination(spark, corpus),
        run_corpus_sql(BENCHMARK_OVERLAP_SQL, corpus),
    )


def test_empty_tables(spark):
    assert (
        find_benchmark_overlap(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:1])
        ).collect()
        == []
    )
    assert find_benchmark_overlap(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, [], [])]
