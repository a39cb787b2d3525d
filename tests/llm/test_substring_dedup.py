"""Tests for passage deduplication, checked against a brute-force index of each window's first document."""

import math
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    edge_case_documents,
    documents,
    random_text,
    run_corpus_sql,
    consecutive_ranges,
)
from tests.support.results import assert_rows_equal, collect_rows
from tillhouse.llm import queries, substring_dedup
from tillhouse.llm.plain_sql import REPEATED_PASSAGES_SQL
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.text_arrays import TokenSpans


def brute_force(rows, window):
    def sliding_windows(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, words in tokenized:
        for passage in sliding_windows(words):
            min_ranks[passage] = min(rank, min_ranks.get(passage, rank))
    for doc_id, rank, words in tokenized:
        starts = [
            start
            for start, passage in enumerate(sliding_windows(words))
            if min_ranks[passage] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "removed": consecutive_ranges(removed_positions),
            "text": retained_words,
        }


@pytest.mark.parametrize(("window", "anchor_words"), [(13, 7), (3, 1)])
def test_edge_cases_match_brute_force(spark, window, anchor_words):
    rows = edge_case_documents()
    actual = collect_rows(
        remove_repeated_passages(
            documents(spark, rows), window=window, anchor_words=anchor_words
        )
    )
    assert_rows_equal(
        [row | {"text": row["text"].encode().split()} for row in actual],
        brute_force(rows, window),
    )


def test_detects_hash_collision_and_preserves_whitespace(spark, monkeypatch):
    original_hashes = TokenSpans.hashes
    monkeypatch.setattr(
        TokenSpans,
        "hashes",
        lambda tokens, seed: original_hashes(tokens, seed) * bool(seed),
    )
    monkeypatch.setattr(substring_dedup, "_ATTEMPTS", 2)
    passage = random_text(1, 13)
    other_passage = random_text(2, 13)
    docs = documents(
        spark,
        [(1, passage), (2, other_passage), (3, f" Title\n\n{passage}\nLast\tline ")],
    )
    actual = dict(remove_repeated_passages(docs).select("doc_id", "text").collect())
    assert actual == {1: passage, 2: other_passage, 3: " Title\n\nLast\tline "}


def test_query_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.substring_dedup(spark, corpus),
        run_corpus_sql(REPEATED_PASSAGES_SQL, corpus),
    )


def test_digest_normalizes_whitespace(spark, tmp_path):
    texts = ["a b\xa0c", " a  b\xa0c ", "\ta\x0bb\xa0c\r\n", "a \x0c b\xa0c"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = {
        row.kept_sha256
        for row in queries.substring_dedup(spark, str(tmp_path)).collect()
    }
    assert digests == {sha256(texts[0].encode()).hexdigest()}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
