"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from tests.llm.corpus import (
    edge_case_documents,
    documents,
    replace_random_words,
    random_text,
    read_corpus_rows,
)
from tests.support.results import assert_rows_equal
from tillhouse.llm import jaccard_join, queries
from tillhouse.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.operators import relations


def brute_force(rows, shingle_words=5, percent=80):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in tokenized
    ]
    link_counts = [0] * len(rows)
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for (doc_id, _), shingles, n_links, component in zip(
        rows, shingle_sets, link_counts, components
    ):
        component_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "n_links": n_links,
        }


@pytest.mark.parametrize(
    ("length", "percent", "subset_size", "boundary"),
    [(5, 80, 2, 147), (5, 80, 2, 17), (2, 30, 3, 12)],
)
def test_matches_brute_force_across_size_boundaries_with_small_blocks(
    spark, monkeypatch, length, percent, subset_size, boundary
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(relations, "MIN_HOT_ROWS", 10)
    rows = edge_case_documents()
    actual = find_near_duplicate_groups(
        documents(spark, rows),
        shingle_words=length,
        percent=percent,
        subset_size=subset_size,
        boundary=boundary,
    )
    assert_rows_equal(actual, brute_force(rows, length, percent))


def test_query_matches_brute_force(spark, corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in read_corpus_rows(corpus, "documents")
    ]
    assert_rows_equal(queries.jaccard_join(spark, corpus), brute_force(rows))


def test_small_sets_use_subset_enumeration_only_for_long_posting_lists(spark):
    def compute_boundary(*set_stats):
        return choose_size_boundary(
            spark.createDataFrame(set_stats, "size long, prefix int, list_length long"),
            80,
            2,
        )

    assert compute_boundary((20, 5, 10), (2000, 401, 1000)) == 0
    assert 20 < compute_boundary((20, 5, 1_000_000), (2000, 401, 1_000_000)) <= 2000


def test_texts_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "overlaps", None)
    rows = [(n, f"{random_text(1, 100)} {random_text(10 + n, 15)}") for n in range(300)]
    assert (
        find_near_duplicate_groups(documents(spark, rows))
        .filter("component_id = doc_id AND n_links = 0")
        .count()
        == 300
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    docs = documents(
        spark,
        [
            (3, text),
            (1, replace_random_words(text, 1, 1)),
            (5, other_text),
            (5, other_text),
            (6, None),
            (7, ""),
            (8, ""),
        ],
    )
    assert_rows_equal(drop_near_duplicates(docs), docs.filter("doc_id <> 3").distinct())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
