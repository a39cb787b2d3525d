"""Tests for source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import documents, read_corpus_rows
from tests.support.results import group_rows, collect_rows, total
from tillhouse.llm import queries
from tillhouse.llm.production import MIX
from tillhouse.llm.source_mix import compute_mix_decisions, mix_sources


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(MIX["weights"]),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def assert_balanced(rows):
    by_source = {
        source: source_rows
        for (source,), source_rows in group_rows(rows, "source").items()
    }
    targets = reference_targets(
        {
            source: total(source_rows, "size")
            for source, source_rows in by_source.items()
        }
    )
    for source, source_rows in by_source.items():
        for row in source_rows:
            assert row["source_size"] == total(source_rows, "size")
            assert row["target"] == pytest.approx(targets[source])
            assert (
                math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
            )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if row["size"] and 1e-200 < row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            targets[source], rel=2e-4
        )
        rounding_error = abs(
            sum(row["copies"] * row["size"] for row in source_rows) - targets[source]
        )
        assert rounding_error <= max(row["size"] for row in source_rows) / 2
        assert len(source_rows) < 40 or rounding_error <= 0.02 * targets[source]


@pytest.fixture(scope="module")
def lopsided():
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["Z", "a", "", None, "￿", "😀"] * 50 + ["tiny"]
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1)), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "void"),
        (-2, " ", None, "a"),
        (-3, "w " * 50_000, None, "hot"),
        (None, "w w", None, "a"),
    ]
    return [*rows, *edge_cases, rows[0]]


def test_skewed_corpus_mix_is_balanced_and_independent_of_order_and_partitioning(
    spark, lopsided
):
    source_by_id = {row[0]: row[3] for row in lopsided}
    decisions = collect_rows(compute_mix_decisions(documents(spark, lopsided), **MIX))
    assert len(decisions) == len(lopsided)
    assert_balanced(
        [row | {"source": source_by_id[row["doc_id"]]} for row in decisions]
    )
    assert {row["copies"] for row in decisions if not row["size"]} == {1}

    docs = documents(spark, reversed(lopsided)).repartition(5)
    mixed = mix_sources(docs, **MIX)
    assert mixed.columns == [*docs.columns, "copy"]
    expected = Counter(
        (row["doc_id"], copy + 1) for row in decisions for copy in range(row["copies"])
    )
    assert Counter(map(tuple, mixed.select("doc_id", "copy").collect())) == expected


def test_query_meets_source_targets(spark, corpus):
    docs_by_id = {row["doc_id"]: row for row in read_corpus_rows(corpus, "documents")}
    rows = [
        row | docs_by_id.pop(row["doc_id"])
        for row in collect_rows(queries.source_mix(spark, corpus))
    ]
    assert not docs_by_id
    assert all(
        row["size"] == len(row["text"].split())
        and row["taken"] == row["size"] * row["copies"]
        for row in rows
    )
    assert_balanced(rows)


def test_empty_input_returns_no_rows(spark):
    assert compute_mix_decisions(documents(spark, []), **MIX).collect() == []
