"""End-to-end tests for the five-stage pipeline, using the sample corpus plus synthetic test cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS, documents, read_corpus_rows
from tests.support.results import assert_rows_equal, collect_rows
from tillhouse.sources.scratch import materialize

COPY, NEAR_COPY, JUNK, EMPTY, QUOTING, PRIVATE, LONG = range(10_001, 10_008)
EMAIL_ADDRESS = "made.up@mail.example.com"


@pytest.fixture(scope="module")
def folder(corpus, tmp_path_factory):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_corpus_rows(corpus, "labels")
    }
    rows = [
        row
        for row in read_corpus_rows(corpus, "documents")
        if row["doc_id"] in quality_by_id
    ]
    # Reversing the word order preserves quality while avoiding duplicates and benchmark overlap.
    high_quality_texts = (
        row["text"]
        for row in rows
        if quality_by_id[row["doc_id"]] and row["n_chars"] > 2000
    )
    reversed_texts = [" ".join(reversed(text.split())) for text in high_quality_texts]
    synthetic_rows = [
        (COPY, reversed_texts[0]),
        (COPY, reversed_texts[0]),
        (NEAR_COPY, f"{reversed_texts[0]} the end"),
        (JUNK, reversed_texts[1].replace(" ", "$$$ ")),
        (EMPTY, None),
        (
            QUOTING,
            f"{reversed_texts[2]} {read_corpus_rows(corpus, 'benchmark')[0]['text']}",
        ),
        (PRIVATE, f"{reversed_texts[3]} {EMAIL_ADDRESS}"),
        (LONG, "\n".join(reversed_texts[5:])),
        (None, reversed_texts[4]),
    ]
    rows += [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text)}
        for doc_id, text in synthetic_rows
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS), corpus_dir / "documents.parquet"
    )
    for table in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus}/{table}.parquet"), corpus_dir / f"{table}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    docs = documents(
        spark, [tuple(row.values()) for row in read_corpus_rows(folder, "documents")]
    )
    columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        rows_by_stage[name] = collect_rows(docs.drop(*columns[len(DOCUMENTS) :]))
    return rows_by_stage


def count_added_ids(rows):
    return Counter(row["doc_id"] for row in rows if row["source"] is None)


def test_each_filter_drops_only_expected_rows(outputs):
    retained_ids = [COPY, PRIVATE, LONG, None]
    assert count_added_ids(outputs["quality_classifier"]) == Counter(
        [*retained_ids, COPY, NEAR_COPY, QUOTING]
    )
    assert count_added_ids(outputs["near_duplicates"]) == Counter(
        [*retained_ids, QUOTING]
    )
    assert count_added_ids(outputs["decontamination"]) == Counter(retained_ids)


def test_replaces_pii_without_dropping_rows(outputs):
    rows = outputs["pii"]
    assert len(rows) == len(outputs["decontamination"])
    assert all(
        EMAIL_ADDRESS not in row["text"] and row["n_chars"] == len(row["text"])
        for row in rows
    )


def test_source_mix_increases_word_count_by_50_percent(outputs):
    words_before, words_after = (
        sum(len(row["text"].split()) for row in outputs[name])
        for name in ("pii", "source_mix")
    )
    max_doc_words = max(len(row["text"].split()) for row in outputs["pii"])
    assert words_after == pytest.approx(
        1.5 * words_before, abs=0.01 * words_before + max_doc_words / 2
    )
    assert {row["copy"] for row in outputs["source_mix"]} == {1, 2}


def test_full_run_matches_stage_by_stage_output(spark, folder, outputs):
    assert_rows_equal(corpus_pipeline.run(spark, folder), outputs["source_mix"])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []
