"""Tests for the language and quality models: held-out accuracy, training methods and edge cases."""

import re
from collections import Counter
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import edge_case_documents, documents, read_corpus_rows
from tests.support.results import assert_rows_equal, collect_rows
from tillhouse.llm import queries
from tillhouse.llm.attention import Bags, Evaluation, TrainingConfig
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.linear import Ftrl, fit_sigmoid, fit_temperature, sigmoid, softmax
from tillhouse.llm.production import read_corpus_table, read_training_labels
from tillhouse.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
)
from tillhouse.llm.quality_rules import apply_quality_rules, fit_ngram_quality
from tillhouse.llm.samples import SampleSize, draw_labelled_sample


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def by_id(corpus, table, column):
    return {row["doc_id"]: row[column] for row in read_corpus_rows(corpus, table)}


def reference_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_language_id_is_accurate_on_held_out_documents(spark, corpus):
    true_languages = by_id(corpus, "documents", "lang")
    rows = collect_rows(queries.language_id(spark, corpus))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_languages)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    accuracy = mean(
        row["lang_pred"] == true_languages[row["doc_id"]]
        for row in rows
        if row["held_out"]
    )
    assert accuracy > 0.98
    assert mean(row["score"] for row in rows if row["held_out"]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_language_id_handles_edge_cases(spark):
    samples = [
        ("the quick brown fox", "en"),
        ("съешь ещё этих булок", "ru"),
        (None, "en"),
        ("unknown", None),
    ]
    model = fit_language_model(
        documents(
            spark, [(n, *samples[n % 4]) for n in range(24)] + [(None, "x", "xx")]
        )
    )
    expected = {
        None: "und",
        "": "und",
        "12 + 3 😀": "und",
        "THE FOX": "en",
        "ещё " * 200_000: "ru",
    }
    rows = [*enumerate(expected), (3, "THE FOX"), (None, "THE FOX")]
    actual = identify_languages(documents(spark, rows), model).drop("score")
    assert model.languages == ["en", "ru"]
    assert_rows_equal(
        actual,
        [{"doc_id": doc_id, "lang_pred": expected[text]} for doc_id, text in rows],
    )


def test_quality_rules_match_reference_counts_and_held_out_labels(spark, corpus):
    result = queries.quality_rules(spark, corpus).toArrow()
    texts = by_id(corpus, "documents", "text")
    true_labels = by_id(corpus, "labels", "quality")
    assert_rows_equal(
        result.drop(["kept", "probability"]).to_pylist(),
        [reference_counts(*row) for row in texts.items()],
    )
    rows = result.to_pylist()
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    held_out_rows = [
        row
        for row in rows
        if row["doc_id"] in true_labels and crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    assert (
        mean(
            row["kept"] == true_labels[row["doc_id"]]
            for row in held_out_rows
            if not row["base_failed"]
        )
        > 0.97
    )


def test_quality_rules_handle_edge_cases_without_labels(spark):
    rows = [*edge_case_documents(), (1, "a <b>\n\n \n \na <b>\na <b> \r\n\r\na <b>")]
    docs = documents(spark, rows)
    actual = apply_quality_rules(
        docs, fit_ngram_quality(docs, labels(spark, [(1, None), (None, 1), (2, 1)]))
    )
    expected_counts = [reference_counts(*row) for row in rows]
    assert_rows_equal(
        actual,
        [
            row | {"kept": not row["base_failed"], "probability": 0.5}
            for row in expected_counts
        ],
    )


def test_quality_classifier_is_accurate_on_held_out_documents(spark, corpus):
    true_labels = by_id(corpus, "labels", "quality")
    rows = collect_rows(queries.quality_classifier(spark, corpus))
    assert len(rows) == len(read_corpus_rows(corpus, "documents"))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        mean(row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows)
        > 0.97
    )


def test_attention_detects_corrupted_suffix_in_long_text(spark, corpus):
    classifier = fit_quality_classifier(
        read_corpus_table(spark, corpus, "documents"),
        read_training_labels(spark, corpus),
    )
    texts = by_id(corpus, "documents", "text")
    true_labels = by_id(corpus, "labels", "quality")
    clean_text = "\n".join(
        [texts[doc_id] for doc_id, quality in true_labels.items() if quality][:5]
    )
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = clean_text + "".join(
        f" {word}$$$" for word in clean_text.split()[:300]
    )
    clean_score, corrupted_score = classifier.scores(
        pa.array([clean_text, corrupted_text])
    ).to_pylist()
    assert clean_score > 0.9 and corrupted_score < 0.3
    evaluation, _ = classifier.evaluation(pa.array([corrupted_text]))
    assert evaluation.attention[-5:].sum() > 0.5


def test_quality_classifier_handles_edge_cases_with_single_class_labels(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    classifier = fit_quality_classifier(
        docs, labels(spark, [(7, 1), (7, 1), (8, 1)]), training=TrainingConfig(steps=20)
    )
    scores = [row.score for row in score_quality(docs, classifier).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert_rows_equal(
        drop_low_quality(docs, classifier, min_score=0.3),
        docs.filter(r"text RLIKE '\\S'"),
    )


def test_models_handle_empty_input(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "word")])
    empty_labels = labels(spark, [])
    language_model = fit_language_model(empty_docs)
    classifier = fit_quality_classifier(empty_docs, empty_labels)
    assert identify_languages(single_doc, language_model).collect() == [(1, "und", 0.0)]
    assert score_quality(single_doc, classifier).collect() == [(1, 0.5)]
    assert (
        identify_languages(empty_docs, language_model).collect()
        == score_quality(empty_docs, classifier).collect()
        == []
    )
    assert (
        apply_quality_rules(
            empty_docs, fit_ngram_quality(empty_docs, empty_labels)
        ).collect()
        == []
    )


def test_sample_respects_size_limits_and_includes_rare_labels(spark):
    docs = documents(
        spark,
        [
            (n, "x" * (100 if n % 2 else 5), "rare" if n == 8 else str(n % 2))
            for n in range(2000)
        ],
    )
    sample = draw_labelled_sample(
        docs,
        docs.selectExpr("doc_id", "lang AS label"),
        SampleSize(rows=90, text_bytes=3000),
    )
    assert sample.labels == ["0", "1", "rare"]
    assert np.bincount(sample.targets).tolist() == [30, 10, 1]
    assert sample.weights.sum() == pytest.approx(2000)


def test_l1_penalty_zeroes_uninformative_weights():
    examples = [
        ((np.array([n % 2, 2 + n]), np.ones(2, np.float32)), n % 2) for n in range(200)
    ]
    model = Ftrl(l1=2.0).fit(examples, classes=2)
    assert np.sign(model.dense(1, 202)).tolist() == [-1, 1] + [0] * 200


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    weights = np.ones(20_000)
    targets = (rng.random((20_000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(4 * logits, targets, weights) == pytest.approx(4, rel=0.05)
    binary_targets = (rng.random(20_000) < sigmoid(0.5 * logits[:, 0] + 1)).astype(int)
    assert fit_sigmoid(logits[:, 0], binary_targets, weights) == pytest.approx(
        (0.5, 1), abs=0.05
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(7, 4)), np.array([0, 1, 4, 7]))
    targets = np.array([1, 0, 1])
    initial_parameters = TrainingConfig(
        encoding_width=3, attention_width=2, steps=0
    ).fit(bags, targets, np.ones(3))
    parameters = {
        name: rng.normal(size=value.shape) for name, value in initial_parameters.items()
    }

    def loss(overrides):
        probabilities = Evaluation(parameters | overrides, bags).probability
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).sum()

    for name, gradient in (
        Evaluation(parameters, bags).gradients(targets, np.ones(3)).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: parameters[name] + step}) - loss(
            {name: parameters[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)
