"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named
from tillhouse.llm.blocks import apply_text_udf, text_blocks
from tillhouse.llm.linear import (
    BUCKETS,
    Ftrl,
    LinearModel,
    SparseRows,
    fit_temperature,
    ngram_counts,
    softmax,
)
from tillhouse.llm.samples import SampleSize, draw_labelled_sample
from tillhouse.llm.text_arrays import decode_code_points, to_struct_array

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier trained by :func:`fit_language_model`."""

    languages: list[str]
    inverse_frequencies: np.ndarray
    regression: LinearModel
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated per-language logits for a block of texts."""
        features = _count_char_ngrams(texts).normalised(self.inverse_frequencies)
        class_scores = [
            features.dot(self.regression.dense(target, BUCKETS))
            for target in range(len(self.languages))
        ]
        return np.column_stack(class_scores) + self.regression.intercepts

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its calibrated probability for each text in a block."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = softmax(self.logits(texts) / self.temperature)[has_letter]
            label_ids[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_ids),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame, *, sample_size: SampleSize = SampleSize(), optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the ``text`` of documents with a non-null ``doc_id`` and ``lang``.

    Document frequencies are counted over all of these documents. The weights are fitted on 80% of a
    sample of at most ``sample_size``, and the temperature on the held-out 20%.
    """
    labelled = docs.select(
        "doc_id", "text", *named(label="CAST(lang AS string)")
    ).dropna(subset=["doc_id", "label"])
    sample = draw_labelled_sample(labelled, labelled, sample_size)
    idf = _compute_idf(labelled)
    is_holdout = sample.calibration_mask()
    train_texts = sample.texts.filter(~is_holdout)
    holdout_texts = sample.texts.filter(is_holdout)

    features = (
        row
        for block in text_blocks(train_texts)
        for row in _count_char_ngrams(train_texts[block]).normalised(idf)
    )
    regression = optimiser.fit(
        list(zip(features, sample.targets[~is_holdout])), len(sample.labels)
    )
    model = LanguageModel(sample.labels, idf, regression)
    if not len(holdout_texts):
        return model
    logits = np.concatenate(
        [model.logits(holdout_texts[block]) for block in text_blocks(holdout_texts)]
    )
    temperature = fit_temperature(
        logits, sample.targets[is_holdout], sample.weights[is_holdout]
    )
    return replace(model, temperature=temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language using only its full ``text``, without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and its probability ``score``. The result is ``und`` with score 0
    if the text is null or has no letters, or if the model has no languages. Ties go to the first
    language by code point. Duplicate rows and null ids are scored like any other row. Other columns
    are ignored, and empty input gives empty output.
    """
    prediction = apply_text_udf(
        model.predict, "text", "struct<lang_pred: string, score: double>"
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _count_char_ngrams(texts: pa.Array) -> SparseRows:
    """Count character n-grams in lowercased, space-padded texts, treating ASCII non-letters as spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points, offsets = decode_code_points(padded)
    keep_mask = (code_points > 127) | (code_points - np.uint32(ord("a")) < 26)
    return ngram_counts(
        np.where(keep_mask, code_points, ord(" ")), offsets, _MAX_NGRAM_LENGTH
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hash bucket.

    Each task aggregates into one fixed-size array, whose extra last element holds the document count.
    """

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            counts[BUCKETS] += len(batch)
            for block in text_blocks(batch["text"]):
                np.add.at(counts, _count_char_ngrams(batch["text"][block]).columns, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    texts = docs.select(*named(text="make_valid_utf8(coalesce(text, ''))"))
    partial_counts = texts.mapInArrow(
        count_doc_frequencies, "bucket long, documents long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(*named(documents="sum(documents)"))
        .toArrow()
    )
    counts = np.zeros(BUCKETS + 1)
    counts[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS]))).astype(
        np.float32
    )
