"""Rule-based quality filtering with fixed thresholds on exact counts and a calibrated n-gram logistic regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named
from tillhouse.llm.blocks import apply_text_udf, text_blocks
from tillhouse.llm.linear import (
    BUCKETS,
    Features,
    Ftrl,
    SparseRows,
    fit_sigmoid,
    ngram_counts,
    sigmoid,
)
from tillhouse.llm.samples import SampleSize, draw_quality_sample
from tillhouse.llm.text_arrays import (
    TextBuffer,
    TokenSpans,
    offsets_to_segment_ids,
    decode_code_points,
    hash_ngrams,
    mark_duplicates,
    merge_ranges,
    expand_ranges,
    to_struct_array,
    sum_segments,
    get_window_ranges,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
_MAX_WORD_NGRAM_LENGTH = 2
_MAX_CHAR_NGRAM_LENGTH = 3
_METRICS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " probability: double>"
)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramQualityModel:
    """The fitted model returned by :func:`fit_ngram_quality`, with a weight per hashed word or character n-gram."""

    word_weights: np.ndarray
    character_weights: np.ndarray
    offset: float
    slope: float = 1.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated quality margin for each text in a batch."""
        word_features, char_features = _extract_ngram_features(texts)
        return word_features.dot(self.word_weights) + char_features.dot(
            self.character_weights
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of good quality for each text in a batch."""
        return sigmoid(self.slope * self.margins(texts) + self.offset)


def fit_ngram_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: SampleSize = SampleSize(),
    optimiser: Ftrl = Ftrl(),
) -> NgramQualityModel:
    """Fit an n-gram model that predicts ``labels.quality`` (1 = good, 0 = bad, others ignored) from document text.

    Trains on 80% of a sample capped at ``sample_size`` and calibrates on the remaining 20% if it
    contains both classes. If there are no labels, every text gets a probability of 0.5.
    """
    sample = draw_quality_sample(docs, labels, sample_size)
    is_calibration = sample.calibration_mask()
    examples = zip(
        _iter_combined_features(sample.texts.filter(~is_calibration)),
        sample.targets[~is_calibration],
    )
    regression = optimiser.fit(list(examples), classes=2)
    weights = regression.dense(1, 2 * BUCKETS) - regression.dense(0, 2 * BUCKETS)
    model = NgramQualityModel(
        *np.split(weights, 2),
        offset=regression.intercepts[1] - regression.intercepts[0],
    )

    texts = sample.texts.filter(is_calibration)
    targets = sample.targets[is_calibration]
    if len(set(targets)) < 2:
        return model
    margins = np.concatenate(
        [model.margins(texts[block]) for block in text_blocks(texts)]
    )
    slope, offset = fit_sigmoid(margins, targets, sample.weights[is_calibration])
    return replace(model, slope=slope, offset=offset)


def apply_quality_rules(
    docs: DataFrame, model: NgramQualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate the quality rules on each row's full ``text``, without a shuffle. Words are split on ASCII whitespace.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, characters in words, and symbols;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether the base rules pass and the model's ``probability`` of good quality meets the threshold.

    A null text has no words and therefore fails. Duplicate rows and null ids are evaluated normally.
    Other columns are ignored, and empty input produces empty output.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **_compute_text_stats(TextBuffer.of(texts)),
            probability=model.probabilities(texts),
        )

    failure_expr = f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    metrics_df = docs.select(
        "doc_id",
        apply_text_udf(compute_metrics, "text", _METRICS_SCHEMA).alias("found"),
    ).select("doc_id", "found.*")
    flag_cols = named(
        base_failed=failure_expr,
        kept=f"NOT ({failure_expr}) AND probability >= {thresholds.min_probability}",
    )
    return metrics_df.select(*metrics_df.columns[:-1], *flag_cols, "probability")


def _extract_ngram_features(texts: pa.Array) -> tuple[SparseRows, SparseRows]:
    """Extract word and character n-gram features. Consecutive word repeats all map to the same sentinel hash."""
    words = TextBuffer.of(texts).words()
    hashes = words.hashes()
    hashes[1:][
        (hashes[1:] == hashes[:-1])
        & (np.diff(offsets_to_segment_ids(words.bounds)) == 0)
    ] = 0
    word_ngrams = ngram_counts(hashes, words.bounds, _MAX_WORD_NGRAM_LENGTH)
    return (
        word_ngrams.normalised(),
        ngram_counts(*decode_code_points(texts), _MAX_CHAR_NGRAM_LENGTH).normalised(),
    )


def _iter_combined_features(texts: pa.Array) -> Iterator[Features]:
    for block in text_blocks(texts):
        for (word_indices, word_values), (char_indices, char_values) in zip(
            *_extract_ngram_features(texts[block])
        ):
            yield np.append(word_indices, char_indices + BUCKETS), np.append(
                word_values, char_values
            )


def _compute_text_stats(texts: TextBuffer) -> dict[str, np.ndarray]:
    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    words, lines = texts.words(), texts.lines()
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = has_word & mark_duplicates(
        lines.hashes(), offsets_to_segment_ids(lines.bounds)
    )
    continuation_bytes = count_bytes(texts.data & 0xC0 == 0x80)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_segments(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_bytes(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": sum_segments(is_duplicate.astype(np.int64), lines.bounds),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: TokenSpans) -> np.ndarray:
    positions = expand_ranges(*get_window_ranges(words.bounds, REPEAT_WINDOW))
    ngram_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW)[positions]
    text_ids = offsets_to_segment_ids(words.bounds)[positions]
    positions = positions[
        mark_duplicates(ngram_hashes, text_ids)
        | mark_duplicates(ngram_hashes[::-1], text_ids[::-1])[::-1]
    ]
    starts, ends = merge_ranges(words.bounds, positions, positions + REPEAT_WINDOW)
    return sum_segments(ends - starts, np.searchsorted(starts, words.bounds))
