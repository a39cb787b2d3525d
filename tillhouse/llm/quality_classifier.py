"""Quality classification using multiple-instance learning, with each document as a bag of passages.

Passages are encoded, pooled with gated attention, and the pooled encoding is scored. Labels are
document-level; attention learns which passages explain a label, so a low-quality passage is not
averaged out in a long document.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.attention import Bags, Evaluation, Parameters, TrainingConfig
from tillhouse.llm.blocks import apply_text_udf, text_blocks
from tillhouse.llm.samples import Sample, SampleSize, draw_quality_sample
from tillhouse.llm.text_arrays import (
    TextBuffer,
    offsets_to_segment_ids,
    lengths_to_offsets,
    mark_duplicates,
    sum_segments,
)

PASSAGE_WORDS = 64
_BYTE_VALUES = 256
_WORD_BUCKETS = 64
# Byte class frequencies let the model generalize to symbols not seen in training.
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation)
_NUM_FEATURES = _BYTE_VALUES + len(_BYTE_CLASSES) + _WORD_BUCKETS + 4
# Scale up the few summary features so they carry as much weight as the many histogram bins.
_SUMMARY_SCALE = 3
# At this word count, a passage's features are shrunk halfway toward the mean.
_SHRINKAGE_PRIOR_WORDS = 4


@dataclass(frozen=True)
class QualityClassifier:
    """The fitted model returned by :func:`fit_quality_classifier`."""

    average_passage: np.ndarray
    parameters: Parameters

    def evaluation(self, texts: pa.Array) -> tuple[Evaluation, np.ndarray]:
        """Return the forward pass for a batch, including per-passage attention, and a mask of texts with words."""
        bags, word_counts = build_passage_bags(TextBuffer.of(texts))
        centered_bags = Bags(
            _center_features(bags.instances, word_counts, self.average_passage),
            bags.bounds,
        )
        return (
            Evaluation(self.parameters, centered_bags),
            word_counts[bags.bounds[:-1]] > 0,
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of good quality for each text in a batch, or 0 for texts with no words."""
        evaluation, has_words = self.evaluation(texts)
        return pa.array(np.where(has_words, evaluation.probability, 0.0))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: SampleSize = SampleSize(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Fit a classifier to ``labels.quality`` (1 = good, 0 = bad, others ignored) on a sample capped at ``sample_size``.

    If there are no labels, every text that contains words scores 0.5.
    """
    return _fit_on_sample(draw_quality_sample(docs, labels, sample_size), training)


def _fit_on_sample(sample: Sample, training: TrainingConfig) -> QualityClassifier:
    batches = [
        (np.zeros((0, _NUM_FEATURES), np.float16), np.zeros(0, int), np.zeros(0, int))
    ]
    for block in text_blocks(sample.texts):
        bags, word_counts = build_passage_bags(TextBuffer.of(sample.texts[block]))
        batches.append(
            (bags.instances.astype(np.float16), word_counts, np.diff(bags.bounds))
        )
    instances, word_counts, bag_sizes = map(np.concatenate, zip(*batches))
    feature_means = instances.sum(axis=0, dtype=np.float32) / max(len(instances), 1)
    bags = Bags(
        _center_features(instances, word_counts, feature_means),
        lengths_to_offsets(bag_sizes),
    )
    return QualityClassifier(
        feature_means, training.fit(bags, sample.targets, sample.weights)
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Score each row independently using all passages of its ``text``, without a shuffle.

    Returns ``doc_id`` and a ``score`` from 0 to 1, where higher is better. Null texts and texts with no
    words score 0. Duplicate rows and null ids are scored normally. Other columns are ignored, and
    empty input produces empty output.
    """
    return docs.select(
        "doc_id", apply_text_udf(classifier.scores, "text", "double").alias("score")
    )


def drop_low_quality(
    docs: DataFrame, classifier: QualityClassifier, *, min_score: float
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``min_score``, preserving all columns."""
    return docs.filter(apply_text_udf(classifier.scores, "text", "double") >= min_score)


def build_passage_bags(texts: TextBuffer) -> tuple[Bags, np.ndarray]:
    """Split texts evenly into passages of up to ``PASSAGE_WORDS`` words; return the bags and passage word counts.

    Passage features are the frequencies of byte values, byte classes and hashed words, the overall
    and consecutive word repetition rates, and the mean and variance of the log word lengths.
    """
    words = texts.words()
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    bag_offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_segment_ids(bag_offsets)
    positions = np.arange(bag_offsets[-1]) - bag_offsets[text_ids]
    word_offsets = np.append(
        words.bounds[text_ids]
        + positions * word_counts[text_ids] // passage_counts[text_ids],
        len(words.starts),
    )
    byte_offsets = np.append(words.starts, len(texts.data))[word_offsets]
    byte_offsets[bag_offsets] = texts.bounds

    def passage_mean(word_values: np.ndarray) -> np.ndarray:
        return sum_segments(word_values.astype(np.float32), word_offsets) / np.maximum(
            np.diff(word_offsets), 1
        )

    hashes = words.hashes()
    passage_ids = offsets_to_segment_ids(word_offsets)
    is_repeated = mark_duplicates(hashes, passage_ids)
    is_consecutive_repeat = is_repeated & (hashes == np.roll(hashes, 1))
    log_lengths = np.log(words.ends - words.starts) / 2
    variance = passage_mean(log_lengths * log_lengths) - passage_mean(log_lengths) ** 2
    byte_features = _sqrt_frequencies(texts.data, byte_offsets, _BYTE_VALUES)
    class_features = [
        np.linalg.norm(byte_features[:, list(byte_class.encode())], axis=1)
        for byte_class in _BYTE_CLASSES
    ]
    features = (
        byte_features,
        _sqrt_frequencies(
            (hashes % _WORD_BUCKETS).view(np.int64), word_offsets, _WORD_BUCKETS
        ),
        _SUMMARY_SCALE
        * np.column_stack(
            [
                *class_features,
                passage_mean(is_repeated),
                passage_mean(is_consecutive_repeat),
                passage_mean(log_lengths),
                variance,
            ]
        ),
    )
    return Bags(np.hstack(features, dtype=np.float32), bag_offsets), np.diff(
        word_offsets
    )


def _center_features(
    instances: np.ndarray, words: np.ndarray, feature_means: np.ndarray
) -> np.ndarray:
    """Mean-center the features in place, shrinking those of short passages toward zero."""
    instances -= feature_means
    instances *= (words / (words + _SHRINKAGE_PRIOR_WORDS)).astype(np.float32)[:, None]
    return instances


def _sqrt_frequencies(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the square root of each value's relative frequency per segment, giving rows with unit L2 norm."""
    num_segments = len(offsets) - 1
    lengths = np.diff(offsets)
    counts = np.bincount(
        np.repeat(np.arange(num_segments) * num_bins, lengths) + values,
        minlength=num_segments * num_bins,
    )
    return np.sqrt(
        counts.reshape(num_segments, num_bins).astype(np.float32)
        / np.maximum(lengths, 1).astype(np.float32)[:, None]
    )
