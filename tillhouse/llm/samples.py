"""Size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.sql import literal, named
from tillhouse.llm.documents import DOC_KEY, select_keyed_texts
from tillhouse.sources.scratch import staged

# A higher cardinality suggests that the column does not contain class labels.
MAX_LABELS = 256


@dataclass(frozen=True)
class SampleSize:
    """Limits on a training sample's ``rows`` and ``text_bytes``, split equally across labels.

    Texts are never truncated, so a label's last text may push it over its byte quota.
    """

    rows: int = 6000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class Sample:
    """Shuffled texts, each with a label index and a sample weight (the number of documents it represents)."""

    labels: list
    texts: pa.Array
    targets: np.ndarray
    weights: np.ndarray

    def calibration_mask(self) -> np.ndarray:
        """Mark every fifth text per label for calibration. Labels with fewer than five are used only for training."""
        mask = np.zeros(len(self.targets), bool)
        for target in range(len(self.labels)):
            mask[np.flatnonzero(self.targets == target)[4::5]] = True
        return mask


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, size: SampleSize
) -> Sample:
    """Sample documents by a hash of their ids, so the result is independent of partitioning and row order.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either, or with no matching document, are
    ignored, and duplicate rows count once. Only ids are shuffled until the sample is selected.
    """
    valid_labels_df = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    with staged(valid_labels_df) as valid_labels_df:
        label_counts = dict(
            valid_labels_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
        )
        if len(label_counts) > MAX_LABELS:
            raise ValueError(f"there are more than {MAX_LABELS} different labels")
        if not label_counts:
            return Sample([], pa.array([], pa.string()), np.zeros(0, int), np.zeros(0))
        sample_table = _drawn(docs, valid_labels_df, label_counts, size).toArrow()

    sample_table = sample_table.sort_by(
        [("shuffle", "ascending"), ("label", "ascending")]
    )
    classes = sorted(label_counts)
    targets = np.array(
        [classes.index(label) for label in sample_table["label"].to_pylist()]
    )
    class_weights = np.array([label_counts[label] for label in classes]) / np.maximum(
        np.bincount(targets, minlength=len(classes)), 1
    )
    return Sample(
        classes, sample_table["text"].combine_chunks(), targets, class_weights[targets]
    )


def draw_quality_sample(docs: DataFrame, labels: DataFrame, size: SampleSize) -> Sample:
    """Sample documents whose ``labels.quality`` is 0 or 1, using that value as the target."""
    valid_labels_df = labels.filter("quality IN (0, 1)").select(
        "doc_id", *named(label="CAST(quality AS int)")
    )
    sample = draw_labelled_sample(docs, valid_labels_df, size)
    return replace(
        sample, labels=[0, 1], targets=np.array(sample.labels, int)[sample.targets]
    )


def _drawn(
    docs: DataFrame, valid_labels_df: DataFrame, label_counts: dict, size: SampleSize
) -> DataFrame:
    """Oversample candidates by 2x, apply per-label quotas using their sizes, then fetch only the selected texts."""
    # Order by each document's expected rank within its label, so all labels contribute candidates at the same rate.
    label_count_expr = f"map({', '.join(f'{literal(label)}, {count}L' for label, count in label_counts.items())})[label]"
    ranked_df = valid_labels_df.select(
        "*",
        *named(
            place=f"shiftrightunsigned(xxhash64(doc_id), 11) / {1 << 53}D * {label_count_expr}"
        ),
    )
    sort_cols = ["place", "doc_id", "label"]
    max_candidates = 2 * max(size.rows, len(label_counts))
    texts_df = select_keyed_texts(docs)
    sizes_df = texts_df.select(*DOC_KEY, "doc_id", *named(bytes="octet_length(text)"))
    sizes_df = sizes_df.join(
        broadcast(ranked_df.orderBy(*sort_cols).limit(max_candidates)), "doc_id"
    ).distinct()
    candidates = sizes_df.orderBy(*sort_cols, "variant").limit(max_candidates).toArrow()

    selected_df = docs.sparkSession.createDataFrame(
        candidates.take(_select_within_quotas(candidates, size, len(label_counts)))
    )
    sample_df = texts_df.join(
        broadcast(selected_df.select(*DOC_KEY, "label")), DOC_KEY
    ).distinct()
    return sample_df.select(
        "label", *named(text="make_valid_utf8(text)", shuffle="xxhash64(variant, doc)")
    )


def _select_within_quotas(
    candidates: pa.Table, size: SampleSize, num_labels: int
) -> list[int]:
    """Return the selected row indices. Large texts that could exhaust their label's byte quota are considered last."""
    row_quota = max(size.rows // num_labels, 1)
    byte_quota = size.text_bytes / num_labels
    used_rows = Counter()
    used_bytes = Counter()
    selected_indices = []
    entries = zip(
        range(len(candidates)),
        candidates["label"].to_pylist(),
        candidates["bytes"].to_pylist(),
    )
    for index, label, num_bytes in sorted(
        entries, key=lambda entry: max(entry[-1], byte_quota / 8)
    ):
        if used_rows[label] < row_quota and used_bytes[label] < byte_quota:
            used_rows[label] += 1
            used_bytes[label] += num_bytes
            selected_indices.append(index)
    return selected_indices
