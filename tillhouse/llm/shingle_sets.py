"""Array-backed word shingle sets and pairwise comparison between two size-limited blocks of sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.text_arrays import (
    TextBuffer,
    offsets_to_segment_ids,
    lengths_to_offsets,
    hash_ngrams,
    mixed,
    expand_ranges,
    flatten_list_array,
    get_window_ranges,
)

# Number of posting lists converted to matrix columns per batch.
_MATMUL_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles, and the per-text offsets."""
    words = TextBuffer.of(texts).lower_ascii().words()
    word_counts = np.diff(words.bounds)
    # Pad short, non-empty texts so that each produces exactly one shingle.
    pad_lengths = np.where(
        word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0
    )
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0
    )
    range_starts, range_ends = get_window_ranges(
        lengths_to_offsets(word_counts + pad_lengths), shingle_size
    )
    shingles = mixed(
        hash_ngrams(padded_hashes, shingle_size)[
            expand_ranges(range_starts, range_ends)
        ]
    )

    offsets = lengths_to_offsets(range_ends - range_starts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying their incidence matrices."""
    (left_values, left_offsets), (right_values, right_offsets) = flatten_list_array(
        left
    ), flatten_list_array(right)
    set_ids = np.concatenate(
        [
            offsets_to_segment_ids(left_offsets),
            len(left) + offsets_to_segment_ids(right_offsets),
        ]
    )
    encoded = pa.concat_arrays([left_values, right_values]).dictionary_encode()
    value_ids = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    in_left, in_right = (
        np.bincount(side, minlength=num_distinct) > 0
        for side in np.split(value_ids, [len(left_values)])
    )
    is_shared = in_left & in_right
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[value_ids]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _MATMUL_BATCH_SIZE):
        end = min(start + _MATMUL_BATCH_SIZE, num_shared)
        in_batch = (columns >= start) & (columns < end)
        incidence = np.zeros((len(left) + len(right), end - start), np.float32)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (
            incidence[: len(left)] @ incidence[len(left) :].T
        ).astype(np.int64)
    return intersection_sizes


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
