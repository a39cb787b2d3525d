"""A lossless prefilter that proves most windows in a corpus unique without shuffling them.

A window's anchor (minimizer) is its n-gram with the lowest hash, so equal windows have equal anchors.
Adjacent windows usually share an anchor, and a run of such windows forms a segment. If no other
segment in the corpus has the same anchor, every window in the segment is unique.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named
from tillhouse.llm.blocks import Columns, take_rows, map_texts
from tillhouse.llm.documents import DOC_KEY
from tillhouse.llm.text_arrays import (
    TextBuffer,
    offsets_to_segment_ids,
    find_segment_ids,
    flatten_list_array,
    get_window_ranges,
)

_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class AnchorSegments:
    """Ranges of window positions and their anchor hashes. ``bounds`` holds the text offsets."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def segment_by_anchor(
    gram_hashes: np.ndarray, offsets: np.ndarray, gram_length: int, window: int
) -> AnchorSegments:
    """Group the windows of each text into segments by anchor, given the n-gram hash at every position."""
    # Pack the position into the low bits so that the minimum breaks ties by the leftmost n-gram.
    window_min = (gram_hashes & ~np.uint64(_LOW_32_MASK)) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    covered = 1
    grams_per_window = window - gram_length + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered += step

    range_starts, range_ends = get_window_ranges(offsets, window)
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : len(window_min)] = window_min[1:] != window_min[:-1]
    is_boundary[range_starts] = is_boundary[range_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    is_in_range = (
        boundaries[:-1] < range_ends[find_segment_ids(offsets, boundaries[:-1])]
    )
    starts = boundaries[:-1][is_in_range]
    ends = boundaries[1:][is_in_range]
    return AnchorSegments(
        offsets,
        starts,
        ends,
        gram_hashes[window_min[starts] & _LOW_32_MASK].view(np.int64),
    )


def find_unique_windows(
    texts: DataFrame, segment_func: Callable[[TextBuffer], AnchorSegments]
) -> DataFrame:
    """Return the ranges of provably unique windows as ``cleared``, for each document that has any.

    Only anchors with a count of one are mapped back to their documents, so a frequent anchor costs
    one partial aggregate per task and is never joined.
    """

    def build_anchor_rows(block: pa.RecordBatch) -> Columns:
        segments = segment_func(TextBuffer.of(block["text"]))
        row_indices = find_segment_ids(segments.bounds, segments.starts)
        ranges = pack_ranges(
            segments.starts - segments.bounds[row_indices],
            segments.ends - segments.starts,
        )
        return {
            **take_rows(block, DOC_KEY, row_indices),
            "anchor": segments.anchors,
            "range": ranges,
        }

    anchor_rows = map_texts(
        texts.select(*DOC_KEY, "text"),
        build_anchor_rows,
        "doc long, variant long, anchor long, range long",
    )
    anchor_counts = anchor_rows.groupBy("anchor").agg(
        *named(
            count="count(*)", doc="max(doc)", variant="max(variant)", range="max(range)"
        )
    )
    return collect_unique_ranges(anchor_counts.filter("count = 1"))


def pack_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each range's document-relative start and length into a single integer."""
    return starts << 32 | lengths


def collect_unique_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's packed ``range`` values into the ``cleared`` array, bounded by document length."""
    # Map-side aggregation would save nothing, because each task holds only a few ranges per document.
    return (
        ranges.select(*DOC_KEY, "range")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(*named(cleared="collect_list(range)"))
    )


def get_candidate_windows(
    unique_ranges: pa.Array, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of window positions not covered by ``unique_ranges``, in ascending order."""
    values, list_offsets = flatten_list_array(unique_ranges)
    packed = values.to_numpy()
    unique_starts = offsets[offsets_to_segment_ids(list_offsets)] + (packed >> 32)
    range_starts, range_ends = get_window_ranges(offsets, window)
    starts = np.sort(
        np.concatenate([range_starts, unique_starts + (packed & _LOW_32_MASK)])
    )
    ends = np.sort(np.concatenate([range_ends, unique_starts]))
    return starts[starts < ends], ends[starts < ends]
