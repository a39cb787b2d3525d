"""Byte-level substring deduplication using a suffix array partitioned by anchor.

1. The anchor prefilter marks provably unique windows as ``cleared``, so only candidate text is shuffled.
2. Candidate segments are sorted as a sparse suffix array, first within each block and then across
   tasks. This keeps the first occurrence of each segment, regardless of the number of duplicates.
3. The remaining segments are grouped by anchor, and all their suffixes are sorted to a depth of one
   window. The first occurrence of each window is also marked as ``cleared``.
4. Every unmarked window duplicates an earlier one, and its bytes are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named
from tillhouse.llm.anchors import (
    AnchorSegments,
    segment_by_anchor,
    collect_unique_ranges,
    pack_ranges,
    get_candidate_windows,
    find_unique_windows,
)
from tillhouse.llm.blocks import Columns, take_rows, map_groups, map_texts
from tillhouse.llm.documents import DOC_KEY, select_keyed_texts
from tillhouse.llm.suffix_sort import Suffixes
from tillhouse.llm.text_arrays import (
    TextBuffer,
    pack_uint64_prefixes,
    hash_ngrams,
    merge_ranges,
    mixed,
    find_segment_ids,
    expand_ranges,
    group_ranges_by_text,
    get_window_ranges,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.relations import skewed_join
from tillhouse.sources.scratch import materialize, staged

# An anchor with more distinct segments than this is skewed: its windows are partitioned by content instead.
PIECES_PER_ANCHOR = 1024
# Segments are first deduplicated within groups of this many tasks, so no task receives a copy from every task.
TASKS_PER_MERGE = 256

_SEGMENT_SCHEMA = "doc long, variant long, start long, anchor long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, *, window: int = 100, anchor_bytes: int = 32
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same
    document. Substrings never span documents, may overlap, and are matched against the original
    input. ``anchor_bytes`` affects only performance.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept`` bytes for
    each row. ``kept`` is binary because a removal may split a multi-byte character. Nothing is removed
    from null or short texts. Identical rows are not deduplicated against each other; different texts
    with the same id are ordered by hash, and null ids sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    if anchor_bytes % 8 or not 0 < anchor_bytes <= window:
        raise ValueError(
            "anchor_bytes must be a positive multiple of 8, and no longer than the window"
        )
    steps = _BatchKernels(window, anchor_bytes)
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        unique = materialize(find_unique_windows(texts, steps.pieces))
        prefiltered = texts.drop("doc_id").join(unique, DOC_KEY, "left")
        # Stage the candidates so the text shuffle files are cleaned up before the segments are shuffled.
        with staged(
            map_texts(prefiltered, steps.suspect_pieces, _SEGMENT_SCHEMA)
        ) as candidates:
            segments = workspace.table(_drop_duplicate_pieces(candidates, steps))
        skewed_anchors = workspace.table(
            segments.groupBy("anchor").count().filter(f"count > {PIECES_PER_ANCHOR}")
        )
        earliest = materialize(
            collect_unique_ranges(
                _find_first_occurrences(segments, skewed_anchors, steps)
            )
        )
    cleared = (
        unique.unionByName(earliest)
        .groupBy(*DOC_KEY)
        .agg(*named(cleared="flatten(collect_list(cleared))"))
    )
    return map_texts(
        texts.join(cleared, DOC_KEY, "left").drop(*DOC_KEY), steps.cut, _RESULT_SCHEMA
    )


def _drop_duplicate_pieces(segments: DataFrame, steps: _BatchKernels) -> DataFrame:
    """Partially deduplicate segments.

    The first occurrence is always kept, so it does not matter which other copies a retried task keeps.
    """
    keyed = segments.select(
        "*", *named(group=f"xxhash64(text, spark_partition_id() DIV {TASKS_PER_MERGE})")
    )
    return map_groups(
        _partition_and_sort(keyed), "group", steps.earliest_pieces, _SEGMENT_SCHEMA
    )


def _find_first_occurrences(
    segments: DataFrame, skewed_anchors: DataFrame, steps: _BatchKernels
) -> DataFrame:
    joined = skewed_join(
        segments, skewed_anchors, ["anchor"], "left", counts=skewed_anchors
    )
    by_anchor = joined.filter("count IS NULL").select(
        *segments.columns, *named(group="anchor")
    )
    windows = _drop_duplicate_pieces(
        map_texts(
            joined.filter("count IS NOT NULL"), steps.single_windows, _SEGMENT_SCHEMA
        ),
        steps,
    )
    keyed = by_anchor.unionByName(windows.select("*", *named(group="xxhash64(text)")))
    return map_groups(
        _partition_and_sort(keyed),
        "group",
        steps.earliest_ranges,
        "doc long, variant long, range long",
    )


def _partition_and_sort(segments: DataFrame) -> DataFrame:
    return segments.repartition("group").sortWithinPartitions(
        "group", *DOC_KEY, "start"
    )


@dataclass(frozen=True)
class _BatchKernels:
    """Executor-side operations on a block of rows."""

    window: int
    anchor_bytes: int

    def pieces(self, texts: TextBuffer) -> AnchorSegments:
        """Split the texts into anchor segments."""
        chunk_hashes = mixed(pack_uint64_prefixes(texts.data)[:-8].astype(np.uint64))
        ngram_hashes = hash_ngrams(chunk_hashes, self.anchor_bytes // 8, stride=8)
        return segment_by_anchor(
            ngram_hashes, texts.bounds, self.anchor_bytes, self.window
        )

    def suspect_pieces(self, block: pa.RecordBatch) -> Columns:
        """Return the distinct segments in this block that the prefilter did not prove unique."""
        block = block.sort_by([(name, "ascending") for name in DOC_KEY])
        texts = TextBuffer.of(block["text"])
        starts, ends = get_candidate_windows(
            block["cleared"], texts.bounds, self.window
        )
        passages = texts.excerpts(starts, ends + self.window - 1)
        segments = self.pieces(passages)
        lengths = segments.ends - segments.starts + self.window - 1
        distinct_indices = np.sort(
            Suffixes(passages.data, segments.starts, lengths).distinct(segments.anchors)
        )

        positions = segments.starts[distinct_indices]
        block_positions = (
            positions
            + (starts - passages.bounds[:-1])[
                find_segment_ids(passages.bounds, positions)
            ]
        )
        row_indices = find_segment_ids(texts.bounds, block_positions)
        return {
            **take_rows(block, DOC_KEY, row_indices),
            "start": block_positions - texts.bounds[row_indices],
            "anchor": segments.anchors[distinct_indices],
            "text": passages.excerpts(
                positions, positions + lengths[distinct_indices]
            ).to_arrow(),
        }

    def earliest_pieces(self, block: pa.RecordBatch) -> Columns:
        """Deduplicate segments, keeping the first occurrence of each."""
        texts = TextBuffer.of(block["text"])
        row_indices = Suffixes(
            texts.data, texts.bounds[:-1], np.diff(texts.bounds)
        ).distinct(block["group"].to_numpy())
        return take_rows(block, block.column_names, row_indices)

    def single_windows(self, block: pa.RecordBatch) -> Columns:
        """Emit each distinct window in the segments as a separate segment."""
        block = block.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        texts = TextBuffer.of(block["text"])
        positions = self._first_occurrences(texts, block["anchor"].to_numpy())
        row_indices = find_segment_ids(texts.bounds, positions)
        return {
            **take_rows(block, [*DOC_KEY, "anchor"], row_indices),
            "start": block["start"].to_numpy()[row_indices]
            + positions
            - texts.bounds[row_indices],
            "text": texts.excerpts(positions, positions + self.window).to_arrow(),
        }

    def earliest_ranges(self, block: pa.RecordBatch) -> Columns:
        """Return the ranges of windows that are first occurrences."""
        texts = TextBuffer.of(block["text"])
        positions = self._first_occurrences(texts, block["group"].to_numpy())
        starts, ends = merge_ranges(texts.bounds, positions, positions + 1)
        row_indices = find_segment_ids(texts.bounds, starts)
        doc_positions = (
            block["start"].to_numpy()[row_indices] + starts - texts.bounds[row_indices]
        )
        return {
            **take_rows(block, DOC_KEY, row_indices),
            "range": pack_ranges(doc_positions, ends - starts),
        }

    def cut(self, block: pa.RecordBatch) -> Columns:
        """Remove every window outside the ``cleared`` ranges from the documents."""
        texts = TextBuffer.of(block["text"])
        starts, ends = get_candidate_windows(
            block["cleared"], texts.bounds, self.window
        )
        starts, ends = merge_ranges(texts.bounds, starts, ends + self.window - 1)
        return {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "removed": group_ranges_by_text(texts.bounds, starts, ends),
            "kept": texts.without(starts, ends).to_arrow(),
        }

    def _first_occurrences(
        self, segments: TextBuffer, groups: np.ndarray
    ) -> np.ndarray:
        starts, ends = get_window_ranges(segments.bounds, self.window)
        positions = expand_ranges(starts, ends)
        suffixes = Suffixes(
            segments.data, positions, np.full(len(positions), self.window)
        )
        return np.sort(positions[suffixes.distinct(np.repeat(groups, ends - starts))])
