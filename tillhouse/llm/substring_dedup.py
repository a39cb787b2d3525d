"""Cross-document substring deduplication using a compacted word-level de Bruijn graph.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last
k - 1, so a document is a walk. A junction is a node where walks branch, merge, begin or end. The
path between two junctions does not branch and is treated as one unit: only its first and last edges
are joined back to the documents, regardless of its length. Each occurrence of a path is then
verified against the words at the path's source, its first occurrence in the corpus.

Windows that the anchor prefilter proves unique are excluded from the graph.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named, struct_of
from tillhouse.llm.anchors import (
    AnchorSegments,
    segment_by_anchor,
    get_candidate_windows,
    find_unique_windows,
)
from tillhouse.llm.blocks import Columns, take_rows, map_texts
from tillhouse.llm.documents import DOC_KEY, select_keyed_texts
from tillhouse.llm.text_arrays import (
    TextBuffer,
    offsets_to_segment_ids,
    lengths_to_offsets,
    hash_ngrams,
    to_list_array,
    merge_ranges,
    find_segment_ids,
    expand_ranges,
    group_ranges_by_text,
    to_struct_array,
    flatten_list_array,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.relations import skewed_join
from tillhouse.sources.scratch import materialize, staged

# Edge keys are 128 bits, so even one retry after a hash collision is extremely unlikely.
_ATTEMPTS = 3

_EDGE_KEY = ["tail", "head"]
_WALK_SCHEMA = "doc long, variant long, start int, nodes array<long>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text binary,"
    " doc long, spans array<struct<path: struct<tail: long, head: long>, start: long, digest: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 13, anchor_words: int = 7
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original
    input, and repeats within a single document are kept. ``anchor_words`` affects only performance.

    Returns ``doc_id``, ``n_words``, the maximal ``removed`` word ranges and the remaining ``text``
    for each row; a word is removed with its trailing whitespace. Nothing is removed from null or
    short texts. Rows with equal ids are not deduplicated against each other, and null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < anchor_words < window:
        raise ValueError("anchor_words must be positive and shorter than the window")
    texts = select_keyed_texts(docs)
    for seed in range(_ATTEMPTS):
        processor = _BlockProcessor(window, anchor_words, seed)
        with Workspace(docs.sparkSession) as workspace:
            unique = workspace.table(find_unique_windows(texts, processor.pieces))
            with staged(
                map_texts(
                    texts.drop("doc_id").join(unique, DOC_KEY, "left"),
                    processor.walks,
                    _WALK_SCHEMA,
                )
            ) as walks:
                with staged(_aggregate_edges(walks)) as edges:
                    endpoints = workspace.table(_find_path_endpoints(edges))
                spans = workspace.table(_find_duplicate_spans(walks, endpoints, window))
            result = materialize(
                map_texts(
                    texts.join(spans, DOC_KEY, "left"), processor.cut, _RESULT_SCHEMA
                )
            )
            if _spans_match_sources(result):
                return result.select(
                    "doc_id", "n_words", "removed", *named(text="CAST(text AS string)")
                )
    raise RuntimeError(f"different passages had equal hashes under {_ATTEMPTS} seeds")


def _explode_walks(walks: DataFrame) -> DataFrame:
    """Explode walks into one row per edge, flagging each walk's first (``opens``) and last (``closes``) edge."""
    heads = walks.selectExpr(
        "*", "posexplode(slice(nodes, 2, size(nodes))) AS (step, head)"
    )
    edge_columns = named(
        tail="nodes[step]",
        position="start + step",
        opens="step = 0",
        closes="step = size(nodes) - 2",
    )
    return heads.select(*DOC_KEY, "head", *edge_columns)


def _aggregate_edges(walks: DataFrame) -> DataFrame:
    return (
        _explode_walks(walks)
        .groupBy(*_EDGE_KEY)
        .agg(
            *named(
                count="count(*)",
                source="min(doc)",
                is_repeated="max(doc) > min(doc)",
                opens="bool_or(opens)",
                closes="bool_or(closes)",
            )
        )
    )


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the first and last edges of each non-branching path shared by multiple documents."""
    # A non-terminal node has both an incoming and an outgoing edge, so degree 2 means no branching.
    nodes = edges.selectExpr(
        "stack(2, tail, opens, head, closes) AS (node, is_terminal)"
    ).groupBy("node")
    junctions = nodes.agg(
        *named(is_junction="count(*) > 2 OR bool_or(is_terminal)")
    ).filter("is_junction")
    return (
        edges.filter("is_repeated")
        .join(junctions.toDF("tail", "is_first"), "tail", "left")
        .join(junctions.toDF("head", "is_last"), "head", "left")
        .filter("is_first OR is_last")
        .select(*_EDGE_KEY, "count", "source", "is_first", "is_last")
    )


def _find_duplicate_spans(
    walks: DataFrame, endpoints: DataFrame, window: int
) -> DataFrame:
    """Return each document's word ``spans`` that match a repeated path. First and last edges alternate along a walk."""
    matches = skewed_join(
        _explode_walks(walks), endpoints.drop("count"), _EDGE_KEY, counts=endpoints
    )
    first_edge_expr = "struct(position, source, struct(tail, head) AS path)"
    doc_endpoints = (
        matches.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(
            *named(
                firsts=f"sort_array(collect_list(CASE WHEN is_first THEN {first_edge_expr} END))",
                lasts="sort_array(collect_list(CASE WHEN is_last THEN position END))",
            )
        )
    )
    span = struct_of(
        path="first.path",
        start="first.position",
        end=f"last + {window}",
        is_copy="first.source < doc",
    )
    return doc_endpoints.select(
        *DOC_KEY, *named(spans=f"zip_with(firsts, lasts, (first, last) -> {span})")
    )


def _spans_match_sources(result: DataFrame) -> bool:
    by_path = result.selectExpr("doc", "inline(spans)").groupBy("path")
    digests = by_path.agg(
        *named(
            at_source="min_by(digest, struct(doc, start))",
            low="min(digest)",
            high="max(digest)",
        )
    )
    return digests.filter("low <> at_source OR high <> at_source").isEmpty()


@dataclass(frozen=True)
class _BlockProcessor:
    """Executor-side operations on a block of documents."""

    window: int
    anchor_words: int
    seed: int

    def pieces(self, texts: TextBuffer) -> AnchorSegments:
        """Split the texts into anchor segments, with positions measured in words."""
        words = texts.words()
        ngram_hashes = hash_ngrams(words.hashes(self.seed), self.anchor_words)
        return segment_by_anchor(
            ngram_hashes, words.bounds, self.anchor_words, self.window
        )

    def walks(self, block: pa.RecordBatch) -> Columns:
        """Build the node sequence for each run of windows that the prefilter did not prove unique."""
        words = TextBuffer.of(block["text"]).words()
        nodes = hash_ngrams(words.hashes(self.seed), self.window - 1).view(np.int64)
        starts, ends = get_candidate_windows(
            block["cleared"], words.bounds, self.window
        )
        row_indices = find_segment_ids(words.bounds, starts)
        return {
            **take_rows(block, DOC_KEY, row_indices),
            "start": starts - words.bounds[row_indices],
            "nodes": to_list_array(
                nodes[expand_ranges(starts, ends + 1)],
                lengths_to_offsets(ends + 1 - starts),
            ),
        }

    def cut(self, block: pa.RecordBatch) -> Columns:
        """Remove duplicate spans from the documents, and hash the actual words of every span for verification."""
        texts = TextBuffer.of(block["text"])
        words = texts.words()
        spans, span_offsets = flatten_list_array(block["spans"])
        doc_starts = words.bounds[offsets_to_segment_ids(span_offsets)]
        starts, ends = (
            doc_starts + spans.field(name).to_numpy() for name in ("start", "end")
        )
        digests = _hash_passages(texts, words.starts[starts], words.ends[ends - 1])
        hashed_spans = to_struct_array(
            path=spans.field("path"), start=starts - doc_starts, digest=digests
        )

        is_copy = spans.field("is_copy").to_numpy(zero_copy_only=False)
        starts, ends = merge_ranges(words.bounds, starts[is_copy], ends[is_copy])
        text_ends = texts.bounds[find_segment_ids(words.bounds, starts) + 1]
        next_word_starts = np.append(words.starts, len(texts.data))[ends]
        return {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.bounds),
            "removed": group_ranges_by_text(words.bounds, starts, ends),
            "text": texts.without(
                words.starts[starts], np.minimum(next_word_starts, text_ends)
            ).to_arrow(),
            "doc": block["doc"],
            "spans": to_list_array(hashed_spans, span_offsets),
        }


def _hash_passages(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    data = texts.data.tobytes()
    passages = (
        b" ".join(data[start:end].split())
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.frombuffer(
        b"".join(blake2b(passage, digest_size=8).digest() for passage in passages),
        np.int64,
    )
