"""Near-duplicate detection using an exact, size-aware Jaccard self-join on word shingles.

1. Group documents with identical shingle sets into equivalence classes. Prune classes with too many
   unique shingles to match any other. Counting a fixed range of the hash space is enough to prune
   most of a corpus.
2. Sort the remaining sets by global shingle frequency, rarest first, for prefix filtering. Matching
   sets share one shingle in their prefixes, and ``c`` shingles in prefixes that are ``c - 1`` longer.
3. Index small sets by the ``c``-subsets of their prefix. Large sets would have too many subsets, so
   index them by single shingles. The boundary is the size with the lowest estimated cost
   (following Deng, Tao and Li, 2018).
4. Pack sets that share a posting list into bounded blocks, and compare each pair of blocks that
   share a list as one tile. A tile returns link counts and a spanning forest, never all its pairs.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.sql import named, struct_of
from tillhouse.llm.blocks import Columns, take_rows, map_texts
from tillhouse.llm.documents import DOC_KEY, select_keyed_rows, select_keyed_texts
from tillhouse.llm.shingle_sets import label_components, overlaps, shingle_sets
from tillhouse.llm.text_arrays import (
    offsets_to_segment_ids,
    to_list_array,
    mixed,
    sum_segments,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.relations import prefilter_by_keys, skewed_join
from tillhouse.sources.scratch import materialize

# A block holds about this many sets or shingles, whichever is reached first.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 18
# Sizes within this ratio share a bucket for cost estimation, giving fewer than 100 buckets.
_SIZE_RATIO = 1.25

_DIGEST = ["digest_a", "digest_b"]
_SUMMARY_SCHEMA = "doc long, variant long, doc_id long, size long, digest_a long, digest_b long, probes array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    subset_size: int = 2,
    boundary: int | None = None,
) -> DataFrame:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. Shingles are compared by 64-bit hashes. ``subset_size`` and
    the ``boundary`` between small and large sets (by default the cheapest) affect only performance.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``n_links`` (the number of other rows matched directly) for each row. Null texts and texts without
    words match nothing. Duplicate rows are linked like any other duplicates, and a component with only
    null ids has a null id. Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_groups(docs, shingle_words, percent, subset_size, boundary)
    return members.select(
        "doc_id", *named(n_shingles="size", component_id="first.doc_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, subset_size: int = 2
) -> DataFrame:
    """Keep one row with the smallest id per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    members = _assign_groups(docs, shingle_words, percent, subset_size, boundary=None)
    canonical_keys = members.filter(
        "doc = first.doc AND variant = first.variant"
    ).select(*DOC_KEY)
    canonical_rows = select_keyed_rows(docs).join(canonical_keys, DOC_KEY, "left_semi")
    row_number_expr = "row_number() OVER (PARTITION BY doc, variant ORDER BY doc)"
    return (
        canonical_rows.select("row", *named(repeat=row_number_expr))
        .filter("repeat = 1")
        .select("row.*")
    )


def choose_size_boundary(sets: DataFrame, percent: int, subset_size: int) -> int:
    """Return the set size at which inverted lists become cheaper than subset enumeration, in shuffled rows.

    ``sets`` has each set's ``size``, the length of its ``prefix`` and the total ``list_length`` of the
    prefix's shingles. Lists are scanned a block at a time. A small set also incurs the list cost if it
    is close enough to the boundary to match a large set.
    """
    subset_cost = " * ".join(f"(prefix + {i}D) / {i + 1}" for i in range(subset_size))
    list_cost = f"prefix + list_length / {BLOCK_SETS}"
    by_size = sets.groupBy(*named(size_class=f"floor(log({_SIZE_RATIO}, size))"))
    buckets = by_size.agg(
        *named(
            size="max(size)", subsets=f"sum({subset_cost})", lists=f"sum({list_cost})"
        )
    ).collect()

    def estimate_cost(boundary: int) -> float:
        enumeration_cost = sum(row.subsets for row in buckets if row.size < boundary)
        return enumeration_cost + sum(
            row.lists for row in buckets if 100 * row.size >= percent * boundary
        )

    candidates = {
        0,
        *(row.size + 1 for row in buckets),
        *(100 * row.size // percent + 1 for row in buckets),
    }
    return min(sorted(candidates), key=estimate_cost)


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    subset_size: int,
    boundary: int | None,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``size``, ``n_links`` and its component's canonical document (``first``)."""
    if not 0 < percent <= 100 or min(shingle_words, subset_size) < 1:
        raise ValueError(
            "percent must be from 1 to 100, and shingle_words and subset_size positive"
        )
    texts = select_keyed_texts(docs)
    doc_struct = "struct(doc, variant, doc_id)"
    with Workspace(docs.sparkSession) as workspace:
        summaries = workspace.table(
            map_texts(
                texts,
                partial(_summarize_shingle_sets, words=shingle_words, percent=percent),
                _SUMMARY_SCHEMA,
            )
        )
        doc_digests = materialize(summaries.drop("probes"))
        classes = (
            doc_digests.filter("size > 0")
            .groupBy(*_DIGEST, "size")
            .agg(*named(count="count(*)", first=f"min({doc_struct})"))
        )
        classes = workspace.table(
            classes.select("*", *named(set="monotonically_increasing_id()"))
        )
        candidates = workspace.table(_filter_candidates(classes, summaries, percent))
        sets = workspace.table(
            _order_shingles_by_frequency(
                workspace, candidates, texts, shingle_words, percent
            )
        )
        boundary = (
            choose_size_boundary(sets, percent, subset_size)
            if boundary is None
            else boundary
        )
        postings = workspace.table(
            _build_postings(sets, percent, subset_size, boundary)
        )
        links = workspace.table(
            _find_similarity_edges(_assign_tiles(workspace, sets, postings), percent)
        )
        class_components = materialize(
            _find_class_components(workspace, classes, links)
        )
    return skewed_join(doc_digests, class_components, _DIGEST, "left").select(
        *DOC_KEY,
        "doc_id",
        "size",
        *named(n_links="coalesce(n_links, 0)", first=f"coalesce(first, {doc_struct})"),
    )


def _summarize_shingle_sets(block: pa.RecordBatch, words: int, percent: int) -> Columns:
    """Compute each set's size, 128-bit digest and probes.

    Probes are a hash-range sample of about 1.5 times as many shingles as a matching set may be missing.
    """
    shingles, offsets = shingle_sets(block["text"], words)
    probe_indices = np.flatnonzero(
        shingles >> 48 < math.ceil(1.5 * (100 - percent) / 100 * (1 << 16))
    )
    return {
        **{name: block[name] for name in (*DOC_KEY, "doc_id")},
        "size": np.diff(offsets),
        "digest_a": sum_segments(shingles, offsets).view(np.int64),
        "digest_b": sum_segments(mixed(shingles), offsets).view(np.int64),
        "probes": to_list_array(
            shingles[probe_indices].view(np.int64),
            np.searchsorted(probe_indices, offsets),
        ),
    }


def _filter_candidates(
    classes: DataFrame, summaries: DataFrame, percent: int
) -> DataFrame:
    """Keep the classes that can still reach the threshold after excluding the probes unique to them."""
    by_probe = summaries.selectExpr(*_DIGEST, "explode(probes) AS probe").groupBy(
        "probe"
    )
    probe_digests = by_probe.agg(
        *named(digest_a="min(digest_a)", digest_b="min(digest_b)", last="max(digest_a)")
    )
    unique_counts = (
        probe_digests.filter("digest_a = last")
        .groupBy(*_DIGEST)
        .agg(*named(own="count(*)"))
    )
    candidates = classes.join(unique_counts, _DIGEST, "left").filter(
        f"100 * (size - coalesce(own, 0)) >= {percent} * size"
    )
    return candidates.selectExpr(
        "set", "size", "count AS copies", "first.doc", "first.variant"
    )


def _order_shingles_by_frequency(
    workspace: Workspace,
    candidates: DataFrame,
    texts: DataFrame,
    words: int,
    percent: int,
) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, dropping sets below the minimum overlap (``needed``)."""

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(block["text"], words)
        return {
            **take_rows(block, ["set"], offsets_to_segment_ids(offsets)),
            "shingle": shingles.view(np.int64),
        }

    candidate_texts = (
        prefilter_by_keys(texts, candidates, DOC_KEY)
        .join(candidates, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("set", "text")
    )
    set_shingles = workspace.table(
        map_texts(candidate_texts, explode_shingles, "set long, shingle long")
    )
    shared_counts = workspace.table(
        set_shingles.groupBy("shingle").count().filter("count > 1")
    )
    by_set = (
        skewed_join(set_shingles, shared_counts, ["shingle"], counts=shared_counts)
        .repartition("set")
        .groupBy("set")
    )
    ranked = by_set.agg(
        *named(ranked="sort_array(collect_list(struct(count, shingle)))")
    )
    sets = ranked.join(candidates.drop(*DOC_KEY), "set").select(
        "set",
        "size",
        "copies",
        *named(
            shingles="ranked.shingle",
            needed=f"CAST(({percent} * size + 99) DIV 100 AS int)",
            prefix="size(ranked) - needed + 1",
            list_length="aggregate(slice(ranked.count, 1, greatest(prefix, 0)), 0L, (a, b) -> a + b)",
        ),
    )
    return sets.filter("prefix > 0")


def _build_postings(
    sets: DataFrame, percent: int, subset_size: int, boundary: int
) -> DataFrame:
    """Build an inverted index with one row per set and ``signature`` (a shingle or a subset of shingles).

    The overlap covers a larger fraction of the smaller of two matching sets, so they share a signature
    in its ``core``, an even shorter prefix. This avoids pairing many texts that only share a template.
    """
    core_length = f"size(shingles) - ({2 * percent} * size + {99 + percent}) DIV {100 + percent} + 1"
    prefix_end = f"least(prefix + {subset_size - 1}, size(shingles))"
    members = ", ".join(f"shingles[i{level}]" for level in range(subset_size))
    subset_posting = struct_of(
        signature=f"xxhash64({members})",
        is_core=f"i{subset_size - 1} < core + {subset_size - 1}",
    )
    subset_postings = f"array({subset_posting})"
    for level in reversed(range(subset_size)):
        indices = f"sequence({f'i{level - 1} + 1' if level else 0}, {prefix_end} - {subset_size - level})"
        subset_postings = (
            f"flatten(transform({indices}, i{level} -> {subset_postings}))"
        )
    is_small = f"size < {boundary} AND size(shingles) >= {subset_size}"
    may_match_large = f"100 * size >= {percent * boundary} OR needed < {subset_size}"
    shingle_posting = struct_of(signature="shingle", is_core="i < core")
    shingle_postings = f"transform(slice(shingles, 1, if({may_match_large}, prefix, 0)), (shingle, i) -> {shingle_posting})"
    signatures = (
        f"concat(if({is_small}, {subset_postings}, array()), {shingle_postings})"
    )
    return sets.select("*", *named(core=core_length)).selectExpr(
        "set", f"inline({signatures})"
    )


def _assign_tiles(
    workspace: Workspace, sets: DataFrame, postings: DataFrame
) -> DataFrame:
    """Replicate each set to every tile ``(low, high)`` of its ``block``. A pair is compared in at most one tile.

    The blocking key is the ``leader``, the smallest set id in any of a set's posting lists, which near
    duplicates usually share. A leader with many sets is salted across as many blocks as needed.
    """
    list_stats = postings.groupBy("signature").agg(
        *named(count="count(*)", lowest="min(set)", has_core="any(is_core)")
    )
    list_stats = workspace.table(
        list_stats.filter("count > 1 AND has_core").drop("has_core")
    )
    shared_postings = workspace.table(
        skewed_join(
            postings, list_stats.drop("count"), ["signature"], counts=list_stats
        )
    )
    loads = sets.select(
        "set", *named(load=f"greatest(size, {BLOCK_SHINGLES // BLOCK_SETS})")
    )
    set_leaders = workspace.table(
        shared_postings.groupBy("set")
        .agg(*named(leader="min(lowest)"))
        .join(loads, "set")
    )
    num_parts = f"ceil(sum(load) / {BLOCK_SHINGLES})"
    leader_stats = workspace.table(
        set_leaders.groupBy("leader").agg(*named(count="count(*)", parts=num_parts))
    )
    block = struct_of(leader="leader", part="pmod(xxhash64(set), parts)")
    blocks = workspace.table(
        skewed_join(set_leaders, leader_stats, ["leader"], counts=leader_stats).select(
            "set", *named(block=block)
        )
    )

    block_postings = (
        shared_postings.join(blocks, "set")
        .groupBy("signature", "block")
        .agg(*named(has_core="any(is_core)"))
    )
    block_pairs = block_postings.join(
        block_postings.filter("has_core").selectExpr("signature", "block AS other"),
        "signature",
    )
    symmetric_pairs = block_pairs.selectExpr(
        "stack(2, block, other, other, block) AS (block, other)"
    ).distinct()
    replicated_sets = blocks.join(symmetric_pairs, "block").join(
        sets.select("set", "size", "copies", "shingles"), "set"
    )
    return replicated_sets.select(
        "*", *named(low="least(block, other)", high="greatest(block, other)")
    )


def _find_similarity_edges(tiles: DataFrame, percent: int) -> DataFrame:
    """Return each matched set's count of matching rows (``links``) and component ``root`` within each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("set", "size", "copies")
        )
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_low", "is_high")
        )
        shingles = tile["shingles"].combine_chunks()
        overlap_sizes = overlaps(shingles.take(left), shingles.take(right))
        a, b = np.nonzero(
            100 * overlap_sizes
            >= percent * (sizes[left, None] + sizes[right] - overlap_sizes)
        )
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[left[a], right[b]] = adjacency[right[b], left[a]] = True
        np.fill_diagonal(adjacency, False)
        links = adjacency @ copies
        return pa.table(
            {"set": ids, "links": links, "root": ids[label_components(adjacency)]}
        ).filter(links > 0)

    flagged_tiles = tiles.select(
        "*", *named(is_low="block = low", is_high="block = high")
    ).drop("block", "other")
    return flagged_tiles.groupBy("low", "high").applyInArrow(
        compare_tile, "set long, links long, root long"
    )


def _find_class_components(
    workspace: Workspace, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each class's digest, ``n_links`` and its component's canonical document (``first``)."""
    labels = connected_components(links.selectExpr("set AS a", "root AS b")).toDF(
        "set", "component"
    )
    link_counts = links.groupBy("set").agg(*named(links="sum(links)"))
    joined = workspace.table(
        labels.join(link_counts, "set").join(classes.select("set", "first"), "set")
    )
    components = workspace.table(
        joined.groupBy("component").agg(*named(count="count(*)", earliest="min(first)"))
    )
    resolved = skewed_join(
        joined.drop("first"), components.drop("count"), ["component"], counts=components
    )
    return classes.join(resolved, "set", "left").select(
        *_DIGEST,
        *named(
            n_links="count - 1 + coalesce(links, 0)", first="coalesce(earliest, first)"
        ),
    )
