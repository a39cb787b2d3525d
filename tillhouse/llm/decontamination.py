"""Detect benchmark passages in training documents by winnowing, using only built-in Spark functions.

Both sides hash every k-word n-gram and keep the minimum of each w consecutive hashes (Schleimer,
Wilkerson and Aiken, 2003). Texts that share w + k - 1 consecutive words therefore share a fingerprint
at the same offset in that passage. After joining on fingerprint, each match is extended in both
directions by comparing the actual words, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.sql import let, literal, named, struct_of
from tillhouse.llm.documents import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    lower_ascii,
)
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.relations import prefilter_by_keys, split_by_keys, union_all
from tillhouse.sources.scratch import materialize

# Broadcast threshold for benchmark fingerprints, including their context words. Larger sets use a salted join.
BROADCAST_BYTES = 64 << 20
NUM_SALTS = 64
# Number of low hash bits that store an n-gram's offset within its window.
_POSITION_BITS = 8

_WORD_PATTERN = literal(r"[0-9A-Za-z\x80-\x{10FFFF}]+")
_WORDS = f"regexp_extract_all(coalesce({lower_ascii('text')}, ''), {_WORD_PATTERN}, 0)"


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the words in each document that are part of a ``window``-word sequence shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter
    than ``window`` must match in full, and items with no words match nothing. ``benchmark`` must have
    ``item_id`` and ``text`` columns. The n-gram length, ``gram``, affects only performance.

    Returns one row per input row with ``doc_id``, ``n_words``, ``hit_words`` (ascending word positions)
    and ``item_ids`` (distinct, sorted strings). Null text has no words. Items with a null id contribute
    to ``hit_words`` but not ``item_ids``. Duplicate rows and null ids are processed normally, and extra
    columns are ignored. Empty ``docs`` gives no rows, and an empty ``benchmark`` gives no matches.
    """
    texts = select_keyed_texts(docs)
    word_counts = texts.select(
        *DOC_KEY,
        "doc_id",
        *named(n_words=f"CAST(regexp_count(text, {_WORD_PATTERN}) AS bigint)"),
    )
    positions = "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    return word_counts.join(
        _find_matches(texts, benchmark, window, gram), DOC_KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        *named(
            hit_words=f"coalesce(sort_array(array_distinct({positions})), array())",
            item_ids="coalesce(item_ids, array())",
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_overlap` finds a match, preserving all columns."""
    contaminated_keys = _find_matches(
        select_keyed_texts(docs), benchmark, window, gram
    ).select(*DOC_KEY)
    candidates, clean_rows = split_by_keys(
        select_keyed_rows(docs), contaminated_keys, DOC_KEY
    )
    return clean_rows.unionByName(
        candidates.join(contaminated_keys, DOC_KEY, "left_anti")
    ).select("row.*")


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the matching ``spans`` and their ``item_ids`` for each document with at least one match."""
    if not 0 < gram <= window < gram + (1 << _POSITION_BITS):
        raise ValueError(
            f"gram must be positive, and window up to {(1 << _POSITION_BITS) - 1} words longer"
        )
    # Items shorter than the window need fingerprints with a lower guarantee threshold on both sides of the join.
    items = benchmark.select(
        *named(item_id="CAST(item_id AS string)", words=_WORDS)
    ).select(
        "*",
        *named(
            needed=f"least(size(words), {window})",
            guarantee=f"if(size(words) >= {window}, {window}, least(size(words), {gram}))",
        ),
    )
    with Workspace(texts.sparkSession) as workspace:
        items = workspace.table(items)
        guarantees = sorted(
            {
                window,
                *(
                    row.guarantee
                    for row in items.select("guarantee").distinct().collect()
                ),
            }
            - {0}
        )
        item_fingerprints = union_all(
            _winnow_fingerprints(
                items.filter(f"guarantee = {guarantee}"), [guarantee], gram
            )
            for guarantee in guarantees
        )
        item_fingerprints = workspace.table(
            item_fingerprints.select(
                "fingerprint", "item_id", "needed", *named(item=_context_expr(window))
            )
        )
        doc_fingerprints = _winnow_fingerprints(
            texts.select(*DOC_KEY, *named(words=_WORDS)), guarantees, gram
        )
        # Prefilter so that context words are copied only for the few fingerprints that may match the benchmark.
        doc_fingerprints = prefilter_by_keys(
            doc_fingerprints, item_fingerprints, ["fingerprint"]
        )
        doc_fingerprints = doc_fingerprints.select(
            *DOC_KEY, "fingerprint", "position", *named(own=_context_expr(window))
        )
        aggregations = named(
            spans="collect_set(span)", item_ids="sort_array(collect_set(item_id))"
        )
        return materialize(
            _extend_matches(_join_fingerprints(doc_fingerprints, item_fingerprints))
            .groupBy(*DOC_KEY)
            .agg(*aggregations)
        )


def _winnow_fingerprints(
    texts: DataFrame, guarantees: list[int], gram: int
) -> DataFrame:
    """Return a row with ``fingerprint`` and ``position`` for each n-gram of ``words`` selected by winnowing."""
    winnowing_exprs = ", ".join(
        _winnowing_expr(guarantee, min(gram, guarantee)) for guarantee in guarantees
    )
    winnowed = texts.select("*", *named(selected=f"concat({winnowing_exprs})"))
    # With a plain inline, the optimizer would evaluate the whole expression again to filter out empty arrays.
    return winnowed.selectExpr(*texts.columns, "inline_outer(selected)").filter(
        "position IS NOT NULL"
    )


def _winnowing_expr(guarantee: int, gram: int) -> str:
    grams_per_window = guarantee - gram + 1
    position_mask = (1 << _POSITION_BITS) - 1
    gram_hash = f"xxhash64({guarantee}, {', '.join(f'words[i + {offset}]' for offset in range(gram))}) & {~position_mask}L"
    packed_hashes = [
        f"grams[i + {offset}] | {offset}L" for offset in range(grams_per_window)
    ]
    window_min = (
        f"least({', '.join(packed_hashes)})"
        if grams_per_window > 1
        else packed_hashes[0]
    )
    positions = f"array_distinct({_sliding_window_expr('grams', grams_per_window, f'i + CAST(({window_min}) & {position_mask} AS int)')})"
    fingerprints = f"transform({positions}, at -> {struct_of(fingerprint='grams[at]', position='at')})"
    return let("grams", _sliding_window_expr("words", gram, gram_hash), fingerprints)


def _sliding_window_expr(array: str, length: int, value: str) -> str:
    """Return a SQL expression that evaluates ``value`` at the start index ``i`` of each ``length``-element window."""
    return f"transform(slice({array}, 1, greatest(size({array}) - {length - 1}, 0)), (unused, i) -> {value})"


def _context_expr(window: int) -> str:
    """Return a SQL struct of the words within one window of ``position``, ordered nearest first on each side."""
    lookback = f"least(position, {window - 1})"
    return struct_of(
        before=f"reverse(slice(words, position - {lookback} + 1, {lookback}))",
        onward=f"slice(words, position + 1, {window})",
    )


def _join_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprint, using a broadcast or salted join to avoid skew from widely quoted passages."""
    words = "concat(item.before, item.onward, array(item_id))"
    (estimated_bytes,) = item_fingerprints.selectExpr(
        f"sum(128 + 16 * size({words}) + octet_length(array_join({words}, '')))"
    ).first()
    if (estimated_bytes or 0) <= BROADCAST_BYTES:
        return doc_fingerprints.join(broadcast(item_fingerprints), "fingerprint")
    salted = doc_fingerprints.select(
        "*", *named(salt=f"pmod(hash(doc, position), {NUM_SALTS})")
    )
    return salted.join(
        item_fingerprints.select(
            "*", *named(salt=f"explode(sequence(0, {NUM_SALTS - 1}))")
        ),
        ["fingerprint", "salt"],
    )


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Extend each candidate in both directions and keep those whose matching ``span`` reaches the required length."""

    def match_length_expr(side: str) -> str:
        word_matches = (
            f"zip_with(own.{side}, item.{side}, (a, b) -> coalesce(a = b, false))"
        )
        return f"CAST(array_position(array_append({word_matches}, false), false) AS int) - 1"

    extended = candidates.select(
        "*", *named(back=match_length_expr("before"), forth=match_length_expr("onward"))
    )
    span = struct_of(start="position - back", end="position + forth")
    return extended.filter("back + forth >= needed").select(
        *DOC_KEY, "item_id", *named(span=span)
    )
