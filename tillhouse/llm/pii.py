"""Pseudonymize PII and secrets with realistic surrogates that are consistent across a corpus."""

from __future__ import annotations

from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, length, lit

from tillhouse.functions.sql import named, is_in
from tillhouse.llm.blocks import Columns, take_rows, map_texts
from tillhouse.llm.documents import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    lower_ascii,
)
from tillhouse.llm.pii_entities import (
    DETECTORS,
    GIVEN_NAME_KINDS,
    Mention,
    find_mentions,
)
from tillhouse.llm.pii_surrogates import apply_original_format, surrogate
from tillhouse.llm.workspace import Workspace
from tillhouse.operators.relations import skewed_join, split_by_keys, union_all
from tillhouse.sources.scratch import materialize

# Prefilter regexes are compiled once per block, so blocks are larger here than for array operations.
_BLOCK_BYTES = 8 << 20
_ENTITY_KEY = ["kind", "value"]
_MENTION_SCHEMA = (
    "doc long, variant long, start int, end int, kind string, value string"
)


def pseudonymize_pii(
    docs: DataFrame,
    key: bytes,
    *,
    count_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the entities detected in ``text`` with surrogates, preserving all rows and columns.

    Entities are person names, email and IP addresses, phone, card, bank account and national id
    numbers, and secrets. A surrogate has the original's kind, gender, script and format, and valid
    check digits. An entity maps to the same surrogate across documents and formats. Surrogates are
    unique per entity and never equal a real value in the corpus, except that listed given names
    replace one another. Anyone with ``key`` can test guesses at the originals, so keep it secret.

    ``count_column`` names a column to add or overwrite with the number of replacements, and
    ``length_column`` names an existing column to update with the length of a changed text. Rows without
    entities, including null texts, are unchanged. Duplicate rows and null ids are rewritten like any
    other row, and empty input gives empty output. The original values are stored in the checkpoint
    directory only for the duration of this call.
    """
    if not key:
        raise ValueError("the key must not be empty")
    with Workspace(docs.sparkSession) as workspace:
        texts = select_keyed_texts(docs).select(
            *DOC_KEY, *named(text="make_valid_utf8(text)")
        )
        mentions = workspace.table(
            map_texts(
                texts, _extract_mentions, _MENTION_SCHEMA, _BLOCK_BYTES
            ).distinct()
        )
        entities = workspace.table(mentions.groupBy(*_ENTITY_KEY).count())
        resolved = skewed_join(
            mentions,
            _assign_surrogates(workspace, entities.drop("count"), key),
            _ENTITY_KEY,
            counts=entities,
        )
        edits_agg = named(
            edits="sort_array(collect_list(struct(start, end, kind, surrogate)))"
        )
        edits = materialize(resolved.groupBy(*DOC_KEY).agg(*edits_agg))

    # Only rows that may have edits are shuffled and sent to the Python UDF.
    candidates, passthrough = split_by_keys(select_keyed_rows(docs), edits, DOC_KEY)
    rewritten = arrow_udf(_apply_edits, "string")(
        expr("IF(edits IS NULL, NULL, make_valid_utf8(row.text))"), "edits"
    )
    rows = union_all(
        [
            candidates.join(edits, DOC_KEY, "left").withColumn("changed", rewritten),
            passthrough,
        ]
    )
    row = col("row").withField("text", coalesce("changed", "row.text"))
    if count_column:
        row = row.withField(
            count_column, expr("CAST(coalesce(array_size(edits), 0) AS bigint)")
        )
    if length_column:
        row = row.withField(
            length_column, coalesce(length("changed"), col("row")[length_column])
        )
    return rows.select(row.alias("row")).select("row.*")


def _assign_surrogates(
    workspace: Workspace, entities: DataFrame, key: bytes
) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity. On a collision, the smallest entity key wins and the rest retry."""

    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    candidate_udf = arrow_udf(generate_candidates, "string")
    real_values = entities.filter(f"NOT {is_in('value', GIVEN_NAME_KINDS)}").select(
        *named(surrogate=lower_ascii("value"))
    )
    pending, assignments = entities, []
    for attempt in count():
        reserved = union_all(
            [real_values, *(accepted.select("surrogate") for accepted in assignments)]
        )
        candidates = workspace.table(
            pending.withColumn("surrogate", candidate_udf(*_ENTITY_KEY, lit(attempt)))
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        accepted = available.groupBy("surrogate").agg(
            *named(entity="min(struct(kind, value))")
        )
        assignments.append(workspace.table(accepted.select("entity.*", "surrogate")))
        pending = workspace.table(
            pending.join(assignments[-1], _ENTITY_KEY, "left_anti")
        )
        if pending.isEmpty():
            return union_all(assignments)


def _extract_mentions(block: pa.RecordBatch) -> Columns:
    """Extract mentions from a block of documents. Only texts that match a prefilter are scanned in Python."""
    texts = block["text"]
    prefilter_masks = [
        pc.match_substring_regex(texts, detector.hint).to_numpy(zero_copy_only=False)
        for detector in DETECTORS
    ]
    is_candidate = np.column_stack(prefilter_masks)
    row_indices, mentions = [], []
    for index in np.flatnonzero(is_candidate.any(axis=1)):
        row_mentions = find_mentions(
            texts[index].as_py(), compress(DETECTORS, is_candidate[index])
        )
        row_indices += [index] * len(row_mentions)
        mentions += row_mentions
    fields = {
        name: [getattr(mention, name) for mention in mentions]
        for name in Mention._fields
    }
    return {**take_rows(block, DOC_KEY, np.array(row_indices, np.int64)), **fields}


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def rewrite(text: str, row_edits: list[dict]) -> str:
        parts, cursor = [], 0
        for edit in row_edits:
            original = text[edit["start"] : edit["end"]]
            parts += [
                text[cursor : edit["start"]],
                apply_original_format(original, edit["kind"], edit["surrogate"]),
            ]
            cursor = edit["end"]
        return "".join([*parts, text[cursor:]])

    rows = zip(texts.to_pylist(), edits.to_pylist())
    return pa.array(
        [text and rewrite(text, row_edits) for text, row_edits in rows], pa.string()
    )
