"""Running array code in tasks, on blocks small enough to bound its memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.text_arrays import lengths_to_offsets, find_run_offsets

# A block holds whole texts: this many bytes, plus the rest of its last text, in this many rows at most.
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1 << 12

Columns = Mapping[str, np.ndarray | pa.Array | list]
BlockFunction = Callable[[pa.RecordBatch], Columns]
_Batches = Iterable[pa.RecordBatch]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """The slices that cut the texts into blocks."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes // BLOCK_ROWS
    )
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // block_bytes).tolist()
    ):
        yield slice(start, end)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], text: str, result_type: str
) -> Column:
    """A column with one result per text, computed a block at a time. Malformed UTF-8 is read as U+FFFD."""

    def in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[block]) for block in text_blocks(texts)]
        )

    return arrow_udf(in_blocks, result_type)(
        expr(f"make_valid_utf8(coalesce({text}, ''))")
    )


def map_texts(
    rows: DataFrame,
    function: BlockFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows that ``function`` makes of each block of rows with a ``text``."""

    def blocks(batches: _Batches) -> _Batches:
        return (
            batch[block]
            for batch in batches
            for block in text_blocks(batch["text"], block_bytes)
        )

    return _map_blocks(rows, blocks, function, schema)


def map_groups(
    rows: DataFrame, key: str, function: BlockFunction, schema: str
) -> DataFrame:
    """The rows that ``function`` makes of blocks of whole groups, which is far cheaper than a call per group.

    Each partition must be sorted by the integer ``key``, and the caller must bound the size of a group.
    """

    def blocks(batches: _Batches) -> _Batches:
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            starts = find_run_offsets(batch[key].to_numpy())[:-1]
            cuts = starts[find_run_offsets(starts // BLOCK_ROWS)[:-1]].tolist()
            yield from (batch[start:end] for start, end in pairwise(cuts))
            unfinished = [batch[start:] for start in cuts[-1:]]
        yield from unfinished

    return _map_blocks(rows, blocks, function, schema)


def take_rows(block: pa.RecordBatch, names: Iterable[str], rows: np.ndarray) -> Columns:
    """Some columns of a block at the given rows, which may repeat."""
    return {name: block[name].take(rows) for name in names}


def _map_blocks(
    rows: DataFrame,
    blocks: Callable[[_Batches], _Batches],
    function: BlockFunction,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def in_blocks(batches: _Batches) -> _Batches:
        for block in blocks(batches):
            yield pa.RecordBatch.from_pydict(function(block), arrow_schema)

    return rows.mapInArrow(in_blocks, schema)
