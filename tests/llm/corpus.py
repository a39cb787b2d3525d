"""Helpers for building and reading small test corpora. All texts, names, numbers and keys are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc variant row count size rate score label words group set edits changed source_key copies kept".split()


def random_text(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate ``length`` space-separated random words from ``seed``."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=length)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text`` with new words."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return exact and near duplicates, shared and periodic passages, unusual whitespace and Unicode, nulls and duplicate IDs."""
    base = random_text(1, 150)
    passage = random_text(2, 60)
    line = random_text(3, 14)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "one two three four",
        "one  two\tthree\x0bfour",
    ]
    texts += ["É", "é", "a\xa0b\x1cc"]
    texts += [
        base,
        base,
        base.upper(),
        base.replace(" ", "\n"),
        *(replace_random_words(base, seed, seed % 7) for seed in range(40)),
    ]
    texts += [
        f"{random_text(100 + seed, seed)} {passage} {random_text(200 + seed, 30 - seed)}"
        for seed in range(30)
    ]
    texts += [f"{line}\n{random_text(300 + seed, 40)}" for seed in range(30)]
    texts += [
        f"{passage} between {passage}",
        "a" * 500,
        "a" * 100,
        "a" * 99,
        "ab " * 200,
        "ab " * 13,
        "ab " * 12,
    ]
    texts += [
        "żółć 😀 語 " * 40,
        "x" + "żółć 😀 語 " * 20,
        *(random_text(seed, 120, vocabulary=2) for seed in range(20)),
    ]
    texts += [
        random_text(4, 60_000),
        replace_random_words(random_text(4, 60_000), 1, 300),
        *(random_text(5, length) for length in range(5, 30)),
    ]
    ids = random.Random(0).sample(range(-50, 10**12), len(texts) - 1) + [-7]
    duplicate_rows = [(7, random_text(6, 50))] * 2 + [
        (8, random_text(7, 50)),
        (8, f"{random_text(7, 50)} more"),
        (9, random_text(7, 50)),
    ]
    return [
        *zip(ids, texts),
        *duplicate_rows,
        (None, base),
        (None, random_text(8, 40)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame from leading column values, plus columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return (
        spark.createDataFrame(table)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        .repartition(3)
    )


def read_corpus_rows(corpus_dir: str, table: str) -> list[dict]:
    """Read a corpus table as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def run_corpus_sql(query: str, corpus_dir: str) -> list[dict]:
    """Run a DuckDB query against the documents and benchmark tables and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def consecutive_ranges(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open ranges."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
