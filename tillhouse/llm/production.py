"""Table readers and production parameters shared by the queries and the corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

# Holdout predicates: matching documents are reserved for evaluation and excluded from training.
LANGUAGE_HOLDOUT = "(crc32(CAST(doc_id AS string)) % 3 <=> 1)"
QUALITY_HOLDOUT = "(crc32(CAST(doc_id AS string)) % 5 <=> 0)"

MIN_QUALITY_SCORE = 0.3
MIX = {"weights": (5, 2, 1), "share": 1.5, "max_copies": 2}

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONFIG = "spark.tillhouse.surrogates.secret"
_DEMO_KEY = "public key for trial runs"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    return read_corpus_table(spark, corpus_dir, "labels").filter(
        f"NOT {QUALITY_HOLDOUT}"
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key, falling back to a non-secret demo key for reproducible trial runs."""
    key = spark.conf.get(SURROGATE_KEY_CONFIG, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can test guesses at replaced data",
            SURROGATE_KEY_CONFIG,
        )
    return (key or _DEMO_KEY).encode()
