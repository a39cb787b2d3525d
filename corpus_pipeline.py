"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
Stages preserve all input columns, including any extra ones, and return an empty result for empty
input. Rows are never dropped because of a null ID, language or source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.pii import pseudonymize_pii
from tillhouse.llm.production import (
    MIN_QUALITY_SCORE,
    MIX,
    read_corpus_table,
    read_training_labels,
    get_surrogate_key,
)
from tillhouse.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from tillhouse.llm.source_mix import mix_sources
from tillhouse.llm.workspace import Workspace
from tillhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir``; drop low-quality texts and texts with no words."""
    classifier = fit_quality_classifier(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return drop_low_quality(docs, classifier, min_score=MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group (lowest ID). Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with the benchmark in ``sf_dir``. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped."""
    return pseudonymize_pii(docs, get_surrogate_key(spark), length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of the word count, numbering each row's copies in ``copy``."""
    return mix_sources(docs, **MIX)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_pii),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
