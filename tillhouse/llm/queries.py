"""Queries that run each operator on a corpus directory with production parameters, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import named
from tillhouse.llm.decontamination import find_benchmark_overlap
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.pii import pseudonymize_pii
from tillhouse.llm.production import (
    LANGUAGE_HOLDOUT,
    MIN_QUALITY_SCORE,
    MIX,
    QUALITY_HOLDOUT,
    read_corpus_table,
    read_training_labels,
    get_surrogate_key,
)
from tillhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tillhouse.llm.quality_rules import apply_quality_rules, fit_ngram_quality
from tillhouse.llm.source_mix import compute_mix_decisions
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

_TOTAL_REMOVED = (
    "aggregate(removed, 0L, (total, range) -> total + range.end - range.start)"
)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The third of documents marked ``held_out`` is excluded from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {LANGUAGE_HOLDOUT}"))
    )
    return predictions_df.select(
        "doc_id", *named(held_out=LANGUAGE_HOLDOUT), "lang_pred", "score"
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a hash of the matched item ids."""
    overlap_df = find_benchmark_overlap(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        *named(
            n_hit="CAST(size(hit_words) AS bigint)",
            n_items="CAST(size(item_ids) AS bigint)",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="size(hit_words) > 0",
        ),
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted_df = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return extracted_df.select("*", *named(n_chars="CAST(length(text) AS bigint)"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return apply_quality_rules(
        docs, fit_ngram_quality(docs, read_training_labels(spark, sf_dir))
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest, joined by spaces."""
    deduped_df = remove_repeated_passages(read_corpus_table(spark, sf_dir, "documents"))
    # Match only whitespace that is not already a single space, so most of the text needs no replacement.
    digest_expr = r"sha2(trim(regexp_replace(text, r'\s(?:\s+|(?<! ))', ' ')), 256)"
    return deduped_df.select(
        "doc_id", "n_words", *named(n_removed=_TOTAL_REMOVED, kept_sha256=digest_expr)
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of links."""
    return find_near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality. Labels for the 20% marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scored_df = score_quality(
        docs, fit_quality_classifier(docs, read_training_labels(spark, sf_dir))
    )
    return scored_df.select(
        "doc_id",
        *named(
            held_out=QUALITY_HOLDOUT,
            score="score",
            predicted=f"int(score >= {MIN_QUALITY_SCORE}D)",
        ),
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and spans that duplicate earlier text, and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(read_corpus_table(spark, sf_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        *named(
            n_removed=_TOTAL_REMOVED,
            n_spans="CAST(size(removed) AS bigint)",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    decisions_df = compute_mix_decisions(
        read_corpus_table(spark, sf_dir, "documents"), **MIX
    )
    return decisions_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named(taken="size * copies"),
        "copies",
        "rate",
    )


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymize_pii(docs, get_surrogate_key(spark), count_column="n_replaced")
