"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The only setting that affects results: duplicate object keys are valid JSON and must not fail payload parsing.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

TUNING_SETTINGS = {
    # Let adaptive query execution (AQE) choose broadcast joins from runtime sizes, and otherwise
    # split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build-side partitions fit this limit, to avoid sorting both sides by UUID.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # ICU case mappings take many seconds to initialize per JVM; the built-in mappings give the same results.
    "spark.sql.icu.caseMappings.enabled": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A payload can reach a megabyte, and the Parquet reader holds a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A full load runs a few hundred distinct stages; cache their generated code between runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable features for interactive and shared sessions, which add planning overhead to every stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def configure(
    spark: SparkSession, settings: Mapping[str, str] = REQUIRED_SETTINGS
) -> SparkSession:
    """Apply settings to a session that is already running."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to ``spark-submit``."""
    merged_settings = {**STARTUP_SETTINGS, **TUNING_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tillhouse").config(map=merged_settings)
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
