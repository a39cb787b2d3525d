"""Collect stage metrics from the Spark application's status store."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_METRICS = ("inputRecords", "shuffleWriteBytes")


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metric totals for all stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        totals.update(
            {
                metric: getattr(store.lastStageAttempt(stage), metric)()
                for metric in _METRICS
            }
        )
