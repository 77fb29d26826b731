"""Collect input, shuffle and result size metrics for the Spark jobs run by a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Workload:
    read_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    collected_bytes: int = 0


@contextmanager
def workload(spark: SparkSession) -> Iterator[Workload]:
    """Measure the Spark jobs run in the block. The yielded metrics are populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Workload()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Ignore stages with no status info: Spark evicts skipped stages early in long sessions.
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.collected_bytes += stage.resultSize()
