"""Collect shuffle write metrics for the Spark jobs run in a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield shuffle metrics that are populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = TaskMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage_data.shuffleWriteRecords()
        metrics.shuffled_bytes += stage_data.shuffleWriteBytes()
