"""Measure the cost of the jobs run within a block using Spark's task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    n_tasks: int
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages this thread ran within the block."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    for stage in map(
        jvm_context.statusStore().lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    ):
        if n_tasks := stage.numCompleteTasks():
            stages.append(
                StageMetrics(
                    n_tasks,
                    stage.inputRecords(),
                    stage.shuffleWriteRecords(),
                    stage.shuffleWriteBytes(),
                )
            )
