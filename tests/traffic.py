"""Helpers for measuring the input, output and shuffle volume of Spark tasks."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class RowMetrics(NamedTuple):
    read: int
    written: int


def measure_row_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> RowMetrics:
    """Return the total rows read and written during ``action``, as reported by Spark's task metrics."""
    stages = _capture_stages(spark, action)
    return RowMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
    )


def measure_max_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the highest shuffle write row count of any stage run during ``action``."""
    return max(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def measure_rows_per_task(spark: SparkSession, action: Callable[[], object]) -> float:
    """Return the highest average shuffle read row count per task of any stage run during ``action``."""
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        for stage in _capture_stages(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written by all stages run during ``action``."""
    return sum(stage.shuffleWriteBytes() for stage in _capture_stages(spark, action))


def _capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return jvm_context.dagScheduler().nextStageId()

    start_id = get_next_stage_id()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = [
        n
        for n in range(start_id, get_next_stage_id())
        if spark.sparkContext.statusTracker().getStageInfo(n)
    ]
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
