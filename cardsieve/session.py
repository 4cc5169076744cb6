"""Helpers for creating and configuring a Spark session and sharing it between concurrent jobs."""

import contextvars
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch compiles more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 500_000
# Spark sizes tasks by compressed bytes, but narrow rows take over ten times that space in a hash table.
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_PARTITION_COUNTS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    app_name: str = "cardsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default config. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``64MB``, ``8m`` or ``4096`` to a number of bytes."""
    size = size.strip().lower().removesuffix("b")
    exponent = "kmgtp".find(size[-1]) + 1
    return int(size[:-1] if exponent else size) * 1024**exponent


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily tune partitioning for ``n_rows`` narrow rows, so task count grows instead of task size.

    Existing settings are preserved if they specify smaller or more partitions. Larger partition sizes are
    overridden, because adaptive query execution (AQE) would otherwise coalesce the partitions again.
    """
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        *(int(spark.conf.get(key) or 1) for key in _PARTITION_COUNTS),
    )
    sizes = {
        key: min(spark.conf.get(key, None) or size, size, key=_parse_byte_size)
        for key, size in _TASK_SIZES.items()
    }
    with session_settings(
        spark, sizes | dict.fromkeys(_PARTITION_COUNTS, str(n_partitions))
    ):
        yield


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Map ``work`` over ``items`` in a thread pool, so concurrent Spark jobs can fully utilize the cluster.

    Pending items are cancelled on failure or interrupt.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        # Wrap the callable once per item so each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(work),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
