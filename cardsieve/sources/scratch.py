"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import session_settings
from cardsieve.sources.filesystem import TemporaryFolder
from cardsieve.sources.tables import write_table

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, TemporaryFolder] = {}

# Compression costs more than it saves for data read only twice. Let AQE size the cached partitions.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_cache_settings_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return sc.getCheckpointDir()


def new_application_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory that is cleaned up when the application exits."""
    return _get_application_folder(spark, get_shared_root(spark)).path_of(
        f"{label}-{uuid.uuid4().hex}"
    )


def _get_application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    if root not in _application_folders:
        app_dir = TemporaryFolder(spark, root, "application")
        app_dir.remove_at_exit()
        _application_folders[root] = app_dir
    return _application_folders[root]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the checkpoint directory.

    It is cleaned up when the enclosing :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    scratch_dir = _scope.get()
    return (
        scratch_dir.path_of(f"{label}-{uuid.uuid4().hex}")
        if scratch_dir
        else new_application_temp_path(spark, label)
    )


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``. It also enables column pruning downstream and gives
    Spark accurate size statistics when deciding whether to use a broadcast join.
    """
    return write_table(rows, scratch_path(rows.sparkSession, label), partition_by)


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames built inside the block must be written or collected before it exits. Tables created outside
    any scope are kept until the application exits, because a lazily evaluated DataFrame may still need them.

    Yields a :func:`materialize` function bound to the enclosing scope, for tables that must outlive the block.
    """
    parent_context = copy_context()
    with TemporaryFolder(spark, get_shared_root(spark), "scratch") as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield lambda rows, label: parent_context.copy().run(
                materialize, rows, label
            )
        finally:
            _scope.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk and unpersist on exit. Lost partitions are recomputed."""
    with _cache_settings_lock, session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
