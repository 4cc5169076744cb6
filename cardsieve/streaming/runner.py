"""Start a streaming job that stores its tables and checkpoint under one root directory."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.sources.filesystem import Folder

_CHECKPOINT_DIR = "_checkpoint"
_SETTINGS_FILE = "_settings.json"
# Tables written with an older layout have no manifest of their parts and would be read as empty.
_LAYOUT_VERSION = 2


def start_job(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    root: str,
    trigger_interval: str | None,
    *,
    fixed_settings: Mapping[str, object] | None = None,
    adopts_tables: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream_df`` to ``handle_batch``, resuming from the checkpoint under ``root``.

    Args:
        handle_batch: The ``foreachBatch`` callback. Must be idempotent, as a batch may be replayed.
        trigger_interval: The processing-time interval, such as ``"10 seconds"``. If ``None``, the job
            processes all available data and then stops.
        fixed_settings: Settings that the stored tables depend on. Restarting with different values raises an error.
        adopts_tables: Whether the job may start on existing tables without a checkpoint. Most jobs must not,
            because their tables track batch IDs, which would restart at 0.
    """
    folder = Folder(stream_df.sparkSession, root)
    entry_names = {entry.name for entry in folder.entries()}
    if (
        not adopts_tables
        and _CHECKPOINT_DIR not in entry_names
        and any(not name.startswith("_") for name in entry_names)
    ):
        raise FileExistsError(
            f"{folder.path} holds data but no checkpoint; give the job a new root"
        )
    if fixed_settings:
        _save_or_validate_settings(
            folder, {"layout": _LAYOUT_VERSION, **fixed_settings}
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", folder.path_of(_CHECKPOINT_DIR))
        .trigger(**trigger)
        .start()
    )


def _save_or_validate_settings(folder: Folder, settings: dict[str, object]) -> None:
    if not folder.exists(_SETTINGS_FILE):
        folder.write_note(_SETTINGS_FILE, json.dumps(settings))
    elif (saved_settings := json.loads(folder.read_note(_SETTINGS_FILE))) != settings:
        raise ValueError(
            f"{folder.path} was built with {saved_settings} and cannot go on with {settings}"
        )
