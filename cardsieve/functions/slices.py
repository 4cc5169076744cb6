"""Partitioning and compaction helpers that let incremental loads read and write only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, trunc

PERIODS = ("day", "week", "month")

IDS_PER_SLICE = 1 << 22
PARTS_PER_MERGE = 8


def time_partition(timestamp: Column, period: str) -> Column:
    """Return the start date of the day, week or month containing ``timestamp``, or 'undated' if it is null."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    day = timestamp.cast("date")
    return coalesce(
        (day if period == "day" else trunc(day, period)).cast("string"), lit("undated")
    )


def id_partition(tx_id: Column) -> Column:
    """Return the range partition key for a transaction ID.

    IDs increase over time, so each load touches only a few partitions. With hash partitioning it would touch all.
    """
    return floor(tx_id / IDS_PER_SLICE).cast("string")


def plan_compaction(levels: Sequence[int]) -> tuple[int, int]:
    """Return how many of a partition's latest parts to merge with a new part, and the resulting level.

    Compaction is tiered: a new part starts at level 0, and ``PARTS_PER_MERGE`` parts of one level merge into one
    part of the next. Both the part count and write amplification grow logarithmically with the number of loads.
    """
    level, max_per_level = 0, PARTS_PER_MERGE - 1
    while (
        list(levels[: len(levels) - level * max_per_level][-max_per_level:])
        == [level] * max_per_level
    ):
        level += 1
    return level * max_per_level, level
