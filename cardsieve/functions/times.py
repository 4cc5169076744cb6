"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and numeric casts all convert through the session time zone and give wrong
results around DST transitions. Timestamp subtraction and tumbling windows are not affected.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    trunc,
    unix_seconds,
    weekday,
    window,
)

EPOCH = dt.date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def midnight(day: dt.date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr("INTERVAL 1 SECOND") * count


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1_000


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, for use in window range frames."""
    return micros_between(midnight(EPOCH), timestamp)


def to_utc_wall_time(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``, truncated to whole seconds."""
    return midnight(EPOCH) + seconds(unix_seconds(instant))


def floor_time(timestamp: Column, duration: str) -> Column:
    """Return the start of the tumbling window of ``duration`` (e.g. ``"1 second"``) containing ``timestamp``.

    Spark allows only one such expression per projection and drops rows where ``timestamp`` is null.
    """
    return window(timestamp, duration).getField("start")


def day_of(timestamp_col: str) -> Column:
    """Return the date part of ``timestamp_col``."""
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")


def is_night(timestamp_col: str) -> Column:
    """Check whether the hour is between 0 and 5, inclusive."""
    return hour(timestamp_col) < 6


def is_weekend(timestamp_col: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return weekday(day_of(timestamp_col)) >= 5
