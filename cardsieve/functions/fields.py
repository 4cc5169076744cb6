"""Line classification and field parsing for transaction text files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    split,
    substring,
    timestamp_seconds,
    unix_timestamp,
    when,
)
from pyspark.sql.types import DataType, FractionalType, TimestampType

from cardsieve.schema import FILE_SCHEMA

COMMENT_PREFIX = "#"
SEPARATOR = ","
FIELD_COUNT = len(FILE_SCHEMA)

# Spark's casts validate ranges and calendar dates but accept whitespace, type suffixes and partial dates,
# so a field must match its pattern before it is cast.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?: {_TIME_PATTERN}|T{_TIME_PATTERN}Z)"
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)|NaN"
# The range "+" to "9" covers signs, comma, decimal point and digits, but no characters that casts silently ignore.
_FAST_PATH_PATTERN = rf"\d+,{_DATE_PATTERN} {_TIME_PATTERN},[+-9]+"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_comment(line: Column) -> Column:
    """Check whether the line is a comment. The header counts as one."""
    return line.startswith(COMMENT_PREFIX)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return (line < "!") & _matches(line, r"[ \t]*+")


def is_data(line: Column) -> Column:
    """Check whether the line is a transaction record, even a malformed one."""
    return ~is_comment(line) & ~is_blank(line)


def is_fast_path_line(line: Column) -> Column:
    """Check whether casts alone can validate every field, so most lines need one regex match instead of nine."""
    return _matches(line, _FAST_PATH_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. Any extra fields stay together in one trailing element."""
    return split(line, SEPARATOR, FIELD_COUNT + 1)


def parse_field(raw_value: Column, data_type: DataType, is_fast_path: Column) -> Column:
    """Parse ``raw_value`` as ``data_type``, returning null if it is missing, empty or malformed.

    ``is_fast_path`` indicates that the whole line passed :func:`is_fast_path_line`. Timestamps are parsed
    as UTC regardless of the session time zone.
    """
    if isinstance(data_type, TimestampType):
        timestamp_ntz = substring(raw_value, 1, len("yyyy-MM-dd HH:mm:ss")).try_cast(
            "timestamp_ntz"
        )
        pattern = _TIMESTAMP_PATTERN
        value = timestamp_seconds(unix_timestamp(timestamp_ntz))
    else:
        pattern = (
            _DECIMAL_PATTERN
            if isinstance(data_type, FractionalType)
            else _INTEGER_PATTERN
        )
        value = raw_value.try_cast(data_type)
    return when(is_fast_path | _matches(raw_value, pattern), value)
