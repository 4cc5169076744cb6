"""Naming conventions for input files, outputs and success markers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    replace,
    substring,
    url_decode,
    when,
)

INPUT_SUFFIX = ".txt"
OUTPUT_SUFFIX = ".parquet"
SUCCESS_MARKER = "_SUCCESS"


def output_name(source_file: str) -> str:
    """The name of a file's output. Only the final suffix changes: ``a.txt.b.txt`` -> ``a.txt.b.parquet``."""
    return source_file.removesuffix(INPUT_SUFFIX) + OUTPUT_SUFFIX


def get_input_name(output_file: str) -> str:
    """Return the source file name for an output."""
    return output_file.removesuffix(OUTPUT_SUFFIX) + INPUT_SUFFIX


def replace_suffix(name: Column, old_suffix: str, new_suffix: str) -> Column:
    """Replace ``old_suffix`` with ``new_suffix``. Assumes that ``name`` ends with ``old_suffix``."""
    return concat(left(name, length(name) - len(old_suffix)), lit(new_suffix))


def parse_date_from_name(name: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of a file name, returning null if it is missing or invalid."""
    return when(
        name.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"),
        substring(name, 1, 10).try_cast("date"),
    )


def decode_path_segment(segment: Column) -> Column:
    """Decode a percent-encoded segment of ``_metadata.file_path``, preserving literal plus signs."""
    decoded = url_decode(replace(segment, lit("+"), lit("%2B")))
    return when(segment.contains("%"), decoded).otherwise(segment)
