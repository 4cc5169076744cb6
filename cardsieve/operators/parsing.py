"""Parse text lines into typed rows and report parse errors.

Input DataFrames must have the columns ``source_file`` and ``line_text``. Malformed lines never fail a job:
missing, empty or unparseable fields become null, and the row is kept.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    min_by,
    row_number,
    when,
)

from cardsieve.functions import fields
from cardsieve.functions.rules import is_valid
from cardsieve.schema import FILE_SCHEMA, TRANSACTION_COLUMNS

LINES_PER_BLOCK = 1 << 16


def parse_all_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_data``, ``raw_fields`` and the nine typed columns to every line.

    Comment and blank lines are kept with all fields null, so that a file without data lines still
    appears when the result is grouped by file.
    """
    line = col("line_text")
    split_df = lines_df.withColumn("is_data", fields.is_data(line)).withColumns(
        {
            "raw_fields": when(col("is_data"), fields.split_fields(line)),
            "is_plain": fields.is_fast_path_line(line),
        }
    )
    parsed_cols = {
        field.name: fields.parse_field(
            get("raw_fields", index), field.dataType, col("is_plain")
        )
        for index, field in enumerate(FILE_SCHEMA)
    }
    return split_df.withColumns(parsed_cols).drop("is_plain")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line, keeping duplicates, into the nine typed columns followed by the input columns."""
    data_lines_df = lines_df.filter(fields.is_data(col("line_text")))
    return parse_all_lines(data_lines_df).select(
        *TRANSACTION_COLUMNS, *lines_df.columns
    )


def _unreadable_text(column: str) -> Column:
    raw_text = get("raw_fields", TRANSACTION_COLUMNS.index(column))
    return when(col(column).isNull() & (raw_text != ""), raw_text)


def count_line_kinds(lines_df: DataFrame) -> DataFrame:
    """Count the comment, blank and data lines in each file."""
    line = col("line_text")
    return lines_df.groupBy("source_file").agg(
        count_if(fields.is_comment(line)).alias("n_comment_lines"),
        count_if(fields.is_blank(line)).alias("n_blank_lines"),
        count_if(fields.is_data(line)).alias("n_data_lines"),
    )


def count_parse_errors(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines with too few, too many or unparseable fields, and how many of them pass validation."""
    n_fields = array_size("raw_fields")
    is_unreadable = reduce(
        operator.or_,
        [_unreadable_text(name).isNotNull() for name in TRANSACTION_COLUMNS],
    )
    flags_df = parse_all_lines(lines_df).select(
        "source_file",
        "is_data",
        (n_fields < fields.FIELD_COUNT).alias("is_short"),
        (n_fields > fields.FIELD_COUNT).alias("is_long"),
        is_unreadable.alias("is_unreadable"),
        is_valid().alias("is_valid"),
    )
    is_malformed = col("is_short") | col("is_long") | col("is_unreadable")
    return flags_df.groupBy("source_file").agg(
        count_if("is_data").alias("n_data_lines"),
        count_if("is_short").alias("n_short"),
        count_if("is_long").alias("n_long"),
        count_if("is_unreadable").alias("n_unreadable"),
        count_if(is_malformed).alias("n_malformed"),
        count_if(is_malformed & col("is_valid")).alias("n_malformed_passing"),
    )


def unreadable_values(lines_df: DataFrame) -> DataFrame:
    """Return each unparseable raw value by column, with its count and first occurrence (file and ``line_no``)."""
    unreadable_cols = [
        _unreadable_text(name).alias(name) for name in TRANSACTION_COLUMNS
    ]
    per_file_df = (
        parse_all_lines(lines_df)
        .select("source_file", "line_no", *unreadable_cols)
        .unpivot(
            ["source_file", "line_no"],
            list(TRANSACTION_COLUMNS),
            "column_name",
            "raw_text",
        )
        .filter(col("raw_text").isNotNull())
        .groupBy("column_name", "raw_text", "source_file")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
    )
    return per_file_df.groupBy("column_name", "raw_text").agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_files"),
        F.min("source_file").alias("first_file"),
        min_by("line_no", "source_file").alias("first_line_no"),
    )


def sample_outer_files(lines_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the leading data lines, by ``line_no``, of the first and last files, parsed but not cleaned.

    Lines are counted in blocks to find a cutoff for each sample. Only lines up to the cutoff are ranked,
    which avoids sorting either file in full.
    """
    source_file = col("source_file")
    line_no = col("line_no")
    file_window = Window.partitionBy(source_file).orderBy(line_no)
    first_and_last_files = lines_df.agg(F.min(source_file), F.max(source_file)).first()
    data_lines_df = lines_df.filter(
        source_file.isin(*first_and_last_files) & fields.is_data(col("line_text"))
    )
    cutoffs_df = (
        data_lines_df.groupBy(source_file, floor(line_no / LINES_PER_BLOCK))
        .agg(count("*").alias("n_lines"), F.max(line_no).alias("line_no"))
        .withColumn("lines_before", F.sum("n_lines").over(file_window) - col("n_lines"))
        .filter(col("lines_before") < rows_per_file)
        .groupBy(source_file)
        .agg(F.max(line_no))
    )
    cutoff_filters = [
        (source_file == name) & (line_no <= cutoff)
        for name, cutoff in cutoffs_df.collect()
    ]
    sample_df = (
        data_lines_df.filter(reduce(operator.or_, cutoff_filters, lit(False)))
        .withColumn("place", row_number().over(file_window))
        .filter(col("place") <= rows_per_file)
    )
    return parse_all_lines(sample_df).select(
        "source_file", "line_no", *TRANSACTION_COLUMNS
    )
