"""Track the processing status of delivered files and compare redeliveries with the files they replace."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    substring_index,
    try_divide,
    when,
)

from cardsieve.functions import names
from cardsieve.functions.aggregates import sum_if
from cardsieve.functions.rules import is_valid
from cardsieve.operators.joins import filter_by_keys
from cardsieve.operators.parsing import count_line_kinds, parse_all_lines
from cardsieve.schema import TRANSACTION_COLUMNS

# Object store folders for raw inputs and cleaned outputs.
RAW_FOLDER = "raw"
CLEAN_FOLDER = "clean"


def get_input_statuses(listing_df: DataFrame) -> DataFrame:
    """Return the input files in an object store listing, with their sizes and output status.

    An output is complete only if the success marker is directly inside its folder. Data files and markers
    in subfolders are left over from interrupted writes.
    """
    path = col("object_path")
    basename = substring_index("object_path", "/", -1)
    output_name = names.replace_suffix(
        basename, names.INPUT_SUFFIX, names.OUTPUT_SUFFIX
    )
    inputs_df = listing_df.filter(
        path.rlike(rf"\A{RAW_FOLDER}/[^/]*{re.escape(names.INPUT_SUFFIX)}\z")
    ).select(
        basename.alias("source_file"),
        concat(lit(f"{CLEAN_FOLDER}/"), output_name).alias("output_path"),
        col("size_bytes").alias("text_bytes"),
    )
    completed_df = (
        listing_df.filter(path.rlike(rf"\A{CLEAN_FOLDER}/[^/]*/[^/]*\z"))
        .groupBy(substring_index(path, "/", 2).alias("output_path"))
        .agg(
            bool_or(basename == names.SUCCESS_MARKER).alias("is_done"),
            sum_if(basename.endswith(names.OUTPUT_SUFFIX), "size_bytes").alias(
                "parquet_bytes"
            ),
        )
        .filter("is_done")
    )
    return inputs_df.join(completed_df, "output_path", "left").fillna(
        {"is_done": False}
    )


def build_file_inventory(listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each input file's status, size before and after cleaning, and line counts by kind."""
    line_counts_df = count_line_kinds(lines_df)
    return (
        get_input_statuses(listing_df)
        .join(line_counts_df, "source_file", "left")
        .select(
            "source_file",
            "text_bytes",
            "is_done",
            "parquet_bytes",
            try_divide("text_bytes", "parquet_bytes").alias("compression_ratio"),
            *[
                coalesce(count_col, lit(0)).alias(count_col)
                for count_col in line_counts_df.columns[1:]
            ],
        )
    )


def compare_deliveries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the cleaned rows of each newly delivered file with those of the file it replaces."""
    replaced_df = filter_by_keys(old_df, new_df, "source_file")
    combined_df = replaced_df.withColumn("resent", lit(False)).unionByName(
        new_df.withColumn("resent", lit(True))
    )
    presence_df = (
        parse_all_lines(combined_df)
        .groupBy(*TRANSACTION_COLUMNS, "source_file")
        .agg(bool_or(~col("resent")).alias("in_old"), bool_or("resent").alias("in_new"))
    )
    in_old, in_new = col("in_old"), col("in_new")
    # Group unchanged rows under a null id so that only changed rows add to the size of the next shuffle.
    per_id_df = presence_df.groupBy(
        "source_file", when(in_old != in_new, col("tx_id")).alias("changed_id")
    ).agg(
        bool_or(in_old).alias("in_old"),
        count_if(is_valid() & in_old & in_new).alias("unchanged"),
        count_if(is_valid() & ~in_old).alias("added"),
        count_if(is_valid() & ~in_new).alias("dropped"),
    )
    is_updated = (
        col("changed_id").isNotNull() & (col("added") > 0) & (col("dropped") > 0)
    )
    return per_id_df.groupBy("source_file").agg(
        (~bool_or(in_old)).alias("is_new"),
        F.sum("unchanged").alias("rows_unchanged"),
        F.sum("added").alias("rows_added"),
        F.sum("dropped").alias("rows_dropped"),
        count_if(is_updated).alias("ids_changed"),
    )
