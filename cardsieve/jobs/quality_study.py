"""Exploratory data quality profiling used to choose cleaning rules. Profiles all files in a folder together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, when

from cardsieve.functions.rules import RULES, is_valid
from cardsieve.operators import profile
from cardsieve.operators.audit import count_row_occurrences
from cardsieve.operators.parsing import parse_lines
from cardsieve.schema import ID_COLUMNS, LABEL_COLUMNS, LINE_SCHEMA, select_fields
from cardsieve.sources.scratch import materialize, scratch_scope
from cardsieve.sources.tables import create_local_dataframe, save_table
from cardsieve.sources.text_files import TextFolder

PREVIEW_ROWS = 15
TOP_VALUES = 10
COUNTED_COLUMNS = (*ID_COLUMNS, "tx_amount", *LABEL_COLUMNS)

_PER_FILE = ["source_file"]


def run_quality_profile(
    spark: SparkSession, input_folder: str, report_root: str
) -> DataFrame:
    """Profile the input files in a folder and return the summary. The text is parsed only once.

    Writes four tables under ``report_root``:

    * ``preview``: a few raw rows;
    * ``column_profile``: count, mean, standard deviation, min and max of each file's raw numeric columns;
    * ``value_frequencies``: each file's most and least frequent values after a cleaning dry run, which
      also drops rows with conflicting labels;
    * ``summary``: per file, the row count after each dry-run stage, plus the time range, duplicate ID
      count and most frequent terminal of the remaining rows.
    """
    source = TextFolder(spark, input_folder)
    file_names = [entry.name for entry in source.inputs()]
    with scratch_scope(spark):
        raw_df = materialize(
            parse_lines(source.lines(file_names)).drop("line_text"), "raw-rows"
        )
        save_table(raw_df.limit(PREVIEW_ROWS), f"{report_root}/preview")
        save_table(
            profile.describe_numeric_columns(raw_df, _PER_FILE),
            f"{report_root}/column_profile",
        )

        groups_df = materialize(_group_by_features(raw_df), "feature-groups")
        valid_df = groups_df.filter((col("n_labels") == 1) & is_valid())
        frequencies_df = save_table(
            profile.rank_values_by_frequency(
                profile.value_counts(valid_df, COUNTED_COLUMNS, _PER_FILE),
                TOP_VALUES,
                _PER_FILE,
            ),
            f"{report_root}/value_frequencies",
        )

        files_df = create_local_dataframe(
            spark,
            [{"source_file": name} for name in file_names],
            select_fields(LINE_SCHEMA, _PER_FILE),
        )
        summary_df = (
            files_df.join(_compute_dry_run_funnel(groups_df), _PER_FILE, "left")
            .join(_count_duplicate_ids(valid_df), _PER_FILE, "left")
            .fillna(0)
            .join(_get_top_terminals(frequencies_df), _PER_FILE, "left")
        )
        return save_table(summary_df, f"{report_root}/summary")


def _group_by_features(raw_df: DataFrame) -> DataFrame:
    """Group rows by every column except the fraud flag. ``n_labels`` > 1 indicates a label conflict."""
    return (
        count_row_occurrences(raw_df)
        .groupBy(*raw_df.drop("tx_is_fraud").columns)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("n_labels"),
            F.min("tx_is_fraud").alias("tx_is_fraud"),
        )
    )


def _compute_dry_run_funnel(groups_df: DataFrame) -> DataFrame:
    is_retained = col("n_labels") == 1
    stage_counts = [
        F.sum("copies").alias("rows_in"),
        F.sum("n_labels").alias("after_duplicates"),
        count_if(is_retained).alias("after_conflicts"),
    ]
    for rule in RULES:
        is_retained = is_retained & rule.keeps()
        stage_counts.append(count_if(is_retained).alias(rule.counter))
    tx_time = when(is_retained, col("tx_datetime"))
    return groups_df.groupBy(*_PER_FILE).agg(
        *stage_counts,
        F.min(tx_time).alias("first_time"),
        F.max(tx_time).alias("last_time"),
    )


def _count_duplicate_ids(df: DataFrame) -> DataFrame:
    id_counts_df = (
        df.filter(col("tx_id").isNotNull()).groupBy("tx_id", *_PER_FILE).count()
    )
    return id_counts_df.groupBy(*_PER_FILE).agg(
        count_if(col("count") > 1).alias("repeated_ids")
    )


def _get_top_terminals(frequencies_df: DataFrame) -> DataFrame:
    terminal_id = col("int_value").cast("int")
    top_terminals_df = frequencies_df.filter(
        (col("column_name") == "terminal_id")
        & (col("side") == "most")
        & terminal_id.isNotNull()
    )
    return top_terminals_df.groupBy(*_PER_FILE).agg(
        min_by(terminal_id, "place").alias("top_terminal")
    )
