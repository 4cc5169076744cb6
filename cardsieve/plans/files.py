"""Reports on delivered text files, built from the tables that archive their raw lines."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import audit, deliveries, parsing, profile
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.scratch import new_application_temp_path, scratch_scope
from cardsieve.sources.tables import read_lines, read_listing, save_table

log = logging.getLogger(__name__)

SAMPLE_ROWS_PER_FILE = 10_000


def cleaning_audit_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit table of input, output and removed row counts per file and cleaning stage.

    Elapsed time is logged rather than stored, to keep the output deterministic.
    """
    start_time = time.monotonic()
    report_df = audit.build_stage_report(
        audit.compute_funnel(
            audit.count_parsed_row_occurrences(read_lines(spark, data_dir))
        )
    )
    saved_df = save_table(
        report_df, output or new_application_temp_path(spark, "cleaning-audit")
    )
    log.info("audited all stages of all files in %.2f s", time.monotonic() - start_time)
    return saved_df


def cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows removed by cleaning across all files, per stage and as a percentage of the input."""
    return audit.grand_totals(
        audit.compute_funnel(
            audit.count_parsed_row_occurrences(read_lines(spark, data_dir))
        )
    )


def quarantine_removed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write removed lines to a quarantine table, with their source and cleaning stage for traceability."""
    with scratch_scope(spark):
        return save_table(
            audit.removed_lines(read_lines(spark, data_dir)),
            output or new_application_temp_path(spark, "quarantine"),
        )


def parse_errors_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed lines in each file and how many of them still pass the cleaning rules."""
    return parsing.count_parse_errors(read_lines(spark, data_dir))


def unreadable_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that silently parse to null, with their first occurrence to help debug the exporter."""
    return parsing.unreadable_values(read_lines(spark, data_dir))


def sample_first_and_last_file(
    spark: SparkSession, data_dir: str, rows_per_file: int = SAMPLE_ROWS_PER_FILE
) -> DataFrame:
    """Return the first ``rows_per_file`` uncleaned rows of the earliest and latest files for exploration."""
    return parsing.sample_outer_files(read_lines(spark, data_dir), rows_per_file)


def parsed_column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each column parsed from the text files."""
    return profile.profile_completeness(
        parsing.parse_lines(read_lines(spark, data_dir)).select(*TRANSACTION_COLUMNS)
    )


def input_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the object store's input files with line counts, processing status and size before and after cleaning."""
    return deliveries.build_file_inventory(
        read_listing(spark, data_dir), read_lines(spark, data_dir)
    )


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cleaned rows of each resent file against the original delivery."""
    return deliveries.compare_deliveries(
        read_lines(spark, data_dir), read_lines(spark, data_dir, "resent_lines")
    )
