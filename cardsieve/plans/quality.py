"""Data quality reports on the loaded transactions. "Clean" rows are those that pass all three cleaning stages."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.rules import is_valid_payment
from cardsieve.jobs.quality_study import COUNTED_COLUMNS, TOP_VALUES
from cardsieve.operators import amounts, identifiers, profile, terminals, timeline
from cardsieve.operators.cleaning import (
    clean,
    drop_full_duplicates,
    keep_positive_amounts,
    keep_trusted_customers,
)
from cardsieve.sources.tables import read_transactions


def _read_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_transactions(spark, data_dir))


def _read_clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_full_duplicates(
        read_transactions(spark, data_dir).filter(is_valid_payment())
    )


def history_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count and timestamp range of the full history."""
    return read_transactions(spark, data_dir).agg(*timeline.time_range_aggregates())


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's data type and its non-null, null and NaN counts per file."""
    return profile.profile_completeness(
        read_transactions(spark, data_dir), by=["source_file"]
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max over the finite values of each raw numeric column."""
    return profile.describe_numeric_columns(read_transactions(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the ID, amount and label columns of the clean rows."""
    return profile.value_counts(
        _read_clean_transactions(spark, data_dir), COUNTED_COLUMNS
    )


def frequent_and_rare_values(
    spark: SparkSession, data_dir: str, top: int = TOP_VALUES
) -> DataFrame:
    """Return the most and least frequent values in :func:`value_frequencies` to expose placeholders and outliers."""
    return profile.rank_values_by_frequency(value_frequencies(spark, data_dir), top)


def time_range_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's timestamp range and count rows outside the 30-day period implied by its name."""
    return timeline.check_file_periods(read_transactions(spark, data_dir))


def time_field_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw file's timestamps against the second and day counters, and count restorable timestamps."""
    return timeline.check_counter_consistency(read_transactions(spark, data_dir))


def restore_lost_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, filling unparseable timestamps from ``tx_time_in_seconds`` so the rows can be scored."""
    return timeline.restore_timestamps(read_transactions(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, customer count and fraud rate from clean rows, including empty days to expose gaps."""
    return timeline.compute_daily_volume(_read_clean_transactions(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily mean and peak raw transactions per second with the planned capacities of 50 and 400."""
    return timeline.compute_daily_load(read_transactions(spark, data_dir))


def peak_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily backlog and wait time at the planned capacities of 50 and 400 transactions per second."""
    return timeline.compute_daily_backlog(read_transactions(spark, data_dir))


def tx_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check transaction ID uniqueness in each raw file, before and after dropping exact duplicates."""
    return identifiers.check_id_uniqueness(read_transactions(spark, data_dir))


def repeated_tx_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs across the full raw history and classify how their rows differ."""
    return identifiers.find_duplicate_ids(read_transactions(spark, data_dir))


def missing_tx_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction ID sequence across all files, which may indicate data loss."""
    return identifiers.find_missing_id_ranges(read_transactions(spark, data_dir))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files that share clean rows, which per-file deduplication does not remove."""
    valid_df = (
        read_transactions(spark, data_dir)
        .transform(keep_trusted_customers)
        .transform(keep_positive_amounts)
    )
    return identifiers.count_cross_file_duplicates(valid_df)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the clean rows and whether the fraud flag and scenario are consistent."""
    return amounts.class_balance(_read_clean_transactions(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log2 histogram of clean, finite amounts with the fraud rate per bin."""
    return amounts.log2_histogram(_read_clean_payments(spark, data_dir))


def amount_drift_between_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each file's clean amounts against the first file, on which the cleaning rules were based."""
    return amounts.drift_from_first_file(_read_clean_payments(spark, data_dir))


def zero_amount_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer's next valid payment after each zero amount; a short gap suggests a retry after failure."""
    return amounts.next_payment_after_zero(read_transactions(spark, data_dir))


def suspicious_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile clean rows per terminal and flag volumes above ten times or below one tenth of the median."""
    return terminals.profile_terminal_usage(_read_clean_transactions(spark, data_dir))


def terminal_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each terminal's longest inactivity gap with its mean gap to distinguish outages from low demand."""
    return terminals.find_longest_inactivity_gaps(read_transactions(spark, data_dir))
