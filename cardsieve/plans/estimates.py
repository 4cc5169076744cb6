"""Low-cost approximate metrics over the raw history, for dashboards that do not need exact values."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.rules import is_valid
from cardsieve.functions.times import month_of
from cardsieve.operators import sketches
from cardsieve.operators.service_log import compute_verdict_durations
from cardsieve.schema import ID_COLUMNS
from cardsieve.sources.tables import read_transactions, read_verdicts


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction, customer and terminal counts, per file and cumulatively."""
    return sketches.estimate_cumulative_cardinality(
        read_transactions(spark, data_dir), ID_COLUMNS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of each file's finite amounts."""
    amounts = read_transactions(spark, data_dir).withColumnRenamed(
        "tx_amount", "amount"
    )
    return sketches.estimate_percentiles(
        amounts, ["source_file"], "amount", [1, 25, 50, 75, 99]
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Estimate which customers, terminals and amounts each account for at least ``share`` of rows (default 0.5%)."""
    columns = ["customer_id", "terminal_id", "tx_amount"]
    return sketches.estimate_frequent_values(
        read_transactions(spark, data_dir), columns, share
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 decision latency per model version and month."""
    durations = compute_verdict_durations(read_verdicts(spark, data_dir)).withColumn(
        "received_month", month_of("received_day")
    )
    return sketches.estimate_percentiles(
        durations, ["model_version", "received_month"], "decision_ms", [50, 95, 99]
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active customers as a rolling churn indicator."""
    return sketches.estimate_active_customers(
        read_transactions(spark, data_dir).filter(is_valid())
    )
