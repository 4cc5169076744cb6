"""Sessionisation of payments that a customer makes in quick succession.

A session is a row of ``customer_id``, ``first_time``, ``last_time``, ``n_rows`` and ``total_amount``. Sessions
from different batches can be merged in any order without the underlying payments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from cardsieve.functions.times import seconds_between


def build_partial_sessions(payments: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each customer's payments into tumbling windows of ``gap_seconds``, too short to contain a session gap.

    The number of partial sessions per customer is bounded by the time range, regardless of payment volume.
    """
    return (
        payments.groupBy("customer_id", window("tx_datetime", f"{gap_seconds} seconds"))
        .agg(
            F.min("tx_datetime").alias("first_time"),
            F.max("tx_datetime").alias("last_time"),
            count("*").alias("n_rows"),
            F.sum("tx_amount").alias("total_amount"),
        )
        .drop("window")
    )


def extend_sessions(
    sessions: DataFrame,
    old_payments: DataFrame,
    new_payments: DataFrame,
    gap_seconds: int,
) -> DataFrame:
    """Merge old and new payments into ``sessions``, skipping old payments that the sessions already include."""
    combined = (
        sessions.withColumn("covers_until", col("last_time"))
        .unionByName(
            build_partial_sessions(old_payments, gap_seconds).withColumn(
                "is_old", lit(True)
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            build_partial_sessions(new_payments, gap_seconds), allowMissingColumns=True
        )
    )
    covered_until = F.max("covers_until").over(
        Window.partitionBy("customer_id").orderBy("first_time")
    )
    is_counted = (col("is_old") & (col("last_time") <= covered_until)).eqNullSafe(True)
    return merge_sessions(
        combined.withColumn("is_counted", is_counted).filter(~col("is_counted")),
        gap_seconds,
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's full or partial sessions that overlap or are at most ``gap_seconds`` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_time")
    previous_end = F.max("last_time").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause",
            seconds_between(previous_end, col("first_time")) > gap_seconds,
        )
        .withColumn("run_no", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "run_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("run_no")
    )
