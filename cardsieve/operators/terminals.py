"""Detect terminals with unusually high or low volume, or long periods of inactivity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    least,
    lit,
    struct,
    when,
)

from cardsieve.functions.aggregates import fraction_if, sum_if
from cardsieve.functions.rules import COMPROMISED_TERMINAL, has_real_terminal, is_fraud
from cardsieve.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    floor_time,
    seconds_between,
)
from cardsieve.operators.joins import HotKeys
from cardsieve.sources.scratch import materialize


def profile_terminal_usage(df: DataFrame, outlier_factor: int = 10) -> DataFrame:
    """Profile each terminal's usage and flag volume outliers.

    A terminal is 'busy' or 'rare' if its row count is more than ``outlier_factor`` times above or below the median.
    The exact median is cheap: Spark keeps one counter per distinct row count, and n rows produce at most
    sqrt(2n) distinct counts.
    """
    terminal_stats = materialize(
        df.filter(col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("customer_id").alias("n_customers"),
            fraction_if(is_fraud()).alias("fraud_rate"),
        ),
        "terminals",
    )
    total_rows, median = terminal_stats.agg(F.sum("n_rows"), F.median("n_rows")).first()
    n_rows = col("n_rows")
    usage_flag = (
        when(n_rows > outlier_factor * lit(median), "busy")
        .when(outlier_factor * n_rows < median, "rare")
        .otherwise("normal")
    )
    return terminal_stats.select(
        "terminal_id",
        "n_rows",
        (n_rows / total_rows).alias("row_share"),
        "n_customers",
        "fraud_rate",
        usage_flag.alias("usage_flag"),
    )


def _gap_sort_key(start: Column, end: Column) -> Column:
    """Build a struct that sorts the longest gap first, breaking ties by earliest start."""
    return when(
        start.isNotNull(),
        struct((start - end).alias("rank"), start.alias("start"), end.alias("end")),
    )


def find_longest_inactivity_gaps(df: DataFrame) -> DataFrame:
    """Find each terminal's longest gap between consecutive distinct timestamps and its ratio to the mean gap.

    Gaps are computed within each day and then across day boundaries, so the sort for even the busiest
    terminal is split into one window partition per day.
    """
    tx_time = col("tx_datetime")
    timestamps = (
        df.filter(col("terminal_id").isNotNull() & tx_time.isNotNull())
        .select("terminal_id", "tx_datetime")
        .distinct()
        .withColumn("tx_day", day_of("tx_datetime"))
    )
    previous_time = lag(tx_time).over(
        Window.partitionBy("terminal_id", "tx_day").orderBy(tx_time)
    )
    daily_gaps = (
        timestamps.withColumn("previous", previous_time)
        .groupBy("terminal_id", "tx_day")
        .agg(
            count("*").alias("n_times"),
            F.min(tx_time).alias("first"),
            F.max(tx_time).alias("last"),
            F.min(_gap_sort_key(col("previous"), tx_time)).alias("inner_gap"),
        )
    )
    previous_day_last_time = lag("last").over(
        Window.partitionBy("terminal_id").orderBy("tx_day")
    )
    terminal_gaps = (
        daily_gaps.withColumn("previous", previous_day_last_time)
        .groupBy("terminal_id")
        .agg(
            (F.sum("n_times") - 1).alias("n_gaps"),
            seconds_between(F.min("first"), F.max("last")).alias("span_seconds"),
            F.min(
                least("inner_gap", _gap_sort_key(col("previous"), col("first")))
            ).alias("longest"),
        )
    )
    gap_seconds = seconds_between(col("longest.start"), col("longest.end"))
    return terminal_gaps.filter(col("n_gaps") > 0).select(
        "terminal_id",
        "n_gaps",
        col("longest.start").alias("silent_from"),
        col("longest.end").alias("silent_until"),
        gap_seconds.alias("silence_seconds"),
        (gap_seconds * col("n_gaps") / col("span_seconds")).alias("times_usual"),
    )


def find_exposed_customers(payments: DataFrame, gap_hours: int) -> DataFrame:
    """Find the customers who paid at a non-placeholder terminal during each period in which it was compromised.

    Compromised-terminal frauds (``hit`` columns) at most ``gap_hours`` apart are sessionized into periods
    (``spell`` columns). Time is split into buckets of that length. Every bucket that overlaps a period contains
    one of its frauds, so frauds can be ordered by bucket, and payments join to periods on terminal and bucket.
    Pass a materialized table, because ``payments`` is read twice.
    """
    is_terminal_fraud = (
        is_fraud() & (col("tx_fraud_scenario") == COMPROMISED_TERMINAL)
    ).eqNullSafe(True)
    gap_seconds = gap_hours * SECONDS_PER_HOUR
    tx_time = col("tx_datetime")
    join_keys = ["terminal_id", "slot"]
    bucketed = payments.filter(has_real_terminal()).withColumn(
        "slot", floor_time(tx_time, f"{gap_seconds} seconds")
    )
    terminal_window = Window.partitionBy("terminal_id").orderBy("slot")
    period_window = Window.partitionBy("terminal_id", "spell")
    compromise_periods = (
        bucketed.filter(is_terminal_fraud)
        .groupBy(join_keys)
        .agg(F.min(tx_time).alias("first_hit"), F.max(tx_time).alias("last_hit"))
        .withColumn(
            "after_pause",
            seconds_between(lag("last_hit").over(terminal_window), col("first_hit"))
            > gap_seconds,
        )
        .withColumn("spell", count_if("after_pause").over(terminal_window))
        .withColumns(
            {
                "spell_start": F.min("first_hit").over(period_window),
                "spell_end": F.max("last_hit").over(period_window),
            }
        )
    )
    return (
        HotKeys.of(bucketed, join_keys)
        .join(bucketed, compromise_periods, spread_by="tx_id")
        .filter(tx_time.between(col("spell_start"), col("spell_end")))
        .groupBy("terminal_id", "spell_start", "spell_end", "customer_id")
        .agg(
            count("*").alias("n_payments"),
            count_if(is_terminal_fraud).alias("n_hits"),
            sum_if(is_terminal_fraud, "tx_amount").alias("hit_amount"),
        )
    )
