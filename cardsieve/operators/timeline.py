"""Validation of the time columns, and volume and load metrics over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from cardsieve.functions.aggregates import fraction_if, sum_if
from cardsieve.functions.metrics import PLANNED_MEAN_RATE, PLANNED_PEAK_RATE
from cardsieve.functions.names import parse_date_from_name
from cardsieve.functions.rules import PLACEHOLDER_TERMINAL, finite_amount, is_fraud
from cardsieve.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    day_of,
    epoch_micros,
    floor_time,
    seconds,
)
from cardsieve.operators.ordering import fill_missing_dates
from cardsieve.sources.scratch import materialize

# Each file is named after the first day of the period it covers.
DAYS_PER_FILE = 30


def time_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count, null timestamp count, and earliest and latest timestamps."""
    return [
        count("*").alias("n_rows"),
        count_if(col("tx_datetime").isNull()).alias("n_null_time"),
        F.min("tx_datetime").alias("first_time"),
        F.max("tx_datetime").alias("last_time"),
    ]


def check_file_periods(df: DataFrame, period_days: int = DAYS_PER_FILE) -> DataFrame:
    """Compute :func:`time_range_aggregates` per file and count rows before and after the period its name implies."""
    daily_stats = df.groupBy("source_file", day_of("tx_datetime").alias("tx_day")).agg(
        *time_range_aggregates()
    )
    period_start = col("period_start")

    def count_rows_where(condition: Column) -> Column:
        return when(period_start.isNotNull(), sum_if(condition, "n_rows"))

    return (
        daily_stats.withColumn("period_start", parse_date_from_name(col("source_file")))
        .groupBy("source_file", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_null_time").alias("n_null_time"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            count_rows_where(col("tx_day") < period_start).alias("n_before"),
            count_rows_where(
                col("tx_day") >= date_add(period_start, period_days)
            ).alias("n_after"),
        )
        .select(
            "source_file",
            *daily_stats.columns[2:],
            "period_start",
            "n_before",
            "n_after",
        )
    )


def _implied_origin() -> Column:
    return (col("tx_datetime") - seconds(col("tx_time_in_seconds"))).alias("implied")


def _most_common_origin(origin_counts: DataFrame) -> Column:
    """Return the most frequent implied origin, breaking ties by earliest timestamp."""
    return (
        origin_counts.filter(col("implied").isNotNull())
        .groupBy("implied")
        .agg(F.sum("n_rows").alias("n_rows"))
        .agg(min_by("implied", struct(-col("n_rows"), "implied")))
        .scalar()
    )


def check_counter_consistency(df: DataFrame) -> DataFrame:
    """Count, per file, inconsistent second and day counters and null timestamps recoverable from the second counter.

    The exporter's epoch is undocumented, so ``origin`` is inferred as the timestamp that most rows imply.
    """
    tx_time = col("tx_datetime")
    elapsed_seconds = col("tx_time_in_seconds")
    implied_origin = col("implied")
    origin_counts = materialize(
        df.groupBy("source_file", _implied_origin()).agg(
            count("*").alias("n_rows"),
            count_if(
                col("tx_time_in_days") != floor(elapsed_seconds / SECONDS_PER_DAY)
            ).alias("n_days_wrong"),
            count_if(tx_time.isNull() & elapsed_seconds.isNotNull()).alias(
                "n_restorable"
            ),
        ),
        "implied-origins",
    )
    return (
        origin_counts.withColumn("origin", _most_common_origin(origin_counts))
        .groupBy("source_file", "origin")
        .agg(
            sum_if(implied_origin.isNotNull(), "n_rows").alias("n_checked"),
            sum_if(implied_origin != col("origin"), "n_rows").alias("n_seconds_wrong"),
            F.sum("n_days_wrong").alias("n_days_wrong"),
            F.sum("n_restorable").alias("n_restorable"),
        )
    )


def restore_timestamps(df: DataFrame) -> DataFrame:
    """Fill null timestamps from the second counter and the exporter's inferred epoch, flagging them ``is_restored``."""
    origin = _most_common_origin(df.select(_implied_origin(), lit(1).alias("n_rows")))
    tx_time = col("tx_datetime")
    restored_time = col("restored")
    return (
        df.withColumn(
            "restored",
            when(tx_time.isNull(), origin + seconds(col("tx_time_in_seconds"))),
        )
        .withColumns(
            {
                "tx_datetime": coalesce(tx_time, restored_time),
                "is_restored": restored_time.isNotNull(),
            }
        )
        .drop("restored")
    )


def compute_daily_volume(df: DataFrame) -> DataFrame:
    """Compute the daily row count, distinct customers, total amount, fraud rate and placeholder terminal share.

    Days without transactions are included.
    """
    daily_stats = (
        df.filter(col("tx_datetime").isNotNull())
        .groupBy(day_of("tx_datetime").alias("tx_day"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("customer_id").alias("n_customers"),
            F.sum(finite_amount()).alias("total_amount"),
            fraction_if(is_fraud()).alias("fraud_rate"),
            fraction_if(col("terminal_id") == PLACEHOLDER_TERMINAL).alias(
                "terminal_zero_share"
            ),
        )
    )
    return fill_missing_dates(daily_stats, "tx_day").fillna(
        0, ["n_rows", "n_customers", "total_amount"]
    )


def _rate_per_second(df: DataFrame) -> DataFrame:
    bucketed = df.select(floor_time(col("tx_datetime"), "1 second").alias("second"))
    return bucketed.groupBy("second").agg(count("*").alias("rate"))


def compute_daily_load(
    df: DataFrame,
    rate_thresholds: tuple[int, ...] = (PLANNED_MEAN_RATE, PLANNED_PEAK_RATE),
) -> DataFrame:
    """Compute each day's mean and peak rows per second, and count the seconds above each of ``rate_thresholds``."""
    return (
        _rate_per_second(df)
        .groupBy(day_of("second").alias("tx_day"))
        .agg(
            F.sum("rate").alias("n_rows"),
            (F.sum("rate") / SECONDS_PER_DAY).alias("mean_per_second"),
            F.max("rate").alias("peak_per_second"),
            min_by("second", struct(-col("rate"), "second")).alias("peak_at"),
            *[
                count_if(col("rate") > threshold).alias(f"seconds_over_{threshold}")
                for threshold in rate_thresholds
            ],
        )
    )


def compute_daily_backlog(
    df: DataFrame, capacities: tuple[int, ...] = (PLANNED_MEAN_RATE, PLANNED_PEAK_RATE)
) -> DataFrame:
    """Simulate the daily backlog and wait time for each service capacity in ``capacities`` (rows per second).

    The balance is cumulative arrivals minus cumulative capacity, and the backlog is the balance minus its running
    minimum. This removes the sequential dependency between seconds: running sums and minima are partitioned by
    day, and the carryover between days comes from a table with one row per day.
    """
    capacity = col("capacity")
    rate = col("rate")
    backlog = col("backlog")
    keys = ["capacity", "tx_day"]
    epoch_seconds = F.round(epoch_micros(col("second")) / MICROS_PER_SECOND).cast(
        "long"
    )
    intraday_window = (
        Window.partitionBy(keys)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = materialize(
        _rate_per_second(df)
        .withColumn("tx_day", day_of("second"))
        .withColumn("capacity", explode(lit(list(capacities))))
        .withColumn(
            "balance", F.sum(rate).over(intraday_window) - capacity * epoch_seconds
        )
        .withColumn(
            "lowest", F.min(col("balance") - rate + capacity).over(intraday_window)
        ),
        "balances",
    )
    prior_days_window = (
        Window.partitionBy("capacity")
        .orderBy("tx_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior_rows = zeroifnull(F.sum("n_rows").over(prior_days_window))
    carryover = (
        balances.groupBy(keys)
        .agg(F.sum(rate).alias("n_rows"), F.min("lowest").alias("lowest"))
        .withColumn("before", n_prior_rows)
        .select(
            *keys,
            (
                F.min(col("lowest") + col("before")).over(prior_days_window)
                - col("before")
            ).alias("carried"),
        )
    )
    return (
        balances.join(carryover, keys)
        .withColumn(
            "backlog", greatest(col("balance") - least("lowest", "carried"), lit(0))
        )
        .groupBy(keys)
        .agg(
            F.sum(rate).alias("n_rows"),
            F.sum(least(rate, backlog)).alias("n_delayed"),
            F.max(backlog).alias("max_backlog"),
            when(
                F.max(backlog) > 0, min_by("second", struct(-backlog, "second"))
            ).alias("peak_at"),
        )
        .withColumn("longest_wait_seconds", ceil(col("max_backlog") / capacity))
    )
