"""Monitor hourly transaction throughput and flag hours whose peak per-second rate exceeds planned capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.metrics import PLANNED_PEAK_RATE
from cardsieve.functions.slices import time_partition
from cardsieve.functions.times import SECONDS_PER_HOUR, floor_time
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.operators.periods import collect_slice_keys
from cardsieve.sources.scratch import cached
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.streaming.runner import start_job

HOUR_SCHEMA = (
    StructType()
    .add("hour_start", TimestampNTZType())
    .add("n_rows", LongType())
    .add("mean_per_second", DoubleType())
    .add("peak_per_second", LongType())
    .add("over_peak", BooleanType())
)

_SECOND_SCHEMA = (
    StructType()
    .add("hour_start", TimestampNTZType())
    .add("second", TimestampNTZType())
    .add("rate", LongType())
)


def _hourly_load_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(
        spark,
        root,
        HOUR_SCHEMA,
        time_partition(col("hour_start"), "month"),
        _merge_hourly_counts,
    )


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    peak_rate = F.max("peak_per_second")
    return counts.groupBy("hour_start").agg(
        F.max("n_rows").alias("n_rows"),
        (F.max("n_rows") / SECONDS_PER_HOUR).alias("mean_per_second"),
        peak_rate.alias("peak_per_second"),
        (peak_rate > PLANNED_PEAK_RATE).alias("over_peak"),
    )


def _sum_counts_per_second(seconds: DataFrame) -> DataFrame:
    return seconds.groupBy("hour_start", "second").agg(F.sum("rate").alias("rate"))


def monitor_load(
    transactions_df: DataFrame,
    root: str,
    *,
    every: str | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Maintain hourly row counts and peak per-second rates, counting every timestamped row, however late.

    Late data can update any second, so per-second counts are stored in a table partitioned by ``period`` rather
    than in unbounded executor state. Counts only increase, so each hour's metrics are merged by taking the
    maximum computed so far.
    """
    spark = transactions_df.sparkSession
    hourly_table = _hourly_load_table(spark, root)
    per_second_table = SnapshotTable(
        spark,
        f"{root}/_seconds",
        _SECOND_SCHEMA,
        time_partition(col("second"), period),
        _sum_counts_per_second,
    )

    def update_hourly_load(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_sum_counts_per_second(batch_df)) as counts_df:
            partition_counts = dict(
                counts_df.groupBy(per_second_table.slice_by).count().collect()
            )
            per_second_table.merge(counts_df, batch_id, partition_counts)
            affected_hours_df = broadcast_if_small(
                counts_df.select("hour_start"), sum(partition_counts.values())
            )
            metrics_df = (
                per_second_table.read(
                    partition_counts,
                    narrow=lambda df: df.join(
                        affected_hours_df, "hour_start", "left_semi"
                    ),
                )
                .groupBy("hour_start")
                .agg(
                    F.sum("rate").alias("n_rows"),
                    F.max("rate").alias("peak_per_second"),
                )
            )
            hourly_table.merge(
                metrics_df.to(HOUR_SCHEMA),
                batch_id,
                collect_slice_keys(
                    counts_df.select(hourly_table.slice_by.alias("slice"))
                ),
            )

    events_df = transactions_df.select(
        floor_time(col("tx_datetime"), "1 second").alias("second"), lit(1).alias("rate")
    )
    stream_df = events_df.withColumn("hour_start", floor_time(col("second"), "1 hour"))
    return start_job(
        stream_df, update_hourly_load, root, every, fixed_settings={"period": period}
    )


def read_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Read the hourly load metrics maintained by :func:`monitor_load`."""
    return _hourly_load_table(spark, root).read()
