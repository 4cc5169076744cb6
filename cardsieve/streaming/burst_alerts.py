"""Alert on bursts of payments by a single customer, which can indicate a stolen card."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.rules import is_valid_payment
from cardsieve.functions.slices import time_partition
from cardsieve.operators.bursts import extend_sessions
from cardsieve.operators.periods import (
    explode_to_overlapping_periods,
    collect_slice_keys,
)
from cardsieve.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from cardsieve.sources.journal import Journal
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.streaming.runner import start_job

RUN_SCHEMA = (
    StructType()
    .add("customer_id", LongType())
    .add("first_time", TimestampNTZType())
    .add("last_time", TimestampNTZType())
    .add("n_rows", LongType())
    .add("total_amount", DoubleType())
)


def _find_overlapping_slices(periods: set[str], table: SnapshotTable) -> set[str]:
    """Return the partitions for ``periods``, plus any ``FIRST_LAST`` range partitions that overlap them."""
    ranges = {name: name.split("_") for name in table.version().folders}
    return periods | {
        name
        for name, bounds in ranges.items()
        if any(bounds[0] <= period <= bounds[-1] for period in periods)
    }


def alert_on_bursts(
    transactions_df: DataFrame,
    root: str,
    *,
    every: str | None = None,
    period: str = "day",
    gap_seconds: int = 600,
    min_rows: int = 3,
) -> StreamingQuery:
    """Maintain a table of customer sessions with at least ``min_rows`` payments and gaps of at most ``gap_seconds``.

    A late row may extend a session or merge two. Each batch is therefore merged with the alerts in the periods it
    can affect, and with its customers' previously seen payments in those periods, which cover sessions below the
    alert threshold. The alerts for those periods are then overwritten, removing superseded sessions.
    """
    spark = transactions_df.sparkSession
    event_time = col("tx_datetime")
    lookup_margin = dt.timedelta(seconds=gap_seconds * max(min_rows - 1, 1))
    start_period = time_partition(col("first_time"), period)
    end_period = time_partition(col("last_time"), period)
    session_partition = when(start_period == end_period, start_period).otherwise(
        concat_ws("_", start_period, end_period)
    )
    journal = Journal.by_time(spark, f"{root}/payments", TRANSACTION_SCHEMA, period)
    alerts_table = SnapshotTable(spark, f"{root}/alerts", RUN_SCHEMA, session_partition)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_df = journal.append_unseen(batch_df, batch_id).rows
        lookup_keys_df = explode_to_overlapping_periods(
            new_df.select("customer_id", event_time),
            period,
            before=lookup_margin,
            after=lookup_margin,
        )
        periods = collect_slice_keys(lookup_keys_df)
        affected_partitions = _find_overlapping_slices(periods, alerts_table)
        sessions_df = extend_sessions(
            alerts_table.read(affected_partitions),
            journal.look_up(lookup_keys_df, periods, batch_id),
            new_df,
            gap_seconds,
        )
        alerts_table.replace(
            affected_partitions, sessions_df.filter(col("n_rows") >= min_rows), batch_id
        )

    payments_df = transactions_df.filter(
        event_time.isNotNull() & is_valid_payment()
    ).select(*TRANSACTION_COLUMNS)
    settings = {"period": period, "gap_seconds": gap_seconds, "min_rows": min_rows}
    return start_job(payments_df, update_alerts, root, every, fixed_settings=settings)


def read_burst_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the alerts maintained by :func:`alert_on_bursts`."""
    return SnapshotTable(spark, f"{root}/alerts", RUN_SCHEMA).read()
