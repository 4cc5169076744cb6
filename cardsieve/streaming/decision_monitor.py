"""Join the transaction and verdict streams and maintain daily error counts per model version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.metrics import OUTCOMES
from cardsieve.functions.rules import is_labelled, is_scorable
from cardsieve.functions.slices import time_partition
from cardsieve.functions.times import seconds
from cardsieve.operators.matching import MATCH_WINDOW_SECONDS, count_new_pairs
from cardsieve.schema import (
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
    select_fields,
)
from cardsieve.sources.journal import Journal
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.streaming.runner import start_job

DAILY_SCHEMA = StructType(
    [
        StructField("tx_day", DateType()),
        StructField("model_version", StringType()),
        *[StructField(outcome, LongType()) for outcome in OUTCOMES],
        StructField("missed_amount", DoubleType()),
    ]
)

_VERDICT_COLUMNS = ("verdict_id", "model_version", "blocked", "received_at")
# Each event is a payment or a verdict, with the other type's columns null. The partition key is "period".
_EVENT_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, *select_fields(VERDICT_SCHEMA, _VERDICT_COLUMNS)]
).add("period", StringType())


def _sum_daily_outcomes(counts: DataFrame) -> DataFrame:
    key_cols = DAILY_SCHEMA.names[:2]
    metric_cols = DAILY_SCHEMA.names[2:]
    return counts.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def monitor_decisions(
    transactions_df: DataFrame,
    verdicts_df: DataFrame,
    root: str,
    *,
    every: str | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Maintain daily outcome counts, pairing each payment with every verdict received in the following hour.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state. Instead, both
    streams go to one journal, where a verdict is stored in every period that could contain its payment. Each
    batch looks up its transaction IDs in its own periods and adds the newly matched pairs to the counts.
    """
    spark = transactions_df.sparkSession
    journal = Journal(
        spark, f"{root}/events", _EVENT_SCHEMA, col("period"), col("tx_id")
    )
    daily_table = SnapshotTable(
        spark,
        f"{root}/daily",
        DAILY_SCHEMA,
        time_partition(col("tx_day"), period),
        _sum_daily_outcomes,
    )

    def update_daily_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        appended = journal.append_unseen(batch_df, batch_id)
        history_df = journal.look_up(
            appended.rows.select("tx_id", col("period").alias("slice")),
            appended.slices,
            batch_id,
        )
        events_df = history_df.withColumn("is_new", lit(False)).unionByName(
            appended.rows.withColumn("is_new", lit(True))
        )
        daily_table.merge(
            count_new_pairs(events_df, ["tx_id", "period"]), batch_id, appended.slices
        )

    received_at = col("received_at")
    periods = array(
        time_partition(received_at - seconds(MATCH_WINDOW_SECONDS), period),
        time_partition(received_at, period),
    )
    verdict_events_df = verdicts_df.dropna(
        subset=["tx_id", "blocked", "received_at"]
    ).select(
        "tx_id", *_VERDICT_COLUMNS, explode(array_distinct(periods)).alias("period")
    )
    labelled_df = transactions_df.filter(is_scorable() & is_labelled()).select(
        *TRANSACTION_COLUMNS, time_partition(col("tx_datetime"), period).alias("period")
    )
    stream_df = labelled_df.unionByName(verdict_events_df, allowMissingColumns=True)
    return start_job(
        stream_df, update_daily_outcomes, root, every, fixed_settings={"period": period}
    )


def read_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Read the daily outcome counts maintained by :func:`monitor_decisions`."""
    return SnapshotTable(
        spark, f"{root}/daily", DAILY_SCHEMA, combine=_sum_daily_outcomes
    ).read()
