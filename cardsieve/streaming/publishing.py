"""Upsert each payment's latest verdict into the table read by the payment system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import LongType
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.slices import id_partition
from cardsieve.schema import VERDICT_SCHEMA, select_fields
from cardsieve.sources.journal import Journal
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.streaming.runner import start_job

_VERDICT_COLUMNS = (
    "verdict_id",
    "model_version",
    "score",
    "blocked",
    "received_at",
    "decided_at",
)
_RECEIVED_SCHEMA = select_fields(VERDICT_SCHEMA, ["tx_id", *_VERDICT_COLUMNS])
PUBLISHED_SCHEMA = select_fields(VERDICT_SCHEMA, ["tx_id", *_VERDICT_COLUMNS]).add(
    "n_verdicts", LongType()
)


def _published_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(
        spark,
        f"{root}/published",
        PUBLISHED_SCHEMA,
        id_partition(col("tx_id")),
        _keep_latest,
    )


def _keep_latest(rows: DataFrame) -> DataFrame:
    latest_cols = [max_by(name, "verdict_id").alias(name) for name in _VERDICT_COLUMNS]
    return rows.groupBy("tx_id").agg(
        *latest_cols, F.sum("n_verdicts").alias("n_verdicts")
    )


def publish_verdicts(
    verdicts_df: DataFrame, root: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish the verdict with the highest ID and the distinct verdict count for each payment.

    Verdicts are first deduplicated against a journal, so the published row only needs a running
    count rather than every verdict ID seen so far.
    """
    spark = verdicts_df.sparkSession
    journal = Journal(
        spark,
        f"{root}/received",
        _RECEIVED_SCHEMA,
        id_partition(col("tx_id")),
        col("tx_id"),
    )
    published_table = _published_table(spark, root)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended = journal.append_unseen(batch_df, batch_id)
        bulk_keys = ["tx_id"] if appended.is_bulk else []
        published_table.merge(
            appended.rows.withColumn("n_verdicts", lit(1)),
            batch_id,
            appended.slices,
            bulk_keys,
        )

    return start_job(
        verdicts_df.filter(col("tx_id").isNotNull()).select(_RECEIVED_SCHEMA.names),
        upsert_batch,
        root,
        every,
    )


def read_published_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed snapshot of the table maintained by :func:`publish_verdicts`."""
    return _published_table(spark, root).read(bulk_keys=["tx_id"])
