"""Streaming sources for landing directories that receive fully written Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cardsieve.schema import TRANSACTION_SCHEMA, VERDICT_SCHEMA

# By default Spark ignores files over a week older than the newest one. Raise the limit so late files are not lost.
_MAX_FILE_AGE = "36500d"

# Approximate micro-batch size when processing a backlog. This bounds the work to redo after a restart.
BATCH_BYTES = 256 << 30


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests each new file once, no matter how late it arrives.

    Micro-batches are limited by ``files_per_batch`` if set, and by ``BATCH_BYTES`` otherwise.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit)


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def transaction_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream transactions from ``path`` and its subdirectories using ``TRANSACTION_SCHEMA``."""
    return _read_parquet_stream(spark, path, TRANSACTION_SCHEMA, files_per_batch)


def verdict_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream verdicts from ``path`` and its subdirectories using ``VERDICT_SCHEMA``."""
    return _read_parquet_stream(spark, path, VERDICT_SCHEMA, files_per_batch)
