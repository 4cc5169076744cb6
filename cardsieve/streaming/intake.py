"""Streaming ingestion: clean text files from a watched directory or transactions from a live stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.rules import is_valid
from cardsieve.jobs.clean_files import MAX_WAVE_BYTES, FileCleaner, clean_folder
from cardsieve.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from cardsieve.sources.cleaned_store import CleanedStore
from cardsieve.sources.journal import Journal
from cardsieve.sources.text_files import TextFolder, is_hidden
from cardsieve.streaming.runner import start_job


def watch_folder(
    spark: SparkSession,
    input_folder: str,
    output_root: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean each text file that arrives in ``input_folder`` and write it to the cleaned store at ``output_root``.

    Files must arrive atomically. Completed files are skipped, so a replayed batch or a lost checkpoint
    does not duplicate output. Large backlogs, and hidden files that Spark's file source skips, are cleaned
    in independent batches by :func:`clean_folder`.
    """
    source = TextFolder(spark, input_folder)
    cleaner = FileCleaner(source, CleanedStore(spark, output_root))
    completed_files = set(cleaner.store.completed_files())

    def clean_batch(lines_df: DataFrame, batch_id: int) -> None:
        pending = {
            entry.name: entry.size_bytes
            for entry in source.inputs()
            if entry.name not in completed_files
        }
        if (
            pending
            and sum(pending.values()) <= MAX_WAVE_BYTES
            and source.batches_are_whole_files(files_per_batch)
        ):
            completed_files.update(
                cleaner.clean_together(lines_df.filter(col("source_file").isNotNull()))
            )
            pending = {
                name: size
                for name, size in pending.items()
                if is_hidden(name) or not size
            }
        if pending:
            clean_folder(spark, input_folder, output_root, only=pending)
            completed_files.update(pending)

    # The heartbeat triggers a micro-batch even when Spark has detected no new files.
    heartbeat_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    stream_df = source.arriving_lines(files_per_batch).unionByName(
        heartbeat_df.select("value"), allowMissingColumns=True
    )
    return start_job(stream_df, clean_batch, output_root, every, adopts_tables=True)


def clean_feed(
    transactions_df: DataFrame,
    root: str,
    *,
    every: str | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Deduplicate a stream's valid rows and append them to a table, however late a row or its duplicate arrives.

    The table is partitioned by ``period``. Each batch is compared only with parts that cover its event times.
    """
    journal = Journal.by_time(
        transactions_df.sparkSession, root, TRANSACTION_SCHEMA, period
    )
    valid_df = transactions_df.filter(is_valid()).select(*TRANSACTION_COLUMNS)
    return start_job(
        valid_df, journal.append_unseen, root, every, fixed_settings={"period": period}
    )


def read_cleaned_feed(spark: SparkSession, root: str) -> DataFrame:
    """Read the transactions written by :func:`clean_feed`."""
    return Journal(spark, root, TRANSACTION_SCHEMA).read()
