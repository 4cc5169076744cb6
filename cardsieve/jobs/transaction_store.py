"""Transaction store that holds the latest row per ``tx_id``. Rows from later files supersede earlier ones."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile, struct
from pyspark.sql.types import StringType

from cardsieve.functions.rules import is_valid
from cardsieve.functions.slices import id_partition
from cardsieve.schema import LOADED_SCHEMA, TRANSACTION_COLUMNS, select_fields
from cardsieve.sources.snapshots import SnapshotTable

STORE_SCHEMA = select_fields(LOADED_SCHEMA, LOADED_SCHEMA.names).add(
    "first_file", StringType()
)


class TransactionStore:
    """Stores each ID's valid row from the latest file by name, breaking ties by the greatest column values.

    The row is selected with a max aggregation, so loads are idempotent and order-independent. Each load
    writes little more than its own rows and commits atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(
            spark, path, STORE_SCHEMA, id_partition(col("tx_id")), _get_latest_records
        )

    def read(self) -> DataFrame:
        """Return the current rows. ``first_file`` is the earliest file that had a valid row for the ID."""
        return self.table.read()

    def load(self, rows: DataFrame) -> None:
        """Upsert loaded, uncleaned ``rows``, ignoring any that cleaning would drop."""
        valid_df = rows.filter(is_valid() & col("tx_id").isNotNull())
        self.table.merge(valid_df.withColumn("first_file", col("source_file")))


def _get_latest_records(rows: DataFrame) -> DataFrame:
    precedence = struct("source_file", *TRANSACTION_COLUMNS[1:])
    return (
        rows.groupBy("tx_id")
        .agg(
            F.max(precedence).alias("current"), F.min("first_file").alias("first_file")
        )
        .select("tx_id", "current.*", "first_file")
    )


def split_into_batches(rows: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split ``rows`` into at most ``n_batches`` batches of whole, consecutive files for an incremental backfill."""
    file_ranges_df = (
        rows.select("source_file")
        .distinct()
        .withColumn("load", ntile(n_batches).over(Window.orderBy("source_file")))
        .groupBy("load")
        .agg(F.min("source_file"), F.max("source_file"))
    )
    for _, first_file, last_file in sorted(file_ranges_df.collect()):
        yield rows.filter(col("source_file").between(first_file, last_file))
