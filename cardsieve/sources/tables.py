"""Read the Parquet tables in a data directory and write plain Parquet outputs."""

import posixpath
import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.names import INPUT_SUFFIX
from cardsieve.schema import (
    LINE_SCHEMA,
    LISTING_SCHEMA,
    LOADED_SCHEMA,
    SCORECARD_SCHEMA,
    VERDICT_SCHEMA,
)
from cardsieve.sources.filesystem import Folder, TemporaryFolder, escape_glob

MAX_FILES_PER_TASK = 4


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame with known size statistics from a small collection of records."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the Parquet files at ``paths``, or return an empty DataFrame if no paths are given."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def read_if_present(folder: Folder, schema: StructType) -> DataFrame:
    """Read the Parquet table in ``folder``, or return an empty DataFrame if it does not exist yet."""
    return read_parquet(
        folder.spark, schema, *([folder.path] if folder.exists() else [])
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned transactions, each with its source file name."""
    return read_parquet(spark, LOADED_SCHEMA, f"{data_dir}/card_tx.parquet")


def read_lines(
    spark: SparkSession, data_dir: str, table: str = "tx_lines"
) -> DataFrame:
    """Read the numbered lines of an archived delivery, excluding non-input files."""
    lines_df = read_parquet(spark, LINE_SCHEMA, f"{data_dir}/{table}.parquet")
    return lines_df.where(col("source_file").endswith(INPUT_SUFFIX))


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the verdict log of the live anti-fraud service."""
    return read_parquet(spark, VERDICT_SCHEMA, f"{data_dir}/verdicts.parquet")


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object store's path inventory."""
    return read_parquet(spark, LISTING_SCHEMA, f"{data_dir}/store_listing.parquet")


def read_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logistic scorecards from the model store, including drafts."""
    return read_parquet(spark, SCORECARD_SCHEMA, f"{data_dir}/stored_models.parquet")


def repartition_for_write(
    rows: DataFrame, partition_col: str, n_values: int | None = None
) -> DataFrame:
    """Rebalance by ``partition_col`` to limit files per partition and split skewed partitions across tasks.

    Skip the shuffle if the column is known to have low cardinality, since each task can write every partition.
    """
    if n_values is not None and n_values <= MAX_FILES_PER_TASK:
        return rows
    return rows.hint("rebalance", partition_col)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, mode: str = "error"
) -> DataFrame:
    """Write ``rows`` as a Parquet table and return a DataFrame that reads it back."""
    writer = (
        repartition_for_write(rows, partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, mode=mode)
    stored_df = read_parquet(rows.sparkSession, rows.schema, path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table like :func:`write_table`, replacing the output of any previous run.

    The replacement is staged and then swapped in, so a failed write leaves the previous table readable. The old
    table is moved to ``_superseded`` next to ``path``, never deleted. Raises ``FileExistsError`` if ``path``
    contains anything other than a previous output.
    """
    spark = rows.sparkSession
    folder = Folder(rows.sparkSession, path)
    output_prefixes = (
        "_SUCCESS",
        "_temporary",
        ".",
        f"{partition_by}=" if partition_by else "part-",
    )
    entries = folder.entries()
    for entry in entries:
        if not entry.name.startswith(output_prefixes):
            raise FileExistsError(
                f"{path} holds {entry.name}, which is no part of an earlier output"
            )
    if not entries:
        return write_table(rows, path, partition_by, mode="append")

    parent_path, name = posixpath.split(folder.path)
    parent = Folder(spark, parent_path)
    with TemporaryFolder(spark, parent.path, "_draft") as staging_dir:
        write_table(rows, staging_dir.path, partition_by)
        parent.rename(name, f"_superseded/{uuid.uuid4().hex}/{name}")
        parent.rename(staging_dir.name, name)
    return read_parquet(spark, rows.schema, path).select(rows.columns)


def replace_partitions(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    n_partitions: int | None = None,
    in_place: bool = False,
) -> None:
    """Overwrite only the Parquet partitions present in ``rows`` (dynamic partition overwrite).

    Set ``in_place`` to skip the rebalance when the existing partitioning already yields large enough files.
    """
    output_df = (
        rows if in_place else repartition_for_write(rows, partition_by[0], n_partitions)
    )
    writer = output_df.write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
