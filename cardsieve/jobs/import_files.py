"""Import a folder of transaction text files into the tables that the pipelines read. No cleaning is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.functions.times import to_utc_wall_time
from cardsieve.operators.parsing import parse_lines
from cardsieve.schema import LOADED_SCHEMA
from cardsieve.sources.scratch import scratch_scope
from cardsieve.sources.tables import save_table
from cardsieve.sources.text_files import TextFolder


def read_transaction_folder(
    spark: SparkSession, input_folder: str, file_names: list[str] | None = None
) -> DataFrame:
    """Read typed, uncleaned rows with their ``source_file``, optionally restricted to ``file_names``."""
    return parse_lines(TextFolder(spark, input_folder).lines(file_names)).drop(
        "line_text"
    )


def archive_lines(
    spark: SparkSession, input_folder: str, data_dir: str, table_name: str = "tx_lines"
) -> DataFrame:
    """Archive every input line with its line number, so that reports can give the exact location of an error."""
    with scratch_scope(spark):
        return save_table(
            TextFolder(spark, input_folder).numbered_lines(),
            f"{data_dir}/{table_name}.parquet",
        )


def load_transactions(
    spark: SparkSession, input_folder: str, data_dir: str
) -> DataFrame:
    """Write the parsed input rows to the transactions table, preserving arrival order."""
    return save_table(
        to_loaded_schema(read_transaction_folder(spark, input_folder)),
        f"{data_dir}/card_tx.parquet",
    )


def to_loaded_schema(parsed_df: DataFrame) -> DataFrame:
    """Convert rows parsed from text files to ``LOADED_SCHEMA``."""
    return parsed_df.withColumn("tx_datetime", to_utc_wall_time(col("tx_datetime"))).to(
        LOADED_SCHEMA
    )
