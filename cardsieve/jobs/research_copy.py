"""Build a copy of the transactions with pseudonymized customer IDs for model development.

Each customer is assigned a pseudonym. The mapping table (the *vault*) must be stored where developers cannot
read it. Payment IDs, timestamps, terminals and amounts are unchanged, so the copy is pseudonymous rather than
anonymous and must still be protected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, zeroifnull
from pyspark.sql.types import LongType, StructType

from cardsieve.functions.rules import has_trusted_customer
from cardsieve.operators.joins import HotKeys
from cardsieve.operators.ordering import with_range_blocks, with_running_totals
from cardsieve.sources.filesystem import Folder
from cardsieve.sources.scratch import scratch_scope
from cardsieve.sources.tables import read_if_present

VAULT_SCHEMA = StructType().add("customer_id", LongType()).add("stand_in", LongType())

# All negative IDs map to this sentinel, so cleaning drops the same rows from the copy.
UNTRUSTED_PSEUDONYM = -1


class PseudonymVault:
    """Mapping from customer IDs to pseudonyms. A pseudonym never changes once assigned.

    Pseudonyms are sequential from 1, ordered by each customer's first payment. The copy already reveals that order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return each known ``customer_id`` with its pseudonym (``stand_in``)."""
        return read_if_present(self.folder, VAULT_SCHEMA)

    def enrol(self, df: DataFrame) -> None:
        """Assign a pseudonym to each customer in ``df`` who does not have one yet."""
        mapping_df = self.read()
        max_pseudonym = mapping_df.agg(zeroifnull(F.max("stand_in"))).first()[0]
        customers_df = (
            df.filter(has_trusted_customer())
            .groupBy("customer_id")
            .agg(F.min("tx_id").alias("first_id"))
        )
        new_customers_df = customers_df.join(
            mapping_df, "customer_id", "left_anti"
        ).withColumn("n", lit(1))
        sort_columns = ["first_id", "customer_id"]
        with scratch_scope(self.spark):
            ranked_df = with_running_totals(
                with_range_blocks(new_customers_df, *sort_columns),
                [],
                sort_columns,
                ["n"],
            )
            new_mapping_df = ranked_df.select(
                "customer_id", (col("running_n") + max_pseudonym).alias("stand_in")
            )
            new_mapping_df.write.parquet(self.folder.path, mode="append")

    def pseudonymize(self, df: DataFrame) -> DataFrame:
        """Replace customer IDs with pseudonyms, without affecting features or which rows cleaning keeps."""
        self.enrol(df)
        salted_df = df.withColumn("task", spark_partition_id())
        joined_df = HotKeys.of(df, ["customer_id"]).join(
            salted_df, self.read(), spread_by="task", how="left"
        )
        pseudonym = when(~has_trusted_customer(), UNTRUSTED_PSEUDONYM).otherwise(
            col("stand_in")
        )
        return joined_df.withColumn("customer_id", pseudonym).select(df.columns)
