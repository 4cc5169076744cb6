"""Prepare loaded transactions: clean them, upsert them into a keyed store and create a pseudonymized copy."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs.research_copy import PseudonymVault
from cardsieve.jobs.transaction_store import TransactionStore, split_into_batches
from cardsieve.operators import audit, cleaning
from cardsieve.sources.scratch import (
    new_application_temp_path,
    scratch_path,
    scratch_scope,
)
from cardsieve.sources.tables import read_transactions, save_table, write_table


def drop_full_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first cleaning stage: deduplicate rows within each file."""
    return cleaning.drop_full_duplicates(read_transactions(spark, data_dir))


def keep_trusted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second cleaning stage: keep rows with a non-null, non-negative customer id."""
    return cleaning.keep_trusted_customers(read_transactions(spark, data_dir))


def keep_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the third cleaning stage: keep rows with a positive amount."""
    return cleaning.keep_positive_amounts(read_transactions(spark, data_dir))


def drop_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each file and drop rows with identical features but conflicting fraud labels."""
    return cleaning.drop_label_conflicts(read_transactions(spark, data_dir))


def clean_loaded_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all three cleaning stages and write a table partitioned by source file, overwriting previous output."""
    cleaned = cleaning.clean(read_transactions(spark, data_dir))
    return save_table(
        cleaned,
        output or new_application_temp_path(spark, "cleaned-transactions"),
        partition_by="source_file",
    )


def loaded_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input, retained and removed row counts for each loaded file and cleaning stage."""
    return audit.build_stage_report(
        audit.compute_funnel(
            audit.count_row_occurrences(read_transactions(spark, data_dir))
        )
    )


def removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows, amount and fraud removed by each cleaning rule, to help decide whether to keep the rule."""
    return audit.removal_impact(read_transactions(spark, data_dir))


def upsert_transaction_store(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert all files into the transaction store in ``loads`` batches and return the current row for each id."""
    store = TransactionStore(
        spark, output or new_application_temp_path(spark, "transaction-store")
    )
    for batch in split_into_batches(read_transactions(spark, data_dir), loads):
        store.load(batch)
    return store.read()


def research_copy(
    spark: SparkSession, data_dir: str, vault: str | None = None
) -> DataFrame:
    """Return all raw rows with pseudonymized customer ids, so models can be developed without the real ids.

    If no ``vault`` path is given, the id-to-pseudonym mapping is deleted as soon as the copy is written.
    """
    transactions = read_transactions(spark, data_dir)
    if vault:
        return PseudonymVault(spark, vault).pseudonymize(transactions)
    output_path = scratch_path(spark, "research-copy")
    with scratch_scope(spark):
        return write_table(
            PseudonymVault(spark, scratch_path(spark, "vault")).pseudonymize(
                transactions
            ),
            output_path,
        )
