"""Cleaning stages that can be called directly or chained with ``DataFrame.transform``.

Rows are compared on all columns. A ``source_file`` column therefore scopes a stage to each file, so
cleaning many files in one pass gives the same result as cleaning them separately. Null equals null and
NaN equals NaN. Every stage is a filter or a single aggregation that combines duplicates map-side, so
each task shuffles one record per distinct row, however often it is duplicated.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsieve.functions import rules
from cardsieve.operators.joins import split_duplicate_candidates
from cardsieve.schema import TRANSACTION_COLUMNS


def drop_full_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns."""
    return rows.distinct()


def keep_trusted_customers(rows: DataFrame) -> DataFrame:
    """Remove rows whose customer id is negative or null."""
    return rows.filter(rules.has_trusted_customer())


def keep_positive_amounts(rows: DataFrame) -> DataFrame:
    """Remove rows whose amount is zero, negative or null."""
    return rows.filter(rules.has_positive_amount())


def clean(rows: DataFrame) -> DataFrame:
    """Apply all three stages. Spark pushes both filters below the shuffle, which does not change the result."""
    return (
        rows.transform(drop_full_duplicates)
        .transform(keep_trusted_customers)
        .transform(keep_positive_amounts)
    )


def deduplicate_and_drop_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, dropping any key whose rows have conflicting values.

    Rows are identical if and only if each column's min equals its max and their null masks match.
    This takes one shuffle, whereas counting distinct rows per key takes two.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    null_mask = sum(
        col(name).isNull().cast("long") * 2**bit for bit, name in enumerate(value_cols)
    )
    equality_checks = [
        F.min(column).eqNullSafe(F.max(column)) for column in (*value_cols, null_mask)
    ]
    return (
        rows.groupBy(*keys)
        .agg(
            *[F.min(name).alias(name) for name in value_cols],
            reduce(operator.and_, equality_checks).alias("agree")
        )
        .filter("agree")
        .select(rows.columns)
    )


def drop_label_conflicts(
    rows: DataFrame, label_cols: Sequence[str] = ("tx_is_fraud",)
) -> DataFrame:
    """Drop full duplicates, then all rows that differ from another row only in ``label_cols``.

    Neither of two conflicting labels can be trusted. Labels on the remaining rows are unchanged.
    """
    return deduplicate_and_drop_conflicts(
        rows, [name for name in rows.columns if name not in label_cols]
    )


def get_canonical_payments(rows: DataFrame) -> DataFrame:
    """Return the validated payments used for decisions and models, one row per ``tx_id``.

    A payment needs an id, a timestamp, a trusted customer and a finite positive amount. Payments are
    deduplicated across files, and ids with conflicting records are dropped.
    """
    return deduplicate_and_drop_conflicts(
        rows.filter(rules.is_scorable()).select(*TRANSACTION_COLUMNS), ["tx_id"]
    )


def get_canonical_payments_from_stored(rows: DataFrame) -> DataFrame:
    """Apply :func:`get_canonical_payments` to a stored table, rescanning it to shuffle only rows with duplicate ids."""
    unique_rows, candidates = split_duplicate_candidates(
        rows.filter(rules.is_scorable()).select(*TRANSACTION_COLUMNS), ["tx_id"]
    )
    return unique_rows.unionByName(get_canonical_payments(candidates))
