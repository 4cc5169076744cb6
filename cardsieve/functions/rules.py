"""Transaction validation predicates and the cleaning rules built from them."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, when

# Has far more transactions than any other terminal; probably a sentinel for "terminal unknown".
PLACEHOLDER_TERMINAL = 0
# The tx_fraud_scenario value for fraud caused by a compromised terminal.
COMPROMISED_TERMINAL = 2


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def has_trusted_customer() -> Column:
    """Check that the customer ID is non-negative. Negative IDs have no known meaning; 0 is a regular customer."""
    return col("customer_id") >= 0


def has_positive_amount() -> Column:
    """Check whether the amount is positive. NaN passes, because ``NaN > 0`` is true in Spark.

    The explicit NaN check is still needed: Parquet statistics exclude NaN, so predicate pushdown of the
    comparison alone would skip a row group whose only matching amounts are NaN.
    """
    return (col("tx_amount") > 0) | isnan("tx_amount")


def has_zero_amount() -> Column:
    """Check whether the amount is 0. Uses ``abs`` because a pushed-down equality filter could miss -0.0."""
    return F.abs("tx_amount") == 0


def is_valid() -> Column:
    """Check whether a row passes every cleaning rule."""
    return has_trusted_customer() & has_positive_amount()


def is_valid_payment() -> Column:
    """Check whether a row is valid and has a finite amount."""
    return has_trusted_customer() & (col("tx_amount") > 0) & is_finite(col("tx_amount"))


def is_scorable() -> Column:
    """Check whether a row is a valid payment with the ID and timestamp required for scoring."""
    return (
        col("tx_id").isNotNull() & col("tx_datetime").isNotNull() & is_valid_payment()
    )


def has_real_terminal() -> Column:
    """Check that the terminal ID is neither null nor the placeholder."""
    return col("terminal_id") != PLACEHOLDER_TERMINAL


def is_fraud() -> Column:
    """Check whether the row is labelled as fraud."""
    return col("tx_is_fraud") == 1


def is_labelled() -> Column:
    """Check whether the row is labelled as either fraud or legitimate."""
    return col("tx_is_fraud").isin(0, 1)


def finite_amount() -> Column:
    """Return the amount as a double, or null for NaN and infinite values, which would corrupt a sum."""
    return when(is_finite(col("tx_amount")), col("tx_amount").cast("double"))


@dataclass(frozen=True)
class CleaningRule:
    """A row-level cleaning rule.

    Attributes:
        stage: Stage name used in audit reports and quarantined rows.
        counter: Funnel column that counts the rows remaining after this stage.
        keeps: Builds the predicate that a row must satisfy. Null counts as a failure.
    """

    stage: str
    counter: str
    keeps: Callable[[], Column]


# Cleaning first drops exact duplicates and then applies the rules in this order.
DUPLICATE_STAGE = "full_duplicates"
RULES = (
    CleaningRule("negative_customer", "after_customer", has_trusted_customer),
    CleaningRule("nonpositive_amount", "after_amount", has_positive_amount),
)


def first_failed_rule() -> Column:
    """Return the stage name of the first rule that a row fails, or null if it passes all rules."""
    return coalesce(
        *[when(~rule.keeps().eqNullSafe(True), rule.stage) for rule in RULES]
    )
