"""Classification metrics and the business limits that the anti-fraud service must meet.

The metrics read the confusion matrix columns ``tp`` (fraud blocked), ``fp`` (legitimate blocked),
``fn`` (fraud approved) and ``tn`` (legitimate approved). Each metric is null when its denominator is 0.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit, ln, sqrt, try_divide, zip_with

from cardsieve.functions.aggregates import sum_if

OUTCOMES = ("tp", "fp", "fn", "tn")

# Planned service throughput, in transactions per second.
PLANNED_MEAN_RATE = 50
PLANNED_PEAK_RATE = 400


def _outcome_columns() -> list[Column]:
    return [col(name).cast("double") for name in OUTCOMES]


def outcome_counts(is_blocked: Column) -> list[Column]:
    """Build the confusion matrix aggregates for rows weighted by ``n_fraud`` and ``n_legitimate``."""
    return [
        sum_if(is_blocked, "n_fraud").alias("tp"),
        sum_if(is_blocked, "n_legitimate").alias("fp"),
        sum_if(~is_blocked, "n_fraud").alias("fn"),
        sum_if(~is_blocked, "n_legitimate").alias("tn"),
    ]


def precision() -> Column:
    """Return the fraction of blocked payments that were fraudulent."""
    tp, fp, _, _ = _outcome_columns()
    return try_divide(tp, tp + fp)


def recall() -> Column:
    """Return the fraction of fraudulent payments that were blocked."""
    tp, _, fn, _ = _outcome_columns()
    return try_divide(tp, tp + fn)


def f_score(beta: float = 1.0) -> Column:
    """Compute the F-beta score, which weights recall ``beta`` times as much as precision."""
    tp, fp, fn, _ = _outcome_columns()
    weight = beta**2
    return try_divide((1 + weight) * tp, (1 + weight) * tp + weight * fn + fp)


def matthews_correlation() -> Column:
    """The correlation of decisions and labels, in doubles so that billions of rows do not overflow it."""
    tp, fp, fn, tn = _outcome_columns()
    return try_divide(
        tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )


def decision_count() -> Column:
    """Return the sum of the four confusion matrix counts."""
    return col("tp") + col("fp") + col("fn") + col("tn")


def stability_index(proportions: Column | str, baseline: Column | str) -> Column:
    """Compute the population stability index (PSI) of two arrays of positive proportions.

    A value above 0.25 usually indicates drift.
    """
    terms = zip_with(
        proportions,
        baseline,
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


@dataclass(frozen=True)
class BusinessLimits:
    """Business acceptance thresholds. All limits are inclusive.

    Attributes:
        false_block_percent: Maximum false positives as a percentage of legitimate payments. Exceeding it
            causes customer churn.
        missed_fraud_percent: Maximum false negatives as a percentage of all payments.
        monthly_loss: Maximum monthly loss from missed fraud.
    """

    false_block_percent: float = 5
    missed_fraud_percent: float = 2
    monthly_loss: float = 500_000

    def false_blocks_ok(self) -> Column:
        return col("fp") * 100 <= (col("fp") + col("tn")) * self.false_block_percent

    def missed_fraud_ok(self) -> Column:
        return col("fn") * 100 <= decision_count() * self.missed_fraud_percent

    def errors_ok(self) -> Column:
        return self.false_blocks_ok() & self.missed_fraud_ok()

    def checks(self, monthly_loss_col: str) -> dict[str, Column]:
        """Return a boolean column for each limit, plus ``accepted``, which is true when all three are met."""
        loss_ok = col(monthly_loss_col) <= self.monthly_loss
        return {
            "fp_ok": self.false_blocks_ok(),
            "fn_ok": self.missed_fraud_ok(),
            "loss_ok": loss_ok,
            "accepted": self.errors_ok() & loss_ok,
        }


DEFAULT_LIMITS = BusinessLimits()
