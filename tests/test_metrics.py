"""Boundary tests for classification metrics, business limits and threshold selection."""

import pytest
from pyspark.sql.functions import lit

from cardsieve.functions import metrics
from cardsieve.functions.metrics import DEFAULT_LIMITS, OUTCOMES
from cardsieve.operators.thresholds import find_best_operating_point
from tests.compare import assert_same_rows


def make_outcomes(spark, *counts):
    return spark.range(1).select(
        [lit(count).cast("long").alias(name) for name, count in zip(OUTCOMES, counts)]
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((6, 2, 4, 8), (0.75, 0.6, 12 / 18, 30 / 48, 40 / 9600**0.5)),
        (
            (6 * 10**10, 2 * 10**10, 4 * 10**10, 8 * 10**10),
            (0.75, 0.6, 12 / 18, 30 / 48, 40 / 9600**0.5),
        ),
        ((0, 0, 0, 5), (None, None, None, None, None)),
        ((0, 0, 3, 5), (None, 0.0, 0.0, 0.0, None)),
    ],
    ids=["ordinary", "billions of rows", "no positives", "nothing blocked"],
)
def test_classification_metrics(spark, counts, expected):
    metric_cols = (
        metrics.precision(),
        metrics.recall(),
        *map(metrics.f_score, (1, 2)),
        metrics.matthews_correlation(),
    )
    assert_same_rows(make_outcomes(spark, *counts).select(*metric_cols), [expected])


@pytest.mark.parametrize(
    ("counts", "loss", "expected"),
    [
        ((180, 40, 20, 760), 500_000.0, (True, True, True, True)),
        ((180, 41, 20, 759), 500_000.0, (False, True, True, False)),
        ((179, 40, 21, 760), 500_000.0, (True, False, True, False)),
        ((180, 40, 20, 760), 500_000.01, (True, True, False, False)),
    ],
)
def test_business_limits_are_inclusive(spark, counts, loss, expected):
    monthly_df = make_outcomes(spark, *counts).withColumn("loss", lit(loss))
    assert_same_rows(
        monthly_df.select(*DEFAULT_LIMITS.checks("loss").values()), [expected]
    )


@pytest.mark.parametrize(
    ("monthly_loss", "threshold", "accepted"),
    [(1_000, 0.9, True), (500, 0.3, True), (10, 0.9, False)],
)
def test_operating_point_prioritizes_loss_limit_over_f1_within_false_positive_limit(
    spark, monthly_loss, threshold, accepted
):
    score_histogram_df = spark.sql(
        """FROM VALUES (1, 0.9D, 20, 0, 50D), (1, 0.3D, 1, 30, 600D), (2, 0.3D, 1, 0, 600D), (2, 0.1D, 1, 970, 100D)
        AS cells(tx_month, score, n_fraud, n_legitimate, fraud_amount)"""
    )
    operating_point = find_best_operating_point(
        score_histogram_df, metrics.BusinessLimits(monthly_loss=monthly_loss)
    )
    assert (operating_point["threshold"], operating_point["accepted"]) == (
        threshold,
        accepted,
    )


@pytest.mark.parametrize(
    ("ties_towards", "threshold"), [(1.0, 0.9), (0.5, 0.5), (0.0, 0.11)]
)
def test_operating_point_ties_break_toward_preferred_threshold(
    spark, ties_towards, threshold
):
    score_histogram_df = spark.sql(
        """FROM VALUES (1, 0.9D, 20, 0, 50D), (1, 0.1D, 0, 980, 0D)
        AS cells(tx_month, score, n_fraud, n_legitimate, fraud_amount)"""
    )
    assert (
        find_best_operating_point(score_histogram_df, DEFAULT_LIMITS, ties_towards)[
            "threshold"
        ]
        == threshold
    )
