"""Evaluate and select score thresholds for blocking payments.

The input has a ``score`` and the label weights from :func:`~cardsieve.operators.decisions.with_label_weights`.
Rows without a score in [0, 1] are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
)

from cardsieve.functions.metrics import OUTCOMES, BusinessLimits, f_score, precision
from cardsieve.operators.decisions import count_outcomes, sum_label_weights
from cardsieve.operators.ordering import with_range_blocks, with_running_totals

# Criteria for ranking operating points, in priority order.
SELECTION_CRITERIA = ("fp_ok", "fn_ok", "loss_ok", "f1")


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(col("score").between(0, 1))


def sweep_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's confusion matrix, F1 and loss at every integer ``threshold_percent`` from 0 to 100.

    Payments are pre-aggregated by the highest threshold their score meets, so the grid is applied to at
    most 101 rows per group.
    """
    rounded_percent = floor(col("score") * 100 + 0.5).cast("int")
    max_threshold_met = rounded_percent - (col("score") < rounded_percent / 100).cast(
        "int"
    )
    grid = (
        sum_label_weights(
            _filter_valid_scores(scored), *by, max_threshold_met.alias("reached")
        )
        .withColumn("threshold_percent", explode(sequence(lit(0), lit(100))))
        .withColumn("blocked", col("reached") >= col("threshold_percent"))
    )
    return count_outcomes(grid, *by, "threshold_percent").select(
        *by, "threshold_percent", *OUTCOMES, f_score().alias("f1"), "missed_amount"
    )


def find_best_grid_threshold(scored: DataFrame, within_limits: Column) -> float:
    """Return the grid threshold with the highest F1, preferring those that satisfy ``within_limits``."""
    sort_key = struct(within_limits, "f1", "threshold_percent")
    return (
        sweep_thresholds(scored, by=[])
        .orderBy(sort_key.desc())
        .first()
        .threshold_percent
        / 100
    )


def find_best_operating_point(
    scored: DataFrame, limits: BusinessLimits, ties_towards: float = 1.0
) -> dict[str, object]:
    """Return the best whole-percent ``threshold`` by ``SELECTION_CRITERIA`` and its metrics, or ``{}`` for empty input.

    The loss limit applies to each ``tx_month``; the other two limits apply across all rows. Ties favor the
    threshold closest to ``ties_towards``: by default the highest, which blocks the fewest payments.
    """
    monthly_outcomes = sweep_thresholds(scored, by=["tx_month"])
    operating_points = _aggregate_monthly_outcomes(
        monthly_outcomes, limits, (col("threshold_percent") / 100).alias("threshold")
    )
    best = operating_points.orderBy(
        *map(desc, SELECTION_CRITERIA),
        F.abs(col("threshold") - ties_towards),
        "threshold",
    ).first()
    return best.asDict() if best else {}


def evaluate_overall_quality(
    decisions: DataFrame, limits: BusinessLimits
) -> dict[str, object]:
    """Compute the :func:`find_best_operating_point` metrics for existing decisions.

    ``accepted`` is false for empty input.
    """
    metrics = _aggregate_monthly_outcomes(count_outcomes(decisions, "tx_month"), limits)
    return metrics.fillna({"accepted": False}).first().asDict()


def _aggregate_monthly_outcomes(
    monthly_outcomes: DataFrame, limits: BusinessLimits, *by: Column
) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in OUTCOMES]
    totals = monthly_outcomes.groupBy(*by).agg(
        *sum_exprs, F.max("missed_amount").alias("worst_monthly_loss")
    )
    return totals.withColumns({"f1": f_score(), **limits.checks("worst_monthly_loss")})


def find_min_cost_grid_threshold(
    scored: DataFrame,
    by: Sequence[str],
    false_positive_cost: float,
    limits: BusinessLimits,
) -> DataFrame:
    """Find the grid threshold that minimizes each group's total cost of false positives and missed fraud.

    Thresholds within the false positive limit take priority. Ties favor the higher threshold.
    """
    operating_points = sweep_thresholds(scored, by).withColumns(
        {
            "cost": col("missed_amount") + false_positive_cost * col("fp"),
            "fp_ok": limits.false_blocks_ok(),
        }
    )
    rank_window = Window.partitionBy(*by).orderBy(
        desc("fp_ok"), "cost", desc("threshold_percent")
    )
    return (
        operating_points.withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .drop("place")
    )


def _outcomes_at_each_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct score as a ``threshold``, with its confusion matrix and the label counts at that exact score."""
    score_desc = desc("score")
    count_cols = ["n_fraud", "n_legitimate"]
    score_counts = sum_label_weights(_filter_valid_scores(scored), *by, "score").drop(
        "fraud_amount"
    )
    return with_running_totals(
        with_range_blocks(score_counts, *by, score_desc), by, [score_desc], count_cols
    ).select(
        *by,
        *count_cols,
        col("score").alias("threshold"),
        col("running_n_fraud").alias("tp"),
        col("running_n_legitimate").alias("fp"),
        (col("total_n_fraud") - col("running_n_fraud")).alias("fn"),
        (col("total_n_legitimate") - col("running_n_legitimate")).alias("tn"),
    )


def choose_threshold(
    scored: DataFrame, by: Sequence[str], within_limits: Column
) -> DataFrame:
    """Select each group's threshold with the highest F1 among those that satisfy ``within_limits``.

    Every distinct score is a candidate. If none satisfies the limits, the best overall is returned with
    ``within_limits`` set to false. Ties favor the higher threshold, which blocks fewer payments.
    """
    sort_key = struct(
        within_limits.alias("within_limits"),
        f_score().alias("f1"),
        "threshold",
        *OUTCOMES,
    )
    best = (
        _outcomes_at_each_score(scored, by)
        .groupBy(*by)
        .agg(F.max(sort_key).alias("best"))
        .select(*by, "best.*")
    )
    return best.select(*by, "threshold", *OUTCOMES, "f1", "within_limits")


def compute_ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ROC-AUC (tied pairs count as 0.5) and average precision."""
    n_fraud = col("n_fraud")
    n_legitimate = col("n_legitimate")
    concordant_pairs = F.sum(n_fraud * (col("tn") + n_legitimate / 2))
    return (
        _outcomes_at_each_score(scored, by)
        .groupBy(*by)
        .agg(
            F.sum(n_fraud).alias("n_fraud"),
            F.sum(n_legitimate).alias("n_legitimate"),
            try_divide(
                concordant_pairs, F.sum(n_fraud).cast("double") * F.sum(n_legitimate)
            ).alias("roc_auc"),
            try_divide(F.sum(n_fraud * precision()), F.sum(n_fraud)).alias(
                "average_precision"
            ),
        )
    )
