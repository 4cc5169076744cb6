"""Reports on the live anti-fraud service: decision quality, financial impact, latency and coverage.

Decisions are evaluated on labelled canonical payments
(:func:`~cardsieve.operators.cleaning.get_canonical_payments`), each joined to its latest verdict.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.metrics import DEFAULT_LIMITS, BusinessLimits
from cardsieve.operators import calibration, decisions, service_log, thresholds
from cardsieve.operators.cleaning import get_canonical_payments
from cardsieve.sources.tables import read_transactions, read_verdicts


def _read_decided_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.join_latest_verdicts(
        get_canonical_payments(read_transactions(spark, data_dir)),
        read_verdicts(spark, data_dir),
    )


def decision_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix per model version with payment counts, customer counts and total amounts."""
    return decisions.confusion_table(_read_decided_payments(spark, data_dir))


def decision_scores(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    """Compute F1 (the metric to maximise), precision, recall, F-beta and MCC per model version."""
    return decisions.quality_scores(_read_decided_payments(spark, data_dir), beta)


def acceptance_limits(
    spark: SparkSession, data_dir: str, limits: BusinessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Check each month against the limits on false positives, false negatives and customer losses."""
    return decisions.monthly_quality(
        _read_decided_payments(spark, data_dir), limits
    ).select(
        "tx_month",
        "n_total",
        "n_legitimate",
        "fp",
        "fn",
        "missed_amount",
        "fp_ok",
        "fn_ok",
        "loss_ok",
        "accepted",
    )


def business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly business metrics: blocked fraud, amount saved, relative loss and false positive rate."""
    return decisions.monthly_business_totals(_read_decided_payments(spark, data_dir))


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and fraud losses per model version and fraud scenario."""
    return decisions.scenario_recall(_read_decided_payments(spark, data_dir))


def rolling_decision_quality(
    spark: SparkSession, data_dir: str, limits: BusinessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute a rolling 7-day confusion matrix for each day, with an alert flag when an error limit is exceeded."""
    return decisions.rolling_quality(
        _read_decided_payments(spark, data_dir), limits=limits
    )


def churn_after_false_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly churn between customers who had a legitimate payment blocked and those who did not."""
    return decisions.churn_by_false_block(
        get_canonical_payments(read_transactions(spark, data_dir)),
        read_verdicts(spark, data_dir),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between false positives and false negatives at 101 thresholds per model version."""
    return thresholds.sweep_thresholds(
        _read_decided_payments(spark, data_dir), ["model_version"]
    )


def best_threshold(
    spark: SparkSession, data_dir: str, limits: BusinessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find the exact threshold that maximises F1 within both error limits for each model version."""
    return thresholds.choose_threshold(
        _read_decided_payments(spark, data_dir), ["model_version"], limits.errors_ok()
    )


def cheapest_threshold(
    spark: SparkSession,
    data_dir: str,
    false_block_cost: float = 1_000.0,
    limits: BusinessLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find the minimum-cost threshold for each model version, given the cost of one false positive."""
    return thresholds.find_min_cost_grid_threshold(
        _read_decided_payments(spark, data_dir),
        ["model_version"],
        false_block_cost,
        limits,
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics per model version to show how well its scores prioritise fraud for manual review."""
    return thresholds.compute_ranking_metrics(
        _read_decided_payments(spark, data_dir), ["model_version"]
    )


def verdict_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak latency of verdicts and customer success notifications per day and model version."""
    return service_log.compute_daily_latency(read_verdicts(spark, data_dir))


def verdict_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments without a verdict, verdicts without a payment, and undecided or reversed cases."""
    return service_log.find_coverage_problems(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly score drift per model version as an early warning that requires no labels."""
    return service_log.compute_weekly_score_drift(read_verdicts(spark, data_dir))


def compare_rollout_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a statistically significant F1 difference between old and new model versions on days both were live."""
    return decisions.compare_rollouts(_read_decided_payments(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model version's scores to fraud probabilities so that risk is comparable across versions."""
    return calibration.calibrate(
        _read_decided_payments(spark, data_dir), ["model_version"]
    )
