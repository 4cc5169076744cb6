"""Model scoring and training plans over the canonical payments of the full history."""

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.jobs import training
from cardsieve.models import scorecards
from cardsieve.models.anomalies import with_anomaly_score
from cardsieve.models.drift import monthly_feature_drift
from cardsieve.models.features import build_feature_table, with_behaviour_features
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.scenarios import predict_scenarios
from cardsieve.operators.cleaning import get_canonical_payments
from cardsieve.operators.ordering import in_top_percent
from cardsieve.sources.filesystem import Folder
from cardsieve.sources.scratch import materialize, new_application_temp_path
from cardsieve.sources.tables import (
    create_local_dataframe,
    read_scorecards,
    read_transactions,
    save_table,
)

# By default, models train on payments before TRAINING_CUTOFF and backtests begin at BACKTEST_START.
TRAINING_CUTOFF = dt.date(2023, 11, 1)
BACKTEST_START = dt.date(2023, 9, 1)

_FIT_COLUMNS = "n_rows long, n_fraud long, intercept double, w_amount double, w_night double, w_weekend double, loss double"


def _resolve_registry_and_root(
    spark: SparkSession, output: str | None, label: str
) -> tuple[ModelRegistry, str]:
    root = output or new_application_temp_path(spark, label)
    return ModelRegistry(spark, f"{root}/models"), root


def score_with_stored_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each payment with the scorecard in effect at its transaction time and write the decisions."""
    payments_df = get_canonical_payments(read_transactions(spark, data_dir))
    decisions_df = scorecards.apply_scorecards(
        payments_df, read_scorecards(spark, data_dir)
    )
    return save_table(
        decisions_df.select("tx_id", "model_id", "score", "blocked"),
        output or new_application_temp_path(spark, "decisions"),
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored scorecards, including drafts, on the same labelled payments and rank them by F1."""
    return scorecards.rank_scorecards(
        get_canonical_payments(read_transactions(spark, data_dir)),
        read_scorecards(spark, data_dir),
    )


def fit_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a scorecard to all labelled payments and add it to the scorecards at ``output`` as a draft."""
    fit_result = scorecards.fit_weights(
        get_canonical_payments(read_transactions(spark, data_dir))
    )
    if fit_result.loss is not None:
        scorecards.add_draft(
            Folder(spark, output or new_application_temp_path(spark, "scorecards")),
            fit_result,
        )
    return create_local_dataframe(
        spark, [asdict(fit_result)], StructType.fromDDL(_FIT_COLUMNS)
    )


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier feature table for all canonical payments, for use in external model experiments."""
    return build_feature_table(read_transactions(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Measure each feature's monthly drift from the training period to indicate when retraining is needed."""
    return monthly_feature_drift(payment_features(spark, data_dir), cutoff)


def train_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a classifier on payments before ``cutoff``, save it and score the later payments."""
    run = training.train_and_score(
        read_transactions(spark, data_dir),
        cutoff,
        *_resolve_registry_and_root(spark, output, "training"),
    )
    return run.decisions.select("tx_id", "score", "blocked")


def monthly_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: dt.date = BACKTEST_START,
) -> DataFrame:
    """Run a walk-forward backtest from ``start``, retraining before each month, and return its decisions."""
    run = training.backtest_monthly(
        read_transactions(spark, data_dir),
        start,
        *_resolve_registry_and_root(spark, output, "backtest"),
    )
    return run.decisions.select("tx_id", "tx_month", "n_training", "score", "blocked")


def tune_fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: dt.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Evaluate candidate classifiers, record each trial's holdout metrics and release the best model if accepted."""
    return training.tune(
        read_transactions(spark, data_dir),
        cutoff,
        *_resolve_registry_and_root(spark, output, "tuning"),
    )


def classify_fraud_scenario(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the scenario of each confirmed fraud on or after ``cutoff``, training on earlier fraud cases."""
    return predict_scenarios(read_transactions(spark, data_dir), cutoff)


def unusual_transaction_scores(
    spark: SparkSession, data_dir: str, percent: int = 2
) -> DataFrame:
    """Compute an unsupervised anomaly score per payment and flag the top ``percent`` percent for manual review."""
    unlabelled_df = get_canonical_payments(read_transactions(spark, data_dir)).select(
        "tx_id", "customer_id", "tx_datetime", "tx_amount"
    )
    scored_df = with_anomaly_score(
        materialize(
            with_behaviour_features(materialize(unlabelled_df, "settled")), "features"
        )
    )
    needs_review = in_top_percent(scored_df, "anomaly_score", "tx_id", percent)
    return scored_df.select("tx_id", "anomaly_score", needs_review.alias("for_review"))
