"""Training, backtesting and tuning of the fraud classifier. Payments are always split by time, never at random."""

import datetime as dt
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit, trunc, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cardsieve.functions.metrics import DEFAULT_LIMITS, OUTCOMES, BusinessLimits
from cardsieve.functions.times import midnight, month_of
from cardsieve.models.classifier import (
    DEFAULT_MODEL_CONFIG,
    UNTRAINED,
    FraudClassifier,
    ModelConfig,
    fit,
    random_forest_config,
    train,
)
from cardsieve.models.features import FEATURES, build_feature_table
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.decisions import (
    monthly_quality,
    sum_label_weights,
    with_label_weights,
)
from cardsieve.operators.thresholds import (
    find_best_operating_point,
    evaluate_overall_quality,
)
from cardsieve.session import run_concurrently
from cardsieve.sources.scratch import materialize, scratch_scope
from cardsieve.sources.tables import create_local_dataframe, save_table

log = logging.getLogger(__name__)

SEARCH_SPACE = (
    ModelConfig("logistic", {"regParam": 1e-4}),
    ModelConfig("logistic", {"regParam": 1e-2}),
    ModelConfig("tree", {"maxDepth": 5, "maxBins": 512, "seed": 1}),
    ModelConfig("tree", {"maxDepth": 8, "maxBins": 512, "seed": 1}),
    DEFAULT_MODEL_CONFIG,
    random_forest_config(trees=20, depth=10),
    ModelConfig(
        "boosting",
        {"maxIter": 10, "maxDepth": 4, "stepSize": 0.3, "maxBins": 512, "seed": 1},
    ),
)

TRIAL_SCHEMA = StructType(
    [
        StructField("trial_no", IntegerType()),
        StructField("kind", StringType()),
        StructField("settings", StringType()),
        StructField("n_training", LongType()),
        StructField("threshold", DoubleType()),
        StructField("choice_f1", DoubleType()),
        *[StructField(flag, BooleanType()) for flag in ("choice_accepted", "chosen")],
        *[StructField(outcome, LongType()) for outcome in OUTCOMES],
        StructField("worst_monthly_loss", DoubleType()),
        StructField("f1", DoubleType()),
        *[
            StructField(flag, BooleanType())
            for flag in ("fp_ok", "fn_ok", "loss_ok", "accepted", "released")
        ],
    ]
)

_DECISION_COLUMNS = (
    "tx_id",
    "tx_datetime",
    "tx_amount",
    "tx_is_fraud",
    "score",
    "blocked",
)


@dataclass(frozen=True)
class Evaluation:
    """A run's saved model versions, their out-of-sample decisions, and a monthly report."""

    versions: list[str]
    decisions: DataFrame
    report: DataFrame


def train_and_score(
    transactions_df: DataFrame,
    cutoff: dt.date,
    registry: ModelRegistry,
    output: str,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> Evaluation:
    """Train on payments before ``cutoff``, save the model, then reload it to score the remaining payments.

    Writes the ``decisions`` and ``report`` (monthly F1 and the three business limits) tables under ``output``.
    """
    with scratch_scope(transactions_df.sparkSession):
        features_df = build_feature_table(transactions_df, labels_before=cutoff)
        is_before_cutoff = col("tx_datetime") < midnight(cutoff)
        version = registry.save(
            train(with_label_weights(features_df.filter(is_before_cutoff)), config),
            f"until-{cutoff}",
        )
        scored_df = registry.load(version).decide(features_df.filter(~is_before_cutoff))
        return evaluate([version], scored_df.select(*_DECISION_COLUMNS), output)


def retrain_and_release(
    transactions_df: DataFrame,
    cutoff: dt.date | None,
    registry: ModelRegistry,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> str:
    """Retrain with an already validated config, release the model for serving, and return its version.

    Trains on all payments, or only those before ``cutoff`` if given. If either class is missing from the
    training data, no model can be fitted and the service keeps its current one.
    """
    with scratch_scope(transactions_df.sparkSession):
        train_df = (
            transactions_df.filter(col("tx_datetime") < midnight(cutoff))
            if cutoff
            else transactions_df
        )
        classifier = train(with_label_weights(build_feature_table(train_df)), config)
    version = registry.save(
        classifier, f"until-{cutoff}" if cutoff else "whole-history"
    )
    if classifier.model is None:
        log.warning(
            "%s is not released: its history lacks frauds or legitimate payments",
            version,
        )
    else:
        registry.release(version)
    return version


def backtest_monthly(
    transactions_df: DataFrame,
    start: dt.date,
    registry: ModelRegistry,
    output: str,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> Evaluation:
    """Score each month from ``start`` onward with a model trained on all payments before that month.

    Features only use labels from earlier months, so all months share one feature table and one table of aggregated
    label weights, and the models train concurrently. Writes the same tables as :func:`train_and_score`.
    """
    spark = transactions_df.sparkSession
    tx_month = col("tx_month")
    with scratch_scope(spark):
        features_df = build_feature_table(transactions_df).withColumn(
            "tx_month", month_of("tx_datetime")
        )
        aggregated_df = materialize(
            sum_label_weights(with_label_weights(features_df), "tx_month", *FEATURES),
            "monthly-cells",
        )
        test_df = materialize(
            features_df.filter(col("tx_datetime") >= midnight(start)),
            "tested",
            partition_by="tx_month",
        )
        months = sorted(
            row.tx_month for row in test_df.select("tx_month").distinct().collect()
        )

        def backtest_month(month: dt.date) -> tuple[str, DataFrame]:
            classifier = train(aggregated_df.filter(tx_month < month), config)
            scored_df = classifier.decide(test_df.filter(tx_month == month))
            return registry.save(classifier, f"until-{month}"), _with_training_size(
                scored_df, classifier.n_training
            )

        scored_by_version = dict(run_concurrently(spark, backtest_month, months))
        empty_df = _with_training_size(UNTRAINED.decide(test_df.limit(0)), 0)
        return evaluate(
            list(scored_by_version),
            reduce(DataFrame.unionByName, scored_by_version.values(), empty_df),
            output,
        )


def _with_training_size(scored_df: DataFrame, n_training: int) -> DataFrame:
    return scored_df.select(
        *_DECISION_COLUMNS, "tx_month", lit(n_training).cast("long").alias("n_training")
    )


def evaluate(versions: list[str], scored_df: DataFrame, output: str) -> Evaluation:
    """Write the ``decisions`` and ``report`` tables under ``output``, overwriting any previous run."""
    decisions_df = save_table(scored_df, f"{output}/decisions")
    report_df = save_table(
        monthly_quality(with_label_weights(decisions_df)), f"{output}/report"
    )
    log.info(
        "decided with %s; F1 and limits by month are in %s/report",
        ", ".join(versions),
        output,
    )
    return Evaluation(versions, decisions_df, report_df)


def tune(
    transactions_df: DataFrame,
    cutoff: dt.date,
    registry: ModelRegistry,
    output: str,
    configs: Sequence[ModelConfig] = SEARCH_SPACE,
    limits: BusinessLimits = DEFAULT_LIMITS,
    validation_months: int = 1,
) -> DataFrame:
    """Train each config on data before ``cutoff``, select one on the validation months, and test it on the rest.

    Each trial's threshold is tuned on the first ``validation_months``. Of the trials that meet all three business
    limits there, the one with the highest F1 is ``chosen``. The other metrics come from the later test months, which
    are not used for selection. The chosen trial is ``released`` only if it is also ``accepted`` on the test set;
    otherwise the service keeps its current model. Returns the ``trials`` table, written under ``output``.
    """
    spark = transactions_df.sparkSession
    month = col("tx_month")
    test_start = add_months(trunc(lit(cutoff), "month"), validation_months)
    with scratch_scope(spark):
        labelled_df = with_label_weights(
            build_feature_table(transactions_df, labels_before=cutoff)
        )
        held_out_month = when(
            col("tx_datetime") >= midnight(cutoff), month_of("tx_datetime")
        )
        aggregated_df = materialize(
            sum_label_weights(labelled_df, held_out_month.alias("tx_month"), *FEATURES),
            "cells",
        )

        def run_trial(config: ModelConfig) -> tuple[FraudClassifier, dict[str, object]]:
            fitted = fit(aggregated_df.filter(month.isNull()), config)
            # Break ties towards 0.5 to leave the widest margin for score drift in later months.
            operating_point = find_best_operating_point(
                fitted.decide(aggregated_df.filter(month < test_start)),
                limits,
                ties_towards=0.5,
            )
            tuned = replace(
                fitted, threshold=operating_point.get("threshold", fitted.threshold)
            )
            return tuned, {
                "kind": config.kind,
                "settings": json.dumps(config.settings),
                "n_training": tuned.n_training,
                "threshold": tuned.threshold,
                "choice_f1": operating_point.get("f1"),
                "choice_accepted": bool(operating_point.get("accepted")),
                **evaluate_overall_quality(
                    tuned.decide(aggregated_df.filter(month >= test_start)), limits
                ),
            }

        classifiers, trials = zip(*run_concurrently(spark, run_trial, configs))

    eligible_indices = [
        index
        for index, trial in enumerate(trials)
        if trial["choice_accepted"] and trial["choice_f1"]
    ]
    best_index = max(
        eligible_indices, key=lambda index: trials[index]["choice_f1"], default=None
    )
    released_index = (
        best_index
        if best_index is not None and trials[best_index]["accepted"]
        else None
    )
    records = [
        {
            "trial_no": index + 1,
            **trial,
            "chosen": index == best_index,
            "released": index == released_index,
        }
        for index, trial in enumerate(trials)
    ]
    trials_df = save_table(
        create_local_dataframe(spark, records, TRIAL_SCHEMA), f"{output}/trials"
    )
    if released_index is None:
        log.warning(
            "no trial was accepted; the service keeps %s",
            registry.released_version() or "running unscored",
        )
    else:
        registry.release(
            registry.save(classifiers[released_index], f"tuned-until-{cutoff}")
        )
    return trials_df
