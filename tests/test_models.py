"""Tests for ML models: holdout performance, data leakage and model persistence."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from cardsieve.functions.metrics import BusinessLimits
from cardsieve.functions.rules import is_scorable
from cardsieve.functions.times import midnight
from cardsieve.jobs import training
from cardsieve.models import scorecards
from cardsieve.models.classifier import UNTRAINED, ModelConfig
from cardsieve.models.features import FEATURES, build_feature_table, with_features
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.scenarios import predict_scenarios
from cardsieve.operators.cleaning import get_canonical_payments
from cardsieve.plans import models
from cardsieve.plans.models import TRAINING_CUTOFF
from cardsieve.plans.shared_sql import SETTLED_CTE
from cardsieve.schema import SCORECARD_SCHEMA, TRANSACTION_SCHEMA
from cardsieve.sources.feeds import transaction_feed
from cardsieve.sources.filesystem import TemporaryFolder
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.sources.tables import read_parquet, read_transactions
from cardsieve.streaming.service import REQUEST_COLUMNS, AntifraudService
from tests.builders import timestamp_at, payment, transactions, write_parquet
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.interruptions import interrupted
from tests.traffic import RowMetrics, measure_row_metrics


@pytest.fixture(scope="module")
def settled(sample_dir):
    """Return the sample's canonical payments as a pandas DataFrame, computed independently of Spark."""
    with connect_duckdb(sample_dir) as connection:
        payments_pdf = (
            connection.sql(f"WITH {SETTLED_CTE} FROM settled").df().set_index("tx_id")
        )
    return payments_pdf.astype(
        {"tx_is_fraud": float, "tx_fraud_scenario": float, "tx_amount": float}
    )


def filter_since(payments_pdf, start_date):
    return payments_pdf[payments_pdf.tx_datetime.dt.date >= start_date]


def f1_and_false_block_rate(decisions_pdf, payments_pdf) -> tuple[float, float]:
    confusion = Counter(
        zip(payments_pdf.tx_is_fraud[decisions_pdf.tx_id], decisions_pdf.blocked)
    )
    tp = confusion[1, True]
    fp = confusion[0, True]
    fn = confusion[1, False]
    tn = confusion[0, False]
    return 2 * tp / (2 * tp + fp + fn), fp / (fp + tn)


def test_classifier_meets_holdout_targets_and_is_registered(
    spark, sample_dir, settled, tmp_path
):
    decisions_pdf = models.train_fraud_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert sorted(decisions_pdf.tx_id) == sorted(
        filter_since(settled, TRAINING_CUTOFF).index
    )
    f1, false_block_rate = f1_and_false_block_rate(decisions_pdf, settled)
    assert f1 >= 0.5 and false_block_rate <= 0.05

    registry = ModelRegistry(spark, str(tmp_path / "models"))
    (version,) = registry.versions()
    assert decisions_pdf.score.between(0, 1).all()
    assert (
        decisions_pdf.blocked
        == (decisions_pdf.score >= registry.load(version).threshold)
    ).all()
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert (
        report_df.where(
            "f1 > 0 AND fp_ok AND fn_ok IS NOT NULL AND loss_ok IS NOT NULL"
        ).count()
        == 3
    )


def test_backtest_retrains_monthly_on_expanding_window(
    spark, sample_dir, settled, tmp_path
):
    decisions_pdf = models.monthly_retrain_backtest(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert sorted(decisions_pdf.tx_id) == sorted(
        filter_since(settled, models.BACKTEST_START).index
    )
    f1, false_block_rate = f1_and_false_block_rate(decisions_pdf, settled)
    assert f1 >= 0.45 and false_block_rate <= 0.05

    labelled_pdf = settled[settled.tx_is_fraud.isin([0, 1])]
    for month, month_pdf in decisions_pdf.groupby("tx_month"):
        assert set(month_pdf.n_training) == {
            len(labelled_pdf) - len(filter_since(labelled_pdf, month))
        }
        assert (
            month_pdf.score[month_pdf.blocked].min()
            > month_pdf.score[~month_pdf.blocked].max()
        )
    assert (
        len(ModelRegistry(spark, str(tmp_path / "models")).versions())
        == decisions_pdf.tx_month.nunique()
        == 5
    )


def test_tuning_records_all_trials_and_releases_best_model(
    spark, sample_dir, settled, tmp_path
):
    configs = [
        ModelConfig("tree", {"maxDepth": 0}),
        ModelConfig("logistic", {"maxIter": 15}),
        ModelConfig("boosting", {"maxIter": 2}),
    ]
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    limits = BusinessLimits(missed_fraud_percent=3)
    history_df = read_transactions(spark, sample_dir)
    trials = training.tune(
        history_df, TRAINING_CUTOFF, registry, str(tmp_path), configs, limits
    ).collect()

    assert sorted(trial.kind for trial in trials) == ["boosting", "logistic", "tree"]
    (best_trial,) = [trial for trial in trials if trial.released]
    assert best_trial.accepted and best_trial == max(
        trials, key=lambda trial: (trial.choice_accepted, trial.choice_f1)
    )
    n_test_rows = (
        filter_since(settled, dt.date(2023, 12, 1)).tx_is_fraud.isin([0, 1]).sum()
    )
    assert best_trial.tp + best_trial.fp + best_trial.fn + best_trial.tn == n_test_rows
    released_model = registry.load(registry.released_version())
    assert (released_model.recipe.kind, released_model.threshold) == (
        best_trial.kind,
        best_trial.threshold,
    )


@pytest.mark.parametrize(
    "missed_on_day", [250, 280], ids=["while choosing", "afterwards"]
)
def test_tuning_keeps_current_release_when_trial_violates_business_limit(
    spark, tmp_path, missed_on_day
):
    rows = [payment(day, tx_datetime=timestamp_at(days=day)) for day in range(300)]
    rows += [
        payment(-day, tx_datetime=timestamp_at(days=day), tx_amount=1e5, tx_is_fraud=1)
        for day in range(5, 300, 10)
    ]
    rows.append(
        payment(1_000, tx_datetime=timestamp_at(days=missed_on_day), tx_is_fraud=1)
    )
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.release(current_version := registry.save(UNTRAINED, "present"))
    configs = [ModelConfig("tree", {"maxDepth": 1})]
    limits = BusinessLimits(missed_fraud_percent=50, monthly_loss=5)
    trials_df = training.tune(
        transactions(spark, rows),
        TRAINING_CUTOFF,
        registry,
        str(tmp_path),
        configs,
        limits,
    )
    assert_same_rows(
        trials_df.select("chosen", "released"), [(missed_on_day == 280, False)]
    )
    assert registry.versions() == [current_version] == [registry.released_version()]


def test_scenario_classifier_meets_holdout_accuracy_target(spark, sample_dir, settled):
    predictions = (
        models.classify_fraud_scenario(spark, sample_dir)
        .toPandas()
        .set_index("tx_id")
        .predicted_scenario
    )
    fraud_pdf = filter_since(settled, TRAINING_CUTOFF).query("tx_is_fraud == 1")
    assert sorted(predictions.index) == sorted(fraud_pdf.index) and set(
        predictions
    ) <= {1, 2, 3}
    labels = fraud_pdf.tx_fraud_scenario[fraud_pdf.tx_fraud_scenario > 0]
    assert (predictions[labels.index] == labels).mean() >= 0.75


def test_top_anomalies_have_elevated_fraud_rate(spark, sample_dir, settled):
    scores_pdf = models.unusual_transaction_scores(spark, sample_dir).toPandas()
    ranked_pdf = scores_pdf.sort_values(
        ["anomaly_score", "tx_id"], ascending=[False, True]
    )
    n_flagged = math.ceil(len(settled) / 50)
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert list(ranked_pdf.for_review) == [True] * n_flagged + [False] * (
        len(settled) - n_flagged
    )
    is_fraud = settled.tx_is_fraud == 1
    assert is_fraud[ranked_pdf.tx_id[:n_flagged]].mean() >= 3 * is_fraud.mean()


def test_fitted_scorecard_matches_reference_optimum_and_can_be_reloaded(
    spark, sample_dir, settled, tmp_path
):
    labelled_pdf = settled[settled.tx_is_fraud.isin([0, 1])]
    tx_time = labelled_pdf.tx_datetime.dt
    labels = labelled_pdf.tx_is_fraud.to_numpy()
    features = np.column_stack(
        [
            np.ones(len(labels)),
            np.log1p(labelled_pdf.tx_amount),
            tx_time.hour < 6,
            tx_time.dayofweek >= 5,
        ]
    )
    l2_penalty = np.diag([0, 1e-4, 1e-4, 1e-4])
    weights = np.zeros(4)
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (scores - labels) / len(labels) + l2_penalty @ weights
        weights -= np.linalg.solve(
            (features.T * scores * (1 - scores)) @ features / len(labels) + l2_penalty,
            gradient,
        )
    loss = (
        -np.log(np.where(labels == 1, scores, 1 - scores)).mean()
        + weights @ l2_penalty @ weights / 2
    )

    scorecards_path = str(tmp_path / "scorecards")
    fit = models.fit_scorecard(spark, sample_dir, scorecards_path).first()
    assert (fit.n_rows, fit.n_fraud) == (len(labels), labels.sum())
    assert fit.loss == pytest.approx(loss, abs=1e-9)
    assert [fit[name] for name in scorecards.COEFFICIENTS] == pytest.approx(
        weights, abs=1e-4
    )

    drafts_df = read_parquet(spark, SCORECARD_SCHEMA, scorecards_path)
    assert_same_rows(
        drafts_df.select("model_id", "released_at", "w_amount"),
        [(1, None, fit.w_amount)],
    )
    assert (
        scorecards.rank_scorecards(
            get_canonical_payments(read_transactions(spark, sample_dir)), drafts_df
        )
        .first()
        .f1
        > 0.4
    )


def test_features_do_not_leak_ids_scenarios_or_future_data(spark, sample_dir):
    tx_time = col("tx_datetime")
    end_time = midnight(dt.date(2023, 12, 20))
    original_df = get_canonical_payments(read_transactions(spark, sample_dir))
    perturbed_df = original_df.where(tx_time < end_time).withColumns(
        {
            "tx_id": -col("tx_id"),
            "tx_fraud_scenario": lit(0),
            "tx_is_fraud": when(
                tx_time < midnight(TRAINING_CUTOFF), col("tx_is_fraud")
            ).otherwise(1),
        }
    )
    original_features_df, perturbed_features_df = (
        build_feature_table(df, TRAINING_CUTOFF)
        .where(tx_time < end_time)
        .select(F.abs("tx_id"), *FEATURES)
        for df in (original_df, perturbed_df)
    )
    assert_same_rows(original_features_df, perturbed_features_df)


def test_training_without_fraud_labels_yields_no_op_models(spark, tmp_path):
    payments_df = transactions(
        spark,
        [
            payment(1),
            payment(
                2, tx_datetime=timestamp_at(days=300), tx_is_fraud=1, tx_amount=3e38
            ),
        ],
    )
    run = training.train_and_score(
        payments_df,
        TRAINING_CUTOFF,
        ModelRegistry(spark, str(tmp_path)),
        str(tmp_path / "run"),
    )
    assert_same_rows(
        run.decisions.select("tx_id", "score", "blocked"), [(2, 0.0, False)]
    )
    registry = ModelRegistry(spark, str(tmp_path))
    training.retrain_and_release(payments_df, TRAINING_CUTOFF, registry)
    assert registry.released_version() is None
    assert_same_rows(predict_scenarios(payments_df, TRAINING_CUTOFF), [(2, None)])
    assert scorecards.fit_weights(
        payments_df.where("tx_id = 1")
    ) == scorecards.ScorecardFit(n_rows=1, n_fraud=0)


def test_multi_pass_scorecard_ranking_matches_single_pass(
    spark, awkward_dir, monkeypatch
):
    single_pass_rows = collect_rows(models.compare_stored_models(spark, awkward_dir))
    monkeypatch.setattr(scorecards, "MODELS_PER_PASS", 4)
    assert_same_rows(models.compare_stored_models(spark, awkward_dir), single_pass_rows)


def test_registry_never_overwrites_versions_and_supports_rollback(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.released_version() is None
    first_version = registry.save(UNTRAINED, "model")
    second_version = registry.save(UNTRAINED, "model")
    assert (
        registry.versions()
        == [first_version, second_version]
        == ["model-v1", "model-v2"]
    )
    for version in (second_version, first_version):
        registry.release(version)
        assert registry.released_version() == version
    with pytest.raises(LookupError):
        registry.release("model-v3")


def test_service_responds_exactly_once_and_matches_batch_scores(
    spark, data_root, tmp_path
):
    payments_df = read_transactions(spark, str(data_root / "sf0.001")).drop(
        "source_file"
    )
    is_initial_load = (col("tx_datetime") < midnight(dt.date(2023, 12, 10))).eqNullSafe(
        True
    )
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    service = AntifraudService(
        spark, str(tmp_path / "service"), registry, period="month"
    )

    def ingest_batch(batch_df):
        batch_df.write.parquet(str(tmp_path / "feed"), mode="append")
        service.start(
            transaction_feed(spark, str(tmp_path / "feed"))
        ).awaitTermination()

    ingest_batch(payments_df.where(is_initial_load))
    version = training.retrain_and_release(
        service.transactions.read(), TRAINING_CUTOFF, registry
    )
    with interrupted(SnapshotTable, "merge", after_it=True):
        ingest_batch(
            payments_df.unionByName(
                payments_df.withColumn("tx_is_fraud", lit(None).cast("tinyint"))
            )
        )
    with interrupted(TemporaryFolder, "remove", after_it=True):
        ingest_batch(payments_df.limit(0))
    logged_verdicts = collect_rows(service.verdicts())
    ingest_batch(payments_df.limit(0))
    assert_same_rows(service.verdicts(), logged_verdicts)

    responses_df = service.answers()
    requests_df = payments_df.select(*REQUEST_COLUMNS).distinct()
    assert_same_rows(responses_df.select(*REQUEST_COLUMNS), requests_df)
    features_df = with_features(
        requests_df.where(is_scorable()),
        confirmed=payments_df.where(is_scorable()).distinct(),
    )
    batch_decisions_df = registry.load(version).decide(
        features_df.where(~is_initial_load)
    )
    columns = ["tx_id", "score", "blocked"]
    assert_same_rows(
        responses_df.where(col("model_version") == version).select(columns),
        batch_decisions_df.select(columns),
    )
    assert responses_df.where("status != 'scored' AND blocked").isEmpty()
    assert (
        service.throughput().agg(F.sum("n_answers")).first()[0] == responses_df.count()
    )

    service.start_publishing().awaitTermination()
    expected_df = (
        service.verdicts()
        .groupBy("tx_id")
        .agg(F.max("verdict_id"), count_distinct("verdict_id"))
    )
    assert_same_rows(
        service.published().select("tx_id", "verdict_id", "n_verdicts"), expected_df
    )
    assert service.report_latency().where("mean_decision_ms > 0").agg(
        F.sum("n_verdicts")
    ).first()[0] == len(logged_verdicts)


def test_micro_batch_row_metrics_are_independent_of_history_size(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.release(registry.save(UNTRAINED, "model"))

    def measure_batch_metrics(payments_per_day: int) -> RowMetrics:
        feed_dir = tmp_path / f"feed{payments_per_day}"
        service = AntifraudService(
            spark,
            str(tmp_path / f"service{payments_per_day}"),
            registry,
            period="month",
        )

        def ingest_batch(file_name: str, timestamps: list[dt.datetime]) -> None:
            write_parquet(
                feed_dir / file_name,
                [payment(1, tx_datetime=timestamp) for timestamp in timestamps],
                TRANSACTION_SCHEMA,
            )
            service.start(transaction_feed(spark, str(feed_dir))).awaitTermination()

        ingest_batch(
            "history.parquet",
            [
                timestamp_at(days=day, minutes=n)
                for day in range(30)
                for n in range(payments_per_day)
            ],
        )
        return measure_row_metrics(
            spark,
            lambda: ingest_batch(
                "batch.parquet", [timestamp_at(days=35, minutes=n) for n in range(5)]
            ),
        )

    assert measure_batch_metrics(1) == measure_batch_metrics(100)
