"""Tests for ML pipelines on a small synthetic dataset with injected fraud and dirty records, and on empty input."""

import datetime as dt
import math
import random
from statistics import fmean

import pytest

from cardsieve.plans import models
from cardsieve.schema import LOADED_SCHEMA
from tests.builders import INF, NAN, timestamp_at, payment, write_parquet
from tests.compare import assert_same_rows, collect_rows

OUTSIZED, STOLEN = 1, 3
FIRST_DAY, DAYS = 150, 155


@pytest.fixture(scope="module")
def settled() -> list[dict]:
    """Generate small daytime payments plus two fraud patterns: very large amounts and high-value bursts at night."""
    rng, rows = random.Random(4), []

    def add_payment(
        timestamp: dt.datetime, customer_id: int, amount: float, scenario: int
    ) -> None:
        labels = {"tx_is_fraud": int(scenario > 0), "tx_fraud_scenario": scenario}
        entity_ids = {
            "customer_id": customer_id,
            "terminal_id": rng.choice([0, 1, 2, None]),
        }
        rows.append(
            payment(
                len(rows),
                tx_datetime=timestamp,
                tx_amount=amount,
                **entity_ids,
                **labels,
            )
        )

    for day in range(FIRST_DAY, FIRST_DAY + DAYS):
        for _ in range(12):
            add_payment(
                timestamp_at(days=day, hours=rng.uniform(8, 20)),
                rng.choice([0, rng.randrange(20)]),
                rng.uniform(5, 50),
                0,
            )
        if day % 3 == 0:
            add_payment(
                timestamp_at(days=day, hours=12),
                rng.randrange(20),
                rng.uniform(50_000, 90_000),
                OUTSIZED,
            )
        if day % 7 == 0:
            for minute in range(3):
                add_payment(
                    timestamp_at(days=day, hours=2, minutes=minute),
                    day % 20,
                    rng.uniform(900, 1_500),
                    STOLEN,
                )
    unlabelled_rows = [
        payment(-n, tx_datetime=timestamp_at(days=60 * n, hours=9), tx_is_fraud=None)
        for n in range(1, 6)
    ]
    return rows + unlabelled_rows


@pytest.fixture(scope="module")
def tables(settled, tmp_path_factory) -> str:
    invalid_overrides = [{"tx_amount": amount} for amount in (NAN, INF, 0.0, None)]
    invalid_overrides += [
        {"customer_id": -1},
        {"customer_id": None},
        {"tx_datetime": None},
        {"tx_id": None},
    ]
    invalid_rows = [
        row | {"tx_id": 10**6 + row["tx_id"]} | override
        for row, override in zip(settled[::200], invalid_overrides)
    ]
    conflicting_rows = [
        payment(10**7, tx_datetime=timestamp_at(days=280), tx_is_fraud=label)
        for label in (0, 1)
    ]
    duplicate_rows = [row | {"source_file": "again.txt"} for row in settled[::50]]
    data_dir = tmp_path_factory.mktemp("planted")
    write_parquet(
        data_dir / "card_tx.parquet",
        settled + invalid_rows + conflicting_rows + duplicate_rows,
        LOADED_SCHEMA,
    )
    return str(data_dir)


def filter_since(settled: list[dict], start_date: dt.date) -> list[dict]:
    return [row for row in settled if row["tx_datetime"].date() >= start_date]


def expected_decisions(rows: list[dict]) -> list[tuple]:
    return [(row["tx_id"], row["tx_is_fraud"] == 1) for row in rows]


def test_classifier_blocks_exactly_the_injected_fraud(spark, tables, settled):
    decisions_df = models.train_fraud_classifier(spark, tables)
    assert_same_rows(
        decisions_df.select("tx_id", "blocked"),
        expected_decisions(filter_since(settled, models.TRAINING_CUTOFF)),
    )


def test_classifier_detects_compromised_terminal_by_volume_months_after_last_label(
    spark, tmp_path
):
    rows = []
    for day in range(FIRST_DAY, FIRST_DAY + DAYS + 30):
        for terminal_id in range(1, 12):
            is_compromised = day % 10 < 3 and terminal_id == 1 + day // 10 % 11
            labels = {
                "tx_is_fraud": int(is_compromised),
                "tx_fraud_scenario": 2 * is_compromised,
            }
            for minute in range(20 if is_compromised else 1):
                entity_ids = {"customer_id": len(rows), "terminal_id": terminal_id}
                rows.append(
                    payment(
                        len(rows),
                        tx_datetime=timestamp_at(days=day, hours=12, minutes=minute),
                        **entity_ids,
                        **labels,
                    )
                )
    write_parquet(tmp_path / "card_tx.parquet", rows, LOADED_SCHEMA)

    blocked_by_tx_id = dict(
        collect_rows(
            models.train_fraud_classifier(spark, str(tmp_path)).select(
                "tx_id", "blocked"
            )
        )
    )
    holdout_rows = filter_since(rows, dt.date(2023, 12, 1))
    assert (
        fmean(
            blocked_by_tx_id[row["tx_id"]] for row in holdout_rows if row["tx_is_fraud"]
        )
        >= 0.6
    )
    assert (
        fmean(
            blocked_by_tx_id[row["tx_id"]]
            for row in holdout_rows
            if not row["tx_is_fraud"]
        )
        <= 0.02
    )


def test_backtest_blocks_nothing_until_training_data_is_available(
    spark, tables, settled
):
    decisions_df = models.monthly_retrain_backtest(
        spark, tables, start=dt.date(2023, 1, 1)
    )
    assert decisions_df.filter("score BETWEEN 0 AND 1").count() == len(settled)
    cold_start_df = decisions_df.filter("tx_month <= '2023-07-01'").select(
        "n_training", "blocked"
    )
    assert_same_rows(cold_start_df.distinct(), [(0, False)])
    post_training_df = decisions_df.filter("tx_month >= '2023-10-01'").select(
        "tx_id", "blocked"
    )
    assert_same_rows(
        post_training_df,
        expected_decisions(filter_since(settled, dt.date(2023, 10, 1))),
    )


def test_tuning_releases_model_with_perfect_f1(spark, tables):
    trials_df = models.tune_fraud_classifier(spark, tables)
    assert_same_rows(
        trials_df.filter("released").select("f1", "accepted"), [(1.0, True)]
    )


def test_injected_scenarios_are_classified_correctly(spark, tables, settled):
    fraud_rows = [
        row
        for row in filter_since(settled, models.TRAINING_CUTOFF)
        if row["tx_is_fraud"]
    ]
    expected = [(row["tx_id"], row["tx_fraud_scenario"]) for row in fraud_rows]
    assert_same_rows(models.classify_fraud_scenario(spark, tables), expected)


def test_flagged_anomalies_are_mostly_injected_fraud(spark, tables, settled):
    flagged_rows = collect_rows(
        models.unusual_transaction_scores(spark, tables)
        .filter("for_review")
        .select("tx_id", "for_review")
    )
    assert len(flagged_rows) == math.ceil(len(settled) / 50)
    assert len(set(flagged_rows) & set(expected_decisions(settled))) >= 0.9 * len(
        flagged_rows
    )


def test_scorecard_learns_positive_amount_and_night_weights(spark, tables, settled):
    labels = [row["tx_is_fraud"] for row in settled if row["tx_is_fraud"] is not None]
    fit = models.fit_scorecard(spark, tables).first()
    assert (fit.n_rows, fit.n_fraud) == (len(labels), sum(labels))
    assert fit.w_amount > 0 and fit.w_night > 0 and fit.loss < 0.01


@pytest.mark.parametrize(
    "plan",
    [
        models.payment_features,
        models.feature_drift,
        models.train_fraud_classifier,
        models.monthly_retrain_backtest,
        models.classify_fraud_scenario,
        models.unusual_transaction_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert_same_rows(plan(spark, empty_dir), [])


def test_empty_input_produces_no_model(spark, empty_dir):
    assert_same_rows(models.fit_scorecard(spark, empty_dir), [(0, 0, *[None] * 5)])
    assert models.tune_fraud_classifier(spark, empty_dir).filter("released").isEmpty()
