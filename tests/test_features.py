"""Tests for features and feature drift against a brute-force reference implementation."""

import datetime as dt
import math
import random
from statistics import fmean

import pytest

from cardsieve.models.drift import monthly_feature_drift
from cardsieve.models.features import FEATURES, build_feature_table
from tests.builders import NAN, timestamp_at, payment, transactions
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def history() -> list[dict]:
    rng = random.Random(2)
    days = [0, 22, 29, 30, 31, 45, 60, 61, 90]
    seconds = [0, 7, 500, 40_000]
    return [
        payment(
            tx_id,
            tx_datetime=timestamp_at(
                days=rng.choice(days), seconds=rng.choice(seconds)
            ),
            customer_id=rng.choice([0, 0, 0, 1, 2, 3]),
            terminal_id=rng.choice([0, 1, 2, None]),
            tx_amount=rng.randrange(1, 10**4) * rng.choice([2.0**-10, 0.25, 16.0]),
            tx_is_fraud=rng.choice([0, 0, 1, 1, None]),
        )
        for tx_id in range(200)
    ]


@pytest.fixture(scope="module")
def features(spark, history):
    invalid_rows = [
        payment(-1, tx_amount=NAN),
        payment(-2, tx_datetime=None),
        payment(-3),
        payment(-3, tx_amount=1.0),
    ]
    return build_feature_table(
        transactions(spark, history + history[:9] + invalid_rows)
    )


def level(value: float, max_level: int) -> int:
    return min(max(math.floor(value), 0), max_level)


def expected_feature_levels(row: dict, history: list[dict]) -> list[int]:
    tx_time = row["tx_datetime"]
    log_amount = math.log2(row["tx_amount"])
    customer_history = [
        tx
        for tx in history
        if tx["customer_id"] == row["customer_id"] and tx["tx_datetime"] < tx_time
    ]
    ages_and_amounts = [
        ((tx_time - tx["tx_datetime"]).total_seconds(), tx["tx_amount"])
        for tx in customer_history
    ]
    recent_amounts = [amount for age, amount in ages_and_amounts if age <= 86_400]
    previous_day = tx_time.date() - dt.timedelta(1)
    week_start = previous_day - dt.timedelta(previous_day.weekday())
    baseline_amounts = [
        tx["tx_amount"]
        for tx in customer_history
        if 1 <= (week_start - tx["tx_datetime"].date()).days <= 56
    ]
    terminal_dates = [
        tx["tx_datetime"].date()
        for tx in history
        if tx["terminal_id"] == row["terminal_id"] is not None
    ]
    volume_ratio = terminal_dates.count(previous_day) / (
        sum(1 <= (week_start - day).days <= 7 for day in terminal_dates) / 7 + 1
    )

    month_start = tx_time.date().replace(day=1)
    labeled_payments = [
        tx
        for tx in history
        if tx["terminal_id"] is not None and tx["terminal_id"] == row["terminal_id"]
        if tx["tx_is_fraud"] is not None
        and 1 <= (month_start - tx["tx_datetime"].date()).days <= 10
    ]
    fraud_customer_ids = [
        tx["customer_id"] for tx in labeled_payments if tx["tx_is_fraud"]
    ]
    fraud_level = (
        level(4 * len(fraud_customer_ids) / len(labeled_payments), 4)
        if labeled_payments
        else 0
    )
    return [
        level(2 * log_amount, 63),
        int(tx_time.hour < 6),
        (
            level(2 * (log_amount - math.log2(fmean(baseline_amounts))), 10)
            if baseline_amounts
            else 0
        ),
        (
            level(math.log2(fmean(recent_amounts) / fmean(baseline_amounts)), 3)
            if baseline_amounts and recent_amounts
            else 0
        ),
        (
            level(math.log(15_000 / min(ages_and_amounts)[0], 5), 4)
            if ages_and_amounts
            else 0
        ),
        level(math.log2(1 + len(recent_amounts)), 4),
        level(math.log2(1 + len(baseline_amounts)), 7),
        fraud_level,
        int(fraud_level > 0 and len(set(fraud_customer_ids)) > 1),
        level(tx_time.day / 6, 4) if fraud_level else 0,
        level(math.log2(volume_ratio), 3) if volume_ratio else 0,
    ]


def test_feature_levels_match_reference_implementation(history, features):
    assert_same_rows(
        features.select("tx_id", *FEATURES),
        [(row["tx_id"], *expected_feature_levels(row, history)) for row in history],
    )


def test_recent_outlier_does_not_distort_baseline_amount(spark):
    rows = [payment(1), payment(2, tx_datetime=timestamp_at(days=20), tx_amount=1e18)]
    rows.append(
        payment(3, tx_datetime=timestamp_at(days=20, hours=1), tx_amount=1_000.0)
    )
    assert (
        build_feature_table(transactions(spark, rows))
        .filter("tx_id = 3")
        .first()
        .over_usual_level
        == 10
    )


def test_drift_compares_each_month_with_training_period(history, features):
    def get_monthly_levels(month: int) -> dict[str, tuple[int, ...]]:
        rows = [
            expected_feature_levels(row, history)
            for row in history
            if row["tx_datetime"].month == month
        ]
        return dict(zip(FEATURES, zip(*rows)))

    def compute_expected_drift(feature: str, month: int) -> tuple:
        current = get_monthly_levels(month)[feature]
        training = get_monthly_levels(3)[feature]
        bins = range(max(current + training) + 1)
        proportions = [
            [(sample.count(n) + 1) / (len(sample) + len(bins)) for n in bins]
            for sample in (current, training)
        ]
        psi = sum((a - b) * math.log(a / b) for a, b in zip(*proportions))
        return (
            feature,
            dt.date(2023, month, 1),
            len(current),
            fmean(current),
            fmean(training),
            psi,
        )

    expected = [
        compute_expected_drift(feature, month)
        for feature in FEATURES
        for month in (4, 5)
    ]
    assert_same_rows(monthly_feature_drift(features, dt.date(2023, 4, 1)), expected)


def test_psi_is_null_without_training_data(features):
    drift_df = monthly_feature_drift(features, dt.date(2000, 1, 1))
    assert_same_rows(drift_df.select("psi"), [(None,)] * (3 * len(FEATURES)))
