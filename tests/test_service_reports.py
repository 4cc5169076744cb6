"""Tests for backlog, calibration and compromised terminal reports on edge cases missing from the sample data."""

import math
import random
from collections import Counter

import pytest

from cardsieve.operators import calibration, terminals, timeline
from tests.builders import timestamp_at, payment, transactions
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_daily_backlog_matches_per_second_queue_simulation(spark):
    rng = random.Random(1)
    arrivals = Counter(
        rng.choice([-40, -3, 0, 7, 86_390, 86_405]) + rng.randrange(3)
        for _ in range(400)
    )
    expected = []
    for capacity in (1, 3, 100):
        backlog, samples_by_day = 0, {}
        for second in range(min(arrivals), max(arrivals) + 1):
            backlog = max(backlog + arrivals[second] - capacity, 0)
            if arrivals[second]:
                samples_by_day.setdefault(
                    timestamp_at(seconds=second).date(), []
                ).append((backlog, -second, arrivals[second]))
        for day, samples in samples_by_day.items():
            peak_backlog, negated_second, _ = max(samples)
            counts = sum(n for *_, n in samples), sum(
                min(n, queue_depth) for queue_depth, _, n in samples
            )
            peak_at = timestamp_at(seconds=-negated_second) if peak_backlog else None
            expected.append(
                (
                    capacity,
                    day,
                    *counts,
                    peak_backlog,
                    peak_at,
                    math.ceil(peak_backlog / capacity),
                )
            )
    rows = [
        payment(None, tx_datetime=timestamp_at(seconds=second + 0.5))
        for second in arrivals.elements()
    ]
    assert_same_rows(
        timeline.compute_daily_backlog(transactions(spark, rows), (1, 3, 100)), expected
    )


def test_isotonic_calibration_merges_pools_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(calibration, "BLOCKS_PER_MERGE", 2)
    labels = [0, 1, 1, 0, 1, 0, 0, 0, 1]
    rows = [("v1", index / 10, label) for index, label in enumerate(labels)] + [
        ("v1", 1.5, 0),
        ("v1", None, 0),
    ]
    scored_df = spark.createDataFrame(
        rows, "model_version string, score double, n_fraud long"
    )
    calibrated_rows = (
        calibration.calibrate(scored_df, ["model_version"]).orderBy("score").collect()
    )
    assert [row.fraud_probability for row in calibrated_rows] == [
        0.0,
        *[3 / 7] * 7,
        1.0,
    ]


def test_compromise_window_gap_threshold_is_inclusive(spark):
    fraud_rows = [
        payment(
            1, tx_datetime=timestamp_at(hours=hours), tx_is_fraud=1, tx_fraud_scenario=2
        )
        for hours in (1, 3, 5, 7.001)
    ]
    unlabelled_rows = [
        payment(
            2, tx_datetime=timestamp_at(hours=hours), customer_id=2, tx_is_fraud=None
        )
        for hours in (0.9, 1, 4, 5, 6)
    ]
    first_window = (1, timestamp_at(hours=1), timestamp_at(hours=5))
    second_window = (1, timestamp_at(hours=7.001), timestamp_at(hours=7.001))
    assert_same_rows(
        terminals.find_exposed_customers(
            transactions(spark, fraud_rows + unlabelled_rows), gap_hours=2
        ),
        [
            (*first_window, 1, 3, 3, 30.0),
            (*first_window, 2, 3, 0, 0.0),
            (*second_window, 1, 1, 1, 10.0),
        ],
    )
