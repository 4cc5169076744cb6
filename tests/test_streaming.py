"""Tests for streaming jobs with out-of-order input and failures between writing and committing a batch."""

import datetime as dt
import os
import random
from pathlib import Path

import pytest

from cardsieve.operators import joins
from cardsieve.schema import SCORECARD_SCHEMA, TRANSACTION_SCHEMA, VERDICT_SCHEMA
from cardsieve.sources.feeds import transaction_feed, verdict_feed
from cardsieve.sources.journal import Journal
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.streaming import (
    burst_alerts,
    decision_monitor,
    intake,
    load_monitor,
    publishing,
    scoring,
)
from tests.builders import (
    NAN,
    START,
    timestamp_at,
    payment,
    make_verdict,
    write_parquet,
)
from tests.compare import assert_same_rows
from tests.interruptions import interrupted


class Feed:
    """A source directory that tests write Parquet files to."""

    def __init__(self, folder: Path, schema) -> None:
        folder.mkdir()
        self.folder, self.schema = folder, schema

    def deliver(self, *rows: dict) -> Path:
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        write_parquet(path, rows, self.schema)
        return path


@pytest.fixture
def payments(tmp_path) -> Feed:
    return Feed(tmp_path / "payments", TRANSACTION_SCHEMA)


@pytest.fixture
def verdicts(tmp_path) -> Feed:
    return Feed(tmp_path / "verdicts", VERDICT_SCHEMA)


@pytest.fixture
def payment_stream(spark, payments):
    return transaction_feed(spark, str(payments.folder), files_per_batch=1)


@pytest.fixture
def verdict_stream(spark, verdicts):
    return verdict_feed(spark, str(verdicts.folder), files_per_batch=1)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


def test_clean_feed_stores_each_valid_row_exactly_once(
    spark, payments, payment_stream, root
):
    valid_rows = [
        payment(1),
        payment(None, tx_datetime=None),
        payment(2, tx_amount=NAN),
    ]
    payments.deliver(
        *valid_rows, *valid_rows, payment(3, customer_id=-1), payment(4, tx_amount=None)
    )
    with interrupted(Journal, "append_unseen", after_it=True):
        intake.clean_feed(payment_stream, root).awaitTermination()
    payments.deliver(payment(5, tx_datetime=timestamp_at(days=400)))
    intake.clean_feed(payment_stream, root).awaitTermination()
    late_file = payments.deliver(*valid_rows, payment(1, tx_amount=11.0))
    os.utime(late_file, (0, START.timestamp()))
    intake.clean_feed(payment_stream, root).awaitTermination()

    stored_df = intake.read_cleaned_feed(spark, root).select("tx_id", "tx_amount")
    assert_same_rows(
        stored_df, [(1, 10.0), (1, 11.0), (None, 10.0), (2, NAN), (5, 10.0)]
    )
    assert spark.read.parquet(root).count() == 5


def test_restart_rejects_changed_partition_period(payment_stream, root):
    intake.clean_feed(payment_stream, root, period="day").awaitTermination()
    with pytest.raises(ValueError, match="cannot go on"):
        intake.clean_feed(payment_stream, root, period="month")


def test_job_rejects_existing_tables_without_checkpoint(payment_stream, root):
    write_parquet(
        Path(root, "slice=2023-03-01/batch=0/part-0.parquet"),
        [payment(1)],
        TRANSACTION_SCHEMA,
    )
    with pytest.raises(FileExistsError, match="no checkpoint"):
        intake.clean_feed(payment_stream, root)


def test_running_query_loads_newly_released_scorecard(
    spark, tmp_path, payments, payment_stream, root
):
    def make_scorecard(model_id, released_at, threshold):
        return dict(
            zip(
                SCORECARD_SCHEMA.names,
                (model_id, released_at, 0.0, 0.0, 0.0, 0.0, threshold),
            )
        )

    scorecards = Feed(tmp_path / "scorecards", SCORECARD_SCHEMA)
    scorecards.deliver(make_scorecard(1, START, 0.5))
    payments.deliver(payment(1, tx_datetime=timestamp_at(microseconds=-1)), payment(2))
    query = scoring.score_feed(
        payment_stream, str(scorecards.folder), root, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        scorecards.deliver(make_scorecard(2, timestamp_at(days=50), 0.6))
        payments.deliver(
            payment(2, terminal_id=9),
            payment(3, tx_datetime=timestamp_at(days=49)),
            payment(4, tx_datetime=timestamp_at(days=900)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        scoring.read_decisions(spark, root).select(
            "tx_id", "model_id", "score", "blocked"
        ),
        [
            (1, None, None, False),
            (2, 1, 0.5, True),
            (3, 1, 0.5, True),
            (4, 2, 0.5, False),
        ],
    )


def test_older_verdict_does_not_overwrite_newer_verdict(
    spark, verdicts, verdict_stream, root
):
    verdicts.deliver(
        make_verdict(5, 1, blocked=True),
        make_verdict(6, 2, blocked=True),
        make_verdict(7, None),
    )
    with interrupted(SnapshotTable, "merge", after_it=True):
        publishing.publish_verdicts(verdict_stream, root).awaitTermination()
    verdicts.deliver(
        make_verdict(5, 1, blocked=True),
        make_verdict(4, 1),
        make_verdict(8, 2, blocked=None, score=None),
    )
    publishing.publish_verdicts(verdict_stream, root).awaitTermination()

    result_df = publishing.read_published_verdicts(spark, root).select(
        "tx_id", "verdict_id", "blocked", "n_verdicts"
    )
    assert_same_rows(result_df, [(1, 5, True, 2), (2, 8, None, 2)])


def test_peak_per_second_count_accumulates_across_batches(
    spark, payments, payment_stream, root
):
    def run_monitor():
        load_monitor.monitor_load(payment_stream, root).awaitTermination()

    payments.deliver(
        *[payment(1)] * 300,
        *[payment(2, tx_datetime=timestamp_at(days=90))] * 400,
        payment(3, tx_datetime=None),
    )
    with interrupted(SnapshotTable, "merge", after_it=True):
        run_monitor()
    payments.deliver(
        *[payment(4, tx_datetime=timestamp_at(seconds=0.999))] * 101,
        payment(5, tx_datetime=timestamp_at(seconds=3599.9)),
    )
    run_monitor()

    assert_same_rows(
        load_monitor.read_hourly_load(spark, root),
        [
            (START, 402, 402 / 3600, 401, True),
            (timestamp_at(days=90), 400, 400 / 3600, 400, False),
        ],
    )


def test_payments_join_verdicts_in_any_arrival_order(
    spark, payments, verdicts, payment_stream, verdict_stream, root
):
    def run_monitor():
        decision_monitor.monitor_decisions(
            payment_stream, verdict_stream, root
        ).awaitTermination()

    before_midnight = payment(1, tx_datetime=timestamp_at(minutes=-30), tx_is_fraud=1)
    at_cutoff = make_verdict(1, 1, received_at=timestamp_at(minutes=30))
    past_cutoff = make_verdict(2, 1, received_at=timestamp_at(minutes=30.001))
    verdicts.deliver(at_cutoff, past_cutoff)
    payments.deliver(payment(2), payment(2, tx_amount=11.0))
    with interrupted(SnapshotTable, "merge"):
        run_monitor()
    verdicts.deliver(
        at_cutoff,
        make_verdict(3, 2, blocked=True),
        make_verdict(4, 2),
        make_verdict(5, 2, blocked=None),
    )
    payments.deliver(before_midnight, payment(2))
    run_monitor()

    assert_same_rows(
        decision_monitor.read_daily_outcomes(spark, root),
        [
            (dt.date(2023, 2, 28), "v1", 0, 0, 1, 0, 10.0),
            (START.date(), "v1", 0, 2, 0, 2, 0.0),
        ],
    )


def test_late_row_updates_multi_day_burst_without_rewriting_other_partitions(
    spark, payments, payment_stream, root
):
    def process_payments_at(*minutes):
        payments.deliver(
            *[
                payment(None, tx_datetime=timestamp_at(minutes=minute))
                for minute in minutes
            ]
        )
        burst_alerts.alert_on_bursts(payment_stream, root).awaitTermination()
        return burst_alerts.read_burst_alerts(spark, root)

    day = 1440
    before_df = process_payments_at(
        *range(0, 3 * day, 10), 9 * day - 1, 9 * day, 9 * day + 1
    )
    after_df = process_payments_at(1.5 * day + 1)
    assert_same_rows(after_df.select("n_rows"), [(433,), (3,)])
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "slice=2023-03-09_2023-03-10" in unchanged_file


def test_late_row_merges_two_bursts_across_midnight(
    spark, payments, payment_stream, root
):
    def make_payments_at(*minutes):
        return [
            payment(None, tx_datetime=timestamp_at(minutes=minute))
            for minute in minutes
        ]

    def run_alert_job():
        burst_alerts.alert_on_bursts(payment_stream, root).awaitTermination()
        return burst_alerts.read_burst_alerts(spark, root)

    payments.deliver(*make_payments_at(-12, -11, -10, 10, 11, 12, 22.001))
    with interrupted(SnapshotTable, "replace", after_it=True):
        run_alert_job()
    assert_same_rows(run_alert_job().select("n_rows"), [(3,), (3,)])

    payments.deliver(*make_payments_at(0, 10))
    assert_same_rows(
        run_alert_job(),
        [(1, timestamp_at(minutes=-12), timestamp_at(minutes=12), 7, 70.0)],
    )
    payments.deliver(*make_payments_at(15))
    assert_same_rows(
        run_alert_job(),
        [(1, timestamp_at(minutes=-12), timestamp_at(minutes=22.001), 9, 90.0)],
    )


@pytest.mark.parametrize(("min_rows", "broadcast_limit"), [(1, 0), (3, 25), (5, 1_000)])
def test_bursts_match_brute_force_in_any_arrival_order(
    spark, payments, payment_stream, root, monkeypatch, min_rows, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    rng = random.Random(min_rows)
    events = [
        (
            rng.randrange(4),
            timestamp_at(days=rng.randrange(3), minutes=5 * rng.randrange(-14, 14)),
        )
        for _ in range(160)
    ]
    rows = [
        payment(tx_id, customer_id=customer, tx_datetime=time)
        for tx_id, (customer, time) in enumerate(events)
    ]
    for batch in (rows[:80], rows[70:150], rows[150:158], rows[158:]):
        payments.deliver(*batch)
    burst_alerts.alert_on_bursts(
        payment_stream, root, min_rows=min_rows
    ).awaitTermination()

    sessions = []
    for customer, time in sorted(events):
        if (
            not sessions
            or sessions[-1][0] != customer
            or time - sessions[-1][1][-1] > dt.timedelta(minutes=10)
        ):
            sessions.append((customer, []))
        sessions[-1][1].append(time)
    expected = [
        (customer, times[0], times[-1], len(times), 10.0 * len(times))
        for customer, times in sessions
        if len(times) >= min_rows
    ]
    assert_same_rows(burst_alerts.read_burst_alerts(spark, root), expected)
