"""Tests that feature shuffle volume and storage scale linearly with the number of payments."""

import pytest

from cardsieve import session
from cardsieve.jobs import training
from cardsieve.models import totals
from cardsieve.models.drift import monthly_feature_drift
from cardsieve.models.features import build_feature_table
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.scenarios import predict_scenarios
from cardsieve.operators.cleaning import (
    get_canonical_payments,
    get_canonical_payments_from_stored,
)
from cardsieve.sources.scratch import materialize
from tests.builders import timestamp_at, payment, transactions
from tests.compare import assert_same_rows
from tests.traffic import (
    measure_shuffle_bytes,
    measure_max_shuffle_rows,
    measure_rows_per_task,
)

N_PAYMENTS = 2_000
CUTOFF = timestamp_at(days=45).date()
PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def sparse(spark):
    """Return payments with unique customer and terminal IDs, so aggregation cannot reduce the row count."""
    rows = [
        payment(
            n,
            customer_id=n,
            terminal_id=n,
            tx_datetime=timestamp_at(days=n % 90, seconds=7 * n),
            tx_amount=1.0 + n,
        )
        for n in range(N_PAYMENTS)
    ]
    return materialize(transactions(spark, rows).coalesce(1), "sparse")


def test_feature_build_avoids_row_explosion(spark, sparse):
    assert (
        measure_max_shuffle_rows(spark, lambda: build_feature_table(sparse))
        <= 2 * N_PAYMENTS
    )


def test_each_payment_adds_one_customer_and_one_terminal_aggregate(sparse):
    assert totals.customer_totals(sparse).count() == N_PAYMENTS
    assert (
        totals.terminal_totals(sparse, confirmed=sparse.limit(0)).count() == N_PAYMENTS
    )


def test_canonicalizing_stored_table_returns_same_rows_with_less_shuffle(spark, sparse):
    duplicates_df = sparse.filter("tx_id < 5")
    conflicts_df = transactions(spark, [payment(7), payment(None)])
    df = materialize(
        sparse.unionByName(duplicates_df).unionByName(conflicts_df).coalesce(1),
        "repeating",
    )
    assert_same_rows(get_canonical_payments_from_stored(df), get_canonical_payments(df))
    assert (
        measure_shuffle_bytes(spark, get_canonical_payments_from_stored(df).collect)
        < measure_shuffle_bytes(spark, get_canonical_payments(df).collect) / 2
    )


def test_task_count_scales_with_input_and_session_config_is_preserved(
    spark, sparse, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", N_PAYMENTS // 10)
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.session_settings(spark, low_parallelism_conf):
        original_conf = spark.conf.getAll
        assert (
            measure_rows_per_task(spark, lambda: build_feature_table(sparse))
            <= 3 * session.ROWS_PER_TASK
        )
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "own, used",
    [("64MB", "8m"), ("1g", "8m"), ("67108864b", "8m"), ("16k", "16k"), ("99", "99")],
)
def test_bounded_tasks_temporarily_uses_smaller_partition_size(spark, own, used):
    with session.session_settings(spark, {PARTITION_SIZE_KEY: own}):
        with session.bounded_tasks(spark, N_PAYMENTS):
            assert spark.conf.get(PARTITION_SIZE_KEY) == used
        assert spark.conf.get(PARTITION_SIZE_KEY) == own


@pytest.fixture
def large_tasks(spark, monkeypatch):
    """Configure an advisory partition size large enough to fit all payments in one task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", N_PAYMENTS // 10)
    monkeypatch.setitem(session._TASK_SIZES, PARTITION_SIZE_KEY, "1k")
    settings = {
        PARTITION_SIZE_KEY: "1g",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session.session_settings(spark, settings):
        yield


def test_tuning_limits_rows_per_task(spark, sparse, large_tasks, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    search_space = training.SEARCH_SPACE[:1]
    n_rows = measure_rows_per_task(
        spark,
        lambda: training.tune(sparse, CUTOFF, registry, str(tmp_path), search_space),
    )
    assert n_rows <= 3 * session.ROWS_PER_TASK


def test_scenario_prediction_limits_rows_per_task(spark, sparse, large_tasks):
    assert (
        measure_rows_per_task(
            spark, lambda: predict_scenarios(sparse, CUTOFF).collect()
        )
        <= 3 * session.ROWS_PER_TASK
    )


def test_drift_computation_limits_rows_per_task(spark, sparse, large_tasks):
    n_rows = measure_rows_per_task(
        spark,
        lambda: monthly_feature_drift(build_feature_table(sparse), CUTOFF).collect(),
    )
    assert n_rows <= 3 * session.ROWS_PER_TASK


def test_feature_build_limits_rows_per_task_without_changing_output(
    spark, sparse, request
):
    expected_df = build_feature_table(sparse)
    results = []
    request.getfixturevalue("large_tasks")
    assert (
        measure_rows_per_task(
            spark, lambda: results.append(build_feature_table(sparse))
        )
        <= 3 * session.ROWS_PER_TASK
    )
    assert_same_rows(results[0], expected_df)
