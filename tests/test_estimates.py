"""Tests that sketch-based estimates match exact results within their error bounds."""

import pytest

from cardsieve.plans import estimates
from tests.compare import connect_duckdb, collect_rows


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    return {"awkward": awkward_dir, "empty": empty_dir}.get(
        request.param, str(data_root / request.param)
    )


@pytest.fixture
def exact(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda query, *params: connection.execute(query, params).fetchall()


def assert_close_count(estimate: int, exact_count: int) -> None:
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def assert_rank_within_tolerance(
    values: list[float], percentile: int, n_values: int, estimate: float
) -> None:
    assert n_values == len(values) and estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (percentile / 100 + 0.002) * n_values + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (percentile / 100 - 0.002) * n_values - 1
    )


def test_key_cardinality(spark, data_dir, exact):
    rows = collect_rows(estimates.approx_key_cardinality(spark, data_dir))
    assert len(rows) == 3 * len(exact("SELECT DISTINCT source_file FROM card_tx"))
    for source_file, column, n_non_null, file_estimate, cumulative_estimate in rows:
        count_query = f"SELECT count({column}), count(DISTINCT {column}) FROM card_tx"
        ((exact_non_null, exact_distinct),) = exact(
            f"{count_query} WHERE source_file = ?", source_file
        )
        assert n_non_null == exact_non_null
        assert_close_count(file_estimate, exact_distinct)
        assert_close_count(
            cumulative_estimate,
            exact(f"{count_query} WHERE source_file <= ?", source_file)[0][1],
        )


def test_active_customers(spark, data_dir, exact):
    customers_by_day = dict(
        exact(
            """SELECT tx_datetime::DATE, list(DISTINCT customer_id) FROM card_tx
            WHERE tx_datetime IS NOT NULL AND customer_id >= 0 AND tx_amount > 0 GROUP BY ALL"""
        )
    )
    rows = collect_rows(estimates.approx_active_customers(spark, data_dir))
    n_days = (
        (max(customers_by_day) - min(customers_by_day)).days + 1
        if customers_by_day
        else 0
    )
    assert len({day for day, _, _ in rows}) == len(rows) == n_days
    for day, daily_estimate, rolling_30d_estimate in rows:
        assert_close_count(daily_estimate, len(customers_by_day.get(day, [])))
        window_ids = [
            ids
            for activity_day, ids in customers_by_day.items()
            if 0 <= (day - activity_day).days < 30
        ]
        assert_close_count(rolling_30d_estimate, len(set().union(*window_ids)))


def test_amount_quantiles(spark, data_dir, exact):
    amounts_by_file = dict(
        exact(
            "SELECT source_file, list(tx_amount) FROM card_tx WHERE isfinite(tx_amount) GROUP BY ALL"
        )
    )
    rows = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == [
        (name, p) for name in sorted(amounts_by_file) for p in (1, 25, 50, 75, 99)
    ]
    for name, *stats in rows:
        assert_rank_within_tolerance(amounts_by_file[name], *stats)


def test_latency_percentiles(spark, data_dir, exact):
    groups = exact(
        """SELECT model_version, date_trunc('month', received_at)::DATE,
            list((epoch_us(decided_at) - epoch_us(received_at)) / 1000)
        FROM (SELECT DISTINCT * FROM verdicts) WHERE decided_at >= received_at GROUP BY ALL"""
    )
    latencies = {(version, month): values for version, month, values in groups}
    rows = collect_rows(estimates.approx_latency_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == [
        (*group, p) for group in sorted(latencies) for p in (50, 95, 99)
    ]
    for version, month, *stats in rows:
        assert_rank_within_tolerance(latencies[version, month], *stats)


def test_frequent_values(spark, data_dir, exact):
    rows = collect_rows(estimates.approx_frequent_values(spark, data_dir))
    assert len({row[:3] for row in rows}) == len(rows)
    for column in ("customer_id", "terminal_id", "tx_amount"):
        counts = dict(
            exact(
                f"SELECT {column}, count(*) FROM card_tx WHERE isfinite({column}) GROUP BY ALL"
            )
        )
        total = sum(counts.values())
        frequent_values = {
            row[2] if column == "tx_amount" else row[1]: row[3:]
            for row in rows
            if row[0] == column
        }
        assert frequent_values.keys() >= {
            value for value, count in counts.items() if count >= 0.005 * total
        }
        for value, (n_values, estimate) in frequent_values.items():
            assert n_values == total
            assert counts[value] >= 0.0025 * total >= abs(estimate - counts[value])
