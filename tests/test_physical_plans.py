"""Tests for physical plan properties that job performance depends on at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from cardsieve.cli import PIPELINES
from cardsieve.operators.audit import removed_lines
from cardsieve.operators.cleaning import clean
from cardsieve.sources.tables import read_lines, read_transactions
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_plan_text(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_plan_text(df), re.MULTILINE)


def test_cleaning_filters_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    cleaned_df = clean(read_transactions(spark, sample_dir))
    assert get_plan_operators(cleaned_df)[:-1] == [
        "Scan",
        "Filter",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "GreaterThanOrEqual(customer_id,0)" in get_plan_text(cleaned_df)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("loaded_cleaning_audit", 1, 2),
        ("cleaning_totals", 1, 3),
        ("drop_label_conflicts", 1, 1),
        ("describe_columns", 1, 1),
        ("column_completeness", 1, 1),
        ("parse_errors_by_file", 1, 1),
        ("decision_scores", 2, 3),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(
    spark, sample_dir, name, scans, shuffles
):
    operators = get_plan_operators(PIPELINES[name](spark, sample_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)


def test_lines_are_split_once(spark, sample_dir):
    for name in ("cleaning_totals", "parse_errors_by_file", "unreadable_field_values"):
        assert get_plan_text(PIPELINES[name](spark, sample_dir)).count("split(") == 1


def test_unused_columns_are_pruned(spark, sample_dir):
    assert "ReadSchema: struct<tx_datetime:timestamp_ntz>" in get_plan_text(
        PIPELINES["load_profile"](spark, sample_dir)
    )
    for name in (
        "verdict_latency",
        "score_drift",
        "decision_scores",
        "verdict_coverage",
    ):
        assert "error_text" not in get_plan_text(PIPELINES[name](spark, sample_dir))


def test_sampling_reads_only_leading_lines_without_global_sort(spark, sample_dir):
    plan = get_plan_text(
        PIPELINES["sample_first_and_last_file"](spark, sample_dir, rows_per_file=10)
    )
    assert re.search(r"line_no#\d+L <= 24\b", plan)
    assert "rangepartitioning" not in plan and "SinglePartition" not in plan


def test_predicate_pushdown_skips_payments_before_verdict_log(spark, sample_dir):
    assert "GreaterThanOrEqual(tx_id," in get_plan_text(
        PIPELINES["decision_scores"](spark, sample_dir)
    )


def test_top_values_are_limited_before_shuffle(spark, sample_dir):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(PIPELINES["frequent_and_rare_values"](spark, sample_dir))
    )


def test_large_top_n_is_ranked_within_buckets_first(spark, sample_dir):
    top_values_df = PIPELINES["frequent_and_rare_values"](spark, sample_dir, top=2_000)
    assert re.search(
        r"hashpartitioning\(n_rows#\d+L, column_name#\d+, _w",
        get_plan_text(top_values_df),
    )
    assert_same_rows(
        top_values_df.filter("place <= 10"),
        PIPELINES["frequent_and_rare_values"](spark, sample_dir),
    )


def test_retained_line_text_is_filtered_out_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(removed_lines(read_lines(spark, sample_dir)))
    assert "BroadcastExchange BroadcastHashJoin Exchange" in " ".join(operators)
    assert operators[:3] == ["Scan", "Filter", "Scan"]


@pytest.mark.parametrize(
    "name",
    [
        "compare_stored_models",
        "threshold_sweep",
        "cross_file_duplicates",
        "daily_volume",
        "zero_amount_retries",
    ],
)
def test_grid_and_pairwise_pipelines_avoid_cross_joins(spark, awkward_dir, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_plan_operators(PIPELINES[name](spark, awkward_dir))
    )
