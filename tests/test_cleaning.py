"""Tests for the cleaning stages and their audit against hand-calculated results."""

import pytest
from pyspark.sql.functions import col

from cardsieve.functions.rules import RULES, CleaningRule
from cardsieve.operators import audit, cleaning
from cardsieve.operators.parsing import parse_lines
from cardsieve.plans.cleaning import clean_loaded_transactions
from cardsieve.schema import LABEL_COLUMNS, LOADED_SCHEMA
from cardsieve.sources.tables import read_parquet, read_transactions, replace_partitions
from tests.builders import INF, NAN, lines_of, payment, transactions, write_parquet
from tests.compare import assert_same_rows, collect_rows
from tests.sample_file import HEADER, SAMPLE_FUNNEL, SAMPLE_KEPT_IDS, SAMPLE_LINES


@pytest.fixture
def sample_rows(spark):
    return parse_lines(lines_of(spark, {"a.txt": SAMPLE_LINES})).drop(
        "line_no", "line_text"
    )


def collect_tx_ids(df):
    return sorted(tx_id for (tx_id,) in collect_rows(df.select("tx_id")))


def test_clean_keeps_customer_zero_nan_amounts_and_nulls_in_other_columns(sample_rows):
    assert collect_tx_ids(cleaning.clean(sample_rows)) == SAMPLE_KEPT_IDS


def test_clean_is_idempotent_and_independent_of_partitioning(sample_rows):
    cleaned_df = cleaning.clean(sample_rows)
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)
    assert_same_rows(cleaning.clean(sample_rows.repartition(5)), cleaned_df)


def test_single_pass_funnel_matches_sequential_stage_counts(sample_rows):
    stage_counts = [sample_rows.count()]
    df = sample_rows
    for stage in (
        cleaning.drop_full_duplicates,
        cleaning.keep_trusted_customers,
        cleaning.keep_positive_amounts,
    ):
        df = stage(df)
        stage_counts.append(df.count())
    assert stage_counts == list(SAMPLE_FUNNEL.values())
    assert_same_rows(
        audit.compute_funnel(audit.count_row_occurrences(sample_rows)),
        [("a.txt", *stage_counts)],
    )


def test_identical_files_are_cleaned_independently_without_double_counting(spark):
    lines_df = lines_of(
        spark, {"a.txt": SAMPLE_LINES, "b.txt": SAMPLE_LINES, "c.txt": [HEADER]}
    )
    assert_same_rows(
        audit.grand_totals(
            audit.compute_funnel(audit.count_parsed_row_occurrences(lines_df))
        ),
        [(3, 34, 4, 8, 8, 20, 14, 2000 / 34)],
    )


def test_funnel_supports_additional_rules(sample_rows):
    rules = (
        *RULES,
        CleaningRule("no_time", "after_time", lambda: col("tx_datetime").isNotNull()),
    )
    report_df = audit.build_stage_report(
        audit.compute_funnel(audit.count_row_occurrences(sample_rows), rules), rules
    )
    assert_same_rows(
        report_df.filter("stage_no = 4"), [("a.txt", 4, "no_time", 7, 6, 1)]
    )


def test_quarantined_and_valid_counts_sum_to_input_count(spark):
    quarantined_df = audit.removed_lines(lines_of(spark, {"a.txt": SAMPLE_LINES}))
    assert (
        quarantined_df.count()
        == SAMPLE_FUNNEL["rows_in"] - SAMPLE_FUNNEL["after_amount"]
    )
    assert_same_rows(
        quarantined_df.filter("stage = 'full_duplicates'").select(
            "line_no", "duplicate_of"
        ),
        [(30, 20), (50, 40)],
    )


def test_drops_all_label_conflicts_and_preserves_other_labels(sample_rows):
    result_df = cleaning.drop_label_conflicts(cleaning.clean(sample_rows))
    assert_same_rows(
        result_df.select("tx_id", "tx_is_fraud"),
        [(0, 0), (3, 0), (6, 0), (8, 1), (10, 1)],
    )


def test_scenario_is_treated_as_feature_unless_listed_as_label(spark):
    df = transactions(
        spark,
        [
            payment(1),
            payment(1, tx_fraud_scenario=2),
            payment(2),
            payment(2, tx_is_fraud=None),
        ],
    )
    assert collect_tx_ids(cleaning.drop_label_conflicts(df)) == [1, 1]
    assert collect_tx_ids(cleaning.drop_label_conflicts(df, LABEL_COLUMNS)) == []


def test_canonicalization_deduplicates_and_drops_ambiguous_ids(spark):
    rows = [
        *[
            payment(1, terminal_id=None, source_file=name)
            for name in ("a.txt", "b.txt")
        ],
        *[payment(2, terminal_id=terminal) for terminal in (5, None)],
        *[payment(3, tx_amount=amount) for amount in (10.0, 0.0, NAN, INF)],
        *[payment(4, tx_amount=amount) for amount in (10.0, 11.0)],
        payment(5, tx_datetime=None),
        payment(None),
    ]
    assert collect_tx_ids(
        cleaning.get_canonical_payments(transactions(spark, rows))
    ) == [1, 3]


def test_keeps_nan_amount_in_row_group_without_positive_amounts(spark, tmp_path):
    rows = [
        payment(1, tx_amount=-1.0),
        payment(2, tx_amount=NAN),
        payment(3, tx_amount=-2.0),
    ]
    write_parquet(tmp_path / "card_tx.parquet", rows, LOADED_SCHEMA)
    assert collect_tx_ids(cleaning.clean(read_transactions(spark, str(tmp_path)))) == [
        2
    ]


def test_rerun_overwrites_table_and_single_partition_can_be_replaced(spark, tmp_path):
    output_path = str(tmp_path / "clean")
    for file_names in (["old.txt", "a.txt"], ["a.txt", "b.txt"]):
        write_parquet(
            tmp_path / "card_tx.parquet",
            [payment(1, source_file=name) for name in file_names],
            LOADED_SCHEMA,
        )
        clean_loaded_transactions(spark, str(tmp_path), output_path)
    replace_partitions(
        transactions(spark, [payment(2, source_file="b.txt")]),
        output_path,
        "source_file",
    )
    stored_df = read_parquet(spark, LOADED_SCHEMA, output_path).select(
        "source_file", "tx_id"
    )
    assert_same_rows(stored_df, [("a.txt", 1), ("b.txt", 2)])
