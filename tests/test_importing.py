"""Tests for importing text files on disk into the tables read by the plans. All test data is synthetic."""

import datetime as dt

import pytest

from cardsieve.jobs.import_files import archive_lines, load_transactions
from cardsieve.operators import joins
from cardsieve.plans import cleaning, files
from cardsieve.schema import LOADED_SCHEMA
from cardsieve.session import session_settings
from tests.builders import write_text_files
from tests.compare import assert_same_rows
from tests.sample_file import SAMPLE_LINES


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    text_files = {
        "a.txt": [*SAMPLE_LINES, "é" * 900, "", "", *SAMPLE_LINES],
        "b 100%.txt": ["#"],
        "empty.txt": [],
    }
    text_files["_late.txt"] = SAMPLE_LINES
    part_files = {"c.txt/part-0": SAMPLE_LINES[:9], "c.txt/part-1": SAMPLE_LINES[9:]}
    raw_dir = write_text_files(
        tmp_path / "raw", text_files | part_files | {"notes.md": ["junk"]}
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        archived_df = archive_lines(spark, raw_dir, str(tmp_path))

    expected_files = text_files | {"c.txt": SAMPLE_LINES}
    assert_same_rows(
        archived_df,
        [
            (name, *line)
            for name, lines in expected_files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_timestamps_load_as_utc_regardless_of_session_timezone(
    spark, tmp_path, as_on_a_cluster
):
    timestamps = [
        "2023-03-12 02:30:00",
        "2023-11-05T01:30:00Z",
        "1969-12-31 23:59:59",
        "2023-03-12 24:00:00",
    ]
    raw_dir = write_text_files(
        tmp_path / "raw", {"a.txt": [f"1,{ts}" for ts in timestamps]}
    )
    loaded_df = load_transactions(spark, raw_dir, str(tmp_path))
    assert loaded_df.schema == LOADED_SCHEMA
    expected_timestamps = [
        dt.datetime.fromisoformat(ts.removesuffix("Z")) for ts in timestamps[:3]
    ]
    assert_same_rows(loaded_df.select("tx_datetime"), zip([*expected_timestamps, None]))


def test_line_and_transaction_tables_produce_same_audit(spark, tmp_path):
    raw_dir = write_text_files(tmp_path / "raw", {"a.txt": SAMPLE_LINES})
    tables_dir = str(tmp_path / "tables")
    archive_lines(spark, raw_dir, tables_dir)
    load_transactions(spark, raw_dir, tables_dir)
    assert_same_rows(
        cleaning.loaded_cleaning_audit(spark, tables_dir),
        files.cleaning_audit_report(spark, tables_dir),
    )
