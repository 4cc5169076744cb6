"""Tests for reading and parsing transaction lines. All malformed input here is synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsieve.jobs.import_files import read_transaction_folder
from cardsieve.operators import parsing
from cardsieve.schema import FILE_SCHEMA, TRANSACTION_COLUMNS
from cardsieve.session import session_settings
from tests.builders import NAN, lines_of, write_text_files
from tests.compare import assert_same_rows, collect_rows
from tests.sample_file import HEADER, SAMPLE_LINES

GOOD_FIELDS = [
    "3005000017",
    "2024-02-01 09:15:42",
    "381",
    "77",
    "1249.50",
    "31137342",
    "360",
    "0",
    "0",
]

PARSING_CASES = {
    "tx_id": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "tx1": None,
        "1L": None,
    },
    "customer_id": {
        "+7": 7,
        "-7": -7,
        "000000000077": 77,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(
            ["2147483648", "7.0", "7.", ".", " 7", "7 ", "7\t", "-", "1e3", ""]
        ),
    },
    "tx_amount": {
        "1249.50": 1249.5,
        "-3": -3.0,
        ".5": 0.5,
        "5.": 5.0,
        "NaN": NAN,
        **dict.fromkeys(
            ["nan", "Infinity", "12d", "1.5f", "1.2.3", ".", "¤5", "VOID", ""]
        ),
    },
    "tx_datetime": {
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12T02:30:00Z": dt.datetime(2023, 3, 12, 2, 30),
        "1969-12-31 23:59:59": dt.datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2024-02-01 24:00:00", "2024-02-01 10:00:60"]
        ),
        **dict.fromkeys(
            ["01.02.2024 10:00:00", "0000-01-01 00:00:00", "2024", "now", ""]
        ),
    },
    "tx_is_fraud": {"127": 127, "128": None, "yes": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", PARSING_CASES)
def test_field_parses_only_in_expected_format(spark, as_on_a_cluster, column, ansi):
    column_index = TRANSACTION_COLUMNS.index(column)
    files = {
        text: [
            ",".join(
                [*GOOD_FIELDS[:column_index], text, *GOOD_FIELDS[column_index + 1 :]]
            )
        ]
        for text in PARSING_CASES[column]
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = parsing.parse_lines(lines_of(spark, files))
        assert_same_rows(
            parsed_df.select("source_file", column), PARSING_CASES[column].items()
        )


def test_skips_only_comments_and_blank_lines(spark):
    skipped_lines = [HEADER, "#1,2,3", "", "   ", "\t \t"]
    data_lines = [" # indented", " ", ",", '"', "," * 30_000, "x" * 50_000]
    parsed_df = parsing.parse_lines(
        lines_of(spark, {"a.txt": skipped_lines + data_lines})
    )
    assert_same_rows(
        parsed_df.select("line_text", "tx_id"), [(text, None) for text in data_lines]
    )


def test_folder_reader_matches_spark_csv_reader(spark, tmp_path):
    input_dir = write_text_files(tmp_path, {"a.txt": SAMPLE_LINES})
    expected_df = spark.read.csv(input_dir, schema=FILE_SCHEMA, comment="#")
    assert_same_rows(
        read_transaction_folder(spark, input_dir).drop("source_file"), expected_df
    )


def test_reads_only_input_files_and_preserves_file_names(spark, tmp_path):
    lines = [",".join(GOOD_FIELDS)]
    input_files = [
        "a.txt",
        "a.txt.b.txt",
        "50% + more [1] {x}#.txt",
        "a%20b.txt",
        "_a.txt",
        ".a.txt",
        "_É %20[1].txt",
    ]
    ignored_files = ["a.TXT", "a.txt.bak", "a.txt.uploading", "archive/old.txt"]
    part_files = ["large.txt/part-0", "large.txt/part-1", "_large.txt/part-0"]
    input_dir = write_text_files(
        tmp_path / "in [put]",
        dict.fromkeys(input_files + ignored_files + part_files, lines),
    )
    counts_df = read_transaction_folder(spark, input_dir).groupBy("source_file").count()
    assert dict(collect_rows(counts_df)) == dict.fromkeys(input_files, 1) | {
        "large.txt": 2,
        "_large.txt": 1,
    }


def test_unsupported_file_name_is_reported_in_error(spark, tmp_path):
    assert (
        read_transaction_folder(
            spark, write_text_files(tmp_path, {"09:00.txt/part-0": ["1"]})
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="rename 2024-02-01T09:00.txt"):
        read_transaction_folder(
            spark, write_text_files(tmp_path, {"2024-02-01T09:00.txt": ["1"]})
        )


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"# comment\r1,,2,,3\n2,,2,,3\r3,,2,,3\n")
    assert_same_rows(
        read_transaction_folder(spark, str(tmp_path)).select("tx_id"), [(2,)]
    )


def test_handles_crlf_and_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"1,,2,,3,,,0,1\r\n\xff\xfe,,2,,3,,,0,2\r\n")
    parsed_df = read_transaction_folder(spark, str(tmp_path)).select(
        "tx_id", "tx_fraud_scenario"
    )
    assert_same_rows(parsed_df, [(1, 1), (None, 2)])


def test_parse_error_counts_are_unaffected_by_column_pruning(spark):
    errors_df = parsing.count_parse_errors(
        lines_of(spark, {"a.txt": SAMPLE_LINES, "b.txt": [HEADER]})
    )
    assert_same_rows(
        errors_df, [("a.txt", 17, 1, 1, 4, 6, 3), ("b.txt", 0, 0, 0, 0, 0, 0)]
    )
    assert errors_df.agg(F.sum("n_malformed")).first()[0] == 6


def test_sampling_counts_only_data_lines_and_does_not_duplicate_single_file(spark):
    def sample_files(files):
        return parsing.sample_outer_files(lines_of(spark, files), 2).select(
            "source_file", "tx_id"
        )

    lines = [HEADER, "1", "", "2", "3"]
    assert_same_rows(sample_files({"a.txt": lines}), [("a.txt", 1), ("a.txt", 2)])
    assert_same_rows(
        sample_files({"A.txt": [HEADER], "a.txt": lines, "b.txt": lines}),
        [("b.txt", 1), ("b.txt", 2)],
    )
