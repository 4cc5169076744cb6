"""Helpers for comparing Spark results with DuckDB SQL results, ignoring row order."""

import datetime as dt
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "card_tx",
    "tx_lines",
    "resent_lines",
    "verdicts",
    "store_listing",
    "stored_models",
)


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load the Parquet tables from ``data_dir`` under the same names."""
    connection = duckdb.connect()
    for table in tables:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(str(path)).to_table(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""

    def to_naive_utc(value):
        if isinstance(value, dt.datetime) and value.tzinfo:
            return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value

    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(to_naive_utc, row)) for row in zip(*columns)]


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=_row_sort_key,
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, query: str, data_dir: str, tables: Iterable[str] = TABLES
) -> None:
    """Assert that ``actual`` has the same columns and rows as ``query`` run on the tables in ``data_dir``."""
    with connect_duckdb(data_dir, tables) as connection:
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
