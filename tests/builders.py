"""Helpers for building small test inputs."""

import datetime as dt
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.schema import LINE_SCHEMA, LOADED_SCHEMA
from cardsieve.sources.tables import create_local_dataframe

NAN, INF = float("nan"), float("inf")
START = dt.datetime(2023, 3, 1)


def timestamp_at(**offset: float) -> dt.datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + dt.timedelta(**offset)


def payment(tx_id: int | None, **changes: object) -> dict:
    """Build a valid, non-fraudulent transaction, with ``changes`` overriding the defaults."""
    return {
        "tx_id": tx_id,
        "tx_datetime": START,
        "customer_id": 1,
        "terminal_id": 1,
        "tx_amount": 10.0,
        "tx_time_in_seconds": 0,
        "tx_time_in_days": 0,
        "tx_is_fraud": 0,
        "tx_fraud_scenario": 0,
        "source_file": "2023-03-01.txt",
    } | changes


def make_verdict(verdict_id: int, tx_id: int | None, **changes: object) -> dict:
    """Build a verdict that approves a payment, with ``changes`` overriding the defaults."""
    defaults = {
        "model_version": "v1",
        "score": 0.1,
        "blocked": False,
        "received_at": START,
    }
    return {"verdict_id": verdict_id, "tx_id": tx_id, **defaults, **changes}


def numbered_lines(files: dict[str, list[str]]) -> list[dict]:
    """Build rows matching ``LINE_SCHEMA``. Line numbers are non-consecutive, since gaps are allowed."""
    return [
        {"source_file": name, "line_no": 10 * i, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines, start=1)
    ]


def transactions(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(spark, rows, LOADED_SCHEMA)


def lines_of(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    return create_local_dataframe(spark, numbered_lines(files), LINE_SCHEMA)


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType, **options: object
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path, **options
    )


def write_text_files(folder: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)
