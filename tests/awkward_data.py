"""Test tables consisting mostly of edge cases. All data is synthetic, and much of it is deliberately malformed."""

import datetime as dt
import random
from pathlib import Path

from cardsieve.schema import (
    LINE_SCHEMA,
    LISTING_SCHEMA,
    LOADED_SCHEMA,
    SCORECARD_SCHEMA,
    VERDICT_SCHEMA,
)
from tests.builders import INF, NAN, START, numbered_lines, write_parquet

SCHEMAS = {
    "card_tx": LOADED_SCHEMA,
    "tx_lines": LINE_SCHEMA,
    "resent_lines": LINE_SCHEMA,
    "verdicts": VERDICT_SCHEMA,
    "store_listing": LISTING_SCHEMA,
    "stored_models": SCORECARD_SCHEMA,
}

# Dates 1, 7 and 30 days apart, month boundaries, and North American daylight saving time transitions.
DAYS = [
    dt.datetime(2023, month, day)
    for month, day in [(2, 28), (3, 1), (3, 8), (3, 12), (3, 31), (4, 1), (11, 5)]
]
SECONDS_OF_DAY = [
    0,
    0,
    0.000001,
    0.5,
    600,
    1200.000001,
    5400,
    9000,
    21599.999999,
    21600,
    85800,
    86399.999999,
]
AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    0.0,
    -0.0,
    -5.0,
    0.25,
    1.0,
    7.9999995,
    8.0,
    8.0,
    19.99,
    1249.5,
    2.0**29,
    1e-30,
]
LOADED_FILES = [
    "2023-03-01.txt",
    "2023-03-02.txt",
    "2023-02-30.txt",
    "B 100%.txt",
    "a.txt",
]

RAW_FIELD_VALUES = [
    ["1", "2", "002", "+3", "3005000017", "9223372036854775808", "tx4", ""],
    [
        "2023-03-12 02:30:00",
        "2023-03-12T02:30:00Z",
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "",
    ],
    ["0", "7", "7", "07", "-1", " 7", "7.0", "2147483648", ""],
    ["0", "5", "5", "n/a", "N/A", "нет", ""],
    ["1249.5", "1249.50", "3", "0.00", "-0", "-2.5", "NaN", "VOID", "12,5", ""],
    ["60"],
    ["0"],
    ["0", "0", "1", "yes", ""],
    ["0", "0", "300"],
]
EDGE_CASE_LINES = [
    "# tx_id | tx_datetime",
    "#1,2023-03-12 02:30:00,7,5,3,60,0,0,0",
    "",
    " \t",
    " # no comment",
    ",",
    "junk",
]


def make_edge_case_transactions(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(420):
        timestamp = rng.choice(DAYS) + dt.timedelta(seconds=rng.choice(SECONDS_OF_DAY))
        elapsed_seconds = int((timestamp - START).total_seconds())
        rows.append(
            {
                "tx_id": rng.choice(
                    [i - 70] * 20 + [None, (i - 200) * 2**25, i * 2**45]
                ),
                "tx_datetime": rng.choice([timestamp] * 20 + [None]),
                "customer_id": rng.choice(
                    [0] * 8
                    + [1, 1, 2, 3, None, -1, rng.randrange(40), rng.randrange(40)]
                ),
                "terminal_id": rng.choice(
                    [0, 0, 1, 1, -3, None, rng.randrange(60), rng.randrange(60)]
                ),
                "tx_amount": rng.choice(
                    [*AMOUNTS, *[round(rng.uniform(1, 3000), 2)] * 20]
                ),
                "tx_time_in_seconds": rng.choice([elapsed_seconds] * 8 + [None, -1]),
                "tx_time_in_days": rng.choice(
                    [elapsed_seconds // 86400] * 8 + [None, 0]
                ),
                "tx_is_fraud": rng.choice([0, 0, 0, 0, 1, 1, 1, None, 2]),
                "tx_fraud_scenario": rng.choice([0, 0, 1, 2, 3, None, -1]),
                "source_file": rng.choice(LOADED_FILES),
            }
        )
    for column in [*LOADED_SCHEMA.names[1:], "tx_is_fraud", *["source_file"] * 8] * 5:
        rows.append(rng.choice(rows) | {column: rng.choice(rows)[column]})
    rows += rng.choices(rows, k=40) + [rows[0]] * 30
    return rng.sample(rows, len(rows))


def make_edge_case_verdicts(rng: random.Random, payments: list[dict]) -> list[dict]:
    def add_random_offset(
        timestamp: dt.datetime, *offsets: float | None
    ) -> dt.datetime | None:
        seconds = rng.choice(offsets)
        return None if seconds is None else timestamp + dt.timedelta(seconds=seconds)

    rows = []
    for verdict_id in rng.sample(range(-50, 5000), 600):
        payment = rng.choice(payments)
        received_at = add_random_offset(
            payment["tx_datetime"] or START, 0, 0.2, 1800, 3600, 3600.000001, -0.000001
        )
        rows.append(
            {
                "verdict_id": verdict_id,
                "tx_id": rng.choice([payment["tx_id"]] * 20 + [None, 777_777]),
                "model_version": rng.choice(["v1", "v1", "V1", ""]),
                "score": rng.choice(
                    [
                        0.0,
                        -0.0,
                        0.07,
                        0.1,
                        0.29,
                        0.3,
                        0.57,
                        1.0,
                        1.5,
                        -0.1,
                        NAN,
                        None,
                        rng.random(),
                    ]
                ),
                "blocked": rng.choice([True, False, False, None]),
                "sent_at": add_random_offset(received_at, -0.1, 5, None),
                "received_at": received_at,
                "decided_at": add_random_offset(
                    received_at, 0, 0.000001, 0.0305, 7200, -1, None
                ),
                "notified_at": add_random_offset(received_at, 0.25, 5, None),
            }
        )
    return rows + rng.choices(rows, k=50)


def make_edge_case_lines(rng: random.Random, count: int) -> list[str]:
    lines = [
        ",".join(rng.choice(values) for values in RAW_FIELD_VALUES)
        for _ in range(count)
    ]
    for line in rng.choices(lines, k=count):
        fields = line.split(",")
        index = rng.randrange(len(RAW_FIELD_VALUES))
        fields[index] = rng.choice(RAW_FIELD_VALUES[index])
        lines.append(
            ",".join(fields[: rng.choice([3, 5, 9, 9, 9, 9])])
            + rng.choice(["", "", "", ",", ",extra"])
        )
    lines += EDGE_CASE_LINES + [lines[0]] * 12
    return rng.sample(lines, len(lines))


def _make_scorecards() -> list[dict]:
    release_times = [
        DAYS[1],
        DAYS[4],
        DAYS[3].replace(hour=2, minute=30),
        DAYS[4],
        None,
        None,
    ]
    thresholds = [0.5, 0.3, 0.0, 0.6, 0.4, 2.0]
    return [
        dict(
            zip(
                SCORECARD_SCHEMA.names,
                (9 - i, released_at, i - 6.1, 0.7, 0.5 * i, -0.3, threshold),
            )
        )
        for i, (released_at, threshold) in enumerate(zip(release_times, thresholds))
    ]


def _make_listing() -> list[dict]:
    sizes = {
        "raw/a.txt": 900,
        "raw/a.txt.b.txt": 800,
        "raw/B [1] 100%+.txt": 700,
        "raw/header.txt": 20,
        "raw/no-lines.txt": 0,
        "raw/c.TXT": 5,
        "raw/old/a.txt": 5,
        "clean/a.parquet/_SUCCESS": 0,
        "clean/a.parquet/part-0.parquet": 200,
        "clean/a.parquet/part-0.parquet.crc": 7,
        "clean/a.parquet/_temporary/part-1.parquet": 50,
        "clean/a.parquet.b.parquet/_SUCCESS": 0,
        "clean/a.txt.b.parquet/_temporary/_SUCCESS": 0,
        "clean/a.txt.b.parquet/part-0.parquet": 100,
        "clean/header.parquet/_SUCCESS": 0,
    }
    return [
        {"object_path": path, "size_bytes": size, "modified_at": START}
        for path, size in sizes.items()
    ]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    payments = make_edge_case_transactions(rng)
    files = {
        name: make_edge_case_lines(rng, 60)
        for name in ["a.txt", "a.txt.b.txt", "B [1] 100%+.txt", "c.TXT", "d.txt"]
    }
    files["header.txt"] = EDGE_CASE_LINES[:1]
    resent_files = {
        "a.txt": files["a.txt"][30:] + make_edge_case_lines(rng, 20),
        "d.txt": EDGE_CASE_LINES[:1],
        "header.txt": make_edge_case_lines(rng, 10),
        "new.txt": make_edge_case_lines(rng, 10),
        "notes.md": ["junk"],
    }
    tables = {
        "card_tx": payments,
        "tx_lines": numbered_lines(files),
        "resent_lines": numbered_lines(resent_files),
        "verdicts": make_edge_case_verdicts(rng, payments),
        "store_listing": _make_listing(),
        "stored_models": _make_scorecards(),
    }
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", [], schema)
    return str(folder)
