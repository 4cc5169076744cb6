"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from cardsieve.operators import graph, history, joins, parsing
from cardsieve.session import build_session, session_settings
from tests.awkward_data import write_edge_case_tables, write_empty_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cardsieve-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of a sample dataset with one year of realistic payments."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables consisting mostly of edge cases and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force small inputs through the large-data code paths, in a time zone with daylight saving time."""
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 4)
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 1)
    monkeypatch.setattr(history, "BUSY_CUSTOMER_ROWS", 25)
    monkeypatch.setattr(graph, "MAX_EDGES_IN_ONE_TASK", 0)
    monkeypatch.setattr(parsing, "LINES_PER_BLOCK", 25)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, settings):
        yield
