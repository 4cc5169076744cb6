"""Tests that bulk batches are written without shuffling non-duplicate rows."""

import pytest
from pyspark.sql.functions import col, sha2

from cardsieve.sources import journal
from cardsieve.sources.journal import Journal
from cardsieve.sources.snapshots import SnapshotTable
from tests.builders import NAN
from tests.compare import assert_same_rows
from tests.traffic import measure_shuffle_bytes

N_ROWS = 120_000


@pytest.fixture
def wide_rows(spark):
    """Return incompressible rows of over 64 bytes each, including 100 duplicates."""
    key = col("id") % N_ROWS
    return spark.range(0, N_ROWS + 100, 1, 2).select(
        key.alias("key"), sha2(key.cast("string"), 256).alias("value")
    )


def test_journal_bulk_append_shuffles_only_row_hashes(spark, tmp_path, wide_rows):
    log = Journal(
        spark, str(tmp_path), wide_rows.schema, (col("key") % 6).cast("string")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: log.append_unseen(wide_rows, 0))
        < 20 * N_ROWS
    )
    assert log.read().count() == log.read().distinct().count() == N_ROWS


def test_snapshot_bulk_merge_combines_only_duplicate_keys(spark, tmp_path, wide_rows):
    partition_expr = (col("key") % 6).cast("string")
    table = SnapshotTable(
        spark, str(tmp_path), wide_rows.schema, partition_expr, lambda df: df.distinct()
    )
    partitions = set(map(str, range(6)))
    assert (
        measure_shuffle_bytes(
            spark, lambda: table.merge(wide_rows, 0, partitions, bulk_keys=["key"])
        )
        < 20 * N_ROWS
    )
    assert table.read().count() == table.read().distinct().count() == N_ROWS


def test_bulk_deduplication_matches_small_batch_semantics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "BULK_ROWS", 1)
    monkeypatch.setattr(journal, "MIN_ROWS_PER_FILE", 0)
    schema = "key string, value double"
    first_batch_df = spark.createDataFrame(
        [("a", None), ("a", NAN), ("a", NAN), ("a", 0.0)], schema
    )
    second_batch_df = spark.createDataFrame(
        [("a", None), ("a", -NAN), ("a", -0.0), ("b", -0.0)], schema
    )
    log = Journal(spark, str(tmp_path), first_batch_df.schema, col("key"))
    assert log.append_unseen(first_batch_df, 0).is_bulk
    for _ in range(2):
        assert [
            (row.key, str(row.value))
            for row in log.append_unseen(second_batch_df, 1).rows.collect()
        ] == [("b", "0.0")]
    assert_same_rows(log.read(), [("a", None), ("a", NAN), ("a", 0.0), ("b", 0.0)])
