"""Tests for incrementally updated tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from cardsieve.functions import slices
from cardsieve.functions.slices import IDS_PER_SLICE
from cardsieve.jobs.transaction_store import TransactionStore
from cardsieve.operators import joins
from cardsieve.session import run_concurrently, session_settings
from cardsieve.sources import journal
from cardsieve.sources.filesystem import Folder
from cardsieve.sources.journal import Journal
from cardsieve.sources.scratch import materialize, scratch_scope, get_shared_root
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.sources.tables import create_local_dataframe, save_table
from tests.builders import NAN, payment, transactions
from tests.compare import assert_same_rows
from tests.interruptions import interrupted
from tests.traffic import RowMetrics, measure_row_metrics

SCHEMA = StructType().add("key", "string").add("value", "double")


def make_dataframe(spark, *rows):
    return create_local_dataframe(
        spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


def test_later_files_correct_earlier_files_regardless_of_load_order(spark, tmp_path):
    original_rows = [payment(tx_id, source_file="1.txt") for tx_id in (1, 2)]
    updates = [
        payment(n, source_file="2.txt", tx_amount=x)
        for n, x in [(1, 5.0), (1, NAN), (2, 0.0), (3, 7.0)]
    ]
    for name, loads in {
        "forwards": [original_rows, updates],
        "backwards": [updates, original_rows, updates],
    }.items():
        store = TransactionStore(spark, str(tmp_path / name))
        for rows in loads:
            store.load(transactions(spark, rows))
        assert_same_rows(
            store.read().select("tx_id", "tx_amount", "source_file", "first_file"),
            [
                (1, NAN, "2.txt", "1.txt"),
                (2, 10.0, "1.txt", "1.txt"),
                (3, 7.0, "2.txt", "2.txt"),
            ],
        )


def test_load_is_incremental_and_atomic(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path))
    store.load(transactions(spark, map(payment, [1, 2, 1 + 1_024 * IDS_PER_SLICE])))
    correction_df = transactions(spark, [payment(1, tx_amount=20.0)])

    with interrupted(Folder, "write_note"):
        store.load(correction_df)
    assert_same_rows(store.read().select("tx_amount"), [(10.0,)] * 3)
    assert not store.table.superseded_paths()

    assert measure_row_metrics(spark, lambda: store.load(correction_df)) == RowMetrics(
        read=0, written=1
    )
    assert_same_rows(store.read().select("tx_amount"), [(20.0,), (10.0,), (10.0,)])
    assert store.table.version().folders.keys() == {"0", "1024"}


def test_partitions_are_compacted_periodically(spark, tmp_path, monkeypatch):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    monkeypatch.setattr(slices, "PARTS_PER_MERGE", 2)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, col("key"), sum_by_key)
    part_counts = []
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.merge(make_dataframe(spark, ("a", 1.0)), batch_id)
        part_counts.append(len(table.version().folders["a"]))
    assert part_counts == [1, 1, 2, 2, 1, 2] and len(table.superseded_paths()) == 3
    assert_same_rows(table.read(), [("a", 5.0)])


def test_in_order_batch_reads_stay_bounded_as_journal_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(slices, "PARTS_PER_MERGE", 3)
    monkeypatch.setattr(journal, "MAX_MERGED_ROWS", 60)
    log = Journal(spark, str(tmp_path), SCHEMA, col("key"), col("value"))

    def measure_append_reads(batch_id, values):
        batch_df = make_dataframe(spark, *[("a", float(value)) for value in values])
        return measure_row_metrics(
            spark, lambda: log.append_unseen(batch_df, batch_id)
        ).read

    rows_read = [
        measure_append_reads(batch_id, range(10 * batch_id, 10 * batch_id + 10))
        for batch_id in range(13)
    ]
    assert rows_read[1] == rows_read[12] == 0 and max(rows_read) <= 60
    assert len({Path(path).parent for path in log.read().inputFiles()}) == 4
    assert 0 < measure_append_reads(13, [3, 130]) <= 60
    assert_same_rows(log.read(), [("a", float(value)) for value in range(131)])
    assert spark.read.parquet(str(tmp_path)).count() == 131


def test_snapshot_table_applies_batch_once_and_can_clear_partition(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, col("key"))
    table.replace({"a", "b"}, make_dataframe(spark, ("a", 1.0), ("b", 1.0)), batch_id=0)
    table.replace({"a"}, make_dataframe(spark), batch_id=1)
    table.replace({"b"}, make_dataframe(spark, ("b", 2.0)), batch_id=1)
    with pytest.raises(ValueError, match="outside"):
        table.replace({"a"}, make_dataframe(spark, ("b", 3.0)))
    assert_same_rows(table.read(), [("b", 1.0)])


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_journal_deduplicates_rows_and_is_idempotent_on_replay(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    log = Journal(spark, str(tmp_path), SCHEMA, col("key"))
    log.append_unseen(
        make_dataframe(spark, ("a", None), ("a", NAN), ("a", NAN), ("a", 0.0)), 0
    )
    for _ in range(2):
        appended = log.append_unseen(
            make_dataframe(spark, ("a", None), ("a", -NAN), ("a", -0.0), ("b", 1.0)), 1
        )
        assert_same_rows(appended.rows, [("b", 1.0)])
    assert_same_rows(log.read(), [("a", None), ("a", NAN), ("a", 0.0), ("b", 1.0)])
    assert all("slice=b" in path for path in log.read({"b"}).inputFiles())


def test_large_batch_lookup_excludes_unmatched_rows_in_late_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", 2)
    log = Journal(spark, str(tmp_path), SCHEMA, col("key"))
    log.append_unseen(
        make_dataframe(spark, ("old", 1.0), ("old", 2.0), ("new", 1.0), ("new", 2.0)), 0
    )
    batch_df = make_dataframe(
        spark, ("old", 1.0), ("new", 1.0), ("new", 3.0)
    ).withColumn("slice", col("key"))
    assert_same_rows(
        log.look_up(batch_df, {"old", "new"}, 1),
        [("old", 1.0), ("new", 1.0), ("new", 2.0)],
    )


def test_save_table_overwrites_previous_output_but_not_unrelated_data(spark, tmp_path):
    for value in (1.0, 2.0):
        saved_df = save_table(
            make_dataframe(spark, ("a", value)), str(tmp_path / "table")
        )
    assert_same_rows(saved_df, [("a", 2.0)])
    (tmp_path / "notes.md").write_text("keep")
    for non_table_path in (tmp_path, tmp_path / "notes.md"):
        with pytest.raises(FileExistsError):
            save_table(make_dataframe(spark), str(non_table_path))
    assert (tmp_path / "notes.md").read_text() == "keep"


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_overwrite_archives_previous_table_and_has_no_effect_on_failure(
    spark, tmp_path, partition_by
):
    path = str(tmp_path / "table")
    old_df = save_table(make_dataframe(spark, ("a", 1.0)), path, partition_by)
    with pytest.raises(Exception, match="unreadable row"):
        save_table(
            old_df.withColumn("value", raise_error("unreadable row").cast("double")),
            path,
            partition_by,
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]

    assert_same_rows(
        save_table(old_df.withColumn("value", col("value") + 1), path, partition_by),
        [("a", 2.0)],
    )
    (archived_path,) = tmp_path.glob("_superseded/*/table")
    assert_same_rows(
        spark.read.parquet(str(archived_path)).select("key", "value"), [("a", 1.0)]
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            unscoped_df = materialize(spark.range(3), "outside")
            with scratch_scope(spark):
                run_concurrently(
                    spark,
                    lambda label: materialize(spark.range(3), label),
                    ["first", "second"],
                )
                assert len(list(tmp_path.glob("scratch-*/*"))) == 2
    remaining_paths = [*tmp_path.glob("*"), *tmp_path.glob("*/*")]
    assert [path.name.split("-")[0] for path in remaining_paths] == [
        "application",
        "outside",
    ]
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_numbered_metadata_files_are_counted_and_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for number in range(1, 12):
        assert folder.last_numbered_note() == number - 1
        folder.write_note(f"{number}.json", "ü")
    with pytest.raises(FileExistsError):
        folder.write_note("3.json", "other")
    assert folder.read_note("3.json") == "ü"
