import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cardsieve.llm import queries, sharding
from cardsieve.llm.sharding import assign_shards, build_directory, write_shards
from cardsieve.operators import joins
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_skewed_documents

ROWS = [(doc_id, "é" * (doc_id * 37 % 200)) for doc_id in range(300)]
ROWS += [
    (1_000, "x" * 50_000),
    (1_001, "y" * 1_900),
    (1_002, None),
    (None, "no id"),
    *[(1_003, "z" * 100)] * 150,
]


def document_hash_bits(doc_id: int | None, text: str | None) -> str:
    key = text.encode() if doc_id is None else doc_id.to_bytes(8, "little", signed=True)
    return f"{xxhash.xxh64_intdigest(key, 42):064b}"


def split_recursively(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    n_bytes = sum(len((text or "").encode()) for _, text in rows)
    if n_bytes <= max_bytes or len({document_hash_bits(*row) for row in rows}) == 1:
        return [
            (
                int(f"1{prefix}", 2),
                len(prefix),
                prefix,
                len(rows),
                n_bytes,
                n_bytes > max_bytes,
            )
        ]
    children = {
        prefix
        + bit: [
            row for row in rows if document_hash_bits(*row).startswith(prefix + bit)
        ]
        for bit in "01"
    }
    return [
        shard
        for child_prefix, child_rows in children.items()
        for shard in split_recursively(child_rows, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("max_bytes", [2_000, 60_000, 10**9])
def test_splits_only_oversized_buckets(spark, max_bytes):
    assert_same_rows(
        build_directory(make_documents(spark, ROWS), max_bytes),
        split_recursively(ROWS, max_bytes),
    )


def test_multi_pass_sharding_with_directory_too_large_to_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs = make_documents(spark, ROWS)
    shards = split_recursively(ROWS, 9_000)
    directory = build_directory(docs, 9_000)
    assert_same_rows(directory, shards)
    expected = [
        (*row, shard[0])
        for row in ROWS
        for shard in shards
        if document_hash_bits(*row).startswith(shard[2])
    ]
    assert_same_rows(
        assign_shards(docs, directory).select("doc_id", "text", "shard_id"), expected
    )


def test_shard_at_size_limit_is_not_split(spark):
    assert (
        build_directory(make_documents(spark, [(1, "abc"), (2, "dé")]), 6).count() == 1
    )


def test_resharding_moves_documents_only_to_descendant_shards(spark):
    existing_docs = make_documents(spark, ROWS[:150])
    before = assign_shards(
        existing_docs, build_directory(existing_docs, 4_000), "before"
    )
    assignments = assign_shards(
        before, build_directory(make_documents(spark, ROWS[:200]), 4_000), "after"
    ).collect()
    assert len(assignments) == 150 and all(
        bin(row.after).startswith(bin(row.before)) for row in assignments
    )
    assert {row.after == row.before for row in assignments} == {True, False}


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path):
    docs = make_documents(spark, [*ROWS, (None, None)])
    shards, directory = write_shards(
        docs.withColumn("shard_id", lit("stale")), str(tmp_path), 20_000
    )
    assert_same_rows(shards.drop("shard_id"), docs)
    assert_same_rows(
        shards.groupBy("shard_id").count(),
        directory.filter("n_docs > 0").select("shard_id", "n_docs"),
    )
    assert {
        len(list(shard.glob("*.parquet")))
        for shard in tmp_path.glob("shards/shard_id=*")
    } == {1}


def test_skewed_shard_is_written_by_multiple_tasks(spark, as_on_a_cluster, tmp_path):
    docs = make_skewed_documents(spark, 3_000)
    shards, directory = write_shards(docs, str(tmp_path), 1_000)
    assert_same_rows(shards.drop("shard_id"), docs)
    for shard in directory.filter("n_docs > 0").collect():
        assert (
            len(list(tmp_path.glob(f"shards/shard_id={shard.shard_id}/*.parquet"))) > 1
        ) == shard.oversized
    assert_same_rows(directory.filter("oversized").select("n_docs"), [(1_000,)])


def test_empty_input_produces_one_empty_shard(spark, tmp_path):
    shards, directory = write_shards(make_documents(spark, []), str(tmp_path), 100)
    assert shards.count() == 0
    assert_same_rows(directory, [(1, 0, "", 0, 0, False)])


def test_query_respects_shard_size_limit(spark, sample_dir):
    result = queries.sharding(spark, sample_dir, max_bytes=200_000)
    shards = (
        result.groupBy("shard_id", "shard_bytes")
        .agg(F.sum("n_bytes"), count("*"))
        .collect()
    )
    assert all(
        reported_bytes == actual_bytes <= 200_000
        for _, reported_bytes, actual_bytes, _ in shards
    )
    assert (
        sum(shard[-1] for shard in shards)
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
