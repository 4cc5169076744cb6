import math

import numpy as np
import pytest

from cardsieve.llm import embedding_dedup, queries, queries_sql
from cardsieve.llm.embedding_dedup import group_similar_vectors
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_documents, find_connected_components

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(length: int) -> np.ndarray:
    """Generate random vectors plus near duplicates, a cluster near the threshold, a chain, and exact duplicates."""
    rng = np.random.default_rng(length)
    base = rng.normal(size=(150, length))
    near_duplicates = base[0] + 0.02 * rng.normal(size=(150, length))
    borderline = base[1] + 0.37 * rng.normal(size=(100, length))
    chain = np.outer(np.cos(np.arange(8) * 0.35), base[2]) + np.outer(
        np.sin(np.arange(8) * 0.35), base[3]
    )
    vectors = np.concatenate(
        [
            base,
            near_duplicates,
            borderline,
            chain,
            borderline[:5],
            borderline[:5],
            1e20 * base[4:6],
        ]
    )
    return rng.permutation(vectors).astype(np.float32)


def brute_force_embedding_dedup(vectors: np.ndarray, min_cosine: float) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    groups = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, int(adjacency[row].sum()) - 1, min(group), min(group) == row)
        for row, group in groups.items()
    ]


@pytest.mark.parametrize(
    "length, min_cosine, block_dimensions",
    [(64, 0.9, 8), (100, 0.85, 32), (3, 0.99, 8)],
)
def test_similarity_join_matches_brute_force(
    spark, length, min_cosine, block_dimensions
):
    vectors = make_clustered_vectors(length)
    actual = group_similar_vectors(
        make_documents(spark, enumerate(vectors.tolist()), SCHEMA),
        min_cosine,
        block_dimensions,
    )
    assert_same_rows(actual, brute_force_embedding_dedup(vectors, min_cosine))


@pytest.mark.parametrize("length, block_dimensions", [(64, 8), (8, 2)])
def test_small_cells_and_tiles_do_not_drop_or_duplicate_edges(
    spark, as_on_a_cluster, monkeypatch, length, block_dimensions
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", 16)
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 12 if length == 8 else 60)
    vectors = make_clustered_vectors(length)
    actual = group_similar_vectors(
        make_documents(spark, enumerate(vectors.tolist()), SCHEMA),
        0.9,
        block_dimensions,
    )
    assert_same_rows(actual, brute_force_embedding_dedup(vectors, 0.9))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
    ]
    df = make_documents(
        spark,
        [*enumerate(invalid_vectors), *rows, (None, [0.0, 1.0])],
        "vec_id long, embedding array<double>",
    )
    expected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (None, 0, None, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
    ]
    assert_same_rows(group_similar_vectors(df), expected)


def test_cosine_threshold_is_inclusive(spark):
    df = make_documents(
        spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])], SCHEMA
    )
    assert_same_rows(group_similar_vectors(df), [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input(spark):
    assert group_similar_vectors(make_documents(spark, [], SCHEMA)).count() == 0


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    synthetic_df = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(64).tolist(), 10**6)), SCHEMA
    )
    sample_df.union(synthetic_df).toPandas().to_parquet(tmp_path / "embeddings.parquet")
    result = queries.embedding_dedup(spark, str(tmp_path))
    assert_matches_sql(
        result, queries_sql.COSINE_COMPONENTS, str(tmp_path), ["embeddings"]
    )
