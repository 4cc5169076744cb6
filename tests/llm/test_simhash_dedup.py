import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cardsieve.llm import corpus, queries, simhash_dedup
from cardsieve.llm.simhash_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    find_connected_components,
    make_random_text,
    replace_word,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def brute_force_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints)
    rows_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_edge_case_rows() -> list[tuple]:
    near_duplicates = [
        replace_word(make_random_text(1, 200), position, "changed")
        for position in range(0, 200, 3)
    ]
    blank = [None, "", " \t\r\n\x0b\x0c"]
    short = [
        "One",
        "one",
        "ÉA b",
        "Éa  B",
        "éa b",
        "a\xa0b c d",
        "a b c d",
        "K",
        "k",
        "x " * 9,
    ]
    rows = list(
        enumerate(
            [
                *near_duplicates,
                *blank,
                *short,
                *[make_random_text(2, 30)] * 40,
                make_random_text(3, 70_000),
                make_random_text(3, 70_001),
            ]
        )
    )
    return [
        *rows,
        rows[0],
        (None, make_random_text(2, 30)),
        (None, make_random_text(4, 30)),
        (0, make_random_text(5, 30)),
    ]


def test_groups_match_brute_force(spark):
    actual = group_near_duplicates(
        make_documents(spark, make_edge_case_rows())
    ).collect()
    unsigned = [(doc_id, fp % 2**64, component) for doc_id, fp, component in actual]
    assert sorted(unsigned, key=repr) == sorted(
        brute_force_simhash_dedup(make_edge_case_rows()), key=repr
    )


@pytest.mark.parametrize(
    "max_distance, segments", [(4, 2), (4, 3), (4, 7), (0, 3), (7, 4)]
)
def test_small_tiles_preserve_components_across_index_configs(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(simhash_dedup, "TILE_SIDE", 16)
    monkeypatch.setattr(simhash_dedup, "PAIRS_AT_ONCE", 100)
    rng, fingerprints = random.Random(max_distance), set()
    for base in [rng.getrandbits(64) for _ in range(300)] + [0] * 150:
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance + 1, 2])
        )
        fingerprints |= {
            base - 2**63,
            (base ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
        }
    nodes = spark.createDataFrame([(fp,) for fp in fingerprints], "node long")
    edges = link_fingerprints(nodes, max_distance, segments).collect()
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, max_distance
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    fingerprints = [1 << i | 1 << j for i, j in combinations(range(21), 2)]
    edges = link_fingerprints(
        spark.createDataFrame([(fp,) for fp in fingerprints], "node long"), 4
    )
    assert edges.count() < 10 * len(fingerprints)


def test_keeps_one_row_per_group_with_all_columns(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rows = make_edge_case_rows()
    canonical_rows = {
        row
        for row, (doc_id, _, component) in zip(rows, brute_force_simhash_dedup(rows))
        if doc_id == component
    }
    passthrough_values = ["other"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        drop_near_duplicates(make_documents(spark, rows)),
        [(*row, *passthrough_values) for row in canonical_rows],
    )


def test_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in brute_force_simhash_dedup(rows)
    ]
    assert_same_rows(queries.simhash_dedup(spark, sample_dir), expected)
