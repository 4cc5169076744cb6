import random

import pytest

from cardsieve.llm import corpus, decontamination, queries, queries_sql
from cardsieve.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    make_documents,
    make_random_text,
    capture_python_operators,
    replace_word,
    split_words,
)

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (n_words, make_random_text(n_words, n_words))
    for n_words in (1, 3, 5, 6, 9, 14, 20, 21, 37, 54, 300)
]
ITEMS += [
    (900, None),
    (901, " ?! "),
    (None, make_random_text(902, 12)),
    ITEMS[5],
    (903, ITEMS[5][1]),
    (904, "la " * 30),
]


def make_contaminated_rows() -> list[tuple]:
    rng, texts = random.Random(0), []
    for _, item_text in ITEMS:
        words = (item_text or "x").split(" ")
        variants = [
            " ".join(words[: len(words) - n_dropped])
            for n_dropped in (0, 1, 2, 3, 4, 7, 10, 11, 59, 60)
        ]
        variants += [
            replace_word(" ".join(words), rng.randrange(len(words)), "changed"),
            ",\n".join(words).upper(),
        ]
        variants.append(
            " ".join(
                [
                    *words[len(words) // 2 :],
                    make_random_text(7, 50),
                    *words[: len(words) // 2],
                ]
            )
        )
        texts += [
            f"{make_random_text(1_000 + len(texts), rng.randrange(40))} {variant}"
            for variant in variants
        ]
    long_text = f"{make_random_text(2_000, 60_000)} {ITEMS[4][1]}"
    full_benchmark_text = " ".join(item_text or "" for _, item_text in ITEMS)
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                full_benchmark_text,
                None,
                "",
                make_random_text(2_001, 80),
            ]
        )
    )
    return [*rows, rows[0], (None, ITEMS[6][1]), (0, make_random_text(2_002, 20))]


def brute_force_contamination(rows: list[tuple]) -> list[tuple]:
    def make_shingles(words: list[str], width: int) -> set:
        return set(zip(*[words[start:] for start in range(width)]))

    matches = []
    for doc_id, text in set(rows):
        doc_shingles = {
            width: make_shingles(split_words(text), width) for width in range(1, 6)
        }
        for item_id, item_text in set(ITEMS):
            if width := min(len(split_words(item_text)), 5):
                item_shingles = make_shingles(split_words(item_text), width)
                if 5 * (
                    n_shared := len(item_shingles & doc_shingles[width])
                ) >= 4 * len(item_shingles):
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            len(item_shingles),
                            n_shared,
                            n_shared / len(item_shingles),
                        )
                    )
    return matches


def test_find_contamination_matches_brute_force(spark):
    rows = make_contaminated_rows()
    matches_df = find_contamination(
        make_documents(spark, rows), make_documents(spark, ITEMS, ITEM_SCHEMA)
    )
    expected = brute_force_contamination(rows)
    assert 0.8 in {row[-1] for row in expected}
    assert_same_rows(matches_df.drop("text_hash"), expected)


def test_find_contamination_matches_brute_force_without_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_INDEX_ROWS", 0)
    monkeypatch.setattr(decontamination, "ITEMS_PER_VERIFICATION", 3)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rows = make_contaminated_rows()
    matches_df = find_contamination(
        make_documents(spark, rows), make_documents(spark, ITEMS, ITEM_SCHEMA)
    )
    assert_same_rows(matches_df.drop("text_hash"), brute_force_contamination(rows))


def test_drop_contaminated_preserves_clean_rows_and_uses_no_python_operators(spark):
    leaked_text = f"Quiz: {ITEMS[6][1]}"
    docs = make_documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (2, None),
            (3, ""),
            (None, leaked_text),
            (None, "fine"),
        ],
    )
    benchmark_df = make_documents(spark, ITEMS, ITEM_SCHEMA)
    clean_rows = []
    assert not capture_python_operators(
        spark,
        lambda: clean_rows.extend(drop_contaminated(docs, benchmark_df).collect()),
    )
    assert_same_rows(
        docs.filter("text IS NULL OR text NOT LIKE 'Quiz%'"), map(tuple, clean_rows)
    )


def test_flag_contaminated_handles_empty_inputs(spark):
    docs = make_documents(spark, [(1, "some words"), (None, None)])
    benchmark_df = make_documents(spark, ITEMS, ITEM_SCHEMA)
    assert_same_rows(
        flag_contaminated(docs, benchmark_df.limit(0)),
        [(1, False, 0.0, []), (None, False, 0.0, [])],
    )
    assert flag_contaminated(docs.limit(0), benchmark_df).count() == 0


def test_rejects_zero_containment_threshold(spark):
    with pytest.raises(ValueError):
        find_contamination(
            make_documents(spark, []),
            make_documents(spark, [], ITEM_SCHEMA),
            min_containment=0,
        )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_matches_sql(
        result_df,
        queries_sql.BENCHMARK_CONTAINMENT,
        sample_dir,
        ["documents", "benchmark"],
    )
