import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from cardsieve.llm.words import (
    normalized_words,
    shingles,
    simhash,
    within_edit_distance,
)
from tests.llm.corpora import bitwise_majority, word_edit_distance


def test_simhash_majority_vote_is_exact_at_counter_width_boundaries(spark):
    rng = random.Random(1)
    sizes = (0, 1, 2, 3, 6, 7, 8, 127, 128, 254, 255, 256, 257, 1_000)
    hash_lists = [
        [rng.getrandbits(64) - (1 << 63) for _ in range(size)] for size in sizes
    ]
    expected = [bitwise_majority(hashes) for hashes in hash_lists]
    for size in (254, 255, 256, 65_534, 65_535, 65_536):
        for n_set in (0, size // 2, size // 2 + 1, size):
            hash_lists.append([-1] * n_set + [0] * (size - n_set))
            expected.append(2**64 - 1 if 2 * n_set > size else 0)
    df = spark.createDataFrame(
        list(enumerate(hash_lists)), "key int, hashes array<long>"
    )
    actual = simhash(df, ["key"], F.size("hashes"), lambda index: get("hashes", index))
    assert [row.fingerprint % 2**64 for row in sorted(actual.collect())] == expected


def test_shingles_ignore_case_spacing_and_punctuation(spark):
    df = spark.createDataFrame(
        [("Één,  TWO\nthree! 4",), ("one two",), (None,)], "text string"
    )
    actual = df.select(normalized_words(col("text")).alias("words")).select(
        shingles(col("words"), 3)
    )
    assert [row[0] for row in actual.collect()] == [
        ["één two three", "two three 4"],
        [],
        [],
    ]


def test_within_edit_distance_matches_reference(spark):
    rng = random.Random(2)
    rows = [
        (
            *[
                rng.choices(["a", "b", "é", "ab"], k=rng.randint(0, 9))
                for _ in range(2)
            ],
            rng.randint(0, 5),
        )
        for _ in range(2_000)
    ]
    df = spark.createDataFrame(rows, "one array<string>, other array<string>, most int")
    actual = df.select(
        within_edit_distance(col("one"), col("other"), col("most"))
    ).collect()
    assert [row[0] for row in actual] == [
        word_edit_distance(left, right) <= max_edits for left, right, max_edits in rows
    ]
