import random
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from cardsieve.llm import corpus, line_dedup, queries
from cardsieve.llm.line_dedup import LineSimilarity, deduplicate_lines
from cardsieve.operators import joins
from cardsieve.sources import scratch
from cardsieve.sources.scratch import materialize, scratch_path, scratch_scope
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    find_connected_components,
    make_random_text,
    capture_python_operators,
    replace_word,
    word_edit_distance,
    split_words,
)
from tests.traffic import measure_shuffle_bytes, measure_max_shuffle_rows


def brute_force_line_dedup(
    rows: list[tuple], rule: LineSimilarity = LineSimilarity()
) -> list[tuple]:
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(tuple(split_words(line)), (doc_id, line_no))
    first_seen.pop((), None)
    word_counts = {words: Counter(words) for words in first_seen}
    threshold = rule.min_similarity - 1e-12
    # Unedited words occur in both lines, so the overlap check prunes most pairs before computing edit distance.
    edges = [
        (shorter, longer)
        for shorter, longer in combinations(sorted(first_seen, key=len), 2)
        if len(shorter) / len(longer) >= threshold
        and (word_counts[shorter] & word_counts[longer]).total() / len(longer)
        >= threshold
        and 1 - word_edit_distance(shorter, longer) / len(longer) >= threshold
    ]
    canonical_lines = {
        min(first_seen[words] for words in group)
        for group in find_connected_components(first_seen, edges).values()
    }

    expected = []
    for doc_id, text in rows:
        lines = dict(enumerate(text.split("\n")))
        removed = [
            line_no
            for line_no, line in lines.items()
            if split_words(line) and (doc_id, line_no) not in canonical_lines
        ]
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for line_no, line in lines.items() if line_no not in removed
                ),
                removed,
            )
        )
    return expected


@cache
def drifting_rows() -> list[tuple]:
    """Generate documents mixing boilerplate with line variants made by repeated word substitution, rotation and deletion."""
    rng, lines = random.Random(0), []
    for seed, (n_words, n_variants) in enumerate(
        [(40, 150), (25, 60), (12, 40), (5, 10), (3, 5), *[(30, 3)] * 20]
    ):
        variants = [make_random_text(seed, n_words)]
        while len(variants) < n_variants:
            words = rng.choice(variants).split(" ")
            position = rng.randrange(len(words))
            edit_choice = rng.random()
            if edit_choice < 0.5:
                words[position] = make_random_text(
                    1_000 + len(lines) + len(variants), 1
                )
            elif edit_choice < 0.9:
                words = words[position // 3 :] + words[: position // 3]
            elif len(words) > 1:
                del words[position]
            variants.append(" ".join(words))
        lines += variants
    lines += ["All rights reserved.", "ALL RIGHTS  reserved", "", "---"] * 40
    lines += [
        "".join(f"{word} " * rng.randint(3, 20) for word in rng.sample("abcd", 3))
        for _ in range(40)
    ]
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]


def test_matches_brute_force_without_python_operators(spark):
    docs = make_documents(spark, drifting_rows())
    actual = []
    assert not capture_python_operators(
        spark, lambda: actual.extend(deduplicate_lines(docs).collect())
    )
    assert sorted(
        (row.doc_id, row.text, row.removed_lines) for row in actual
    ) == brute_force_line_dedup(drifting_rows())


@pytest.mark.parametrize(
    "crowded_from, rule", [(3, LineSimilarity()), (1, LineSimilarity(0.7))]
)
def test_hot_buckets_do_not_drop_edges(
    spark, as_on_a_cluster, monkeypatch, crowded_from, rule
):
    monkeypatch.setattr(line_dedup, "CROWDED_FROM", crowded_from)
    monkeypatch.setattr(line_dedup, "LINES_PER_PIECE", 7)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    docs = make_documents(spark, drifting_rows())
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs),
            "toArrow",
            lambda df: pytest.fail("rows were fetched through Arrow"),
        )
        actual = deduplicate_lines(docs, rule)
    assert_same_rows(
        actual.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(drifting_rows(), rule),
    )


def test_removes_exactly_the_lines_within_edit_threshold(spark):
    rng = random.Random(1)
    originals = []
    near_duplicates = []
    dissimilar_lines = []
    for seed, n_words in enumerate(list(range(5, 45)) * 4):
        original = make_random_text(seed, n_words).split(" ")
        similar = list(original)
        dissimilar = list(original)
        for position in reversed(range(rng.randrange(5), n_words // 5 * 5, 5)):
            similar[position : position + 1] = rng.choice(
                [[], ["changed"], ["added", similar[position]]]
            )
        for position in rng.sample(range(n_words), n_words // 5 + 1):
            dissimilar[position] = f"far{seed}"
        for lines, line in (
            (originals, original),
            (near_duplicates, similar),
            (dissimilar_lines, dissimilar),
        ):
            lines.append(" ".join(line))
    rows = list(
        enumerate(
            "\n".join(lines) for lines in (originals, near_duplicates, dissimilar_lines)
        )
    )
    actual = sorted(
        deduplicate_lines(make_documents(spark, rows))
        .select("doc_id", "text", "removed_lines")
        .collect()
    )
    assert actual[1].removed_lines == list(range(len(near_duplicates)))
    assert list(map(tuple, actual)) == brute_force_line_dedup(rows)


def test_edge_case_rows(spark):
    long_line = make_random_text(1, 100_000)
    reordered = " ".join(reversed(make_random_text(2, 20).split(" ")))
    cases = [
        (1, "Title\r\n\n***\ntitle!\nbody", "Title\r\n\n***\nbody", [3]),
        (1, "Title\r\n\n***\ntitle!\nbody", "Title\r\n\n***\nbody", [3]),
        (1, "another text under that id", "another text under that id", []),
        (2, "BODY\ntitle", "", [0, 1]),
        (3, None, None, []),
        (4, "", "", []),
        (None, "***\nbody\nown", "***\nown", [1]),
        (5, long_line, long_line, []),
        (6, f"{replace_word(long_line, 50_000, 'changed')}\nend", "end", [0]),
        (
            7,
            f"{make_random_text(2, 20)}\n{reordered}",
            f"{make_random_text(2, 20)}\n{reordered}",
            [],
        ),
    ]
    passthrough_values = ["other"] * len(CONFLICTING_COLUMN_NAMES)
    actual = deduplicate_lines(make_documents(spark, [case[:2] for case in cases]))
    assert_same_rows(
        actual,
        [
            (doc_id, text, *passthrough_values, removed)
            for doc_id, _, text, removed in cases
        ],
    )


def test_empty_input(spark):
    assert deduplicate_lines(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("min_similarity", [0, 1.1])
def test_rejects_out_of_range_min_similarity(min_similarity):
    with pytest.raises(ValueError):
        LineSimilarity(min_similarity)


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.line_dedup(spark, data_dir).drop("n_removed"),
        brute_force_line_dedup(rows),
    )


def test_short_shared_passage_does_not_create_hot_bucket(spark, monkeypatch):
    row_counts = []

    def fake_group_similar(pairs, hot_buckets, *args):
        row_counts.extend([pairs.count(), hot_buckets.count()])
        return spark.range(0).selectExpr("id AS node", "id AS component")

    monkeypatch.setattr(line_dedup, "_group_similar", fake_group_similar)
    low_overlap = [
        (doc_id, f"{make_random_text(0, 12)} {make_random_text(doc_id, 100)}")
        for doc_id in range(2, 52)
    ]
    high_overlap = [
        (doc_id, f"{make_random_text(1, 60)} {make_random_text(doc_id, 20)}")
        for doc_id in range(52, 82)
    ]
    line_dedup.find_duplicate_lines(make_documents(spark, low_overlap + high_overlap))
    assert row_counts == [0, len(high_overlap)]


def test_multi_pass_comparison_cleans_up_intermediate_tables(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MIN_WORDS_PER_PASS", 1)
    rows = [
        (doc_id, replace_word(make_random_text(doc_id // 2, 20), 3, f"own{doc_id}"))
        for doc_id in range(12)
    ]
    with scratch_scope(spark):
        actual = line_dedup.find_duplicate_lines(make_documents(spark, rows))
        scratch_dir = Path(urlparse(scratch_path(spark, "unused")).path).parent
        assert [table.name.rpartition("-")[0] for table in scratch_dir.iterdir()] == [
            "removed-lines"
        ]
        assert_same_rows(
            actual.select("doc_id", "line_numbers"),
            [(doc_id, [0]) for doc_id in range(1, 12, 2)],
        )


def test_fetching_lines_does_not_shuffle_full_documents(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (i or None, f"{make_random_text(i, 2_000)}\nWanted, {i}!") for i in range(10)
    ]
    docs = materialize(
        make_documents(spark, rows + rows[:2]).select("doc_id", "text"), "documents"
    )
    actual = []
    second_lines = (
        line_dedup.fingerprint_lines(docs)
        .filter("line_no = 1")
        .withColumnRenamed("words_hash", "node")
    )
    lookup_keys = materialize(
        second_lines.select(
            "node", line_dedup._line_sort_key().alias("first")
        ).distinct(),
        "wanted",
    )
    n_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(line_dedup._fetch_words(lookup_keys, docs).collect()),
    )
    assert sorted(row.words for row in actual) == [f"wanted {i}" for i in range(10)]
    assert n_bytes < len(rows[0][1])


@pytest.fixture
def search_only(spark, monkeypatch):
    """Stub out the similarity comparison so that only candidate generation runs."""
    empty_components = spark.range(0).selectExpr("id AS node", "id AS component")
    monkeypatch.setattr(line_dedup, "_group_similar", lambda *args: empty_components)


def spy_on_table_writes(monkeypatch, on_write) -> None:
    write_table = scratch.write_table

    def write_table_spy(df, path, *options):
        written_df = write_table(df, path, *options)
        table_dir = Path(urlparse(path).path)
        on_write(table_dir.name.rpartition("-")[0], table_dir, written_df)
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_table_spy)


def test_word_codes_are_written_once_and_deleted_before_bucket_join(
    spark, monkeypatch, search_only
):
    code_table_sizes, remaining_table_counts = {}, []

    def on_write(label, table_dir, df):
        if "codes" in df.columns:
            code_table_sizes[table_dir] = df.count()
        if label == "segments":
            remaining_table_counts.append(
                sum(path.exists() for path in code_table_sizes)
            )

    spy_on_table_writes(monkeypatch, on_write)
    line_dedup.find_duplicate_lines(
        make_documents(
            spark, [(doc_id, make_random_text(doc_id, 30)) for doc_id in range(20)]
        )
    )
    assert sum(code_table_sizes.values()) == 20
    assert remaining_table_counts == [0]


def test_prefilter_stays_selective_when_shared_buckets_exceed_one_filter(
    spark, monkeypatch, search_only
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 64)
    monkeypatch.setattr(line_dedup, "_BUCKETS_PER_SIEVE", 128, raising=False)
    row_counts = Counter()
    spy_on_table_writes(
        monkeypatch, lambda label, table_dir, df: row_counts.update({label: df.count()})
    )
    near_duplicates = [
        (doc_id, f"{make_random_text(doc_id // 2, 40)} own{doc_id}")
        for doc_id in range(140)
    ]
    unrelated = [
        (doc_id, make_random_text(doc_id, 100)) for doc_id in range(1_000, 1_200)
    ]
    line_dedup.find_duplicate_lines(make_documents(spark, near_duplicates + unrelated))
    assert (row_counts["shared-buckets"], row_counts["line-pairs"]) == (700, 70)
    assert 0 <= row_counts["bucket-entries"] - 2 * 700 < 300


@pytest.mark.parametrize("percent", [30, 70, 75, 76, 80, 90, 99, 100])
def test_run_widths_cover_all_candidate_line_lengths(spark, percent):
    def max_edits(n_words: int) -> int:
        return n_words * (100 - percent) // 100

    widths = LineSimilarity(percent / 100).run_widths(col("id").cast("int"))
    for n_words, actual in spark.range(1, 250).select("id", widths).collect():
        candidate_lengths = [
            length
            for length in range(n_words, 4 * n_words)
            if max_edits(length) >= max(length - n_words, 1)
        ]
        assert sorted(actual) == sorted(
            {min(length // (max_edits(length) + 1), 4) for length in candidate_lengths}
        )


def test_run_widths_does_not_enumerate_lengths_for_long_lines(spark):
    widths = LineSimilarity().run_widths(col("id").cast("int"))
    assert spark.range(2_000_000_000, 2_000_000_001).select(widths).first()[0] == [4]


def test_ngram_counting_does_not_shuffle_one_row_per_ngram(spark, search_only):
    docs = make_documents(
        spark, [(doc_id, make_random_text(doc_id, 400)) for doc_id in range(50)]
    )
    assert (
        measure_max_shuffle_rows(spark, lambda: line_dedup.find_duplicate_lines(docs))
        <= 2 * 50
    )


def test_bucket_counts_are_exact_at_range_boundaries(spark):
    rng = random.Random(3)
    span = 1 << line_dedup._SHELF_BITS
    buckets = [
        range_id * span + offset
        for range_id in range(20)
        for offset in (0, 1, span // 2 - 1, span // 2, span - 1)
    ]
    rows = [(bucket, rng.random() < 0.3) for bucket in rng.choices(buckets, k=250)]
    actual = line_dedup._find_shared_buckets(
        spark.createDataFrame(rows, "bucket long, is_segment boolean"), n_passes=3
    )
    sizes = Counter(bucket for bucket, _ in rows)
    expected = [
        (bucket, size)
        for bucket, size in sizes.items()
        if size > 1 and (bucket, True) in rows
    ]
    assert sorted(tuple(row) for part in actual for row in part.collect()) == sorted(
        expected
    )


def test_oversized_buckets_and_extra_passes_do_not_drop_edges(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_RUNS_PER_SHELF", 30)
    monkeypatch.setattr(line_dedup, "_RUNS_PER_TASK", 1_000)
    written_labels = []
    spy_on_table_writes(
        monkeypatch, lambda label, table_dir, df: written_labels.append(label)
    )
    actual = deduplicate_lines(make_documents(spark, drifting_rows()))
    assert_same_rows(
        actual.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(drifting_rows()),
    )
    assert written_labels.count("shared-buckets") > 3


def test_long_lines_with_shared_passage_are_pruned_before_word_comparison(
    spark, monkeypatch
):
    row_counts = Counter()
    spy_on_table_writes(
        monkeypatch, lambda label, table_dir, df: row_counts.update({label: df.count()})
    )
    rows = [
        (doc_id, f"{make_random_text(0, 210)} {make_random_text(doc_id, 140)}")
        for doc_id in range(1, 31)
    ]
    assert line_dedup.find_duplicate_lines(make_documents(spark, rows)).isEmpty()
    assert (row_counts["crowds"], row_counts["candidates"]) == (30, 0)
