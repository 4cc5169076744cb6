import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, shiftright

from cardsieve.llm import queries
from cardsieve.llm.language_id import StoredCharacterModels, fit_language_identifier
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages for testing.
SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma ro".split(),
    "bb": "sch ein ung ber lich ta ü en".split(),
    "cc": "да не по ст ов ра ли".split(),
    "unseen": "xy qwo zzi ka vju oph ung".split(),
}


def make_sentence(language: str, seed: int, n_words: int = 25) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


TRAINING_ROWS = [
    (seed, make_sentence(language, seed), language)
    for seed, language in enumerate(["aa", "bb", "cc"] * 150)
]


@pytest.fixture(scope="module")
def identifier(spark):
    ignored_rows = [
        (None, None, "dd"),
        (1, "123 ?", "ee"),
        (2, make_sentence("unseen", 1), None),
    ]
    return fit_language_identifier(
        make_documents(spark, TRAINING_ROWS + ignored_rows, SCHEMA)
    )


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    def extract_ngrams(sentence: str) -> list[str]:
        padded = f"   {sentence} "
        return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]

    counts = {
        4: Counter(
            ngram for sentence in training_texts for ngram in extract_ngrams(sentence)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 65_536
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        next_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not next_counts:
            return probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(next_counts) * probability(ngram[1:])
        ) / sum(next_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_cross_entropy_matches_kneser_ney_reference(spark, identifier):
    texts = [make_sentence(language, 9_000, 6) for language in SYLLABLES] + ["k"]
    unnormalized_docs = make_documents(
        spark, [(0, f"1. {text.upper().replace(' ', ',  ')}!") for text in texts]
    )
    for text, (metrics,) in zip(
        texts,
        unnormalized_docs.select(identifier.models.measure(col("text"))).collect(),
    ):
        for language, entropy in zip(
            ("aa", "bb", "cc"), metrics.entropies, strict=True
        ):
            training_texts = [
                sentence for _, sentence, label in TRAINING_ROWS if label == language
            ]
            assert entropy == pytest.approx(
                reference_cross_entropy(training_texts, text)
            )


def test_probabilities_sum_to_one(spark):
    max_grams = 10**6
    models = fit_language_identifier(
        make_documents(spark, TRAINING_ROWS[:30], SCHEMA), max_grams
    ).models
    assert sum(len(ngram_table.hashes) for ngram_table in models.grams) <= max_grams
    for context in (" ka", "sch", "qqq"):
        packed = int.from_bytes(context.encode("utf-16-be"), "big") << 16
        assert models.probabilities(np.arange(65_536, dtype=np.uint64) + packed).sum(
            axis=1
        ) == pytest.approx([1] * 3)


def test_stored_model_probabilities_sum_to_one(spark):
    models = fit_language_identifier(
        make_documents(spark, TRAINING_ROWS[:30], SCHEMA), max_grams=300
    ).models
    assert isinstance(models, StoredCharacterModels)
    contexts = [
        int.from_bytes(context.encode("utf-16-be"), "big") << 16
        for context in (" ka", "sch", "qqq")
    ]
    ngrams = spark.range(65_536).select(
        explode(array(*[col("id") + packed for packed in contexts])).alias("gram")
    )
    sums = (
        models.probabilities(ngrams)
        .groupBy("lang", shiftright("gram", 16))
        .sum("probability")
        .collect()
    )
    assert [total for *_, total in sums] == pytest.approx([1] * 9)


def test_stored_model_matches_in_memory_model(spark, identifier):
    rows = [
        (doc_id, make_sentence(language, 7_000 + doc_id, 1 + doc_id))
        for doc_id, language in enumerate(list(SYLLABLES) * 5)
    ]
    docs = make_documents(
        spark,
        [*rows, rows[0], (None, "ta"), (20, None), (21, "12 ?"), (22, "한국어 글자")],
    )
    stored_identifier = fit_language_identifier(
        make_documents(spark, TRAINING_ROWS, SCHEMA), max_grams=300
    )
    actual, expected = (
        model.identify(docs).orderBy("doc_id").collect()
        for model in (stored_identifier, identifier)
    )
    assert stored_identifier.max_surprise == pytest.approx(
        identifier.max_surprise, rel=1e-9
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(tuple(row), abs=1e-9) for row in expected
    ]


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    languages = list(SYLLABLES) * 50
    docs = make_documents(
        spark,
        [
            (doc_id, make_sentence(language, 5_000 + doc_id))
            for doc_id, language in enumerate(languages)
        ],
    )
    confusion_matrix = Counter(
        (languages[row.doc_id], row.language)
        for row in identifier.identify(docs).collect()
    )
    assert confusion_matrix["unseen", "und"] == 50
    assert all(
        confusion_matrix[language, language] >= 44 for language in ("aa", "bb", "cc")
    )


def test_edge_case_rows(spark, identifier):
    long_text = f"{make_sentence('aa', 1, 50_000)} {make_sentence('bb', 2, 150_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \U0001f600"),
        (None, make_sentence("cc", 3)),
        (4, long_text),
        (4, long_text),
    ]
    actual = identifier.identify(make_documents(spark, rows)).select(
        "doc_id", "best_language", col("score") > 0
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert_same_rows(
        actual, [*undetermined, (None, "cc", True), (4, "bb", True), (4, "bb", True)]
    )
    assert identifier.identify(make_documents(spark, [])).count() == 0


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], SCHEMA
    )
    actual = fit_language_identifier(docs).identify(docs)
    assert_same_rows(actual.select("best_language", "score"), [("yy", 0.5)] * 2)


def test_empty_training_set_predicts_undetermined(spark):
    actual = fit_language_identifier(make_documents(spark, [], SCHEMA)).identify(
        make_documents(spark, [(1, "words")])
    )
    assert_same_rows(actual, [(1, "und", 0.0, None, True, "und")])


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = queries.language_id(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    rows = predictions.filter("held_out").collect()
    assert len(rows) > 100 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    assert np.mean([row.rejected for row in rows]) <= 0.1
