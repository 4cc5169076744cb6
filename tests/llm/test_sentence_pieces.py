import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardsieve.llm import batches, queries, sentence_pieces
from cardsieve.llm.corpus import get_tokenizer_path
from cardsieve.llm.sentence_pieces import (
    MergeOrder,
    StreamingViterbi,
    decode_pieces,
    encode_pieces,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_random_text

FRAGMENTS = [
    *"aeinrst.,=-*ÉЖ日7\n\t\x00́\U0001f600\U00010348",
    " ",
    " ",
    "    ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
]
vocabularies = st.dictionaries(
    st.text("abc", min_size=2, max_size=4), st.integers(-9, -1).map(float)
)
short_texts = st.text("abc", max_size=40)


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


@given(vocabularies, short_texts)
def test_streaming_viterbi_matches_full_lattice_score(pieces, text):
    scores = {"a": -4.0, "b": -3.0, "c": -5.0, **pieces}
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(
            max(
                best[start] + scores[text[start:end]]
                for start in range(end)
                if text[start:end] in scores
            )
        )
    actual = list(StreamingViterbi(scores).segment(text))
    assert "".join(actual) == text and sum(map(scores.get, actual)) == best[-1]


@given(vocabularies, short_texts)
def test_merge_order_segmentation_matches_reference_bpe(pieces, text):
    scores = {"a": -20.0, "b": -20.0, "c": -20.0, **pieces}
    symbols = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        position = min(merges)[1]
        symbols[position : position + 2] = ["".join(symbols[position : position + 2])]
    assert list(StreamingViterbi(scores, MergeOrder(scores)).segment(text)) == symbols


def test_pieces_are_emitted_with_bounded_lookahead():
    rng, n_read, n_emitted = random.Random(0), 0, 0

    def stream_characters():
        nonlocal n_read
        for n_read in range(1, 20_001):
            yield rng.choice("abcd")

    for piece in StreamingViterbi(
        {"a": -2, "b": -2, "c": -2, "ab": -3, "bc": -2.5, "abca": -4}
    ).segment(stream_characters()):
        n_emitted += len(piece)
        assert n_read - n_emitted <= 24
    assert n_emitted == 20_000


def test_ids_match_sentencepiece_and_round_trip(spark, model_path, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(sentence_pieces, "MAX_REMEMBERED_BYTES", 100_000)
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_file=model_path)
    texts = [
        "".join(rng.choice(FRAGMENTS) * rng.choice([1, 1, 2, 19]) for _ in range(20))
        for _ in range(2_000)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                None,
                "",
                " ",
                make_random_text(1, 50_000),
                "inter" * 20_000,
                " " * 5_001,
            ]
        )
    )
    rows += [rows[0], (None, "no id")]

    encoded = encode_pieces(make_documents(spark, rows), model_path)
    expected_ids = reference.encode([text or "" for _, text in rows])
    expected = [
        (doc_id, ids, len(ids), True, text or "")
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_same_rows(decode_pieces(encoded, model_path), expected)


def test_lossy_encoding_sets_round_trip_to_false(spark, model_path):
    assert (
        encode_pieces(make_documents(spark, [(1, "a▁b")]), model_path)
        .first()
        .round_trip
        is False
    )


def test_decodes_edge_case_ids(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    valid_sequences = [
        [],
        [1, 2],
        [1, *reference.encode("two words"), 2],
        [0, 272],
        [3 + 0xFF, 272],
        [3 + 0x20, 272],
    ]
    rows = [*enumerate(valid_sequences), (10, None), (11, [None, -5, 10**6])]
    expected = [
        (doc_id, reference.decode(ids)) for doc_id, ids in enumerate(valid_sequences)
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_path
    )
    assert_same_rows(
        decoded.drop("ids"), [*expected, (10, None), (11, reference.decode([0, 0, 0]))]
    )


def test_empty_input(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_query_ids_match_sentencepiece(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [(row.doc_id, reference.encode(row.text), True) for row in rows]
    assert_same_rows(
        queries.sentence_pieces(spark, sample_dir).drop("n_tokens"), expected
    )
