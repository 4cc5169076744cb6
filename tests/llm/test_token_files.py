import random
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from cardsieve.llm import queries, token_files
from cardsieve.llm.corpus import get_tokenizer_path
from cardsieve.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_random_text, make_skewed_documents

FRAGMENTS = [
    *"a b s t É ß Σ İ 7 . , ' ! 日 \U0001f600 ́ \x00".split(" "),
    *" \n\t\r\xa0 \x1c\x85",
    " ",
    " ",
]
FRAGMENTS += ["'ll", "word", "<|endoftext|>"]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)]
    rows = list(
        zip(
            rng.sample(range(-(10**12), 10**12), 1_503),
            [*texts, None, "", make_random_text(1, 170_000)],
        )
    )
    return [*rows, rows[0], (None, "no id")]


def expected_rows(rows: list[tuple], path: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    offset = 0
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        offset += len(ids)
    return expected


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [
        ("word_bpe_49k.json", 1, True),
        ("byte_bpe_50k.json", 50_256, True),
        ("word_bpe_49k.json", 70_000, False),
    ],
)
def test_token_files_match_full_text_tokenization(
    spark, tmp_path, name, end_id, by_word
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "a b%20[c]")
    manifest = write_token_files(
        make_documents(spark, rows),
        output_dir,
        get_tokenizer_path(name),
        end_id,
        by_word,
    )
    assert {part.id_bytes for part in manifest.collect()} == {
        2 if end_id < 65_536 else 4
    }
    assert_same_rows(
        read_token_files(spark, output_dir),
        expected_rows(rows, get_tokenizer_path(name), end_id),
    )


def test_files_can_be_memory_mapped_and_orphan_files_are_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 50)
    rows = [(doc_id, make_random_text(doc_id, 9)) for doc_id in range(200)]
    path = get_tokenizer_path("word_bpe_49k.json")
    (tmp_path / "000000-lostattempt.tokens").write_bytes(b"\xff" * 10)
    parts = (
        write_token_files(make_documents(spark, rows[::-1]), str(tmp_path), path, 1)
        .orderBy("part")
        .collect()
    )
    assert len(parts) > 1

    actual = []
    for part in parts:
        tokens = np.memmap(tmp_path / f"{part.name}.tokens", "<u2", "r")
        offsets = np.memmap(tmp_path / f"{part.name}.offsets", "<u8", "r").tolist()
        actual += [
            (part.base + start, tokens[start:end].tolist())
            for start, end in zip(offsets, offsets[1:])
        ]
    assert actual == [(row[1], row[-1]) for row in expected_rows(rows, path, 1)]
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_rows(rows, path, 1)
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, rows), str(tmp_path), path, 1)


def test_skewed_key_is_split_across_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_PART", 3_500)
    docs = make_skewed_documents(spark, 3_000)
    path = get_tokenizer_path("word_bpe_49k.json")
    assert (
        max(
            part.n_docs
            for part in write_token_files(docs, str(tmp_path), path, 1).collect()
        )
        < 700
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_rows(docs.collect(), path, 1)
    )


def test_encode_by_word_rejects_tokenizer_with_cross_word_tokens(spark, tmp_path):
    path = str(tmp_path / "spanning.json")
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(path)
    with pytest.raises(ValueError, match="across words"):
        write_token_files(
            make_documents(spark, []),
            str(tmp_path / "out"),
            path,
            1,
            encode_by_word=True,
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text(spark, tmp_path, rows):
    path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        make_documents(spark, rows), str(tmp_path), path, 1, encode_by_word=True
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_rows(rows, path, 1)
    )


def test_query_returns_offset_and_checksum_per_document(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = expected_rows(rows, get_tokenizer_path("word_bpe_49k.json"), 1)
    assert_same_rows(
        queries.token_files(spark, sample_dir), [row[:-1] for row in expected]
    )
