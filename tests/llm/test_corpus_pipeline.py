import random

import pyarrow as pa
import pytest

import corpus_pipeline
from cardsieve.llm.corpus import get_tokenizer_path
from cardsieve.llm.sentence_pieces import decode_pieces
from cardsieve.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_random_text, replace_word

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = make_random_text(501, 12)
ARTICLE = make_random_text(502, 400)
QUESTION = make_random_text(503, 20)
# "grokhead" is a made-up placeholder for an offensive word.
TOXIC_TEXTS = {
    doc_id: f"{make_random_text(doc_id, 20)} grokhead" for doc_id in range(100, 130)
}
CLEAN_TEXTS = {doc_id: make_random_text(doc_id, 20) for doc_id in range(100)} | {
    200: f"{ARTICLE}\n{FOOTER}",
    201: make_random_text(504, 30_000),
}


def randomize_line_breaks(text: str) -> str:
    rng = random.Random(0)
    return "".join(word + rng.choice("         \n") for word in text.split())


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    edge_cases = {
        300: f"{FOOTER.replace(' ', ', ')}\nan ending of its own",
        301: CLEAN_TEXTS[0],
        302: randomize_line_breaks(CLEAN_TEXTS[200]),
        303: f"{make_random_text(505, 300)} {QUESTION} {make_random_text(506, 300)}",
        400: None,
        401: "",
        None: "a text without an id",
    }
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in (CLEAN_TEXTS | TOXIC_TEXTS | edge_cases).items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_TEXTS)) for doc_id in range(0, 130, 2)
    ] + [(400, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    make_documents(spark, [*rows, rows[1]], SCHEMA).withColumnRenamed(
        "row", "removed_lines"
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus_dir), name)
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in filtered_df.collect()}
        )
        docs = filtered_df
    assert removed_ids == [set(TOXIC_TEXTS), {301}, {302, 401}, {303}]
    assert all(
        row.n_chars == len(row.text or "") and row.removed_lines == "other"
        for row in docs.collect()
    )


def test_token_ids_decode_to_cleaned_texts(spark, corpus_dir):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    expected = CLEAN_TEXTS | {
        300: "an ending of its own",
        400: "",
        None: "a text without an id",
    }
    assert_same_rows(decoded_df.select("doc_id", "text"), expected.items())


def test_removes_near_duplicate_lines_differing_by_one_word(spark, corpus_dir):
    lines = [make_random_text(600 + i, 5 + i) for i in range(40)]
    edited_lines = [
        replace_word(line, i // 2, "changed") for i, line in enumerate(lines)
    ]
    texts = {1: "\n".join(lines), 2: "\n".join([*edited_lines, "an ending of its own"])}
    docs = make_documents(
        spark,
        [(doc_id, text, None, None, len(text)) for doc_id, text in texts.items()],
        SCHEMA,
    )
    for name in ("line_dedup", "simhash_dedup"):
        docs = materialize(
            dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir), name
        )
    assert_same_rows(
        docs.select("doc_id", "text"), [(1, texts[1]), (2, "an ending of its own")]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, corpus_dir, stage):
    assert stage(spark, make_documents(spark, [], SCHEMA), corpus_dir).collect() == []


@pytest.mark.parametrize(
    "name, own_limit",
    [("toxicity", None), ("sentence_pieces", None), ("sentence_pieces", 50_000)],
)
def test_python_stages_limit_arrow_batch_size(spark, corpus_dir, name, own_limit):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    dict(corpus_pipeline.STAGES)[name](
        session, make_documents(session, [], SCHEMA), corpus_dir
    )
    texts_df = session.range(0, 1_000, 1, 1).selectExpr("rpad(id, 10000, 'x') AS text")
    (max_batch_bytes,) = max(
        texts_df.mapInArrow(get_batch_sizes, "n_bytes long").collect()
    )
    assert max_batch_bytes < 2 * (own_limit or 1 << 20)
