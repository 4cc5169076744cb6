"""Queries that run each operator on its full input table in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cardsieve.llm.corpus import read_table, get_tokenizer_path
from cardsieve.llm.decontamination import flag_contaminated
from cardsieve.llm.embedding_dedup import group_similar_vectors
from cardsieve.llm.language_id import fit_language_identifier
from cardsieve.llm.line_dedup import deduplicate_lines
from cardsieve.llm.secret_scan import DEFAULT_DETECTORS, scan_secrets
from cardsieve.llm.sentence_pieces import encode_pieces
from cardsieve.llm.sharding import text_bytes, write_shards
from cardsieve.llm.simhash_dedup import group_near_duplicates
from cardsieve.llm.token_files import read_token_files, write_token_files
from cardsieve.llm.toxicity import ToxicityChain, fit_toxicity_chain
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.sources.scratch import scratch_path

SHARD_BYTES = 16 << 20
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
PIECE_MODEL = "piece_bpe_32k.model"


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document with the benchmark items for which it contains at least 80% of the five-word shingles."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(col("items.item_id").cast("array<string>"), ",")
    return flagged.withColumns(
        {"n_items": size("items").cast("long"), "item_ids": item_ids}
    ).drop("items")


def sharding(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    shards, manifest = write_shards(
        docs, root or scratch_path(spark, "shards"), max_bytes
    )
    meta = manifest.select(
        "shard_id", "prefix", "depth", col("n_bytes").alias("shard_bytes"), "oversized"
    )
    written = shards.select("doc_id", "shard_id", text_bytes().alias("n_bytes"))
    return written.join(broadcast_if_small(meta, meta.count()), "shard_id").select(
        "doc_id", "n_bytes", *meta.columns
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    lang_pred = col("best_language").alias("lang_pred")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        lang_pred,
        "score",
        "cross_entropy",
        "rejected",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary token files, then read back each document's location and checksum."""
    root = root or scratch_path(spark, "tokens")
    tokenizer = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        root,
        tokenizer,
        END_ID,
        encode_by_word=True,
    )
    return read_token_files(spark, root, with_ids=False)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component at a cosine similarity of at least 0.9."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at a Hamming distance of at most four."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and verdict, using ``source`` as owner and ``doc_id`` as repository.

    ``spans`` lists all findings as ``kind:start:end``, and ``base_sha256`` hashes the spans from ``certain`` detectors.
    """

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("findings", lambda x: x[field].isin(*values))

    certain_kinds = [
        detector.kind for detector in DEFAULT_DETECTORS if detector.certain
    ]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *[
            size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        sha2(format_spans(filter_by("kind", *certain_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        *[
            size(filter_by("verdict", name)).cast("long").alias(f"n_{name}")
            for name in ("live", "shared", "example")
        ],
        format_spans(filter_by("verdict", "live")).alias("live_spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from each document, keeping the first occurrence in the corpus."""
    docs = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the labels in ``data_dir``, predicting junk first and then toxicity."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (col("quality") == 0).alias("junk"), "toxic"
    )
    return fit_toxicity_chain(docs, labels, ["junk", "toxic"])


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxic and junk probabilities, and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_toxicity(spark, docs, data_dir).score(docs, reject=["toxic"])
    probabilities = [
        col("probabilities")[name].alias(f"p_{name}") for name in ("toxic", "junk")
    ]
    return scored.select("doc_id", col("rejected").alias("toxic"), *probabilities)


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
