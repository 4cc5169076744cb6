"""Helpers for reading corpus tables and joining narrow findings tables back to their documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cardsieve.operators.joins import sieve
from cardsieve.sources.filesystem import escape_glob
from cardsieve.sources.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")
MAX_BROADCAST_BYTES = 64 << 20
# Above this many findings, the Bloom filter's false positive rate exceeds 25%.
MAX_SIEVED_FINDINGS = 100_000_000
_BYTES_PER_ROW = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def sanitized_text() -> Column:
    """Sanitize ``text`` for Python workers: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> list[Column]:
    """Return a key that identifies a document even with duplicate or null IDs. Duplicate rows share a key."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(
    materialized_df: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint if a materialized table's measured size is small; otherwise leave it to a shuffle join.

    ``extra_bytes`` is the size of a row's arrays and strings.
    """
    return (
        broadcast(materialized_df)
        if _is_broadcastable(materialized_df, extra_bytes)
        else materialized_df
    )


def _is_broadcastable(materialized_df: DataFrame, extra_bytes: Column | int) -> bool:
    (n_bytes,) = materialized_df.agg(
        F.sum(lit(_BYTES_PER_ROW).cast("long") + extra_bytes)
    ).first()
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def join_findings(
    docs_df: DataFrame,
    findings_df: DataFrame,
    how: str,
    name: str | None = None,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join documents to their findings on :data:`DOCUMENT_KEY`, nesting each finding in the struct column ``name``.

    ``how`` is inner, left, left_semi or left_anti. A small findings table is broadcast to avoid shuffling the texts.
    For larger ones, a fixed-size Bloom filter selects the documents that may match, and only those are shuffled.
    A full shuffle is used only if the findings would saturate the filter. All strategies give the same result.
    """
    name = name or unique_column_name(docs_df, "finding")
    materialized_df = materialize(findings_df, "findings")
    nested_df = materialized_df.select(struct("*").alias(name))
    join_condition = col("doc_id").eqNullSafe(col(name)["doc_id"]) & (
        xxhash64("text") == col(name)["text_hash"]
    )
    if _is_broadcastable(materialized_df, extra_bytes):
        return docs_df.join(broadcast(nested_df), join_condition, how)
    if materialized_df.count() > MAX_SIEVED_FINDINGS:
        return docs_df.join(nested_df, join_condition, how)

    keys_df = materialized_df.select(*DOCUMENT_KEY)
    # A sort-merge join would sort the texts and spill them to disk a second time.
    joined_df = sieve(docs_df, keys_df, document_key()).join(
        nested_df.hint("shuffle_hash"), join_condition, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        sieve(docs_df, keys_df, document_key(), held_back=True),
        allowMissingColumns=True,
    )
