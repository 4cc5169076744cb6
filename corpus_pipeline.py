"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema, including extra columns.
Every stage processes texts without truncation and returns an empty result for empty input.

Stages that pass texts to Python workers set a byte limit on the session's Arrow batches, unless one is already set.
Their results are lazy, so the limit remains set after a stage is called directly; :func:`run` restores the setting.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cardsieve.llm.corpus import read_table, get_tokenizer_path, unique_column_name
from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.line_dedup import deduplicate_lines
from cardsieve.llm.queries import PIECE_MODEL, fit_toxicity
from cardsieve.llm.sentence_pieces import encode_pieces
from cardsieve.llm.simhash_dedup import drop_near_duplicates
from cardsieve.session import build_session, session_settings
from cardsieve.sources.filesystem import TemporaryFolder
from cardsieve.sources.scratch import scratch_path, scratch_scope
from cardsieve.sources.tables import write_table

BATCH_BYTES = 1 << 20
_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _get_arrow_batch_limit(spark: SparkSession) -> str:
    return spark.conf.get(_BATCH_LIMIT_KEY, None) or str(BATCH_BYTES)


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Cap Arrow batch bytes. The default is 10,000 texts of any length, and a task holds several off-heap copies."""
    spark.conf.set(_BATCH_LIMIT_KEY, _get_arrow_batch_limit(spark))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, using a classifier chain fitted on the labelled subset.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and rows with a null id are
    classified as usual.
    """
    _set_arrow_batch_limit(spark)
    return fit_toxicity(spark, docs, sf_dir).drop_rejected(docs, reject=["toxic"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line in each group of exact or near-duplicate lines, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept, and duplicate
    rows get the same result.
    """
    removed_column = unique_column_name(docs, "removed_lines")
    is_changed = size(removed_column) > 0
    return (
        deduplicate_lines(docs, removed_column=removed_column, drop_emptied=True)
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .drop(removed_column)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, verified by a round-trip decode. Null texts are treated as empty."""
    _set_arrow_batch_limit(spark)
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in shared scratch storage until the next stage finishes."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = scratch_path(spark, "pipeline")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, work_dir, name)
        with scratch_scope(spark), session_settings(
            spark, {_BATCH_LIMIT_KEY: _get_arrow_batch_limit(spark)}
        ):
            docs = write_table(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet table of token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
