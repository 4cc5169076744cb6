"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the documents whose hash starts with its prefix. Its ``shard_id`` is a 1 bit followed by that prefix:
shard 1 holds everything, and shard s splits into 2s and 2s + 1. As the corpus grows, a document therefore either
stays in its shard or moves to a descendant, and shards that do not overflow are not split.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.corpus import unique_column_name
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import read_parquet, write_table

HASH_BITS = 62
BITS_PER_PASS = 4


def text_bytes() -> Column:
    """Return the size of a row's text in UTF-8 bytes, or 0 if the text is null."""
    return zeroifnull(octet_length("text")).cast("long")


def _max_depth_shard() -> Column:
    """Return a row's shard id at maximum depth by hashing ``doc_id``, or ``text`` if the id is null."""
    key_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64(col("doc_id").cast("long"))
    )
    return shiftrightunsigned(key_hash, 64 - HASH_BITS).bitwiseOR(1 << HASH_BITS)


def _ancestor_shard(shard: Column | str, levels: Column | int) -> Column:
    return call_function("shiftright", shard, lit(levels))


def build_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return each shard's ``shard_id``, ``depth``, binary ``prefix``, ``n_docs``, ``n_bytes`` and ``oversized``.

    Only buckets larger than ``max_bytes`` are split. The prefixes cover the whole hash space, so a shard may be
    empty, and empty input produces one empty shard. Neither a single text nor rows with the same id can be split
    across shards: if they exceed the limit on their own, they get a dedicated shard flagged ``oversized``.

    The texts are scanned once. Each later pass aggregates several levels at a time, reading only the rows of
    buckets that still exceed the limit.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = materialize(
        docs.select(_max_depth_shard().alias("path"), text_bytes().alias("n_bytes")),
        "shard-weights",
    )
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    passes = []
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length()
    while True:
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)
        passes.append(
            materialize(
                _build_buckets(pending, min_depth, max_depth, max_bytes),
                "shard-buckets",
            )
        )
        buckets_to_split = (
            passes[-1]
            .filter(col("splits") & (col("shard_id") >= 1 << max_depth))
            .select("shard_id")
        )
        if not (n_to_split := buckets_to_split.count()):
            break
        in_bucket = _ancestor_shard("path", HASH_BITS - max_depth) == col("shard_id")
        remaining_rows = pending.join(
            broadcast_if_small(buckets_to_split, n_to_split), in_bucket, "left_semi"
        )
        pending = materialize(remaining_rows, "shard-weights")
        min_depth = max_depth + 1

    buckets = reduce(DataFrame.unionByName, passes)
    child_ids = explode(array(col("shard_id") * 2, col("shard_id") * 2 + 1))
    shard_ids = (
        docs.sparkSession.range(1, 2, 1, 1)
        .union(buckets.filter("splits").select(child_ids))
        .toDF("shard_id")
    )
    shards = shard_ids.join(buckets, "shard_id", "left").fillna(
        {"n_docs": 0, "n_bytes": 0, "splits": False}
    )
    prefix = substring(F.bin("shard_id"), 2, HASH_BITS)
    directory = shards.filter(~col("splits")).select(
        "shard_id",
        length(prefix).alias("depth"),
        prefix.alias("prefix"),
        "n_docs",
        "n_bytes",
        (col("n_bytes") > max_bytes).alias("oversized"),
    )
    return materialize(directory, "shard-directory")


def _build_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate the non-empty buckets from ``min_depth`` through ``max_depth``, with a ``splits`` flag for each."""
    aggregations = [F.sum("n_docs").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")]
    aggregations += [F.min("low").alias("low"), F.max("high").alias("high")]
    row_stats = df.withColumns(
        {"n_docs": lit(1), "low": col("path"), "high": col("path")}
    )
    return (
        row_stats.groupBy(
            _ancestor_shard("path", HASH_BITS - max_depth).alias("deepest")
        )
        .agg(*aggregations)
        .withColumn("levels", explode(sequence(lit(0), lit(max_depth - min_depth))))
        .groupBy(_ancestor_shard("deepest", col("levels")).alias("shard_id"))
        .agg(*aggregations)
        .withColumn(
            "splits", (col("n_bytes") > max_bytes) & (col("low") != col("high"))
        )
        .drop("low", "high")
    )


def assign_shards(
    docs: DataFrame, directory: DataFrame, shard_column: str = "shard_id"
) -> DataFrame:
    """Add each row's shard id to ``docs`` as ``shard_column``, replacing any existing column of that name.

    The directory is expanded into slots indexed by the leading hash bits, and several slots may point to the same
    shard. There are at most four times as many slots as shards; the rare shards deeper than the index share a slot.
    """
    n_shards, max_depth = directory.agg(count("*"), F.max("depth")).first()
    slot_bits = min(max_depth, n_shards.bit_length() + 1)
    shift = greatest(slot_bits - col("depth"), lit(0))
    prefix = _ancestor_shard("shard_id", greatest(col("depth") - slot_bits, lit(0)))
    slots = sequence(
        call_function("shiftleft", prefix, shift),
        call_function("shiftleft", prefix + 1, shift) - 1,
    )

    temp_col = unique_column_name(docs, f"{shard_column.lower()}_slot")
    entry = col(temp_col)
    lookup = directory.select("shard_id", "depth", explode(slots).alias("slot")).select(
        struct("*").alias(temp_col)
    )
    in_slot = (
        _ancestor_shard(_max_depth_shard(), HASH_BITS - slot_bits) == entry["slot"]
    )
    in_shard = (
        _ancestor_shard(_max_depth_shard(), HASH_BITS - entry["depth"])
        == entry["shard_id"]
    )
    joined = docs.join(
        broadcast_if_small(lookup, n_shards + (1 << slot_bits)), in_slot & in_shard
    )
    return joined.withColumn(shard_column, entry["shard_id"]).drop(temp_col)


def write_shards(
    docs: DataFrame, root: str, max_bytes: int, shard_column: str = "shard_id"
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard under ``root``/shards, then the shard directory; return scans of both.

    All rows and columns are written, including duplicates and rows with a null id or text. An oversized shard with
    multiple rows is spread over several files so that a single task does not write all of it. ``root`` must not
    contain output from a previous run. The shards are complete once the directory table exists.
    """
    directory = build_directory(docs, max_bytes)
    assigned = assign_shards(docs, directory, shard_column)
    _repartition_by_file(
        assigned, directory, max_bytes, shard_column
    ).write.partitionBy(shard_column).parquet(f"{root}/shards")
    shards = read_parquet(docs.sparkSession, assigned.schema, f"{root}/shards")
    return shards, write_table(directory, f"{root}/directory")


def _repartition_by_file(
    assigned: DataFrame, directory: DataFrame, max_bytes: int, shard_column: str
) -> DataFrame:
    """Repartition by shard, salting oversized shards. A retried task assigns its rows to the same files."""
    n_files = least(ceil(col("n_bytes") / max_bytes), "n_docs").alias("n_files")
    oversized_shards = directory.select("shard_id", n_files).filter(col("n_files") > 1)
    if not (n_oversized := oversized_shards.count()):
        return assigned.repartition(shard_column)
    temp_col = unique_column_name(assigned, "overflow")
    file_counts = broadcast_if_small(
        oversized_shards.select(struct("*").alias(temp_col)), n_oversized
    )
    joined = assigned.join(
        file_counts, col(shard_column) == col(temp_col)["shard_id"], "left"
    )
    salt = pmod(F.hash("text", spark_partition_id()), col(temp_col)["n_files"])
    return joined.repartition(shard_column, salt).drop(temp_col)
