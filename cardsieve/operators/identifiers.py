"""Uniqueness and completeness checks for transaction ids, and duplicate row detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    getbit,
    inline,
    lag,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from cardsieve.functions.aggregates import total, sum_if
from cardsieve.functions.rules import finite_amount
from cardsieve.operators import joins
from cardsieve.operators.joins import HotKeys
from cardsieve.schema import LABEL_COLUMNS, TRANSACTION_COLUMNS
from cardsieve.sources.scratch import materialize

# Each bitmap covers 2**6 ids. Dropping these numbers of low bits from an id gives progressively coarser groups
# of adjacent ids, each with at most 2**20 members. The remaining groups, at most 2**18, are compared last.
_WORD_BITS = 6
_GROUP_BITS = (26, 46)


def check_id_uniqueness(df: DataFrame) -> DataFrame:
    """Count the duplicate ids in each file, before and after dropping exact duplicate rows.

    Only ids go through the large shuffle. Full rows are compared only where the id is duplicated or null.
    """
    keys = ["id", "source_file"]
    copies = col("copies")
    has_id = col("id.tx_id").isNotNull()
    keyed_df = df.withColumn("id", struct("tx_id"))
    # Ids that occur once in a file are aggregated into a single row with a null id.
    id_counts_df = materialize(
        df.groupBy("tx_id", "source_file")
        .agg(count("*").alias("copies"))
        .groupBy(
            when((copies > 1) | col("tx_id").isNull(), struct("tx_id")).alias("id"),
            "source_file",
        )
        .agg(F.sum(copies).alias("copies"), count("tx_id").alias("n_ids")),
        "id-tallies",
    )
    candidates_df = id_counts_df.filter(col("id").isNotNull())
    if candidates_df.count() <= joins.MAX_BROADCAST_ROWS:
        matched_df = keyed_df.join(broadcast(candidates_df), keys, "left_semi")
    else:
        filtered_df = joins.sieve(keyed_df, candidates_df.select(keys)).withColumn(
            "task", spark_partition_id()
        )
        matched_df = (
            HotKeys.from_sizes(candidates_df, keys, "copies")
            .join(filtered_df, candidates_df.select(keys), "task")
            .drop("task")
        )
    versions_df = matched_df.distinct().groupBy(keys).agg(count("*").alias("versions"))
    return (
        id_counts_df.unionByName(versions_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.sum(copies).alias("n_rows"),
            sum_if(col("id").isNotNull() & ~has_id, "copies").alias("n_null_ids"),
            F.sum("n_ids").alias("n_ids"),
            (sum_if(col("id").isNull(), "copies") + total("versions")).alias(
                "n_distinct_rows"
            ),
            count_if(has_id & (copies > 1)).alias("repeated_before"),
            count_if(has_id & (col("versions") > 1)).alias("repeated_after"),
        )
        .withColumn("is_unique", col("repeated_after") == 0)
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicate id and whether its rows are identical ('copy') or differ in 'label' or 'content'.

    A first pass reads only the id column to find the few ids whose rows need comparing.
    """
    id_counts_df = df.filter(col("tx_id").isNotNull()).groupBy("tx_id").count()
    duplicate_ids_df = materialize(
        id_counts_df.filter(col("count") > 1), "repeated-ids"
    )
    duplicate_rows_df = HotKeys.from_sizes(duplicate_ids_df, ["tx_id"], "count").join(
        df.withColumn("task", spark_partition_id()),
        duplicate_ids_df.select("tx_id"),
        spread_by="task",
    )
    content_cols = [name for name in TRANSACTION_COLUMNS if name not in LABEL_COLUMNS]
    kind = (
        when(col("n_versions") == 1, "copy")
        .when(col("n_contents") == 1, "label")
        .otherwise("content")
    )
    return (
        duplicate_rows_df.groupBy("tx_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("source_file").alias("n_files"),
            count_distinct(struct(*TRANSACTION_COLUMNS)).alias("n_versions"),
            count_distinct(struct(*content_cols)).alias("n_contents"),
        )
        .select("tx_id", "n_rows", "n_files", "n_versions", kind.alias("kind"))
    )


def _find_gaps_within_words(bitmaps_df: DataFrame) -> DataFrame:
    def pair_with_previous(tx_id: Column, index: Column) -> Column:
        return struct(get("ids", index - 1).alias("below"), tx_id.alias("above"))

    offsets = sequence(lit(0), lit(2**_WORD_BITS - 1))
    set_bits = F.filter(offsets, lambda bit: getbit("present", bit) == 1)
    return (
        bitmaps_df.filter(bit_count("present") <= col("high") - col("low"))
        .select(
            transform(set_bits, lambda bit: shiftleft("word", _WORD_BITS) + bit).alias(
                "ids"
            )
        )
        .select(
            inline(
                F.filter(
                    transform("ids", pair_with_previous),
                    lambda gap: gap.above > gap.below + 1,
                )
            )
        )
    )


def _find_gaps_between_spans(spans_df: DataFrame, *partition_cols: str) -> DataFrame:
    previous_high = lag("high").over(Window.partitionBy(*partition_cols).orderBy("low"))
    return spans_df.select(previous_high.alias("below"), col("low").alias("above"))


def find_missing_id_ranges(df: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing ids between the minimum and maximum id.

    Ids arrive nearly sorted, so packing them into bitmaps shrinks the shuffle about 64-fold. Each gap is
    either within one bitmap or between two adjacent id spans at exactly one grouping level.
    This avoids both a global sort and enumerating the missing ids.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("tx_id", lit(2**_WORD_BITS)).cast("int")
    )
    spans_df = materialize(
        df.filter(col("tx_id").isNotNull())
        .groupBy(shiftright("tx_id", _WORD_BITS).alias("word"))
        .agg(
            bit_or(bit_mask).alias("present"),
            F.min("tx_id").alias("low"),
            F.max("tx_id").alias("high"),
        ),
        "id-bitmaps",
    )
    gaps_df = _find_gaps_within_words(spans_df)
    for shift in _GROUP_BITS:
        grouped_df = spans_df.withColumn("group", shiftright("low", shift))
        gaps_df = gaps_df.unionByName(_find_gaps_between_spans(grouped_df, "group"))
        spans_df = grouped_df.groupBy("group").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    first = col("below") + 1
    last = col("above") - 1
    return (
        gaps_df.unionByName(_find_gaps_between_spans(spans_df))
        .filter(first < col("above"))
        .select(
            first.alias("first_missing"),
            last.alias("last_missing"),
            (last - first + 1).alias("n_missing"),
        )
    )


def count_cross_file_duplicates(df: DataFrame) -> DataFrame:
    """Return the pairs of files that share identical rows, with the count and total amount of those rows.

    Rows are aggregated by the set of files that contain them, so only those few sets are exploded into
    pairs. Pairing each file with itself also yields its own row count. The sets are first repartitioned
    by member file, so that no single task generates all pairs of a set.
    """
    file_sets_df = (
        df.groupBy(*TRANSACTION_COLUMNS)
        .agg(sort_array(collect_set("source_file")).alias("files"))
        .groupBy("files")
        .agg(count("*").alias("n_rows"), total(finite_amount()).alias("amount"))
    )
    pairs_df = (
        file_sets_df.select("*", posexplode("files").alias("place", "file_b"))
        .repartition("file_b")
        .withColumn("file_a", explode(F.slice("files", 1, col("place") + 1)))
        .groupBy("file_a", "file_b")
        .agg(F.sum("n_rows").alias("n_shared"), F.sum("amount").alias("shared_amount"))
    )
    n_rows_b = F.max("n_shared").over(Window.partitionBy("file_b"))
    return pairs_df.withColumn("share_of_b", col("n_shared") / n_rows_b).filter(
        col("file_a") != col("file_b")
    )
