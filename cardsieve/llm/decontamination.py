"""Detect benchmark contamination in documents, using only built-in Spark functions (no UDFs).

A short item in a long document has a Jaccard similarity near zero, so fixed-length signatures would miss it.
Items are therefore bucketed by size, and each bucket uses bottom-k MinHash sketches with its own k: one more than
the number of unmatched shingles allowed for its largest item. A document that contains an item then shares at
least one hash with the item's sketch. A document's sketch also holds its smallest hashes, up to the maximum sketch
hash of any bucket whose items could fit in the document, so it grows with document length.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    join_findings,
)
from cardsieve.llm.words import evaluate_once, normalized_words, shingle_at, shingles
from cardsieve.sources.scratch import materialize

ITEMS_PER_VERIFICATION = 1_000
# An index too large to broadcast is replicated this many times for a salted join, to reduce skew from hot shingles.
INDEX_COPIES = 16
MAX_BROADCAST_INDEX_ROWS = 1_000_000
_LEAST_HASH = -(1 << 63)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Find all (document, item) pairs where the document has at least ``min_containment`` of the item's shingles.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. The result has ``doc_id``, ``text_hash``, ``item_id``,
    ``n_shingles`` (the item's distinct shingle count), ``n_shared`` and ``containment``, which is computed exactly
    from the words. There are no false negatives, regardless of document length or shingle position. Case,
    whitespace and punctuation are ignored, and the threshold is inclusive.

    An item shorter than one shingle is matched as a single phrase. Null texts and texts without words never
    match, on either side. Duplicate rows produce one result, missing IDs are reported as null, and other columns
    are ignored. If either input is empty, the result is empty.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment above 0 and at most 1"
        )
    items_df = materialize(
        _sketch_items(benchmark_df, shingle_words, min_containment),
        "benchmark-sketches",
    )
    # The size limit doubles from one bucket to the next, so this collects a few dozen rows at most.
    buckets = (
        items_df.groupBy("width", "max_size")
        .agg(
            F.min("needed").alias("needed"),
            F.max(array_max("sketch")).alias("ceiling"),
            count("*").alias("n"),
        )
        .collect()
    )
    widths = sorted({bucket.width for bucket in buckets}) or [shingle_words]
    n_batches = max(
        1, math.ceil(sum(bucket.n for bucket in buckets) / ITEMS_PER_VERIFICATION)
    )
    candidates_df = _find_candidates(
        _sketch_documents(docs_df, buckets, widths), items_df
    )
    return _verify_candidates(candidates_df, docs_df, items_df, widths, n_batches)


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``max_containment`` and matched ``items``.

    A clean document has no items and a containment of 0. See :func:`find_contamination` for the options.
    """
    matches_df = (
        find_contamination(docs_df, benchmark_df, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("item_id", "containment"))).alias("items"))
    )
    join_condition = col("doc.doc_id").eqNullSafe(col("found.doc_id")) & (
        col("doc.text_hash") == col("found.text_hash")
    )
    flagged_df = (
        docs_df.select(document_key())
        .alias("doc")
        .join(matches_df.alias("found"), join_condition, "left")
    )
    return flagged_df.select(
        "doc.doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce(array_max("items.containment"), lit(0.0)).alias("max_containment"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop the documents matched by :func:`find_contamination`, preserving all columns."""
    contaminated_keys_df = (
        find_contamination(docs_df, benchmark_df, **options)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_findings(docs_df, contaminated_keys_df, "left_anti")


def _sketch_items(
    benchmark_df: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    def get_min_overlap(size: Column) -> Column:
        return greatest(ceil(size * min_containment - 1e-9), lit(1))

    words, size = col("words"), F.size("shingles")
    item_shingles = when(
        F.size(words) < shingle_words, array(array_join(words, " "))
    ).otherwise(array_distinct(shingles(words, shingle_words)))
    max_size = F.pow(lit(2), length(F.bin(size - 1))).cast("long")
    k = (col("max_size") - get_min_overlap(col("max_size")) + 1).cast("int")
    return (
        benchmark_df.select("item_id", normalized_words(col("text")).alias("words"))
        .filter(F.size(words) > 0)
        .distinct()
        .select(
            "item_id",
            least(F.size(words), lit(shingle_words)).alias("width"),
            item_shingles.alias("shingles"),
        )
        .withColumns(
            {
                "needed": get_min_overlap(size),
                "max_size": max_size,
                "item": monotonically_increasing_id(),
            }
        )
        .withColumn(
            "sketch",
            F.slice(
                sort_array(transform("shingles", lambda shingle: xxhash64(shingle))),
                1,
                k,
            ),
        )
        .withColumn("min_hits", F.size("sketch") - (size - col("needed")))
    )


def _sketch_documents(
    docs_df: DataFrame, buckets: list[Row], widths: list[int]
) -> DataFrame:
    """Return one row per occurrence of a hash in each document's sketch.

    The hash is exploded from a single-element array so that the filter and the join do not each recompute it.
    Expressions are kept non-nullable; otherwise Spark would split each text again just for a null check.
    """
    words = col("words")

    def get_hash_threshold(width: int) -> Column:
        width_buckets = [bucket for bucket in buckets if bucket.width == width]
        thresholds = [
            when(F.size(words) - width + 1 >= bucket.needed, bucket.ceiling)
            for bucket in width_buckets
        ]
        return reduce(greatest, thresholds, lit(_LEAST_HASH))

    def build_sketch(width: int) -> DataFrame:
        starts = explode(
            when(F.size(words) >= width, sequence(lit(0), F.size(words) - width))
        )
        shingle_hash = explode(
            array(xxhash64(shingle_at(words, col("start"), width)))
        ).alias("value")
        return (
            docs_df.select(
                *document_key(),
                normalized_words(coalesce("text", lit(""))).alias("words"),
            )
            .withColumns(
                {"n_words": F.size(words), "ceiling": get_hash_threshold(width)}
            )
            .withColumn("start", starts)
            .select(*DOCUMENT_KEY, "n_words", "ceiling", shingle_hash)
            .filter(col("value") <= col("ceiling"))
        )

    return reduce(DataFrame.unionByName, map(build_sketch, widths))


def _find_candidates(sketches_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the (document, item) pairs whose sketches share enough hashes to possibly meet the threshold."""
    index_df = items_df.select(
        "item", "needed", "min_hits", explode("sketch").alias("value")
    )
    if index_df.count() <= MAX_BROADCAST_INDEX_ROWS:
        hits_df = sketches_df.join(broadcast(index_df), "value")
    else:
        replicated_index_df = index_df.withColumn(
            "copy", explode(sequence(lit(0), lit(INDEX_COPIES - 1)))
        )
        salted_df = sketches_df.withColumn(
            "copy", pmod(F.hash(*DOCUMENT_KEY), lit(INDEX_COPIES))
        )
        hits_df = salted_df.join(replicated_index_df, ["value", "copy"])
    return (
        hits_df.filter(col("n_words") >= col("needed"))
        .groupBy(*DOCUMENT_KEY, "item", "min_hits")
        .agg(count_distinct("value").alias("n_hits"))
        .filter(col("n_hits") >= col("min_hits"))
        .select(*DOCUMENT_KEY, "item")
    )


def _verify_candidates(
    candidates_df: DataFrame,
    docs_df: DataFrame,
    items_df: DataFrame,
    widths: list[int],
    n_batches: int,
) -> DataFrame:
    """Count shared shingles exactly. Each document is shingled once per batch of candidate items."""
    n_bytes = octet_length(array_join("shingles", "")) + 16 * F.size("shingles")
    item_details_df = broadcast_if_small(
        items_df.select("item", "item_id", "needed", "shingles"), n_bytes
    )
    candidate_batches_df = (
        candidates_df.join(item_details_df, "item")
        .groupBy(*DOCUMENT_KEY, pmod(F.hash("item"), lit(n_batches)).alias("batch"))
        .agg(
            collect_list(struct(*item_details_df.columns)).alias("items"),
            F.sum(n_bytes).alias("n_bytes"),
        )
    )
    doc_shingles = concat(*[shingles(col("words"), width) for width in widths])

    def count_overlaps(shared_shingles: Column) -> Column:
        def count_item_overlap(item: Column) -> Column:
            n_shared = F.size(array_intersect(shared_shingles, item["shingles"])).alias(
                "n_shared"
            )
            item_fields = [
                item[name].alias(name) for name in ("item", "item_id", "needed")
            ]
            return struct(
                *item_fields, F.size(item["shingles"]).alias("n_shingles"), n_shared
            )

        return transform("items", count_item_overlap)

    shared_shingles = array_intersect(doc_shingles, flatten("items.shingles"))
    return (
        join_findings(
            docs_df.select("doc_id", "text"),
            candidate_batches_df,
            "inner",
            "suspect",
            col("n_bytes"),
        )
        .select(
            "doc_id",
            "suspect.text_hash",
            "suspect.items",
            normalized_words(col("text")).alias("words"),
        )
        .select(*DOCUMENT_KEY, inline(evaluate_once(shared_shingles, count_overlaps)))
        .filter(col("n_shared") >= col("needed"))
        .distinct()
        .select(*DOCUMENT_KEY, "item_id", "n_shingles", "n_shared")
        .withColumn("containment", col("n_shared") / col("n_shingles"))
    )
