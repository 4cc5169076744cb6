"""Near-duplicate document detection with SimHash and multi-index hashing.

Each fingerprint is split into segments, with one hash table per segment. Two fingerprints that are close overall are
very close in at least one segment, so it is enough to probe a small Hamming ball around each segment (Norouzi, Punjani
and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.batches import lengths_to_offsets
from cardsieve.llm.corpus import DOCUMENT_KEY, document_key, join_findings
from cardsieve.llm.tiles import UnionFind, assign_tiles
from cardsieve.llm.words import bit_mask, bit_ranges, shingle_at, simhash
from cardsieve.operators.graph import connected_components
from cardsieve.operators.joins import HotKeys
from cardsieve.sources.scratch import materialize

TILE_SIDE = 2_048
ROWS_PER_BATCH = 200_000
PAIRS_AT_ONCE = 1_000_000
# Above this many fingerprints, false positives in three short segments cost more than larger balls in two long ones.
MAX_FINGERPRINTS_FOR_THREE_SEGMENTS = 1 << 31

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle's XXH64 is weighted by its
    frequency, and tied bits are 0. Text shorter than ``shingle_words`` words is one shingle; null or blank text gets 0.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )
    tokenized = docs.select(
        *document_key(),
        array_remove(split(lowercased, _WHITE_SPACE), "").alias("words"),
    )
    n_shingles = greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
    hashed = simhash(
        tokenized,
        DOCUMENT_KEY,
        n_shingles,
        lambda pos: xxhash64(shingle_at(words, pos, shingle_words)),
    )
    return hashed.withColumn("copy", explode(sequence(lit(1), "n_copies"))).select(
        *DOCUMENT_KEY, "fingerprint"
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, n_segments: int | None = None
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within Hamming distance ``max_distance``.

    ``nodes`` is a materialized table of distinct fingerprints in ``node``. ``n_segments`` affects only performance.
    """
    n_nodes = nodes.count()
    n_segments = n_segments or (
        3 if n_nodes <= MAX_FINGERPRINTS_FOR_THREE_SEGMENTS else 2
    )
    if not 0 <= max_distance < 64 or not 2 <= n_segments <= 64:
        raise ValueError("max_distance must be from 0 to 63, and segments from 2 to 64")
    balls = _hamming_balls(max_distance, n_segments)

    def assign_buckets(df: DataFrame) -> DataFrame:
        def build_table_entry(segment_idx: int, bits: range, flip_masks: list[int]):
            segment_value = shiftrightunsigned("node", bits.start).bitwiseAND(
                bit_mask(range(len(bits)))
            )
            home_bucket = segment_value.bitwiseOR(segment_idx << 32).alias("home")
            return struct(
                home_bucket, lit([None, *flip_masks]).cast("array<long>").alias("flips")
            )

        table_entries = array(
            *[
                build_table_entry(segment_idx, *ball)
                for segment_idx, ball in enumerate(balls)
            ]
        )
        return (
            df.select("node", inline(table_entries))
            .select("node", "home", explode("flips").alias("flip"))
            .withColumn("bucket", col("home").bitwiseXOR(zeroifnull("flip")))
            # Each pair needs only one comparison, so the higher bucket probes the lower one.
            .filter(col("bucket") <= col("home"))
            .select("node", "bucket", col("flip").isNotNull().alias("is_probe"))
        )

    def link_batch(batch: pa.Table) -> pa.Table:
        return _link_within_tiles(batch, max_distance)

    estimated_rows = n_nodes * sum(2 + len(flip_masks) // 2 for _, flip_masks in balls)
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_id = pmod(
        xxhash64("bucket", "tile"),
        lit(max(4 * n_partitions, estimated_rows // ROWS_PER_BATCH)),
    )
    batches = (
        assign_tiles(nodes, assign_buckets, TILE_SIDE)
        .withColumn("batch", batch_id)
        .groupBy("batch")
    )
    return batches.applyInArrow(link_batch, "node long, other long")


def _hamming_balls(max_distance: int, n_segments: int) -> list[tuple[range, list[int]]]:
    """Return each segment's bit range and flip masks. Together the balls cover all pairs within ``max_distance``."""
    balls = []
    for segment_idx, bits in enumerate(reversed(bit_ranges(n_segments))):
        radius = (max_distance - segment_idx) // n_segments
        flip_masks = [
            bit_mask(positions)
            for n in range(radius + 1)
            for positions in combinations(range(len(bits)), n)
        ]
        if flip_masks:
            balls.append((bits, flip_masks))
    return balls


def _link_within_tiles(batch: pa.Table, max_distance: int) -> pa.Table:
    """Compare each tile's probe and build rows, and link those within ``max_distance`` over the full fingerprint."""
    batch = batch.sort_by(
        [("bucket", "ascending"), ("tile", "ascending"), ("is_probe", "ascending")]
    )
    node, bucket, tile, is_probe = (
        batch[name].to_numpy() for name in ("node", "bucket", "tile", "is_probe")
    )
    is_tile_start = np.concatenate(
        [[True], (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
    )
    tile_starts = np.flatnonzero(is_tile_start)
    probes = np.flatnonzero(is_probe)
    probe_tiles = (np.cumsum(is_tile_start) - 1)[probes]
    pair_offsets = lengths_to_offsets(
        np.add.reduceat(~is_probe, tile_starts, dtype=np.int64)[probe_tiles]
    )

    forest = UnionFind(node)
    for start in range(0, pair_offsets[-1], PAIRS_AT_ONCE):
        pairs = np.arange(start, min(start + PAIRS_AT_ONCE, pair_offsets[-1]))
        probe_idx = np.searchsorted(pair_offsets, pairs, "right") - 1
        probe_row = probes[probe_idx]
        build_row = (
            tile_starts[probe_tiles[probe_idx]] + pairs - pair_offsets[probe_idx]
        )
        is_match = (
            np.bitwise_count((node[probe_row] ^ node[build_row]).view(np.uint64))
            <= max_distance
        )
        forest.link(probe_row[is_match], build_row[is_match])
    is_non_root = forest.nodes != forest.roots()
    return pa.table(
        {"node": forest.nodes[is_non_root], "other": forest.roots()[is_non_root]}
    )


def _assign_duplicate_groups(
    df: DataFrame, shingle_words: int, max_distance: int, n_segments: int | None
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``rank`` and ``keeper``, the minimum rank in its group."""
    hashed = materialize(fingerprint_documents(df, shingle_words), "fingerprints")
    rank = struct(col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY)
    nodes = materialize(
        hashed.groupBy(col("fingerprint").alias("node")).agg(
            F.min(rank).alias("first"), count("*").alias("n_rows")
        ),
        "distinct-fingerprints",
    )
    labels = connected_components(
        link_fingerprints(nodes.select("node"), max_distance, n_segments),
        contract_fully=True,
    )
    nodes = materialize(nodes.join(labels, "node", "left"), "labelled-fingerprints")

    linked = nodes.filter(col("component").isNotNull())
    isolated = nodes.filter(col("component").isNull())
    groups = materialize(
        linked.groupBy("component").agg(
            F.min("first").alias("keeper"), count("*").alias("size")
        ),
        "groups",
    )
    linked = HotKeys.from_sizes(groups, ["component"], "size").join(
        linked, groups, spread_by="node"
    )
    columns = [col("node").alias("fingerprint"), "keeper"]
    representatives = linked.select(columns).unionByName(
        isolated.withColumn("keeper", col("first")).select(columns)
    )
    hot_keys = HotKeys.from_sizes(nodes, ["node"], "n_rows").renamed("fingerprint")
    return hot_keys.join(
        hashed.withColumn("rank", rank), representatives, spread_by="doc_id"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. They are deduplicated
    before the search, skewed buckets are split into tiles, and a task emits at most one edge per fingerprint.

    Null and blank texts have fingerprint 0 and are matched as usual. Texts are never truncated. Duplicate rows are
    preserved. Rows with a null id are also matched but never label a component: ``component_id`` is null if no
    member has an id. Other columns are ignored, and empty input returns an empty result.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, max_distance, n_segments
    )
    return assignments.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, and an arbitrary row
    is kept among those with the same id and text.
    """
    assignments = _assign_duplicate_groups(
        docs, shingle_words, max_distance, n_segments
    )
    is_representative = col("stays")
    key_counts = assignments.groupBy(
        *DOCUMENT_KEY, (col("rank") == col("keeper")).alias("stays")
    ).count()
    duplicates = materialize(
        key_counts.filter(~is_representative | (col("count") > 1)), "surplus-documents"
    )
    deduped = join_findings(docs, duplicates.select(*DOCUMENT_KEY), "left_anti")
    exact_duplicate_keys = duplicates.filter(is_representative).select(*DOCUMENT_KEY)
    if exact_duplicate_keys.isEmpty():
        return deduped
    # Shuffle only the texts of exact duplicates, so a single duplicate does not force a shuffle of the whole corpus.
    return deduped.union(
        join_findings(docs, exact_duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
