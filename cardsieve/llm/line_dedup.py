"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions (no UDFs)."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.functions.aggregates import total
from cardsieve.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    unique_column_name,
    join_findings,
)
from cardsieve.llm.words import (
    has_words,
    evaluate_once,
    normalized_words,
    within_edit_distance,
)
from cardsieve.operators.graph import connected_components
from cardsieve.operators.joins import (
    SIEVE_WORDS,
    StoredHotKeys,
    estimate_group_sizes,
    sieve,
)
from cardsieve.session import ROWS_PER_TASK, bounded_tasks, session_settings
from cardsieve.sources.scratch import materialize, scratch_scope

# A bucket is hot if it has at least CROWDED_FROM entries. It is salted only if it exceeds LINES_PER_PIECE.
CROWDED_FROM = 24
LINES_PER_PIECE = 500

# Performance tuning only: these values never affect the results.
_MAX_RUN_WORDS = 4
_WORD_CODES = 1 << 16
_BITMAP_LONGS = 16
_BITS_PER_REPEATED_WORD = 16
_LINES_PER_FILE = 50_000
_MIN_COUNTING_PASSES = 2
_RUNS_PER_TASK = 3_000_000
_RUNS_PER_SHELF = 200_000
_SHELF_BITS = 31
_MAX_SIEVES = 6
_BUCKETS_PER_SIEVE = 2 * SIEVE_WORDS
_PIECES_PER_CORE = 8
# Each verification pass shuffles about this fraction of the corpus's words, or _MIN_WORDS_PER_PASS if larger.
_SHARE_PER_PASS = 0.25
_MIN_WORDS_PER_PASS = 5_000_000

_SAME_WORDS = ["words_hash", "codes_hash"]
# Every step materializes its output, so its shuffle files can be cleaned up immediately.
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Tasks that collect n-grams are sized by n-gram count: they need no sort fallback and must not be coalesced by bytes.
_RUNS_IN_MEMORY = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(_RUNS_PER_TASK),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and candidate filters for near-duplicate lines.

    Each line is normalized to its lowercase words. Two lines match if and only if their edit similarity,
    1 - word edit distance / word count of the longer line, is at least ``min_similarity``.

    A line that allows k edits is assigned k + 1 non-overlapping segments. At least one survives the edits, so every
    similar line of equal or shorter length contains it as a word n-gram at a nearby position (Li, Deng, Wang and
    Feng, "Pass-Join", 2011). Only those lines are compared, with no false negatives. Any k + 1 segments suffice, so
    a line with more skips the ones that are most frequent in the corpus.
    """

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def max_edits(self, n_words: Column) -> Column:
        """Return the maximum edit distance allowed for a line of ``n_words``."""
        return floor(n_words * (1 - self.min_similarity) + 1e-9)

    def segment_width(self, n_words: Column) -> Column:
        """Return the number of words per segment for a line of ``n_words``."""
        return least(
            floor(n_words / (self.max_edits(n_words) + 1)), lit(_MAX_RUN_WORDS)
        ).cast("int")

    def spare_segments(self, n_words: Column) -> Column:
        """Return how many segments a line of ``n_words`` has beyond the required k + 1."""
        return (
            floor(n_words / self.segment_width(n_words)) - self.max_edits(n_words) - 1
        )

    def run_widths(self, n_words: Column) -> Column:
        """Return the segment widths of equally long or longer near-duplicates of a line of ``n_words``."""

        def is_compatible_length(length: Column) -> Column:
            return self.max_edits(length) >= greatest(length - n_words, lit(1))

        lengths = sequence(n_words, ceil(n_words / self.min_similarity).cast("int"))
        widths = array_distinct(
            transform(F.filter(lengths, is_compatible_length), self.segment_width)
        )
        # Lines this long always use the maximum segment width, so there is no need to enumerate lengths.
        is_long = (
            n_words > _MAX_RUN_WORDS * (n_words * (1 - self.min_similarity) + 1) + 1e-6
        )
        return when(
            is_long & (self.max_edits(n_words) > 0), array(lit(_MAX_RUN_WORDS))
        ).otherwise(widths)

    def may_align(self, line: str, other: str) -> Column:
        """Check whether the length differences before and after two entries' shared n-gram fit the edit limit."""
        limit = self._allowed(line, other)
        len_diff = col(f"{line}.n_words") - col(f"{other}.n_words")
        min_shift = col(f"{line}.first_place") - col(f"{other}.last_place")
        max_shift = col(f"{line}.last_place") - col(f"{other}.first_place")
        return (
            (F.abs(len_diff) <= limit)
            & (2 * min_shift <= len_diff + limit)
            & (2 * max_shift >= len_diff - limit)
        )

    def may_link(self, line: str, other: str) -> Column:
        """Apply :meth:`may_align` and a word ``bitmap`` filter. Each bit missing from the other line costs an edit."""
        left = col(f"{line}.bitmap")
        right = col(f"{other}.bitmap")
        n_shared = sum(
            bit_count(get(left, i).bitwiseAND(get(right, i)))
            for i in range(_BITMAP_LONGS)
        )
        min_edits = greatest(f"{line}.n_bits", f"{other}.n_bits") - n_shared
        return self.may_align(line, other) & (min_edits <= self._allowed(line, other))

    def _allowed(self, line: str, other: str) -> Column:
        return self.max_edits(greatest(f"{line}.n_words", f"{other}.n_words"))


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    removed_column: str = "removed_lines",
    drop_emptied: bool = False,
) -> DataFrame:
    """Deduplicate lines across ``docs``, keeping one occurrence per connected component of equal or similar lines.

    The first occurrence is kept, ordered by document id and then line number. Lines are split on line feeds and
    compared in full, regardless of length. ``removed_column`` holds the zero-based numbers of the removed lines and
    replaces any existing column of that name; all other columns are unchanged.

    Lines without a letter or digit are always kept, as are null and empty texts. A text that loses every line
    becomes empty; ``drop_emptied`` drops rows left blank. Rows with the same id and text are treated as one document
    and get the same result. Different texts with the same id are ordered by hash, and null ids sort last. Empty
    input returns an empty result.
    """
    name = unique_column_name(docs, f"{removed_column.lower()}_found")
    removed = col(name)["line_numbers"]
    with session_settings(docs.sparkSession, _DROP_SHUFFLE_FILES):
        marked = join_findings(
            docs,
            find_duplicate_lines(docs, similarity),
            "left",
            name,
            4 * F.size("line_numbers"),
        )
    cleaned = marked.withColumn(
        "text", when(removed.isNull(), col("text")).otherwise(_remove_lines(removed))
    )
    if drop_emptied:
        cleaned = cleaned.filter(removed.isNull() | col("text").rlike(r"\S"))
    return cleaned.withColumn(
        removed_column, coalesce(removed, array().cast("array<int>"))
    ).drop(name)


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return evaluate_once(split("text", "\n"), join_remaining_lines)


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return docs.select(*document_key(), "text").select(*DOCUMENT_KEY, lines)


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the position, word count, exact-match hashes and short per-word hash codes of each line with words."""
    codes = transform("words", lambda word: F.hash(word).bitwiseAND(_WORD_CODES - 1))
    return (
        _explode_lines(docs)
        .filter(has_words(col("line")))
        .select(*DOCUMENT_KEY, "line_no", normalized_words(col("line")).alias("words"))
        .withColumns(
            {
                "n_words": F.size("words"),
                "words_hash": xxhash64("words"),
                "codes": codes,
            }
        )
        .withColumn("codes_hash", xxhash64("codes"))
        .drop("words")
    )


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Materialize and return the ``line_numbers`` that :func:`deduplicate_lines` removes from each affected document.

    The word codes are nearly as large as the corpus, so they are materialized once and deleted before the bucket
    joins. The task count scales with the word count, because larger tasks would spill.
    """
    spark = docs.sparkSession
    with scratch_scope(spark) as persist_result:
        with scratch_scope(spark) as persist:
            with scratch_scope(spark) as persist_index:
                with session_settings(
                    spark, {"spark.sql.files.maxRecordsPerFile": str(_LINES_PER_FILE)}
                ):
                    occurrences = materialize(
                        _build_line_occurrences(docs, similarity), "line-occurrences"
                    )
                (n_words,) = occurrences.agg(total("n_words")).first()
                with bounded_tasks(spark, n_words * ROWS_PER_TASK // _RUNS_PER_TASK):
                    encoded = _get_distinct_lines(occurrences)
                    n_shards = n_words // _RUNS_PER_SHELF + _MIN_COUNTING_PASSES
                    ngrams = _build_bucket_entries(encoded, similarity, n_shards)
                    with session_settings(spark, _RUNS_IN_MEMORY):
                        bucket_batches = _find_shared_buckets(
                            ngrams, _estimate_counting_passes(encoded)
                        )
                        shared = _materialize_sequentially(
                            bucket_batches, persist_index, "shared-buckets"
                        )
                    entries = _materialize_sequentially(
                        _filter_shared_entries(ngrams, shared),
                        persist_index,
                        "bucket-entries",
                    )
                positions = persist(
                    occurrences.select(*_SAME_WORDS, "at"), "line-places"
                )
                lines = persist(
                    encoded.drop("codes", "widths", "own_width"), "distinct-lines"
                )
            with bounded_tasks(spark, entries.count()):
                pairs, hot_members = _find_candidates(entries, shared, similarity)
                pairs, hot_members = persist(pairs, "line-pairs"), persist(
                    hot_members, "crowd-members"
                )
        components = _group_similar(pairs, hot_members, lines, docs, similarity)
        return persist_result(
            _find_duplicate_occurrences(positions, lines, components), "removed-lines"
        )


def _line_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY, "line_no")


def _materialize_sequentially(
    batches: Iterable[DataFrame],
    persist: Callable[[DataFrame, str], DataFrame],
    label: str,
) -> DataFrame:
    """Materialize and union ``batches``. Only one batch's shuffle files exist at a time."""
    return reduce(DataFrame.unionByName, [persist(batch, label) for batch in batches])


def _build_line_occurrences(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Fingerprint each line and assign it a ``node`` id, which is stable once materialized."""
    return fingerprint_lines(docs).select(
        *_SAME_WORDS,
        "n_words",
        "codes",
        similarity.run_widths(col("n_words")).alias("widths"),
        similarity.segment_width(col("n_words")).alias("own_width"),
        _line_sort_key().alias("at"),
        monotonically_increasing_id().alias("node"),
    )


def _get_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return distinct lines. Only possible duplicates are shuffled and materialized; the rest are read in place."""
    lines = occurrences.withColumnRenamed("at", "first")
    repeated = materialize(
        lines.groupBy("words_hash").count().filter(col("count") > 1).drop("count"),
        "line-hashes",
    )
    deduplicated = (
        sieve(lines, repeated)
        .groupBy(*_SAME_WORDS, "n_words")
        .agg(
            count("*").alias("n_copies"),
            *[F.min(name).alias(name) for name in ("first", "node")],
            *[first(name).alias(name) for name in ("codes", "widths", "own_width")],
        )
    )
    singletons = sieve(lines, repeated, held_back=True).withColumn("n_copies", lit(1))
    return singletons.unionByName(materialize(deduplicated, "merged-copies"))


def _find_duplicate_occurrences(
    positions: DataFrame, lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Return, per document, the ``line_numbers`` of occurrences that are not the first in their component."""
    duplicates = materialize(
        lines.join(components, "node", "left")
        .filter((col("n_copies") > 1) | col("component").isNotNull())
        .select(
            *_SAME_WORDS,
            "first",
            "n_copies",
            coalesce("component", "node").alias("component"),
        ),
        "repeated-lines",
    )
    groups = materialize(
        duplicates.groupBy("component").agg(
            F.min("first").alias("keeper"), count("*").alias("size")
        ),
        "line-groups",
    )
    canonical = StoredHotKeys.from_sizes(groups, ["component"], "size").join(
        duplicates, groups, spread_by="words_hash"
    )
    positions = sieve(positions, duplicates.select(_SAME_WORDS))
    return (
        StoredHotKeys.from_sizes(duplicates, _SAME_WORDS, "n_copies")
        .join(positions, canonical.select(*_SAME_WORDS, "keeper"), spread_by="at")
        .filter(col("at") != col("keeper"))
        .groupBy("at.doc_id", "at.text_hash")
        .agg(sort_array(collect_set("at.line_no")).alias("line_numbers"))
    )


def _find_candidates(
    entries: DataFrame, shared: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs from small buckets and the members of hot buckets."""
    segments = materialize(
        _select_required_segments(entries, shared, similarity), "segments"
    )
    is_hot = col("size") >= CROWDED_FROM
    hot_entries = materialize(
        _get_hot_bucket_entries(segments.filter(is_hot), entries, similarity),
        "crowd-entries",
    )
    # An oversized bucket that passed the Bloom filter as a false positive would land on a single task.
    oversized = broadcast_if_small(
        shared.filter(is_hot & (col("size") > LINES_PER_PIECE)).select("bucket")
    )
    pairs = _find_small_bucket_pairs(
        segments.filter(~is_hot),
        entries.join(oversized, "bucket", "left_anti"),
        similarity,
    )
    return pairs, _deduplicate_bucket_members(_merge_buckets(hot_entries))


def _group_similar(
    pairs: DataFrame,
    hot_members: DataFrame,
    lines: DataFrame,
    docs: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return the ``component`` of each distinct line that matches another, without an all-pairs comparison.

    The first round verifies one likely match per line and bucket, which connects most of each component. The second
    verifies every candidate pair that still spans two components, so no match is missed.
    """
    nodes = pairs.select(explode(array("node", "other")).alias("node")).unionByName(
        hot_members.select("node")
    )
    words = materialize(
        _fetch_words(lines.join(nodes.distinct(), "node", "left_semi"), docs),
        "line-words",
    )
    hot_members = materialize(_with_bitmaps(hot_members, words, lines), "crowds")
    words_per_pass = max(
        _SHARE_PER_PASS * lines.agg(total("n_words")).first()[0], _MIN_WORDS_PER_PASS
    )

    seeds = pairs.groupBy("node").agg(
        F.min("other").alias("other"), min_by("n_words", "other").alias("n_words")
    )
    edges = _verify_pairs(
        seeds.unionByName(_find_anchor_pairs(hot_members, similarity)),
        words,
        similarity,
        words_per_pass,
    )
    initial = materialize(
        connected_components(edges, contract_fully=True), "first-wave"
    )
    labels = broadcast_if_small(initial)

    unresolved = _with_component(
        _with_component(pairs, labels, "node", "group"), labels, "other", "other_group"
    )
    unresolved = unresolved.filter(col("group") != col("other_group")).unionByName(
        _find_cross_component_pairs(
            _with_component(hot_members, labels, "node", "group"), similarity
        )
    )
    edges = _verify_pairs(unresolved, words, similarity, words_per_pass)
    component_edges = edges.select("group", "other_group").toDF("node", "other")
    merges = materialize(
        connected_components(component_edges, contract_fully=True), "second-wave"
    )
    merged = StoredHotKeys.of(initial, ["component"]).join(
        initial, merges.toDF("component", "merged"), "node", "left"
    )
    relabelled = merged.select(
        "node", coalesce("merged", "component").alias("component")
    )
    return broadcast_if_small(
        materialize(relabelled.unionByName(merges).distinct(), "line-components")
    )


def _build_bucket_entries(
    lines: DataFrame, similarity: LineSimilarity, n_shards: int
) -> DataFrame:
    """Emit one entry per word n-gram that could be a segment of its own line or of a similar line.

    ``bucket`` is the n-gram's hash, whose high bits select one of ``n_shards``. Hash collisions only add candidates.
    """
    n_words = col("n_words")
    width = col("width")
    position = col("place")
    ngram = [
        when(width > offset, get("codes", position + offset))
        for offset in range(_MAX_RUN_WORDS)
    ]
    return (
        lines.withColumn("width", explode("widths"))
        .withColumn("place", explode(sequence(lit(0), n_words - width)))
        .select(
            pmod(xxhash64(*ngram), lit(n_shards << _SHELF_BITS)).alias("bucket"),
            "node",
            "n_words",
            position.alias("first_place"),
            position.alias("last_place"),
            ((position % width == 0) & (width == col("own_width"))).alias("is_segment"),
        )
    )


def _estimate_counting_passes(lines: DataFrame) -> int:
    """Estimate the passes needed to keep the largest partition within ``_RUNS_PER_TASK`` n-grams per pass."""
    n_ngrams = F.sum(col("n_words").cast("long") * F.size("widths")).alias("n_runs")
    (max_ngrams,) = (
        lines.groupBy(spark_partition_id()).agg(n_ngrams).agg(F.max("n_runs")).first()
    )
    return max(math.ceil((max_ngrams or 0) / _RUNS_PER_TASK), _MIN_COUNTING_PASSES)


def _find_shared_buckets(entries: DataFrame, n_passes: int) -> Iterable[DataFrame]:
    """Yield, in batches, the ``size`` of each bucket that contains a segment and at least one other entry.

    There is an entry for nearly every word, and most are the only one in their bucket. Instead of being shuffled as
    rows, they are packed into four bytes each and collected into one array per shard (``shelf``), where sorting makes
    equal buckets adjacent. Each pass processes a subset of the shards. A bucket large enough to overload its shard
    is known to be shared, and its size is only estimated.
    """
    size_estimates = estimate_group_sizes(
        entries, ["bucket"], _RUNS_PER_SHELF
    ).withColumn("size", ceil("size"))
    oversized = materialize(
        size_estimates.filter(col("size") > _RUNS_PER_SHELF), "huge-buckets"
    )
    if not oversized.isEmpty():
        yield oversized
        entries = entries.join(broadcast(oversized), "bucket", "left_anti")

    n_slots = 1 << _SHELF_BITS
    packed_key = (
        shiftleft(col("bucket").bitwiseAND(n_slots - 1), 1)
        + col("is_segment").cast("int")
        - n_slots
    )
    packed = entries.select(
        shiftright("bucket", _SHELF_BITS).alias("shelf"),
        packed_key.cast("int").alias("mark"),
    )
    adjacent_keys = inline(
        arrays_zip("marks", F.slice("marks", 2, F.size("marks")))
    ).alias("before", "mark")
    slot = shiftright("mark", 1)
    for pass_index in range(n_passes):
        yield (
            packed.filter(col("shelf") % n_passes == pass_index)
            .groupBy("shelf")
            .agg(sort_array(collect_list("mark")).alias("marks"))
            .select("shelf", adjacent_keys)
            .filter(shiftright("before", 1) == slot)
            # Segments sort last within a bucket, so skipping the first entry does not affect has_segment.
            .groupBy("shelf", slot.alias("slot"))
            .agg(
                (count("*") + 1).alias("size"),
                bool_or(col("mark").bitwiseAND(1) == 1).alias("has_segment"),
            )
            .filter("has_segment")
            .select(
                (col("shelf") * n_slots + col("slot") + n_slots // 2).alias("bucket"),
                "size",
            )
        )


def _filter_shared_entries(
    entries: DataFrame, shared: DataFrame
) -> Iterable[DataFrame]:
    """Yield, in batches, the ``entries`` in ``shared`` buckets plus a few false positives.

    Too many buckets would saturate a single Bloom filter, materializing an entry for nearly every word.
    """
    n_batches = min(math.ceil(shared.count() / _BUCKETS_PER_SIEVE), _MAX_SIEVES) or 1
    for batch_index in range(n_batches):
        in_batch = (
            pmod("bucket", lit(n_batches)) == batch_index
            if n_batches > 1
            else lit(True)
        )
        yield sieve(entries.filter(in_batch), shared.filter(in_batch).select("bucket"))


def _select_required_segments(
    entries: DataFrame, shared: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return segments in ``shared`` buckets with the bucket ``size``, minus each line's most frequent surplus ones."""
    frequency_window = Window.partitionBy("node").orderBy(desc("size"), "first_place")
    return (
        StoredHotKeys.from_sizes(shared, ["bucket"], "size")
        .join(
            entries.filter("is_segment"),
            shared.select("bucket", "size"),
            spread_by="node",
        )
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") > similarity.spare_segments(col("n_words")))
        .drop("rank")
    )


def _get_hot_bucket_entries(
    segments: DataFrame, entries: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return ``segments`` plus the n-grams in the same buckets that come from lines of a compatible length."""
    n_words = col("n_words")
    lengths = F.min(n_words - similarity.max_edits(n_words)).alias("shortest"), F.max(
        n_words
    ).alias("longest")
    length_bounds = materialize(
        segments.groupBy("bucket", "size").agg(*lengths), "crowd-lengths"
    )
    return (
        StoredHotKeys.from_sizes(length_bounds, ["bucket"], "size")
        .join(
            sieve(entries, length_bounds.select("bucket")),
            broadcast_if_small(length_bounds),
            spread_by="node",
        )
        .filter(n_words.between(col("shortest"), col("longest")))
        .withColumn("is_segment", lit(False))
        .select(entries.columns)
        .unionByName(segments.select(entries.columns))
    )


def _merge_buckets(entries: DataFrame) -> DataFrame:
    """Merge buckets that contain mostly the same lines, such as those for the n-grams of a common passage.

    Their lines are then paired once rather than once per n-gram. Merging only adds candidates, so a MinHash of the
    lines is a safe merge key. Positions become relative to the n-gram's position in one of the bucket's lines, which
    preserves their differences.
    """
    node_hash = xxhash64("node")
    buckets = materialize(
        entries.groupBy("bucket").agg(
            xxhash64(F.min(node_hash), F.max(node_hash)).alias("merged"),
            min_by("first_place", node_hash).alias("origin"),
            count("*").alias("size"),
        ),
        "merged-buckets",
    )
    relative_positions = {
        name: col(name) - col("origin") for name in ("first_place", "last_place")
    }
    return (
        StoredHotKeys.from_sizes(buckets, ["bucket"], "size")
        .join(entries, broadcast_if_small(buckets), spread_by="node")
        .withColumns({"bucket": col("merged"), **relative_positions})
        .select(entries.columns)
    )


def _deduplicate_bucket_members(entries: DataFrame) -> DataFrame:
    """Return one entry per bucket and line, even if the line repeats the n-gram."""
    return entries.groupBy("bucket", "node", "n_words").agg(
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
        bool_or("is_segment").alias("is_segment"),
    )


def _with_bitmaps(members: DataFrame, words: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each line's word ``bitmap``, set-bit count (``n_bits``) and occurrence count (``n_copies``)."""
    nodes = members.select("node")
    # Hash each repeat of a word separately; otherwise all lines that repeat a few words would have similar bitmaps.
    code, position = col("code"), col("place")
    is_repeat = [
        get("codes", position - lag).eqNullSafe(code)
        for lag in range(1, _BITS_PER_REPEATED_WORD)
    ]
    repeat_index = when(is_repeat[0], sum(flag.cast("int") for flag in is_repeat))
    codes = (
        sieve(words, nodes)
        .withColumn(
            "codes",
            sort_array(transform(split("words", " "), lambda word: F.hash(word))),
        )
        .select("node", "codes", posexplode_outer("codes").alias("place", "code"))
        .select(
            "node",
            pmod(F.hash(code, repeat_index), lit(64 * _BITMAP_LONGS)).alias("bit"),
        )
    )
    long_index = shiftright("bit", 6)
    mask = call_function("shiftleft", lit(1).cast("long"), col("bit") % 64)
    longs = [
        bit_or(when(long_index == i, mask).otherwise(0)) for i in range(_BITMAP_LONGS)
    ]
    bitmaps = codes.groupBy("node").agg(
        array(*longs).alias("bitmap"), sum(map(bit_count, longs)).alias("n_bits")
    )
    copy_counts = sieve(lines.select("node", "n_copies"), nodes)
    return members.join(bitmaps, "node").join(copy_counts, "node")


def _find_small_bucket_pairs(
    segments: DataFrame, entries: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return candidate pairs for ``segments`` in small buckets, with the longer line's ``n_words``."""
    condition = (col("line.bucket") == col("peer.bucket")) & _is_segment_of_longer(
        "line", "peer"
    )
    peers = sieve(entries, segments.select("bucket")).alias("peer")
    nodes = ("line.node", "peer.node")
    joined = segments.alias("line").join(
        peers.hint("merge"), condition & similarity.may_align("line", "peer")
    )
    return joined.select(
        greatest(*nodes).alias("node"), least(*nodes).alias("other"), "line.n_words"
    ).distinct()


def _is_segment_of_longer(line: str, other: str) -> Column:
    """Check that ``line`` is a segment of the longer line. Ties go to the higher node id, as either line suffices."""
    len_diff = col(f"{line}.n_words") - col(f"{other}.n_words")
    is_longer = (len_diff > 0) | (
        (len_diff == 0) & (col(f"{line}.node") > col(f"{other}.node"))
    )
    return col(f"{line}.is_segment") & is_longer


def _find_anchor_pairs(hot_members: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Pair each line in a hot bucket with the bucket's most frequent line, the likely source of the others."""
    feature_cols = ["n_words", "first_place", "last_place", "bitmap", "n_bits"]
    most_frequent = F.max(struct("n_copies", "node", *feature_cols)).alias("anchor")
    anchors = materialize(
        hot_members.groupBy("bucket").agg(most_frequent, count("*").alias("size")),
        "anchors",
    )
    members = hot_members.select("bucket", "node", struct(*feature_cols).alias("line"))
    return (
        StoredHotKeys.from_sizes(anchors, ["bucket"], "size")
        .join(members, broadcast_if_small(anchors), spread_by="node")
        .filter(
            (col("node") != col("anchor.node")) & similarity.may_link("line", "anchor")
        )
        .select("node", "anchor.node", greatest("line.n_words", "anchor.n_words"))
        .toDF("node", "other", "n_words")
    )


def _find_cross_component_pairs(
    hot_members: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the candidate pairs in hot buckets whose lines belong to different components.

    Lines in a bucket's largest component are never paired with each other. Each bucket is salted (``piece``), and
    only lines outside that component are replicated to every salt. A fixed number of salts is allocated to buckets
    in proportion to their pair counts, so replication does not grow quadratically with bucket size.
    """
    size = F.sum("count")
    n_pairs = (size.cast("double") * (size - F.max("count"))).alias("n_pairs")
    buckets = materialize(
        hot_members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(max_by("group", "count").alias("largest"), size.alias("size"), n_pairs)
        .filter(col("n_pairs") > 0),
        "crowd-sizes",
    )
    members = StoredHotKeys.from_sizes(buckets, ["bucket"], "size").join(
        hot_members, broadcast_if_small(buckets), "node"
    )
    total_salts = (
        _PIECES_PER_CORE * hot_members.sparkSession.sparkContext.defaultParallelism
    )
    pair_fraction = col("n_pairs") / (buckets.agg(F.sum("n_pairs")).first()[0] or 1)
    n_salts = ceil(least(col("size") / LINES_PER_PIECE, pair_fraction * total_salts))
    outside_largest = members.filter(col("group") != col("largest"))
    replicated = outside_largest.withColumn(
        "piece", explode(sequence(lit(0), n_salts - 1))
    ).alias("line")
    salted = members.withColumn("piece", pmod(xxhash64("node"), n_salts)).alias("peer")
    is_new = (col("peer.group") == col("peer.largest")) | (
        col("line.group") > col("peer.group")
    )
    has_segment = _is_segment_of_longer("line", "peer") | _is_segment_of_longer(
        "peer", "line"
    )
    joined = replicated.join(salted, ["bucket", "piece"]).filter(
        is_new & has_segment & similarity.may_link("line", "peer")
    )
    n_words = greatest("line.n_words", "peer.n_words")
    return joined.select(
        "line.node", "peer.node", n_words, "line.group", "peer.group"
    ).toDF("node", "other", "n_words", "group", "other_group")


def _with_component(
    df: DataFrame, labels: DataFrame, node: str, name: str
) -> DataFrame:
    return df.join(labels.toDF(node, name), node, "left").withColumn(
        name, coalesce(name, node)
    )


def _fetch_words(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the space-separated ``words`` of each of ``lines`` from its first occurrence.

    Lines are filtered map-side, so full texts are never shuffled, however many lines are requested.
    """
    requested = materialize(lines.select("node", "first"), "wanted-lines")
    all_lines = _explode_lines(docs).select(_line_sort_key().alias("first"), "line")
    return (
        sieve(all_lines, requested.select("first"))
        .dropDuplicates(["first"])
        .join(requested, "first")
        .select("node", array_join(normalized_words(col("line")), " ").alias("words"))
    )


def _verify_pairs(
    pairs: DataFrame,
    words: DataFrame,
    similarity: LineSimilarity,
    words_per_pass: float,
) -> DataFrame:
    """Return the ``pairs`` whose word-level edit similarity meets the threshold.

    A line's words are shuffled once per pair, so verification runs in passes of about ``words_per_pass`` words.
    """
    with scratch_scope(pairs.sparkSession) as persist:
        pairs = materialize(pairs.distinct(), "candidates")
        n_passes = (
            math.ceil(pairs.agg(total("n_words")).first()[0] / words_per_pass) or 1
        )
        pass_index = pmod(xxhash64("node", "other"), lit(n_passes))
        edges = (
            _filter_similar_pairs(pairs.filter(pass_index == i), words, similarity)
            for i in range(n_passes)
        )
        return _materialize_sequentially(edges, persist, "links")


def _filter_similar_pairs(
    pairs: DataFrame, words: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    node_words = sieve(words, pairs.select("node"))
    other_words = sieve(words.toDF("other", "other_words"), pairs.select("other"))
    with_words = StoredHotKeys.of(pairs, ["node"]).join(
        pairs, node_words, spread_by="other"
    )
    with_both = StoredHotKeys.of(pairs, ["other"]).join(
        with_words, other_words, spread_by="node"
    )

    def are_similar(pair: Column) -> Column:
        limit = similarity.max_edits(greatest(F.size(pair[0]), F.size(pair[1])))

        def within_limit(missing_words: Column) -> Column:
            occurrences = F.filter(
                pair[0], lambda word: array_contains(missing_words, word)
            )
            return (F.size(missing_words) <= limit) & (F.size(occurrences) <= limit)

        return evaluate_once(
            array_except(pair[0], pair[1]), within_limit
        ) & within_edit_distance(pair[0], pair[1], limit)

    is_match = evaluate_once(
        array(split("words", " "), split("other_words", " ")), are_similar
    )
    return with_both.filter(is_match).select(pairs.columns)
