"""Salted joins for skewed keys, and prefilters that reduce shuffle size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from cardsieve.sources.scratch import materialize

ROWS_PER_PIECE = 500_000
MAX_HOT_KEYS = 10_000
MAX_LISTED_VALUES = 1_000
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_FINGERPRINTS = 1_000_000
SIEVE_WORDS = 1 << 22

# Approximate minimum number of sampled rows used to estimate a group's size.
_ROWS_PER_ESTIMATE = 100


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[Column | str], min_size: int
) -> DataFrame:
    """Estimate the ``size`` of groups with roughly ``min_size`` rows or more. Smaller groups may be missing.

    Use this only to decide how to distribute work across tasks. Results must not depend on the estimate.
    """
    fraction = min(1.0, _ROWS_PER_ESTIMATE / max(min_size, 1))
    return (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("size"))
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, each with its number of salt buckets (``n_pieces``).

    Only the ``MAX_HOT_KEYS`` largest keys are salted, which bounds the broadcast size. Any other key holds less
    than ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted, so the limit never drops rows.
    """

    keys: tuple[str, ...]
    table: DataFrame | None

    @classmethod
    def from_sizes(
        cls,
        sizes_df: DataFrame,
        keys: Sequence[str],
        size: str,
        n_rows: int | None = None,
    ) -> "HotKeys":
        """Find hot keys in a table with one row per key and its row count in the column named by ``size``.

        The search is skipped if the total row count ``n_rows`` is given and is too small for any key to be hot.
        """
        if n_rows is not None and n_rows <= ROWS_PER_PIECE:
            return cls(tuple(keys), None)
        hot_keys_df = (
            sizes_df.filter(col(size) > ROWS_PER_PIECE)
            .orderBy(desc(size), *keys)
            .limit(MAX_HOT_KEYS)
            .select(
                *keys, ceil(col(size) / ROWS_PER_PIECE).cast("int").alias("n_pieces")
            )
        )
        return cls(tuple(keys), cls._fixed(hot_keys_df))

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], n_rows: int | None = None
    ) -> "HotKeys":
        """Find hot keys by sampling ``df``, unless its row count ``n_rows`` is too small for any key to be hot."""
        return cls.from_sizes(
            estimate_group_sizes(df, keys, ROWS_PER_PIECE), keys, "size", n_rows
        )

    def renamed(self, *keys: str) -> "HotKeys":
        """Return the same hot keys with the key columns renamed."""
        return HotKeys(
            keys, None if self.table is None else self.table.toDF(*keys, "n_pieces")
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which must have at most one row per key. ``how`` is inner or left.

        Rows of a hot key are salted with the hash of ``spread_by``, so that a retried task assigns the same
        salts. The key's lookup row is replicated to every salt bucket.
        """
        if self.table is None:
            return df.join(lookup_df, list(self.keys), how)
        n_salts = coalesce("n_pieces", lit(1))
        left_df = self._with_piece_count(df).withColumn(
            "piece", pmod(F.hash(spread_by), n_salts)
        )
        right_df = self._with_piece_count(lookup_df).withColumn(
            "piece", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            left_df.drop("n_pieces")
            .join(right_df.drop("n_pieces"), [*self.keys, "piece"], how)
            .drop("piece")
        )

    @staticmethod
    def _fixed(hot_keys_df: DataFrame) -> DataFrame | None:
        """Snapshot the hot keys so that both sides of a join see the same set. Return None if there are none."""
        snapshot = hot_keys_df.toArrow()
        return (
            hot_keys_df.sparkSession.createDataFrame(snapshot, hot_keys_df.schema)
            if snapshot.num_rows
            else None
        )

    def _with_piece_count(self, df: DataFrame) -> DataFrame:
        hot_key_cols = [f"hot_{key}" for key in self.keys]
        is_hot = [
            col(key).eqNullSafe(col(hot_key))
            for key, hot_key in zip(self.keys, hot_key_cols)
        ]
        return df.join(
            broadcast(self.table.toDF(*hot_key_cols, "n_pieces")), is_hot, "left"
        ).drop(*hot_key_cols)


class StoredHotKeys(HotKeys):
    """Hot keys materialized in an intermediate table, for operators whose rows must never pass through Python."""

    @staticmethod
    def _fixed(hot_keys_df: DataFrame) -> DataFrame | None:
        return None if hot_keys_df.isEmpty() else materialize(hot_keys_df, "hot-keys")


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``n_rows`` is small enough. Larger tables use a shuffle join."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose ``key_col`` value occurs in ``keys_df``.

    A small key set becomes a filter that is pushed down to the scan; a large one uses a semi join.
    """
    distinct_keys_df = keys_df.select(key_col).distinct()
    key_rows = distinct_keys_df.limit(MAX_LISTED_VALUES + 1).collect()
    if len(key_rows) <= MAX_LISTED_VALUES:
        return df.filter(col(key_col).isin([row[key_col] for row in key_rows]))
    return df.join(distinct_keys_df, key_col, "left_semi")


def prefilter(df: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Reduce ``df`` before a shuffle to a superset of the rows that match ``keys_df`` on its columns.

    ``max_keys`` is an upper bound on the row count of ``keys_df``. If it is small enough, an 8-byte fingerprint
    of each key is broadcast; otherwise all rows are returned. Neither case shuffles, so key skew has no effect.
    """
    if max_keys > MAX_BROADCAST_FINGERPRINTS:
        return df
    fingerprint = xxhash64(*keys_df.columns)
    fingerprints_df = broadcast(keys_df.select(fingerprint.alias("wanted")))
    return df.join(fingerprints_df, fingerprint == col("wanted"), "left_semi")


def sieve(
    df: DataFrame,
    keys_df: DataFrame,
    key_exprs: Sequence[Column] = (),
    held_back: bool = False,
) -> DataFrame:
    """Like :func:`prefilter`, but for any number of keys, using a Bloom filter of at most ``SIEVE_WORDS`` longs.

    The false positive rate is about 1% with ten million keys. ``key_exprs`` compute the columns of ``keys_df``
    if ``df`` lacks them. With ``held_back``, return the rejected rows instead, none of which match ``keys_df``.
    """
    word_index, bit_mask = _bloom_filter_position(keys_df.columns)
    # Make the helper column names longer than any column name in df to avoid collisions.
    word_col, bits_col = (
        name + "_" * max(map(len, df.columns)) for name in ("sieve_word", "sieve_bits")
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    word_index, bit_mask = _bloom_filter_position(key_exprs or keys_df.columns)
    might_match = (word_index == col(word_col)) & (
        col(bits_col).bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(
        broadcast(bloom_filter_df),
        might_match,
        "left_anti" if held_back else "left_semi",
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique ``keys`` and candidates: all duplicates plus a few false positives.

    Only fingerprints are shuffled, so when duplicates are rare, few full rows need to be shuffled to resolve
    them. ``df`` is read more than once, so pass a materialized table.
    """
    fingerprint = xxhash64(*keys)
    duplicates_df = (
        df.groupBy(fingerprint.alias("fingerprint"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    return sieve(df, duplicates_df, [fingerprint], held_back=True), sieve(
        df, duplicates_df, [fingerprint]
    )


def _bloom_filter_position(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    """Return a row's Bloom filter word index and the mask of its two bits within that word."""
    fingerprint = xxhash64(*keys)
    bit_positions = [
        shiftright(fingerprint, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    ]
    first_mask, second_mask = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    return pmod(shiftright(fingerprint, 12), lit(SIEVE_WORDS)), first_mask.bitwiseOR(
        second_mask
    )
