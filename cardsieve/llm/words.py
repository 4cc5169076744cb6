"""Tokenization, shingling and SimHash fingerprints as built-in column expressions.

Pass arrays as plain column references: an expression would be re-evaluated on every element access.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    greatest,
    least,
    lit,
    lower,
    reverse,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    zip_with,
)

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_FIRST_SYMBOL, _N_SYMBOLS = 0x10000, 0x100000
_RUN, _GUARD = 7, 1 << 31


def normalized_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of letters, marks and digits, dropping whitespace and punctuation."""
    return array_remove(split(lower(text), f"[^{_WORD_CHARS}]+"), "")


def has_words(text: Column) -> Column:
    """Check whether :func:`normalized_words` would return any words, without splitting the text."""
    return text.rlike(f"[{_WORD_CHARS}]")


def shingle_at(words: Column, start: Column, width: int) -> Column:
    """Return up to ``width`` words from index ``start``, joined by spaces."""
    return concat_ws(
        " ",
        *[get(words, start + offset if offset else start) for offset in range(width)],
    )


def shingles(words: Column, width: int) -> Column:
    """Return all shingles of ``width`` consecutive words, or an empty array if there are too few words."""
    ngrams = transform(
        sequence(lit(0), size(words) - width),
        lambda start: shingle_at(words, start, width),
    )
    return when(size(words) >= width, ngrams).otherwise(array())


def simhash(
    df: DataFrame,
    keys: Sequence[str],
    n_votes: Column,
    hash_at: Callable[[Column], Column],
) -> DataFrame:
    """Compute a SimHash ``fingerprint`` per key, setting the bits that are set in over half of the row's hashes.

    A row has ``n_votes`` hashes, and ``hash_at`` returns the hash at an index. Rows with equal ``keys`` must have
    equal hashes; ``n_copies`` counts those rows.

    Spark interprets higher-order array functions but generates code for aggregations. Each row is therefore exploded
    into chunks of seven hashes, whose bits are counted in sixteen 4-bit counters per long and then summed in two
    counters per long. Both steps run map-side, so only one record per input row is shuffled.
    """
    chunk_start, zero = col("first"), lit(0)
    nibble_ones = sum(1 << bit for bit in range(0, 64, 4))
    ones = 1 | 1 << 32
    positions = {f"hash_{offset}": chunk_start + offset for offset in range(_RUN)}
    hashes = [
        coalesce(when(pos < n_votes, hash_at(pos)), zero).alias(name)
        for name, pos in positions.items()
    ]
    counters = [
        reduce(
            operator.add,
            [
                shiftrightunsigned(name, shift).bitwiseAND(nibble_ones)
                for name in positions
            ],
        )
        for shift in range(4)
    ]
    chunks = (
        df.withColumn(
            "first", explode(sequence(lit(0), greatest(n_votes - 1, lit(0)), lit(_RUN)))
        )
        .select(*keys, when(chunk_start == 0, n_votes).alias("n_votes"), *hashes)
        .select(
            *keys,
            "n_votes",
            *[
                counter.alias(f"counters_{shift}")
                for shift, counter in enumerate(counters)
            ],
        )
    )
    sums = [
        F.sum(shiftrightunsigned(f"counters_{bit % 4}", bit & ~3).bitwiseAND(15 * ones))
        for bit in range(32)
    ]
    bit_counts = chunks.groupBy(*keys).agg(
        count("n_votes").alias("n_copies"),
        coalesce(shiftright(F.sum("n_votes"), 1) * ones + _GUARD, zero).alias("halves"),
        *[
            coalesce(total, zero).alias(f"counts_{bit}")
            for bit, total in enumerate(sums)
        ],
    )

    def get_majority_bits(bit: int) -> Column:
        """Subtract two packed counts from half the votes; a majority borrows from the guard bit or sign bit."""
        margins = (col("halves") - col(f"counts_{bit}")).bitwiseXOR(_GUARD)
        return shiftrightunsigned(margins.bitwiseAND(bit_mask([31, 63])), 31 - bit)

    fingerprint = reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(get_majority_bits, range(32))
    )
    return bit_counts.select(*keys, "n_copies", fingerprint.alias("fingerprint"))


def bit_ranges(n_ranges: int) -> list[range]:
    """Split the 64 bits of a fingerprint into ranges of nearly equal length."""
    return [
        range(64 * i // n_ranges, 64 * (i + 1) // n_ranges) for i in range(n_ranges)
    ]


def bit_mask(bits) -> int:
    """Return the signed 64-bit integer with only ``bits`` set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two word arrays differ by at most ``max_edits`` insertions, deletions and substitutions.

    Substitutions alone often suffice, so they are checked first. Otherwise the common prefix and suffix, which need
    no edits, are trimmed. Each remaining word is encoded as one character, so that the built-in Levenshtein
    distance counts word-level edits.
    """

    def elementwise_equal(first: Column, second: Column) -> Column:
        return zip_with(first, second, lambda x, y: x.eqNullSafe(y))

    def common_prefix_length(first: Column, second: Column) -> Column:
        return (
            array_position(array_append(elementwise_equal(first, second), False), False)
            - 1
        ).cast("int")

    def trim_affixes(lengths: Column) -> Column:
        n_prefix = lengths[0]
        n_suffix = least(lengths[1], size(left) - lengths[0], size(right) - lengths[0])
        return array(
            *[
                F.slice(words, n_prefix + 1, size(words) - n_prefix - n_suffix)
                for words in (left, right)
            ]
        )

    def is_within_limit(pair: Column) -> Column:
        def encode_word(word: Column) -> Column:
            return format_string(
                "%c",
                (array_position(pair[0], word) % _N_SYMBOLS + _FIRST_SYMBOL).cast(
                    "int"
                ),
            )

        encoded = [array_join(transform(pair[i], encode_word), "") for i in (0, 1)]
        is_short = greatest(size(pair[0]), size(pair[1])) <= max_edits
        return is_short | (
            call_function("levenshtein", *encoded, max_edits.cast("int")) >= 0
        )

    affix_lengths = array(
        common_prefix_length(left, right),
        common_prefix_length(reverse(left), reverse(right)),
    )
    n_mismatches = size(array_remove(elementwise_equal(left, right), True))
    return (n_mismatches <= max_edits) | evaluate_once(
        evaluate_once(affix_lengths, trim_affixes), is_within_limit
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]
