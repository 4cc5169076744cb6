"""Language identification with an interpolated Kneser-Ney character model for each language.

The smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
Each n-gram is packed into a long, 16 bits per character with the last character in the lowest bits, so its context
and suffixes can be extracted with shifts and masks. Counting and smoothing run in Spark. Small models are collected
to the driver, while large ones remain DataFrames.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cardsieve.llm.batches import TextNormalizer, slices
from cardsieve.llm.corpus import sanitized_text
from cardsieve.operators.joins import HotKeys
from cardsieve.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
MAX_LANGUAGES = 2_000
CALIBRATION_HOLDOUT_RATIO = 10
MIN_CALIBRATION_TEXTS = 20

_UNIT_BITS = 16
_COUNTS_PER_FLUSH = 1_000_000
_SHARPNESS_CHOICES = (0.05, 0.1, 0.2, 0.4, 0.8, 1.6, 3.2)
# Above roughly this length, a text's cross-entropy varies more with its topic than with sampling noise.
_STABLE_TEXT_LENGTH = 200
# Multiplication by an odd number modulo 2**64 is a collision-free hash.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashArray:
    """Numeric lookup table that uses binary search over a sorted array of hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a lookup table by summing ``values`` per packed n-gram."""
        hashes, indices = np.unique(ngrams * _HASH_FACTOR, return_inverse=True)
        return cls(hashes, np.bincount(indices, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the values for ``hashes``, returning 0 for missing keys."""
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models holding each language's discounted n-gram probabilities and their sum per context.

    A context's remaining probability mass backs off to the next shorter context, and ultimately to a uniform
    distribution over characters.
    """

    languages: tuple[str, ...]
    grams: tuple[HashArray, ...]
    contexts: tuple[HashArray, ...]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | context) for each packed n-gram, with shape [language, n-gram]."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / (1 << _UNIT_BITS))
        for order in range(1, ORDER + 1):
            suffixes = ngrams & np.uint64((1 << _UNIT_BITS * order) - 1)
            ngram_hashes, ngram_idx = np.unique(
                suffixes * _HASH_FACTOR, return_inverse=True
            )
            ctx_hashes, ctx_idx = np.unique(
                (suffixes >> np.uint64(_UNIT_BITS)) * _HASH_FACTOR, return_inverse=True
            )
            for row, ngram_probs, ctx_mass in zip(probs, self.grams, self.contexts):
                row[:] = (
                    ngram_probs.get(ngram_hashes)[ngram_idx]
                    + (1 - ctx_mass.get(ctx_hashes))[ctx_idx] * row
                )
        return probs

    def measure(self, text: Column) -> Column:
        """Return a struct of the text's ``length`` in characters and its ``entropies`` in bits per character."""
        normalizer = TextNormalizer()

        def measure_chunk(texts: pa.Array) -> pa.Array:
            ngrams, lengths = _extract_packed_ngrams(texts, normalizer)
            encoded = pa.array(ngrams).dictionary_encode()
            indices = encoded.indices.to_numpy().astype(np.intp)
            starts = (np.cumsum(lengths) - lengths)[lengths > 0]
            entropies = np.zeros((len(texts), len(self.languages)))
            for lang_idx, bits in enumerate(
                -np.log2(self.probabilities(encoded.dictionary.to_numpy()))
            ):
                entropies[lengths > 0, lang_idx] = (
                    np.add.reduceat(bits.take(indices), starts) / lengths[lengths > 0]
                )
            columns = [
                pa.array(lengths),
                pa.array(list(entropies), pa.list_(pa.float64())),
            ]
            return pa.StructArray.from_arrays(columns, ["length", "entropies"])

        @arrow_udf("length long, entropies array<double>")
        def cross_entropies(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([measure_chunk(chunk) for chunk in slices(texts)])

        return cross_entropies(text)

    def measure_rows(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``measured``, the result of :meth:`measure`."""
        return df.withColumn("measured", self.measure(col("text"))).drop("text")


@dataclass(frozen=True)
class StoredCharacterModels:
    """Character models of any size, stored as a DataFrame of ``lang``, ``gram`` and discounted probability ``p``."""

    languages: tuple[str, ...]
    table: DataFrame

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return P(last character | context) as ``probability`` for each ``gram`` and ``lang``."""
        ngram_probs = self.table.select("lang", col("gram").alias("suffix"), "p")
        context = shiftrightunsigned("suffix", _UNIT_BITS)
        ctx_mass = ngram_probs.groupBy("lang", context.alias("context")).agg(
            F.sum("p").alias("given")
        )
        languages = explode(lit(list(self.languages)))
        probs = None
        # Each order joins to the distinct suffixes of the previous order, so no join key has more than 65,536 rows.
        for order in range(1, ORDER + 1):
            suffixes = (
                ngrams.select(_ngram_suffix(lit(order)))
                .distinct()
                .withColumn("lang", languages)
            )
            suffixes = suffixes.select(
                "lang",
                col("gram").alias("suffix"),
                _ngram_suffix(lit(max(order - 1, 1))),
            )
            if probs is None:
                suffixes = suffixes.withColumn(
                    "probability", lit(1 / (1 << _UNIT_BITS))
                )
            else:
                suffixes = suffixes.join(probs, ["lang", "gram"])
            probs = (
                suffixes.join(ngram_probs, ["lang", "suffix"], "left")
                .withColumn("context", context)
                .join(ctx_mass, ["lang", "context"], "left")
                .fillna(0.0, ["p", "given"])
                .select(
                    "lang", "suffix", col("p") + (1 - col("given")) * col("probability")
                )
                .toDF("lang", "gram", "probability")
            )
        return probs

    def measure_rows(self, df: DataFrame) -> DataFrame:
        """Compute the same result as :meth:`CharacterModels.measure_rows` by joining n-gram counts to the table."""
        indexed_df = materialize(
            df.withColumn("row", monotonically_increasing_id()), "numbered-texts"
        )
        counts = materialize(_count_ngrams_per_row(indexed_df), "text-grams")
        surprisals = sort_array(
            collect_list(struct("lang", (-log2("probability")).alias("bits")))
        )["bits"]
        surprisal_df = (
            self.probabilities(counts).groupBy("gram").agg(surprisals.alias("bits"))
        )
        entropy = (F.sum(col("n") * col("cost")) / F.sum("n")).alias("entropy")
        entropies = sort_array(collect_list(struct("place", "entropy")))["entropy"]
        entropy_df = (
            HotKeys.of(counts, ["gram"])
            .join(counts, surprisal_df, spread_by="row")
            .select("row", "n", posexplode("bits").alias("place", "cost"))
            .groupBy("row", "place")
            .agg(F.sum("n").alias("length"), entropy)
            .groupBy("row")
            .agg(
                struct(
                    F.max("length").alias("length"), entropies.alias("entropies")
                ).alias("measured")
            )
        )
        zeros = array_repeat(lit(0.0), len(self.languages))
        empty_measurement = struct(
            lit(0).cast("long").alias("length"), zeros.alias("entropies")
        )
        joined = indexed_df.drop("text").join(entropy_df, "row", "left")
        return joined.withColumn(
            "measured", coalesce("measured", empty_measurement)
        ).drop("row")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier combining character models with calibration parameters fitted on holdout texts."""

    models: CharacterModels | StoredCharacterModels
    usual_entropies: tuple[float | None, ...]
    max_surprise: float | None
    sharpness: float

    def identify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``best_language``, ``score``, ``cross_entropy``, ``rejected`` and ``language`` per row.

        ``best_language`` has the lowest per-character cross-entropy over the full, untruncated text, with ties broken
        by language name. ``score`` is its calibrated probability among the trained languages. A text is
        ``rejected``, and its ``language`` set to ``und``, if the score is below ``min_score`` or its length-adjusted
        excess cross-entropy for that language exceeds ``max_surprise``.

        Null texts and texts without letters get ``und`` in both language columns and a score of 0, as do all texts
        if no language was trained. Ids pass through unchanged, including duplicates and nulls; other columns are
        ignored. Empty input returns an empty result.
        """
        languages = lit(list(self.models.languages)).cast("array<string>")
        entropy = array_min("measured.entropies")
        length = col("measured.length")
        best_idx = array_position("measured.entropies", entropy).cast("int") - 1
        is_scorable = col("has_letter") & entropy.isNotNull()
        score = when(is_scorable, _posterior(entropy, self.sharpness)).otherwise(0.0)
        baseline = F.get(
            lit(list(self.usual_entropies)).cast("array<double>"), best_idx
        )
        is_outlier = coalesce(
            _excess_entropy(entropy, baseline, length) > lit(self.max_surprise),
            lit(False),
        )
        texts = docs.select(
            "doc_id", _has_letter().alias("has_letter"), sanitized_text().alias("text")
        )
        return (
            self.models.measure_rows(texts)
            .select(
                "doc_id",
                when(is_scorable, F.get(languages, best_idx))
                .otherwise(UNDETERMINED)
                .alias("best_language"),
                score.alias("score"),
                when(is_scorable, entropy).alias("cross_entropy"),
                (~is_scorable | is_outlier | (score < min_score)).alias("rejected"),
            )
            .withColumn(
                "language",
                when(col("rejected"), UNDETERMINED).otherwise(col("best_language")),
            )
        )


def fit_language_identifier(
    docs: DataFrame, max_grams: int = 2_000_000, rejection_rate: float = 0.01
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter, including duplicates.

    The models are not pruned. If they contain at most ``max_grams`` n-grams in total, they are sent to the tasks;
    otherwise they stay in an intermediate table that is joined to the texts' n-grams. Both give the same results.

    One text in ten is held out and scored by models trained on the rest. The split is by text hash, so duplicates
    land on the same side. The holdout set calibrates the score sharpness and the excess cross-entropy threshold, which
    only a ``rejection_rate`` fraction of holdout texts exceed. If the set is too small, outlier rejection is disabled.
    """
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_HOLDOUT_RATIO)) == 0
    labelled_df = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        is_holdout.alias("held_back"),
        sanitized_text().alias("text"),
    )
    counts = materialize(_count_ngrams(labelled_df), "gram-counts")
    models = _build_smoothed_models(counts, max_grams)
    calib_models = _build_smoothed_models(counts.filter(~col("held_back")), max_grams)

    holdout_df = labelled_df.filter(
        col("held_back") & col("lang").isin(list(calib_models.languages))
    )
    entropy_df = materialize(
        calib_models.measure_rows(holdout_df.select("lang", "text")), "calibration"
    )
    lang_idx = (
        array_position(
            lit(list(calib_models.languages)).cast("array<string>"), col("lang")
        ).cast("int")
        - 1
    )
    label_entropy = F.get("measured.entropies", lang_idx)
    medians = dict(
        entropy_df.groupBy("lang").agg(percentile_approx(label_entropy, 0.5)).collect()
    )
    baseline = F.get(
        lit([medians.get(name) for name in calib_models.languages]).cast(
            "array<double>"
        ),
        lang_idx,
    )
    n_texts, threshold, *losses = entropy_df.agg(
        count("*"),
        percentile_approx(
            _excess_entropy(label_entropy, baseline, col("measured.length")),
            1 - rejection_rate,
        ),
        *[
            F.sum(-log(_posterior(label_entropy, sharpness) + 1e-9))
            for sharpness in _SHARPNESS_CHOICES
        ],
    ).first()
    baseline_entropies = tuple(medians.get(name) for name in models.languages)
    if n_texts < MIN_CALIBRATION_TEXTS:
        return LanguageIdentifier(
            models, baseline_entropies, None, float(np.median(_SHARPNESS_CHOICES))
        )
    return LanguageIdentifier(
        models,
        baseline_entropies,
        threshold,
        _SHARPNESS_CHOICES[np.round(losses, 6).argmin()],
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _posterior(entropy: Column, sharpness: float) -> Column:
    """Return the softmax probability of the language with cross-entropy ``entropy``.

    Logits scale with the square root of the text length because adjacent characters are not independent.
    """
    scale = sharpness * sqrt("measured.length")
    min_entropy = array_min("measured.entropies")
    diffs = zip_with(
        "measured.entropies",
        array_repeat(min_entropy, size("measured.entropies")),
        lambda a, b: b - a,
    )
    total = aggregate(diffs, lit(0.0), lambda acc, diff: acc + exp(scale * diff))
    return exp(scale * (min_entropy - entropy)) / total


def _excess_entropy(entropy: Column, baseline: Column, length: Column) -> Column:
    """Return the cross-entropy in excess of ``baseline``, scaled to allow for the higher variance of short texts."""
    return (entropy - baseline) / sqrt(
        1 / greatest(length, lit(1)) + 1 / _STABLE_TEXT_LENGTH
    )


def _extract_packed_ngrams(
    texts: pa.Array, normalizer: TextNormalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each character, and the number of n-grams per text."""
    padding = ORDER - 1
    units, offsets = normalizer(texts, padding)
    ngrams = units[: len(units) - padding].astype(np.uint64)
    for step in range(1, ORDER):
        ngrams <<= np.uint64(_UNIT_BITS)
        ngrams |= units[step : len(units) - padding + step]
    cross_boundary_idx = offsets[1:-1, None] - np.arange(1, ORDER)
    return np.delete(ngrams, cross_boundary_idx.ravel()), np.diff(offsets) - padding


def _count_ngrams(labelled_df: DataFrame) -> DataFrame:
    """Count highest-order n-grams, pre-aggregating within each task before the shuffle."""
    normalizer = TextNormalizer()
    keys = ["lang", "held_back", "gram"]

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for group_key in (
            pa.table(batch)
            .group_by(keys[:2], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            in_group = pc.and_(
                *[pc.equal(batch[name], value) for name, value in group_key.items()]
            )
            for texts in slices(batch["text"].filter(in_group)):
                ngrams, counts = np.unique(
                    _extract_packed_ngrams(texts, normalizer)[0], return_counts=True
                )
                key_columns = {
                    name: pa.repeat(value, len(ngrams))
                    for name, value in group_key.items()
                }
                yield pa.table(
                    {**key_columns, "gram": ngrams.view(np.int64), "n": counts}
                )

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for table in count_batch(batch):
                buffer.append(table)
                if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = labelled_df.mapInArrow(
        count_partition, "lang string, held_back boolean, gram long, n long"
    )
    return partial_counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def _count_ngrams_per_row(indexed_df: DataFrame) -> DataFrame:
    """Count highest-order n-grams in the ``text`` of each ``row``."""
    normalizer = TextNormalizer()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["row"].to_numpy()
            for texts in slices(batch["text"]):
                ngrams, lengths = _extract_packed_ngrams(texts, normalizer)
                table = pa.table(
                    {
                        "row": np.repeat(row_ids[: len(texts)], lengths),
                        "gram": ngrams.view(np.int64),
                    }
                )
                totals = table.group_by(["row", "gram"], use_threads=False).aggregate(
                    [([], "count_all")]
                )
                yield from totals.select(["row", "gram", "count_all"]).rename_columns(
                    ["row", "gram", "n"]
                ).to_batches()
                row_ids = row_ids[len(texts) :]

    return indexed_df.select("row", "text").mapInArrow(
        count_partition, "row long, gram long, n long"
    )


def _ngram_suffix(order: Column) -> Column:
    mask = call_function(
        "shiftrightunsigned", lit(-1).cast("long"), 64 - _UNIT_BITS * order
    )
    return col("gram").bitwiseAND(mask).alias("gram")


def _kneser_ney_counts(counts: DataFrame) -> DataFrame:
    """Return n-grams of every order with their raw count ``n`` and Kneser-Ney count ``weight``.

    The two are equal at the highest order. Lower orders use the continuation count (distinct preceding characters).
    """
    order = col("order")
    raw_counts = (
        counts.withColumn("order", explode(sequence(lit(2), lit(ORDER))))
        .groupBy("lang", "order", _ngram_suffix(order))
        .agg(F.sum("n").alias("n"))
    )
    continuation = struct(
        (order - 1).alias("order"),
        _ngram_suffix(order - 1),
        lit(1).cast("long").alias("weight"),
    )
    raw_entry = struct("order", "gram", col("n").alias("weight"))
    entries = when(order == ORDER, array(continuation, raw_entry)).otherwise(
        array(continuation)
    )
    return (
        raw_counts.select("lang", "n", inline(entries))
        .groupBy("lang", "order", "gram")
        .agg(F.sum("weight").alias("weight"), F.sum("n").alias("n"))
    )


def _build_smoothed_models(
    counts: DataFrame, max_grams: int
) -> CharacterModels | StoredCharacterModels:
    # Each window partition has at most 65,536 rows, one per possible character.
    ctx_window = Window.partitionBy("lang", shiftrightunsigned("gram", _UNIT_BITS))
    ngrams = materialize(
        _kneser_ney_counts(counts).withColumn(
            "total", F.sum("weight").over(ctx_window)
        ),
        "grams",
    )
    n1 = count_if(col("weight") == 1) + 1
    n2 = count_if(col("weight") == 2) + 1
    discounts = materialize(
        ngrams.groupBy("lang", "order").agg(
            (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("n").alias("size")
        ),
        "discounts",
    )
    if discounts.count() > MAX_LANGUAGES * ORDER:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    discounted_prob = (col("weight") - col("discount")) / col("total")
    model_df = ngrams.join(broadcast(discounts), ["lang", "order"]).select(
        "lang", "gram", discounted_prob.alias("p")
    )
    if ngrams.count() > max_grams:
        languages = sorted(
            name for (name,) in discounts.select("lang").distinct().collect()
        )
        return StoredCharacterModels(
            tuple(languages), materialize(model_df, "character-models")
        )
    table = model_df.toArrow().sort_by("gram")
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    ngram_lookups, ctx_lookups = [], []
    for language in languages:
        rows = table.filter(pc.equal(table["lang"], language))
        packed = rows["gram"].to_numpy().view(np.uint64)
        probs = rows["p"].to_numpy()
        ngram_lookups.append(HashArray.of(packed, probs))
        ctx_lookups.append(HashArray.of(packed >> np.uint64(_UNIT_BITS), probs))
    return CharacterModels(tuple(languages), tuple(ngram_lookups), tuple(ctx_lookups))
