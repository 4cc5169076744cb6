"""Multi-label toxicity classification with a chain of linear classifiers.

Each category's logistic regression uses the terms of a text and the probabilities of the preceding categories (Read,
Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification", 2011). Training uses out-of-fold
probabilities, so later models do not overestimate their reliability.

Term weights are constrained to be non-negative. Long texts accumulate weak signals by chance, which a length feature
offsets, but that feature is clipped to the typical training range. Padding toxic content with any amount of benign
text therefore does not hide it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    struct,
)

from cardsieve.llm.batches import SPACE, TextNormalizer, slices, lengths_to_offsets
from cardsieve.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    sanitized_text,
    join_findings,
)
from cardsieve.sources.scratch import materialize

FEATURE_BITS = 24
STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERMS = 5_000

_MIN_Z_SCORE = 2.9
_SHORT_TEXT_TERMS = 50
_WORD_PENALTY, _RIDGE_PENALTY = 0.1, 0.3
_STEPS, _LEARNING_RATE = 150, 0.3
_HASH_BASE = 0x9E3779B97F4A7C15
_REPEATED = 0x555555

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class HashedTexts:
    """A sparse batch of texts: hashed ``terms``, the row index of each term, and the total term count per text."""

    terms: np.ndarray
    rows: np.ndarray
    n_terms: np.ndarray

    def having(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices and row indices of the terms found in the sorted array ``vocab``."""
        lookup = np.zeros(1 << FEATURE_BITS, bool)
        lookup[vocab] = True
        in_vocab = lookup[self.terms]
        return np.searchsorted(vocab, self.terms[in_vocab]), self.rows[in_vocab]

    def lengths(self) -> np.ndarray:
        """Return log-scaled text lengths, smoothed to dampen differences between very short texts."""
        return np.log(self.n_terms + _SHORT_TEXT_TERMS)


@dataclass(frozen=True)
class CategoryModel:
    """One category's model: weights for selected ``terms``, the intercept, length and preceding probabilities."""

    terms: np.ndarray
    term_weights: np.ndarray
    chain_weights: np.ndarray
    common_lengths: np.ndarray

    def probabilities(self, texts: HashedTexts, earlier: np.ndarray) -> np.ndarray:
        """Predict this category's probability per text, given the preceding [text, category] probabilities."""
        term_idx, row_idx = texts.having(self.terms)
        dense = _build_dense_features(texts, self.common_lengths, earlier)
        return _sigmoid(
            np.bincount(row_idx, self.term_weights[term_idx], len(earlier))
            + dense @ self.chain_weights
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]

    def probabilities(self) -> Column:
        """Return a struct of per-category probabilities, computed from the untruncated ``text`` column."""
        normalizer = TextNormalizer()

        def score_slice(texts: pa.Array) -> np.ndarray:
            hashed = _hash_terms(texts, normalizer)
            probs = np.empty((len(texts), 0))
            for model in self.links:
                probs = np.column_stack([probs, model.probabilities(hashed, probs)])
            return probs * (hashed.n_terms > 0)[:, None]

        @arrow_udf("array<double>")
        def chain_probabilities(texts: pa.Array) -> pa.Array:
            probs = np.concatenate([score_slice(batch) for batch in slices(texts)])
            return pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, len(self.links), np.int32), probs.ravel()
            )

        scores = chain_probabilities(sanitized_text())
        return struct(
            *[scores[i].alias(name) for i, name in enumerate(self.categories)]
        )

    def score(
        self,
        docs: DataFrame,
        reject: Sequence[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Return ``doc_id``, ``probabilities`` and a ``rejected`` flag for each row.

        A text is rejected if any category in ``reject`` (default: all) reaches ``threshold``. Texts are never
        truncated. Null texts and texts without words get probability 0 for every category. Duplicate and null ids
        are passed through, and other columns are ignored. Empty input gives an empty result.
        """
        scored = docs.select("doc_id", self.probabilities().alias("probabilities"))
        return scored.withColumn(
            "rejected", self._reaches(col("probabilities"), reject, threshold)
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        reject: Sequence[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Filter out the rows that :meth:`score` rejects, keeping all columns. Requires no shuffle."""
        return docs.filter(~self._reaches(self.probabilities(), reject, threshold))

    def _reaches(
        self, probabilities: Column, reject: Sequence[str] | None, threshold: float
    ) -> Column:
        return (
            array_max(
                array(*[probabilities[name] for name in reject or self.categories])
            )
            >= threshold
        )


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    max_rows: int = 30_000,
    max_text_bytes: int = 64 << 20,
) -> ToxicityChain:
    """Fit a classifier chain to ``labels``, which has ``doc_id`` and a 0/1 column for each of the ``categories``.

    The models are fitted on a hash-based sample of at most ``max_rows`` distinct labelled texts totalling at most
    ``max_text_bytes``. Terms are counted in Spark, and only the few informative ones are collected to the driver.

    Identical texts are deduplicated, so each falls in just one of the ``folds``; conflicting labels resolve to 1. A
    null label excludes a text from that category only. Rows without an id or a text are ignored. A category with no
    positive examples gets probabilities near 0.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    sample = materialize(
        _sample_training_data(docs, labels, categories, max_rows, max_text_bytes),
        "toxicity-sample",
    )
    sample = sample.withColumn("fold", pmod("text_hash", lit(folds)))
    table = (
        _filter_informative_terms(sample, len(categories), folds)
        .toArrow()
        .sort_by("text_hash")
    )
    term_lists = table["terms"].combine_chunks()
    fold_ids = table["fold"].to_numpy()
    row_idx = np.repeat(np.arange(len(table)), term_lists.value_lengths().to_numpy())
    texts = HashedTexts(
        term_lists.flatten().to_numpy(), row_idx, table["n_terms"].to_numpy()
    )
    targets = (
        table["targets"]
        .combine_chunks()
        .flatten()
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(categories))
    )

    models, earlier = [], np.empty((len(table), 0))
    for target in targets.T:
        models.append(_fit_link(texts, earlier, target))
        if len(models) < len(categories):
            out_of_fold_probs = np.zeros(len(table))
            for fold in range(folds):
                fold_model = _fit_link(
                    texts, earlier, np.where(fold_ids == fold, -1, target)
                )
                out_of_fold_probs[fold_ids == fold] = fold_model.probabilities(
                    texts, earlier
                )[fold_ids == fold]
            earlier = np.column_stack([earlier, out_of_fold_probs])
    return ToxicityChain(tuple(categories), tuple(models))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_text_bytes: int,
) -> DataFrame:
    """Sample labelled documents by id and hash first, so that only the sampled texts are tokenized."""
    flags = array(*[(labels[name].cast("int") > 0).cast("int") for name in categories])
    targets = array(*[F.max(col("flags")[i]) for i in range(len(categories))])
    sampled_labels = (
        docs.filter(octet_length("text").between(1, max_text_bytes))
        .select(*document_key(), octet_length("text").alias("n_bytes"))
        .join(labels.select("doc_id", flags.alias("flags")).distinct(), "doc_id")
        .groupBy("text_hash", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), targets.alias("targets"))
        .orderBy("text_hash")
        .limit(max_rows)
        .withColumn("bytes_so_far", F.sum("n_bytes").over(Window.orderBy("text_hash")))
        .filter(col("bytes_so_far") <= max_text_bytes)
        .select(*DOCUMENT_KEY, "targets")
    )
    normalizer = TextNormalizer()

    @arrow_udf("array<int>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        hashed = (_hash_terms(batch, normalizer) for batch in slices(texts))
        return pa.concat_arrays(
            [_to_list_array(batch.terms, batch.n_terms) for batch in hashed]
        )

    return (
        join_findings(docs.select("doc_id", "text"), sampled_labels, "inner", "chosen")
        .select(
            "chosen.text_hash",
            "chosen.targets",
            hash_texts(sanitized_text()).alias("terms"),
        )
        .dropDuplicates(["text_hash"])
    )


def _filter_informative_terms(
    sample: DataFrame, n_categories: int, folds: int
) -> DataFrame:
    """Keep terms that any fit could select from its own training rows; ``n_terms`` is the unfiltered count."""
    fits = [
        (category_idx, holdout_fold)
        for category_idx in range(n_categories)
        for holdout_fold in range(-1, folds)
    ]
    counts = [
        count_if(
            (col("targets")[category_idx] == label) & (col("fold") != holdout_fold)
        )
        for category_idx, holdout_fold in fits[:-folds]
        for label in (1, 0)
    ]
    totals = sample.agg(*counts).first()
    z_scores = [
        _z_score(*counts[i : i + 2], *totals[i : i + 2])
        for i in range(0, len(counts), 2)
    ]
    top_terms = (
        sample.select("targets", "fold", explode("terms").alias("term"))
        .groupBy("term")
        .agg(array_max(array(*z_scores)).alias("z_score"))
        .filter(col("z_score") >= _MIN_Z_SCORE)
        .orderBy(desc("z_score"), "term")
        .limit(MAX_TERMS * len(z_scores))
    )
    vocab = np.sort(top_terms.toArrow()["term"].to_numpy())

    @arrow_udf("array<int>")
    def filter_to_vocab(term_lists: pa.Array) -> pa.Array:
        n_terms = term_lists.value_lengths().to_numpy()
        texts = HashedTexts(
            term_lists.flatten().to_numpy(),
            np.repeat(np.arange(len(term_lists)), n_terms),
            n_terms,
        )
        term_idx, row_idx = texts.having(vocab)
        return _to_list_array(
            vocab[term_idx], np.bincount(row_idx, minlength=len(term_lists))
        )

    return sample.withColumns(
        {"n_terms": size("terms"), "terms": filter_to_vocab("terms")}
    )


def _to_list_array(terms: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), terms)


def _hash_terms(texts: pa.Array, normalizer: TextNormalizer) -> HashedTexts:
    """Hash each text's distinct words and word stems, adding an extra hash for each one that is repeated."""
    code_units, offsets = normalizer(texts)
    word_boundaries = np.flatnonzero(np.diff(code_units != SPACE)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    # A substring's polynomial hash is the difference of two prefix sums, rescaled to position 0.
    sums = np.cumsum(
        np.cumprod(np.full(len(code_units), _HASH_BASE, np.uint64)) * code_units
    )
    scale = np.cumprod(
        np.full(len(code_units), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )[starts - 1]
    prefix = sums[starts - 1]
    row_bits = (
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
        << FEATURE_BITS
    )

    def hash_spans(idx: np.ndarray, end: np.ndarray) -> np.ndarray:
        return row_bits[idx] | (
            (sums[end] - prefix[idx]) * scale[idx] >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)

    hashes = [hash_spans(np.arange(len(starts)), ends)]
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(ends - starts >= length)
        hashes.append(hash_spans(word_idx, starts[word_idx] + length - 1))
    hashes = np.sort(np.concatenate(hashes))
    hashes[np.diff(hashes, prepend=-1) == 0] ^= _REPEATED
    hashes.sort()
    hashes = hashes[np.diff(hashes, prepend=-1) != 0]
    terms = (hashes & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    row_idx = hashes >> FEATURE_BITS
    return HashedTexts(terms, row_idx, np.bincount(row_idx, minlength=len(texts)))


def _build_dense_features(
    texts: HashedTexts, length_quantiles: np.ndarray, earlier: np.ndarray
) -> np.ndarray:
    lower, median, upper = length_quantiles
    return np.column_stack(
        [
            np.ones(len(earlier)),
            np.clip(texts.lengths(), lower, upper) - median,
            earlier,
        ]
    )


def _smoothed_positive_rate(n_positive: int, n_negative: int) -> float:
    return (n_positive + 1) / (n_positive + n_negative + 2)


def _z_score(
    positive: Counts, negative: Counts, n_positive: int, n_negative: int
) -> Counts:
    """Return the z-score of a term's count in positive texts against the count expected from the base rate."""
    rate = _smoothed_positive_rate(n_positive, n_negative)
    return (positive - (positive + negative) * rate) / (
        (positive + negative + 1) * rate * (1 - rate)
    ) ** 0.5


def _select_informative_terms(
    texts: HashedTexts, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that are significantly more frequent in positive texts, and their log lift."""
    vocab, inverse = np.unique(texts.terms, return_inverse=True)
    positive, negative = (
        np.bincount(inverse[(target == label)[texts.rows]], minlength=len(vocab))
        for label in (1, 0)
    )
    totals = (target == 1).sum(), (target == 0).sum()
    z_score = _z_score(positive, negative, *totals)
    base_rate = _smoothed_positive_rate(*totals)
    top_idx = np.sort(
        np.argsort(-z_score, kind="stable")[
            : min(MAX_TERMS, (z_score >= _MIN_Z_SCORE).sum())
        ]
    )
    lift = (
        (positive[top_idx] + base_rate)
        / (negative[top_idx] + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    return vocab[top_idx], np.log(lift)


def _fit_link(
    texts: HashedTexts, earlier: np.ndarray, target: np.ndarray
) -> CategoryModel:
    """Fit a regularized logistic regression with projected Adam on the rows whose ``target`` is not -1.

    A term's L1 penalty is inversely proportional to its squared log lift, which favours discriminative terms over
    those that merely co-occur with them. Positive examples are upweighted according to the class imbalance.
    """
    vocab, log_lift = _select_informative_terms(texts, target)
    length_quantiles = (
        np.quantile(texts.lengths(), [0.01, 0.5, 0.99]) if len(target) else np.zeros(3)
    )
    dense = _build_dense_features(texts, length_quantiles, earlier)
    term_idx, row_idx = texts.having(vocab)
    weights = np.zeros(len(vocab) + dense.shape[1])
    term_weights = weights[: len(vocab)]
    chain_weights = weights[len(vocab) :]
    chain_weights[0] = np.log(((target == 1).sum() + 1e-6) / ((target == 0).sum() + 1))
    if not (target == 1).any():
        return CategoryModel(vocab, term_weights, chain_weights, length_quantiles)

    imbalance_ratio = max(1.0, (target == 0).sum() / (target == 1).sum())
    sample_weights = np.select(
        [target == 1, target == 0], [np.sqrt(imbalance_ratio), 1.0]
    )
    momentum = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(row_idx, term_weights[term_idx], len(target))
            + dense @ chain_weights
        )
        errors = sample_weights * (_sigmoid(logits) - target)
        term_gradient = np.bincount(
            term_idx, errors[row_idx], len(vocab)
        ) + _WORD_PENALTY / np.square(log_lift)
        gradient = (
            np.concatenate([term_gradient, errors @ dense]) + _RIDGE_PENALTY * weights
        )
        momentum = 0.8 * momentum + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * np.square(gradient)
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(term_weights, 0, out=term_weights)
    return CategoryModel(
        vocab[term_weights > 0],
        term_weights[term_weights > 0],
        chain_weights,
        length_quantiles,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
