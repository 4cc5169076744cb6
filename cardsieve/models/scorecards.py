"""Logistic regression scorecards with an intercept and weights for the amount, night and weekend features."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    exp,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    ln,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from cardsieve.functions.aggregates import total
from cardsieve.functions.metrics import (
    DEFAULT_LIMITS,
    OUTCOMES,
    BusinessLimits,
    f_score,
)
from cardsieve.functions.times import is_night, is_weekend, month_of
from cardsieve.models.examples import to_weighted_examples
from cardsieve.operators.decisions import (
    count_outcomes,
    sum_label_weights,
    with_label_weights,
)
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.operators.thresholds import find_best_grid_threshold
from cardsieve.schema import SCORECARD_SCHEMA
from cardsieve.sources.filesystem import Folder
from cardsieve.sources.scratch import materialize, scratch_scope
from cardsieve.sources.tables import create_local_dataframe, read_if_present

# Maps each scorecard weight to its feature column.
INPUTS = {"w_amount": "log_amount", "w_night": "night", "w_weekend": "weekend"}
COEFFICIENTS = ("intercept", *INPUTS)

# L2 regularisation strength: the multiplier on the sum of squared weights in the loss.
WEIGHT_PENALTY = 0.00005
MODELS_PER_PASS = 256


def _feature_columns() -> dict[str, Column]:
    return {
        "log_amount": ln(1 + col("tx_amount").cast("double")),
        "night": is_night("tx_datetime").cast("double"),
        "weekend": is_weekend("tx_datetime").cast("double"),
    }


def _score() -> Column:
    log_odds = sum(
        (col(weight) * col(feature) for weight, feature in INPUTS.items()),
        col("intercept"),
    )
    return 1 / (1 + exp(-log_odds))


def _is_blocked() -> Column:
    return (col("score") >= col("threshold")).eqNullSafe(True)


def apply_scorecards(payments: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Add ``model_id``, ``score`` and ``blocked`` using the latest scorecard released as of each payment.

    Ties on release time go to the highest id, and drafts are ignored. Payments with no active model are
    not blocked. Each scorecard is exploded into its active months, which turns the as-of join into an
    equi-join. The latest scorecard has a single row that all later payments match.
    """
    released = scorecards.filter(col("released_at").isNotNull())
    n_released, last_month = released.agg(
        count("*"), F.max(month_of("released_at"))
    ).first()
    replaced_at = lead("released_at").over(Window.orderBy("released_at", "model_id"))
    first_month = month_of("released_at")
    months = sequence(
        first_month,
        coalesce(month_of("replaced_at"), first_month),
        expr("INTERVAL 1 MONTH"),
    )
    active_models = released.withColumn("replaced_at", replaced_at).withColumn(
        "model_month", explode(months)
    )
    tx_time = col("tx_datetime")
    join_condition = (
        (col("lookup_month") == col("model_month"))
        & (tx_time >= col("released_at"))
        & (col("replaced_at").isNull() | (tx_time < col("replaced_at")))
    )
    return (
        payments.withColumn(
            "lookup_month", least(month_of("tx_datetime"), lit(last_month))
        )
        .join(broadcast_if_small(active_models, n_released), join_condition, "left")
        .withColumns(_feature_columns())
        .withColumn("score", _score())
        .select(*payments.columns, "model_id", "score", _is_blocked().alias("blocked"))
    )


def _batch_scorecards(scorecards: DataFrame) -> Iterator[list[Row]]:
    models = scorecards.select("model_id", *COEFFICIENTS, "threshold").toLocalIterator()
    while batch := list(itertools.islice(models, MODELS_PER_PASS)):
        yield batch


def rank_scorecards(
    payments: DataFrame, scorecards: DataFrame, limits: BusinessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Backtest every scorecard, including drafts, on all labelled payments and rank them by F1.

    Each pass inlines up to ``MODELS_PER_PASS`` scorecards as literals, and each task emits one row per model.
    """
    labelled = with_label_weights(payments).withColumns(_feature_columns())

    def evaluate_batch(batch: list[Row]) -> DataFrame:
        models = [
            struct(*[lit(value).alias(name) for name, value in model.asDict().items()])
            for model in batch
        ]
        scored = labelled.select("*", inline(array(*models))).withColumn(
            "score", _score()
        )
        return count_outcomes(
            scored.withColumn("blocked", _is_blocked()), "model_id"
        ).drop("missed_amount")

    zero_counts = scorecards.select(
        "model_id", *[lit(0).alias(name) for name in OUTCOMES]
    )
    rank_window = Window.orderBy(desc_nulls_last("f1"), "model_id")
    return (
        reduce(
            DataFrame.unionByName,
            map(evaluate_batch, _batch_scorecards(scorecards)),
            zero_counts,
        )
        .groupBy("model_id")
        .agg(*[F.sum(name).alias(name) for name in OUTCOMES])
        .withColumns({"f1": f_score(), "within_limits": limits.errors_ok()})
        .withColumn("place", row_number().over(rank_window))
    )


@dataclass(frozen=True)
class ScorecardFit:
    """Result of fitting a scorecard. Only the counts are set unless the data contains both classes."""

    n_rows: int
    n_fraud: int
    intercept: float | None = None
    w_amount: float | None = None
    w_night: float | None = None
    w_weekend: float | None = None
    loss: float | None = None
    threshold: float | None = None


def fit_weights(payments: DataFrame) -> ScorecardFit:
    """Fit an L2-regularised logistic regression on all labelled payments and pick the best threshold in 1% steps.

    Payments with identical features are aggregated into weighted examples. The loss is unchanged, and
    the optimiser iterates over the distinct feature values instead of the full history.
    """
    with scratch_scope(payments.sparkSession):
        labelled = with_label_weights(payments).withColumns(_feature_columns())
        counts = materialize(
            sum_label_weights(labelled, *INPUTS.values()), "scorecard-inputs"
        )
        n_fraud, n_legitimate = counts.agg(
            total("n_fraud"), total("n_legitimate")
        ).first()
        if not (n_fraud and n_legitimate):
            return ScorecardFit(n_fraud + n_legitimate, n_fraud)

        # MLlib's L2 penalty is regParam / 2 times the sum of squared weights.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=2 * WEIGHT_PENALTY,
            standardization=False,
            tol=1e-12,
            maxIter=500,
        )
        model = estimator.fit(
            to_weighted_examples(
                counts.withColumn("features", array_to_vector(array(*INPUTS.values())))
            )
        )
        coefficients = dict(
            zip(COEFFICIENTS, [model.intercept, *model.coefficients.toArray().tolist()])
        )

        scored = counts.withColumns(
            {name: lit(value) for name, value in coefficients.items()}
        )
        return ScorecardFit(
            n_rows=n_fraud + n_legitimate,
            n_fraud=n_fraud,
            loss=model.summary.objectiveHistory[-1],
            threshold=find_best_grid_threshold(
                scored.withColumn("score", _score()), DEFAULT_LIMITS.false_blocks_ok()
            ),
            **coefficients,
        )


def add_draft(store: Folder, fit: ScorecardFit) -> int:
    """Append fitted weights to a folder of scorecards as an unreleased model, and return its id."""
    model_id = (
        read_if_present(store, SCORECARD_SCHEMA)
        .agg(zeroifnull(F.max("model_id")) + 1)
        .first()[0]
    )
    draft = {
        "model_id": model_id,
        **{name: getattr(fit, name) for name in (*COEFFICIENTS, "threshold")},
    }
    create_local_dataframe(store.spark, [draft], SCORECARD_SCHEMA).write.parquet(
        store.path, mode="append"
    )
    return model_id
