"""A fraud classifier: an MLlib model over the feature levels, and a score threshold for blocking payments."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.ml import Model, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from cardsieve.functions.aggregates import total
from cardsieve.functions.metrics import DEFAULT_LIMITS
from cardsieve.models.examples import to_weighted_examples
from cardsieve.models.features import FEATURES, with_feature_vector
from cardsieve.operators.decisions import sum_label_weights
from cardsieve.operators.thresholds import find_best_grid_threshold
from cardsieve.sources.scratch import materialize, scratch_scope

# Maps each classifier type to its MLlib estimator and the model class that loads a fitted model.
CLASSIFIER_TYPES = {
    "logistic": (
        classification.LogisticRegression,
        classification.LogisticRegressionModel,
    ),
    "tree": (
        classification.DecisionTreeClassifier,
        classification.DecisionTreeClassificationModel,
    ),
    "forest": (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
    ),
    "boosting": (classification.GBTClassifier, classification.GBTClassificationModel),
}


@dataclass(frozen=True)
class ModelConfig:
    """A classifier type and the hyperparameters for its estimator."""

    kind: str
    settings: Mapping[str, object] = field(default_factory=dict)


def random_forest_config(trees: int, depth: int) -> ModelConfig:
    """Configure a random forest with feature subsampling only; bootstrapping would drop whole weighted cells."""
    params = {
        "bootstrap": False,
        "featureSubsetStrategy": "0.5",
        "minWeightFractionPerNode": 1e-4,
    }
    return ModelConfig(
        "forest",
        {"numTrees": trees, "maxDepth": depth, "maxBins": 512, "seed": 1, **params},
    )


DEFAULT_MODEL_CONFIG = random_forest_config(trees=20, depth=7)


@dataclass(frozen=True)
class FraudClassifier:
    """A trained classifier. With single-class training data, ``model`` is None and every score is ``fraud_share``."""

    recipe: ModelConfig
    model: Model | None
    threshold: float
    n_training: int
    fraud_share: float

    def decide(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``blocked`` to a DataFrame that has the feature columns."""
        if self.model is None:
            scored = df.withColumn("score", lit(self.fraud_share))
        elif isinstance(self.model, classification.LogisticRegressionModel):
            # A column expression is faster than transform(), which would also serialize the training summary.
            terms = [
                col(name) * float(weight)
                for name, weight in zip(FEATURES, self.model.coefficients)
            ]
            scored = df.withColumn(
                "score", 1 / (1 + exp(-sum(terms, self.model.intercept)))
            )
        else:
            predictions = self.model.transform(
                with_feature_vector(df), {self.model.predictionCol: ""}
            )
            scored = predictions.select(
                *df.columns, vector_to_array(col("probability"))[1].alias("score")
            )
        return scored.withColumn("blocked", col("score") >= self.threshold)


UNTRAINED = FraudClassifier(
    DEFAULT_MODEL_CONFIG, model=None, threshold=0.5, n_training=0, fraud_share=0.0
)


def fit(cells: DataFrame, config: ModelConfig) -> FraudClassifier:
    """Fit a classifier on materialized cells with label weights, without tuning the threshold."""
    n_fraud, n_legitimate = cells.agg(total("n_fraud"), total("n_legitimate")).first()
    n_training, model = n_fraud + n_legitimate, None
    if n_fraud and n_legitimate:
        estimator = CLASSIFIER_TYPES[config.kind][0](
            weightCol="weight", **config.settings
        )
        model = estimator.fit(to_weighted_examples(with_feature_vector(cells)))
    return FraudClassifier(
        config, model, UNTRAINED.threshold, n_training, n_fraud / max(n_training, 1)
    )


def train(
    labelled: DataFrame, config: ModelConfig = DEFAULT_MODEL_CONFIG
) -> FraudClassifier:
    """Train a classifier on payments or cells that have feature levels and label weights.

    The threshold maximizes F1 on the training data, subject to the limit on false blocks.
    """
    with scratch_scope(labelled.sparkSession):
        cells = materialize(sum_label_weights(labelled, *FEATURES), "training-cells")
        fitted = fit(cells, config)
        if fitted.model is None:
            return fitted
        return replace(
            fitted,
            threshold=find_best_grid_threshold(
                fitted.decide(cells), DEFAULT_LIMITS.false_blocks_ok()
            ),
        )
