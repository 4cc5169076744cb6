"""Classification of confirmed frauds by scenario, to route each case to the right investigators."""

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from cardsieve.functions.rules import is_fraud
from cardsieve.functions.times import midnight
from cardsieve.models.classifier import random_forest_config
from cardsieve.models.features import FEATURES, build_feature_table, with_feature_vector
from cardsieve.sources.scratch import materialize


def predict_scenarios(transactions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on frauds with a known scenario before ``cutoff``, and predict a scenario for every fraud from then on.

    ``predicted_scenario`` is null only if there is no training data.
    """
    frauds = build_feature_table(transactions).filter(is_fraud())
    is_training = col("tx_datetime") < midnight(cutoff)
    scenario = col("tx_fraud_scenario")
    cells = materialize(
        frauds.filter(is_training & (scenario > 0))
        .groupBy(scenario, *FEATURES)
        .count(),
        "scenarios",
    )
    scenario_ids = sorted(
        row.tx_fraud_scenario for row in cells.select(scenario).distinct().collect()
    )
    cases = frauds.filter(~is_training)
    if len(scenario_ids) < 2:
        return cases.select(
            "tx_id",
            lit(min(scenario_ids, default=None))
            .cast("tinyint")
            .alias("predicted_scenario"),
        )

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(scenario_ids)}}
    label = (array_position(lit(scenario_ids), scenario) - 1.0).alias(
        "label", metadata=label_metadata
    )
    estimator = RandomForestClassifier(
        weightCol="count", **random_forest_config(trees=20, depth=6).settings
    )
    model = estimator.fit(with_feature_vector(cells).select("features", label, "count"))
    predicted_scenario = get(lit(scenario_ids), col("prediction").cast("int")).cast(
        "tinyint"
    )
    predictions = model.transform(
        with_feature_vector(cases), {model.probabilityCol: ""}
    )
    return predictions.select("tx_id", predicted_scenario.alias("predicted_scenario"))
