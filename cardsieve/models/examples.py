"""Conversion of aggregated payments into weighted training examples for MLlib."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack


def to_weighted_examples(cells: DataFrame) -> DataFrame:
    """Unpivot ``n_fraud`` and ``n_legitimate`` into (features, label, weight) rows, dropping zero weights."""
    labels = stack(lit(2), lit(1.0), "n_fraud", lit(0.0), "n_legitimate").alias(
        "label", "weight"
    )
    return cells.select("features", labels).filter(col("weight") > 0)
