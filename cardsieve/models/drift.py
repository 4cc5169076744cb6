"""Feature drift monitoring against the training data. No labels are required."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from cardsieve.functions.metrics import stability_index
from cardsieve.functions.times import midnight, month_of
from cardsieve.models.features import FEATURES


def monthly_feature_drift(features: DataFrame, cutoff: dt.date) -> DataFrame:
    """Compute the mean level and population stability index (PSI) per feature and month from ``cutoff`` on.

    The baseline is all payments before ``cutoff``. Add-one smoothing, from level 0 to the highest level in either
    distribution, keeps the PSI finite. The PSI is null if the baseline is empty.
    """
    month = when(col("tx_datetime") >= midnight(cutoff), month_of("tx_datetime")).alias(
        "tx_month"
    )
    histograms = (
        features.unpivot(month, list(FEATURES), "feature", "level")
        .groupBy("feature", "tx_month", "level")
        .agg(count("*").alias("n_rows"))
        .groupBy("feature", "tx_month")
        .agg(
            struct(
                F.sum("n_rows").alias("n_rows"),
                (F.sum(col("level") * col("n_rows")) / F.sum("n_rows")).alias("mean"),
                F.max("level").alias("highest"),
                map_from_entries(collect_list(struct("level", "n_rows"))).alias(
                    "counts"
                ),
            ).alias("now")
        )
    )
    current = col("now")
    training = col("training")
    levels = sequence(lit(0), greatest(current.highest, training.highest))

    def smoothed_proportions(histogram: Column) -> Column:
        smoothed_total = histogram.n_rows + size(levels)
        return transform(
            levels,
            lambda level: (zeroifnull(histogram.counts[level]) + 1) / smoothed_total,
        )

    training_histogram = first(
        when(col("tx_month").isNull(), current), ignorenulls=True
    )
    return (
        histograms.withColumn(
            "training", training_histogram.over(Window.partitionBy("feature"))
        )
        .filter(col("tx_month").isNotNull())
        .select(
            "feature",
            "tx_month",
            current.n_rows.alias("n_rows"),
            current.mean.alias("mean_level"),
            training.mean.alias("training_mean_level"),
            stability_index(
                smoothed_proportions(current), smoothed_proportions(training)
            ).alias("psi"),
        )
    )
