"""Approximate aggregations using mergeable sketches. Each scans a column once and shuffles sketches instead of rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)
from pyspark.sql.types import FractionalType, StructField

from cardsieve.functions.rules import is_finite
from cardsieve.functions.times import day_of
from cardsieve.operators.ordering import trailing_days_window, fill_missing_dates

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_PRECISION = 14
# A percentile's rank error is at most 1 / PERCENTILE_ACCURACY of the group's row count.
PERCENTILE_ACCURACY = 2_000


def _estimate_cardinality(sketch: Column | str) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))


def estimate_cumulative_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts of the integer ``columns``, per file and cumulatively in file name order."""
    stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_filled"),
            hll_sketch_agg(name, HLL_PRECISION).alias("sketch"),
        )
        for name in columns
    ]
    sketches = (
        df.groupBy("source_file")
        .agg(array(*stats).alias("stats"))
        .select("source_file", inline("stats"))
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("source_file")
    return sketches.select(
        "source_file",
        "column_name",
        "n_filled",
        _estimate_cardinality("sketch").alias("distinct_in_file"),
        _estimate_cardinality(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )


def estimate_active_customers(df: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct customers for each calendar day and for the trailing ``window_days``, including that day."""
    daily_sketches = (
        df.filter(col("tx_datetime").isNotNull())
        .groupBy(day_of("tx_datetime").alias("tx_day"))
        .agg(hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"))
    )
    return fill_missing_dates(daily_sketches, "tx_day").select(
        "tx_day",
        _estimate_cardinality("sketch").alias("active_1d"),
        _estimate_cardinality(
            hll_union_agg("sketch").over(
                trailing_days_window("tx_day", window_days - 1)
            )
        ).alias(f"active_{window_days}d"),
    )


def estimate_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the finite values in ``value_col``, returning one observed value per group and percentile."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        df.filter(is_finite(col(value_col)))
        .groupBy(*by)
        .agg(
            count("*").alias("n_values"),
            percentile_approx(value_col, fractions, PERCENTILE_ACCURACY).alias("found"),
        )
        .select(*by, "n_values", posexplode("found").alias("place", value_col))
        .select(
            *by,
            get(lit(list(percentiles)), "place").alias("percent"),
            "n_values",
            value_col,
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values with a relative frequency of at least ``min_share`` in each numeric column.

    Less frequent values may be included, but none below half of ``min_share``. Nulls and non-finite numbers
    are ignored. The sketch tracks enough items to keep its error below an eighth of ``min_share``, and the
    cutoff is halfway between the two bounds.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(1 / cutoff) + 1
    max_items_tracked = math.ceil(32 / min_share)

    def estimate_top_values(field: StructField) -> DataFrame:
        is_fractional = isinstance(field.dataType, FractionalType)
        item, null_value = col("item"), lit(None)
        sketch = call_function(
            "approx_top_k", col(field.name), lit(top_k), lit(max_items_tracked)
        )
        # Adding 0 normalizes -0.0 to 0.0, which the sketch would otherwise count separately.
        normalized = df.select(
            (col(field.name) + lit(0).cast(field.dataType)).alias(field.name)
        )
        return (
            normalized.filter(is_finite(col(field.name)))
            .agg(count("*").alias("n_values"), sketch.alias("top"))
            .select("n_values", inline("top"))
            .select(
                lit(field.name).alias("column_name"),
                (null_value if is_fractional else item).cast("long").alias("int_value"),
                (item if is_fractional else null_value)
                .cast("float")
                .alias("amount_value"),
                "n_values",
                col("count").alias("estimated_rows"),
            )
        )

    candidates = reduce(
        DataFrame.unionByName,
        [estimate_top_values(df.schema[name]) for name in columns],
    )
    return candidates.filter(col("estimated_rows") >= cutoff * col("n_values"))
