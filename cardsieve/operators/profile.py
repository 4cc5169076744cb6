"""Column profiling for any table. Each profile needs a single scan, regardless of the number of columns.

``by`` lists the grouping columns, usually ``source_file``. Each group is profiled separately.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    pmod,
    row_number,
    stack,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, NumericType, StructField

from cardsieve.functions.rules import is_finite


def _aggregate_column_stats(
    df: DataFrame, by: Sequence[str], stats: Mapping[str, Sequence[Column]]
) -> DataFrame:
    structs = [
        struct(lit(name).alias("column_name"), *exprs) for name, exprs in stats.items()
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("stats")).select(*by, inline("stats"))
    )


def _is_fractional(field: StructField) -> bool:
    return isinstance(field.dataType, FractionalType)


def profile_completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's data type and its non-null, null and NaN counts. NaN counts as non-null."""

    def build_stats(field: StructField) -> list[Column]:
        n_rows = count("*")
        n_non_null = count(field.name)
        n_nan = (
            count_if(isnan(field.name))
            if _is_fractional(field)
            else lit(0).cast("long")
        )
        return [
            lit(field.dataType.simpleString()).alias("column_type"),
            n_rows.alias("n_rows"),
            n_non_null.alias("n_filled"),
            (n_rows - n_non_null).alias("n_null"),
            n_nan.alias("n_nan"),
            try_divide(n_rows - n_non_null, n_rows).alias("null_share"),
        ]

    return _aggregate_column_stats(
        df,
        by,
        {field.name: build_stats(field) for field in df.schema if field.name not in by},
    )


def describe_numeric_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each numeric column.

    Unlike ``DataFrame.describe``, this returns numeric types and counts NaNs separately so they do not propagate.
    """

    def build_stats(field: StructField) -> list[Column]:
        value = col(field.name).cast("double")
        finite_value = when(is_finite(value), value) if _is_fractional(field) else value
        return [
            count(finite_value).alias("n_values"),
            (count("*") - count(value)).alias("n_null"),
            (count(value) - count(finite_value)).alias("n_not_finite"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("stddev_value"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        ]

    numeric_fields = [
        f for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in by
    ]
    return _aggregate_column_stats(
        df, by, {field.name: build_stats(field) for field in numeric_fields}
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value in the numeric ``columns``, including null and NaN.

    To avoid losing precision, integer values go in ``int_value`` and fractional values in ``amount_value``.
    """
    null_integer = lit(None).cast("long")
    null_amount = lit(None).cast("float")
    stack_args = []
    for name in columns:
        if _is_fractional(df.schema[name]):
            stack_args += [lit(name), null_integer, col(name)]
        else:
            stack_args += [lit(name), col(name).cast("long"), null_amount]
    unpivoted = df.select(
        *by,
        stack(lit(len(columns)), *stack_args).alias(
            "column_name", "int_value", "amount_value"
        )
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n_rows"))


def rank_values_by_frequency(
    counts: DataFrame, top_n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` most and least frequent values from :func:`value_counts`, with their rank in ``place``.

    Ties favor the smaller value, so keeping only the ``top_n`` smallest values per frequency shrinks the
    table before it is ranked in both directions. Spark pushes a small ``row_number`` limit down to each task
    before the shuffle. For larger limits, values are first ranked within hash buckets, so in either case no
    window receives more than ``top_n`` rows per task and group.
    """
    value_cols = ["int_value", "amount_value"]
    conf = counts.sparkSession.conf
    partition_cols = [col(name) for name in ("n_rows", "column_name", *by)]
    if top_n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        partition_cols.append(
            pmod(
                xxhash64(*value_cols),
                lit(int(conf.get("spark.sql.shuffle.partitions"))),
            )
        )
    frequency_window = Window.partitionBy(*partition_cols).orderBy(*value_cols)
    candidates = counts.withColumn("place", row_number().over(frequency_window)).filter(
        col("place") <= top_n
    )
    sort_key = when(col("side") == "most", -col("n_rows")).otherwise(col("n_rows"))
    rank_window = Window.partitionBy(*by, "column_name", "side").orderBy(
        sort_key, *value_cols
    )
    return (
        candidates.withColumn("side", explode(lit(["most", "least"])))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*by, "column_name", "side", "place", *value_cols, "n_rows")
    )
