"""Order-dependent calculations that avoid moving all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    unix_date,
    when,
    zeroifnull,
)

from cardsieve.sources.scratch import materialize

_SKETCH_ACCURACY = 1_000


def with_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into balanced blocks, even under skew, and add the partition id as ``block``.

    The range boundaries are sampled, so the result is materialized to give every reader the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id()),
        "ranges",
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """For each column ``c`` in ``count_cols``, add ``running_c`` (current row included) and ``total_c`` per key.

    ``df`` must have a ``block`` column that is non-decreasing along ``order_by``. Windows run only within blocks;
    the offsets for preceding blocks come from a table with one row per block.
    """
    key_window = Window.partitionBy(*keys)
    preceding_blocks = key_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        df.groupBy(*keys, "block")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *keys,
            "block",
            *[
                zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"running_{name}")
                for name in count_cols
            ],
            *[
                F.sum(name).over(key_window).alias(f"total_{name}")
                for name in count_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(offsets_df, [*keys, "block"]).withColumns(
        {
            f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
            for name in count_cols
        }
    )


def fill_missing_dates(daily_df: DataFrame, day_col: str) -> DataFrame:
    """Add a row of nulls for each missing date in a table with one row per day."""
    next_day = lead(day_col).over(Window.orderBy(day_col))
    spans_df = daily_df.withColumn("last_day", coalesce(date_sub(next_day, 1), day_col))
    dates_df = spans_df.withColumn(
        "calendar_day", explode(sequence(unix_date(day_col), unix_date("last_day")))
    )
    is_original = col("calendar_day") == unix_date(day_col)
    value_cols = [
        when(is_original, col(name)).alias(name)
        for name in daily_df.columns
        if name != day_col
    ]
    return dates_df.select(
        date_from_unix_date("calendar_day").alias(day_col), *value_cols
    )


def trailing_days_window(
    day_col: str, max_lag: int, min_lag: int = 0, per: Sequence[str] = ()
) -> WindowSpec:
    """Return a window from ``max_lag`` to ``min_lag`` calendar days before each row, for daily aggregates."""
    return (
        Window.partitionBy(*per)
        .orderBy(unix_date(day_col))
        .rangeBetween(-max_lag, -min_lag)
    )


def in_top_percent(df: DataFrame, score: str, tie_break: str, percent: int) -> Column:
    """Return a predicate that selects exactly the top ``percent`` of rows by ``score``, rounded up.

    Ties go to the lowest ``tie_break``, which must be unique. A quantile sketch with bounded error gives a
    lower bound on the cutoff score. Only rows at or above that bound are ranked exactly to find the cutoff row.
    """
    lower_quantile = max(1 - percent / 100 - 2 / _SKETCH_ACCURACY, 0.0)
    n_rows, min_score = df.agg(
        count("*"), percentile_approx(score, lower_quantile, _SKETCH_ACCURACY)
    ).first()
    n_top_rows = -(-n_rows * percent // 100)
    if not n_top_rows:
        return lit(False)
    order_by = [desc(score), asc(tie_break)]
    candidates_df = df.filter(col(score) >= min_score).select(
        score, tie_break, lit(1).alias("rows")
    )
    ranked_df = with_running_totals(
        with_range_blocks(candidates_df, *order_by), [], order_by, ["rows"]
    )
    cutoff = ranked_df.filter(col("running_rows") == n_top_rows).first()
    return (col(score) > cutoff[score]) | (
        (col(score) == cutoff[score]) & (col(tie_break) <= cutoff[tie_break])
    )
