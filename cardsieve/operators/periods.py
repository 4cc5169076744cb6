"""Find the partitions of a time-partitioned table that a batch of rows can affect."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, explode, sequence, unix_date

from cardsieve.functions.slices import time_partition
from cardsieve.functions.times import epoch_micros


def explode_to_overlapping_periods(
    df: DataFrame, period: str, before: dt.timedelta, after: dt.timedelta
) -> DataFrame:
    """Explode each row to every time partition (``slice``) from ``tx_datetime - before`` to ``tx_datetime + after``.

    ``tx_datetime`` is replaced by the interval bounds ``low`` and ``high``, in epoch microseconds.
    """
    tx_time = col("tx_datetime")
    epoch_days = sequence(
        unix_date((tx_time - before).cast("date")),
        unix_date((tx_time + after).cast("date")),
    )
    return (
        df.withColumn("slice", explode(epoch_days))
        .withColumn("slice", time_partition(date_from_unix_date("slice"), period))
        .withColumns(
            {
                "low": epoch_micros(tx_time - before),
                "high": epoch_micros(tx_time + after),
            }
        )
        .drop("tx_datetime")
    )


def collect_slice_keys(df: DataFrame) -> set[str]:
    """Collect the distinct values of the ``slice`` column to the driver."""
    return {slice_key for (slice_key,) in df.select("slice").distinct().collect()}
