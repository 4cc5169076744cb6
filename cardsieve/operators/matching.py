"""Count payment-verdict pairs within the match window without materializing the pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    when,
)

from cardsieve.functions.metrics import decision_count
from cardsieve.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch_micros,
)
from cardsieve.operators.decisions import LABEL_WEIGHTS, count_outcomes, label_weights

# A verdict matches a payment if the service received the request within this time after it. Must divide a day evenly.
MATCH_WINDOW_SECONDS = SECONDS_PER_HOUR
_TIME_BUCKET_MICROS = MATCH_WINDOW_SECONDS * MICROS_PER_SECOND


def count_new_pairs(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate outcomes and loss by payment day and model version, over pairs where either side ``is_new``.

    An event is a labelled payment or a decided verdict, with the other type's columns null. A pair matches on
    ``keys``, and its verdict was received between the payment and ``MATCH_WINDOW_SECONDS`` later, inclusive.

    Every pair counts, so a join would be quadratic for an id that is duplicated on both sides. Instead, time is
    split into buckets as long as the match window. A verdict matches the payments at or before its offset in its
    own bucket, and those at or after its offset in the previous bucket. Both are computed as running sums.
    """
    micros = col("micros")
    is_new = col("is_new")
    bucket_lag = col("slots_apart")
    is_verdict = col("blocked").isNotNull()
    offset = pmod(micros, lit(_TIME_BUCKET_MICROS))
    bucketed_df = (
        events_df.withColumn(
            "micros", epoch_micros(coalesce("tx_datetime", "received_at"))
        )
        .groupBy(*keys, micros, is_new, "model_version", "blocked")
        .agg(
            count("*").alias("n_events"),
            *[F.sum(weight).alias(name) for name, weight in label_weights().items()]
        )
        .withColumn("slots_apart", explode(lit([0, 1])))
        .withColumn(
            "payment_slot",
            micros
            - offset
            - when(is_verdict, bucket_lag * _TIME_BUCKET_MICROS).otherwise(0),
        )
    )
    window = Window.partitionBy(*keys, "payment_slot", bucket_lag).orderBy(
        when(bucket_lag == 0, offset).otherwise(-offset)
    )

    def sum_over_pairs(weight_col: str) -> Column:
        total_weight = F.sum(weight_col).over(window)
        new_weight = F.sum(when(is_new, col(weight_col))).over(window)
        return col("n_events") * when(is_new, total_weight).otherwise(new_weight)

    verdicts_df = bucketed_df.withColumns(
        {name: sum_over_pairs(name) for name in LABEL_WEIGHTS}
    ).filter(is_verdict)
    tx_day = date_from_unix_date(
        floor(col("payment_slot") / MICROS_PER_DAY).cast("int")
    )
    return count_outcomes(verdicts_df, tx_day.alias("tx_day"), "model_version").filter(
        decision_count() > 0
    )
