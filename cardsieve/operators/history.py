"""Point-in-time customer and terminal history features, computed from strictly earlier payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    lag,
    lit,
    pmod,
    try_divide,
    unix_date,
    when,
)

from cardsieve.functions.rules import is_fraud, is_labelled
from cardsieve.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
)
from cardsieve.operators.joins import HotKeys, estimate_group_sizes
from cardsieve.operators.ordering import trailing_days_window
from cardsieve.sources.scratch import materialize

# A customer is busy if they exceed this many payments in any time bucket as long as the longest lookback.
BUSY_CUSTOMER_ROWS = 1_000


def with_customer_history(
    payments_df: DataFrame, lookbacks: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Add ``n_{d}d`` and ``mean_{d}d`` for each lookback of d days, and ``seconds_since_previous``.

    Each lookback covers the customer's strictly earlier payments, up to exactly d * 24 hours back. A sliding
    window needs only one shuffle, but it recomputes the whole frame for every row and processes each customer
    in one task. It is therefore used only for regular customers; busy ones get the same results from daily buckets.

    ``payments_df`` is read more than once, so pass a materialized table.
    """
    timed_df = payments_df.withColumn("micros", epoch_micros(col("tx_datetime")))
    time_bucket = floor(unix_date(day_of("tx_datetime")) / max(lookbacks))
    busy_ids_df = materialize(
        estimate_group_sizes(
            payments_df, ["customer_id", time_bucket], BUSY_CUSTOMER_ROWS
        )
        .filter(col("size") > BUSY_CUSTOMER_ROWS)
        .groupBy("customer_id")
        .agg(F.sum("size").alias("busy_rows")),
        "busy-customers",
    )
    if busy_ids_df.isEmpty():
        totals_df = _totals_by_sliding_window(timed_df, lookbacks)
    else:
        tagged_df = HotKeys.from_sizes(busy_ids_df, ["customer_id"], "busy_rows").join(
            timed_df, busy_ids_df, "tx_id", "left"
        )
        regular_df = tagged_df.filter(col("busy_rows").isNull()).select(
            timed_df.columns
        )
        busy_df = materialize(
            tagged_df.filter(col("busy_rows").isNotNull()).select(timed_df.columns),
            "busy-payments",
        )
        totals_df = _totals_by_sliding_window(regular_df, lookbacks).unionByName(
            _totals_by_daily_buckets(busy_df, lookbacks)
        )
    return totals_df.select(
        *payments_df.columns,
        *[f"n_{days}d" for days in lookbacks],
        *[
            try_divide(f"amount_{days}d", f"n_{days}d").alias(f"mean_{days}d")
            for days in lookbacks
        ],
        ((col("micros") - col("previous")) / MICROS_PER_SECOND).alias(
            "seconds_since_previous"
        ),
    )


def _totals_by_sliding_window(
    timed_df: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("micros")
    totals = {
        "previous": F.max("micros").over(
            customer_window.rangeBetween(Window.unboundedPreceding, -1)
        )
    }
    for days in lookbacks:
        frame = customer_window.rangeBetween(-days * MICROS_PER_DAY, -1)
        totals |= {
            f"n_{days}d": count("*").over(frame),
            f"amount_{days}d": F.sum("tx_amount").over(frame),
        }
    return timed_df.withColumns(totals)


def _totals_by_daily_buckets(
    timed_df: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Sum each d-day lookback in three parts: the partial first day, the full days between, and the current day.

    The first part starts at the same time of day as the last part ends. Each timestamp is therefore replicated
    d days later, so that both become running sums within one customer-day partition. No totals are subtracted,
    so a very large amount cannot cause precision loss in nearby means.
    """
    timestamp_keys = ["customer_id", "micros"]
    day_keys = ["customer_id", "day"]
    measures = ("n", "amount")
    per_timestamp_df = timed_df.groupBy(
        *timestamp_keys, day_of("tx_datetime").alias("day")
    ).agg(count("*").alias("n"), F.sum("tx_amount").alias("amount"))
    full_days_df = (
        per_timestamp_df.groupBy(*day_keys)
        .agg(
            *[F.sum(measure).alias(measure) for measure in measures],
            F.max("micros").alias("close"),
        )
        .select(
            *day_keys,
            lag("close")
            .over(Window.partitionBy("customer_id").orderBy(unix_date("day")))
            .alias("last_close"),
            *[
                _sum_over_full_days(measure, days).alias(f"whole_{measure}_{days}d")
                for measure in measures
                for days in lookbacks
            ],
        )
    )

    time_of_day = pmod("micros", lit(MICROS_PER_DAY))
    earlier_window = (
        Window.partitionBy(*day_keys)
        .orderBy("time_of_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rest_of_day_window = Window.partitionBy(*day_keys).orderBy(desc("time_of_day"))

    def sum_partial_day(days: int, measure: str, frame: WindowSpec) -> Column:
        return coalesce(
            F.sum(when(col("age") == days, col(measure))).over(frame), lit(0)
        )

    sum_specs = {
        f"{measure}_{days}d": (measure, days)
        for measure in measures
        for days in lookbacks
    }
    partial_day_cols = {
        name: sum_partial_day(days, measure, rest_of_day_window)
        + sum_partial_day(0, measure, earlier_window)
        for name, (measure, days) in sum_specs.items()
    }
    partial_day_cols["previous"] = F.max(when(col("age") == 0, col("micros"))).over(
        earlier_window
    )
    totals_df = (
        per_timestamp_df.withColumn("age", explode(lit([0, *lookbacks])))
        .withColumns({"day": date_add("day", col("age")), "time_of_day": time_of_day})
        .withColumns(partial_day_cols)
        .filter(col("age") == 0)
        .join(full_days_df, day_keys)
        .select(
            *timestamp_keys,
            coalesce("previous", "last_close").alias("previous"),
            *[(col(name) + col(f"whole_{name}")).alias(name) for name in sum_specs],
        )
    )
    return HotKeys.of(timed_df, timestamp_keys).join(
        timed_df, totals_df, spread_by="tx_id"
    )


def _sum_over_full_days(measure: str, days: int) -> Column:
    if days == 1:
        return lit(0)
    return coalesce(
        F.sum(measure).over(
            trailing_days_window("day", days - 1, 1, per=["customer_id"])
        ),
        lit(0),
    )


def with_terminal_history(
    payments_df: DataFrame, lookbacks: Sequence[int] = (7, 30)
) -> DataFrame:
    """Add ``n_{d}d`` and ``fraud_rate_{d}d`` from the terminal's labelled payments on the previous d days.

    The windows run over one row per terminal and day. Joining on both keys distributes even the placeholder
    terminal across tasks. ``payments_df`` is read more than once, so pass a materialized table.
    """
    keys = ["terminal_id", "tx_day"]
    dated_df = payments_df.withColumn("tx_day", day_of("tx_datetime"))
    daily_df = dated_df.groupBy(*keys).agg(
        count_if(is_labelled()).alias("n"), count_if(is_fraud()).alias("frauds")
    )
    frames = {
        days: trailing_days_window("tx_day", days, 1, per=["terminal_id"])
        for days in lookbacks
    }
    counts = {f"n_{days}d": F.sum("n").over(frame) for days, frame in frames.items()}
    rates = {
        f"fraud_rate_{days}d": try_divide(
            F.sum("frauds").over(frame), F.sum("n").over(frame)
        )
        for days, frame in frames.items()
    }
    return (
        HotKeys.of(dated_df, keys)
        .join(
            dated_df,
            daily_df.withColumns(counts | rates),
            spread_by="tx_id",
            how="left",
        )
        .select(*payments_df.columns, *counts, *rates)
        .fillna(0, list(counts))
    )
