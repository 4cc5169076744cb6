"""Feature aggregates for history older than the last day. Partial aggregates can be merged in any order.

A payment contributes to one aggregate of each kind, and looks up the few earlier periods its features cover.
Training aggregates the full history at once, while the live service merges each batch into a stored table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    inline,
    last_day,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from cardsieve.functions.rules import is_fraud, is_labelled
from cardsieve.functions.times import day_of, month_of

# Number of full weeks in a customer's spending baseline.
BASELINE_WEEKS = 8
# Labels are assumed to be confirmed monthly. Terminal risk uses this many days before confirmation.
TERMINAL_DAYS = 10
# Maximum lookback, in days, for daily traffic.
TRAFFIC_DAYS = 14

WEEKLY_SPENDING = "spending"
DAILY_TRAFFIC = "traffic"
CONFIRMED_LABELS = "labels"

TOTAL_KEYS = ("kind", "party", "period")
TOTAL_SCHEMA = (
    StructType()
    .add("kind", StringType())
    .add("party", LongType())
    .add("period", DateType())
    .add("n_rows", LongType())
    .add("amount", DoubleType())
    .add("n_fraud", LongType())
    .add("first_victim", LongType())
    .add("last_victim", LongType())
)


def _week_start(day: Column) -> Column:
    return trunc(date_sub(day, 1), "week")


def baseline_weeks(day: Column) -> list[Column]:
    """Return the Monday of each week in the spending baseline for ``day``.

    The baseline ends at least a day earlier, so initial fraudulent payments cannot mask the ones that follow.
    """
    return [
        date_sub(_week_start(day), 7 * weeks) for weeks in range(1, BASELINE_WEEKS + 1)
    ]


def traffic_days(day: Column) -> list[Column]:
    """Return the day before ``day``, followed by the days of the last full week before that."""
    return [
        date_sub(day, 1),
        *[date_sub(_week_start(day), days) for days in range(1, 8)],
    ]


def _key_columns(kind: str, entity_col: str, period: Column) -> list[Column]:
    return [
        lit(kind).alias("kind"),
        col(entity_col).cast("long").alias("party"),
        period.alias("period"),
    ]


def get_lookup_keys(payments: DataFrame) -> DataFrame:
    """Return the aggregate keys needed to compute features for ``payments``, without deduplicating."""
    day = day_of("tx_datetime")
    keys = [
        *[
            _key_columns(WEEKLY_SPENDING, "customer_id", week)
            for week in baseline_weeks(day)
        ],
        *[
            _key_columns(DAILY_TRAFFIC, "terminal_id", traffic_day)
            for traffic_day in traffic_days(day)
        ],
        _key_columns(CONFIRMED_LABELS, "terminal_id", month_of("tx_datetime")),
    ]
    return payments.select(inline(array(*[struct(*key) for key in keys])))


def customer_totals(payments: DataFrame) -> DataFrame:
    """Aggregate the payment count and amount per customer and week. Keys are unique."""
    by_week = payments.groupBy(
        *_key_columns(
            WEEKLY_SPENDING, "customer_id", trunc(day_of("tx_datetime"), "week")
        )
    )
    return by_week.agg(
        count("*").alias("n_rows"), F.sum("tx_amount").alias("amount")
    ).to(TOTAL_SCHEMA)


def terminal_totals(payments: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Aggregate daily payment counts and ``confirmed`` labels (keyed by the next month) per terminal. Keys are unique."""
    day = day_of("tx_datetime")
    daily_counts = payments.groupBy(
        *_key_columns(DAILY_TRAFFIC, "terminal_id", day)
    ).agg(count("*").alias("n_rows"))

    victim_id = when(is_fraud(), col("customer_id"))
    label_totals = (
        confirmed.filter(is_labelled() & (datediff(last_day(day), day) < TERMINAL_DAYS))
        .groupBy(
            *_key_columns(
                CONFIRMED_LABELS, "terminal_id", add_months(month_of("tx_datetime"), 1)
            )
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(is_fraud()).alias("n_fraud"),
            F.min(victim_id).alias("first_victim"),
            F.max(victim_id).alias("last_victim"),
        )
    )
    return daily_counts.to(TOTAL_SCHEMA).unionByName(label_totals.to(TOTAL_SCHEMA))


def add_up(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    sums = [F.sum(name).alias(name) for name in ("n_rows", "amount", "n_fraud")]
    victim_bounds = [
        F.min("first_victim").alias("first_victim"),
        F.max("last_victim").alias("last_victim"),
    ]
    return totals.groupBy(*TOTAL_KEYS).agg(*sums, *victim_bounds)
