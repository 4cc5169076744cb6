"""Point-in-time features, derived from a payment's own amount and time and from strictly earlier history.

Every feature is a small integer, a *level* on a coarse and mostly logarithmic scale. Tree models would
bin the values anyway. Binning up front lets all payments with equal levels be aggregated into one
weighted *cell*, so training uses every payment while its cost barely grows with the history.
"""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    date_add,
    dayofmonth,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cardsieve.functions.times import day_of, is_night, midnight, month_of
from cardsieve.models import totals
from cardsieve.models.totals import CONFIRMED_LABELS, DAILY_TRAFFIC, WEEKLY_SPENDING
from cardsieve.operators.cleaning import get_canonical_payments_from_stored
from cardsieve.operators.history import with_customer_history
from cardsieve.operators.joins import HotKeys
from cardsieve.session import bounded_tasks
from cardsieve.sources.scratch import materialize

# Maximum lookback of any feature.
HISTORY_DAYS = 7 * (totals.BASELINE_WEEKS + 1) + 1

BEHAVIOUR_FEATURES = (
    "amount_level",
    "night_level",
    "over_usual_level",
    "recent_over_usual_level",
    "haste_level",
    "recent_rows_level",
    "usual_rows_level",
)
TERMINAL_FEATURES = (
    "terminal_fraud_level",
    "terminal_victims_level",
    "label_age_level",
    "terminal_surge_level",
)
FEATURES = (*BEHAVIOUR_FEATURES, *TERMINAL_FEATURES)


def _discretize(value: Column, max_level: int) -> Column:
    """Floor ``value`` and clamp it between 0 and ``max_level``; nulls become 0."""
    return least(greatest(floor(value), lit(0)), lit(max_level)).cast("int")


def _spending_by_customer(totals_df: DataFrame) -> DataFrame:
    """Return one row per customer, with a ``weeks`` map from each Monday to that week's totals."""
    weekly = totals_df.filter(
        (col("kind") == WEEKLY_SPENDING) & col("period").isNotNull()
    )
    entries = collect_list(struct("period", struct("n_rows", "amount")))
    return weekly.groupBy(col("party").alias("customer_id")).agg(
        map_from_entries(entries).alias("weeks")
    )


def _terminals_by_month(totals_df: DataFrame) -> DataFrame:
    """Build a lookup table of daily ``traffic`` and ``labels``, keyed by terminal and payment ``month``."""
    kind, period = col("kind"), col("period")
    affected_months = array(
        *[trunc(date_add(period, days), "month") for days in (1, totals.TRAFFIC_DAYS)]
    )
    months = when(kind == DAILY_TRAFFIC, array_distinct(affected_months)).otherwise(
        array(period)
    )
    daily_counts = collect_list(when(kind == DAILY_TRAFFIC, struct(period, "n_rows")))
    labels = when(
        kind == CONFIRMED_LABELS,
        struct("n_rows", "n_fraud", "first_victim", "last_victim"),
    )
    return (
        totals_df.filter(
            kind.isin(DAILY_TRAFFIC, CONFIRMED_LABELS) & period.isNotNull()
        )
        .withColumn("month", explode(months))
        .withColumnRenamed("party", "terminal_id")
        # A group has a few dozen rows at most, so raw rows are smaller to shuffle than partially aggregated lists.
        .repartition("terminal_id", "month")
        .groupBy("terminal_id", "month")
        .agg(
            map_from_entries(daily_counts).alias("traffic"),
            first(labels, ignorenulls=True).alias("labels"),
        )
    )


def with_behaviour_features(
    payments: DataFrame, totals_df: DataFrame | None = None, n_rows: int | None = None
) -> DataFrame:
    """Add the features that need no label or terminal data to a materialized table of payments.

    History older than one day comes from ``totals_df``, which defaults to the totals of ``payments``.
    ``n_rows`` is the row count of ``payments``, if known.
    """
    totals_df = totals.customer_totals(payments) if totals_df is None else totals_df
    weeks = [
        try_element_at("weeks", week)
        for week in totals.baseline_weeks(day_of("tx_datetime"))
    ]
    baseline = {
        name: sum(zeroifnull(week[name]) for week in weeks)
        for name in ("n_rows", "amount")
    }
    amount = col("tx_amount").cast("double")
    log_baseline = log2(try_divide("usual_amount", "usual_n_rows"))
    levels = {
        "amount_level": _discretize(2 * log2(amount), 63),
        "night_level": is_night("tx_datetime").cast("int"),
        "over_usual_level": _discretize(2 * (log2(amount) - log_baseline), 10),
        "recent_over_usual_level": _discretize(log2("mean_1d") - log_baseline, 3),
        "haste_level": _discretize(log(5.0, 15_000 / col("seconds_since_previous")), 4),
        "recent_rows_level": _discretize(log2(1 + col("n_1d")), 4),
        "usual_rows_level": _discretize(log2(1 + col("usual_n_rows")), 7),
    }
    # The join key is the customer alone, matching the preceding window's partitioning, so both share one shuffle.
    return (
        HotKeys.of(payments, ["customer_id"], n_rows)
        .join(
            with_customer_history(payments, (1,)),
            _spending_by_customer(totals_df),
            "tx_id",
            "left",
        )
        .withColumns({f"usual_{name}": value for name, value in baseline.items()})
        .withColumns(levels)
        .select(*payments.columns, *levels)
    )


def _terminal_levels() -> dict[str, Column]:
    """Build the terminal feature expressions for confirmed fraud as of the start of the month and traffic spikes."""
    day = day_of("tx_datetime")
    labels = col("labels")
    fraud_level = _discretize(4 * labels["n_fraud"] / labels["n_rows"], 4)
    has_multiple_victims = (fraud_level > 0) & (
        labels["first_victim"] != labels["last_victim"]
    )
    yesterday, *last_week = (
        zeroifnull(try_element_at("traffic", date)) for date in totals.traffic_days(day)
    )
    return {
        "terminal_fraud_level": fraud_level,
        "terminal_victims_level": has_multiple_victims.cast("int"),
        "label_age_level": when(fraud_level > 0, _discretize(dayofmonth(day) / 6, 4)),
        "terminal_surge_level": _discretize(
            log2(yesterday / (sum(last_week) / 7 + 1)), 3
        ),
    }


def with_features_from_totals(payments: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add all features to a materialized table of payments, which needs only one day of history per payment.

    ``totals_df`` holds the precomputed totals, one row per key.
    """
    n_rows = payments.count()
    month = month_of("tx_datetime")
    behaviour_df = with_behaviour_features(payments, totals_df, n_rows).withColumn(
        "month", month
    )
    return (
        HotKeys.of(
            payments.withColumn("month", month), ["terminal_id", "month"], n_rows
        )
        .join(
            behaviour_df, _terminals_by_month(totals_df), spread_by="tx_id", how="left"
        )
        .withColumns(_terminal_levels())
        .fillna(0, list(TERMINAL_FEATURES))
        .select(*payments.columns, *FEATURES)
    )


def with_features(payments: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Add all features to a materialized payment history. Only the labels of ``confirmed`` payments are used."""
    totals_df = totals.customer_totals(payments).unionByName(
        totals.terminal_totals(payments, confirmed)
    )
    return with_features_from_totals(payments, totals_df)


def build_feature_table(
    transactions: DataFrame, labels_before: dt.date | None = None
) -> DataFrame:
    """Materialize the canonical payments with all features. No feature uses labels on or after ``labels_before``."""
    with bounded_tasks(transactions.sparkSession, transactions.count()):
        payments = materialize(
            get_canonical_payments_from_stored(transactions).drop(
                "tx_time_in_seconds", "tx_time_in_days"
            ),
            "settled",
        )
        confirmed = (
            payments.filter(col("tx_datetime") < midnight(labels_before))
            if labels_before
            else payments
        )
        return materialize(with_features(payments, confirmed), "features")


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return df.withColumn(
        "features", array_to_vector(array(*FEATURES).cast("array<double>"))
    )
