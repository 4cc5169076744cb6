"""Health metrics derived from the anti-fraud service log: latency, coverage and score drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    first,
    trunc,
    when,
)

from cardsieve.functions.metrics import stability_index
from cardsieve.functions.times import day_of, millis_between

SCORE_BINS = 10


def _duration_ms(start_col: str, end_col: str) -> Column:
    """Return the duration in milliseconds, or null if a timestamp is missing or clock skew makes it negative."""
    return when(
        col(end_col) >= col(start_col), millis_between(col(start_col), col(end_col))
    )


def compute_verdict_durations(verdicts: DataFrame) -> DataFrame:
    """Return deduplicated verdicts with decision (received to decided) and delivery (sent to notified) latency."""
    return verdicts.select(
        "verdict_id",
        "model_version",
        day_of("received_at").alias("received_day"),
        col("decided_at").isNull().alias("is_undecided"),
        _duration_ms("received_at", "decided_at").alias("decision_ms"),
        _duration_ms("sent_at", "notified_at").alias("delivery_ms"),
    ).distinct()


def compute_daily_latency(verdicts: DataFrame) -> DataFrame:
    """Compute the mean and peak decision and delivery latency per day and model version."""
    return (
        compute_verdict_durations(verdicts)
        .groupBy("received_day", "model_version")
        .agg(
            count("*").alias("n_verdicts"),
            count_if("is_undecided").alias("n_undecided"),
            avg("decision_ms").alias("mean_decision_ms"),
            F.max("decision_ms").alias("peak_decision_ms"),
            avg("delivery_ms").alias("mean_delivery_ms"),
            F.max("delivery_ms").alias("peak_delivery_ms"),
        )
    )


def find_coverage_problems(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Reconcile transactions with verdicts and return the transaction ids that have discrepancies.

    ``problem`` is 'no_verdict' if a transaction made after the log began has no verdict, 'no_transaction' if
    verdicts reference an unknown transaction, 'undecided' if all verdicts timed out and 'reversed' if they conflict.
    """
    has_id = col("tx_id").isNotNull()
    transaction_stats = (
        transactions.filter(has_id)
        .groupBy("tx_id")
        .agg(count("*").alias("n_tx_rows"), F.max("tx_datetime").alias("last_time"))
    )
    verdict_stats = (
        verdicts.filter(has_id)
        .groupBy("tx_id")
        .agg(
            count_distinct("verdict_id").alias("n_verdicts"),
            bool_or("blocked").alias("ever_blocked"),
            bool_and("blocked").alias("always_blocked"),
        )
    )
    log_start = verdicts.agg(F.min("received_at")).scalar()
    problem = (
        when(
            col("n_verdicts").isNull(),
            when(col("last_time") >= log_start, "no_verdict"),
        )
        .when(col("n_tx_rows").isNull(), "no_transaction")
        .when(col("ever_blocked").isNull(), "undecided")
        .when(col("ever_blocked") & ~col("always_blocked"), "reversed")
    )
    return (
        transaction_stats.join(verdict_stats, "tx_id", "full")
        .select("tx_id", problem.alias("problem"), "n_tx_rows", "n_verdicts")
        .filter(col("problem").isNotNull())
        .fillna(0, ["n_tx_rows", "n_verdicts"])
    )


def compute_weekly_score_drift(verdicts: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each model version's weekly scores against its first week.

    Add-one smoothing keeps the logarithm finite for empty bins.
    """
    score = col("score")
    week_start = trunc(day_of("received_at"), "week").alias("week_start")
    scores = (
        verdicts.filter(score.between(0, 1))
        .select("verdict_id", "model_version", week_start, "score")
        .distinct()
    )
    bin_index = sum(
        (score >= edge / SCORE_BINS).cast("int") for edge in range(1, SCORE_BINS)
    )
    bin_shares = [
        (count_if(col("bin_no") == n) + 1) / (count("*") + SCORE_BINS)
        for n in range(SCORE_BINS)
    ]
    weekly_stats = (
        scores.withColumn("bin_no", bin_index)
        .groupBy("model_version", "week_start")
        .agg(
            count("*").alias("n_scores"),
            avg(score).alias("mean_score"),
            array(*bin_shares).alias("shares"),
        )
        .withColumn(
            "first_shares",
            first("shares").over(
                Window.partitionBy("model_version").orderBy("week_start")
            ),
        )
    )
    psi = stability_index("shares", "first_shares")
    return weekly_stats.select(
        "model_version", "week_start", "n_scores", "mean_score", psi.alias("psi")
    )
