"""Evaluation of the anti-fraud service's decisions against ground-truth labels.

Most reports start from :func:`join_latest_verdicts`. Both sides of that join are already deduplicated and
partitioned by ``tx_id``, so it adds no shuffle and has no hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from cardsieve.functions import metrics
from cardsieve.functions.aggregates import sum_if
from cardsieve.functions.metrics import DEFAULT_LIMITS, OUTCOMES, BusinessLimits
from cardsieve.functions.rules import is_fraud, is_labelled
from cardsieve.functions.times import day_of, month_of
from cardsieve.operators.ordering import trailing_days_window, fill_missing_dates
from cardsieve.sources.scratch import materialize

LABEL_WEIGHTS = ("n_fraud", "n_legitimate", "fraud_amount")


def get_latest_verdicts(verdicts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each payment's latest verdict, the one with the highest ``verdict_id``."""
    return (
        verdicts.filter(col("tx_id").isNotNull())
        .groupBy("tx_id")
        .agg(*[max_by(name, "verdict_id").alias(name) for name in columns])
    )


def label_weights() -> dict[str, Column]:
    """Return additive columns for a payment's label: fraud indicator, legitimate indicator and fraud amount."""
    fraud_amount = when(is_fraud(), col("tx_amount").cast("double")).otherwise(0.0)
    return dict(
        zip(
            LABEL_WEIGHTS,
            [is_fraud().cast("long"), (~is_fraud()).cast("long"), fraud_amount],
        )
    )


def with_label_weights(payments: DataFrame) -> DataFrame:
    """Filter to labelled payments and add the :func:`label_weights` columns."""
    return payments.filter(is_labelled()).withColumns(label_weights())


def sum_label_weights(df: DataFrame, *by: Column | str) -> DataFrame:
    """Sum the label weights per group."""
    return df.groupBy(*by).agg(*[F.sum(name).alias(name) for name in LABEL_WEIGHTS])


def join_latest_verdicts(
    canonical_payments: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Join labelled payments to their latest verdict. A timed-out verdict counts as not blocked.

    Ids increase over time, so pushing the verdict log's id range down to the scan skips history that predates the log.
    """
    min_id, max_id = verdicts.agg(F.min("tx_id"), F.max("tx_id")).first()
    latest = get_latest_verdicts(
        verdicts, ["model_version", "score", "blocked", "received_at"]
    ).fillna({"blocked": False})
    return (
        with_label_weights(canonical_payments)
        .filter(col("tx_id").between(min_id, max_id))
        .join(latest, "tx_id")
    )


def count_outcomes(decisions: DataFrame, *by: Column | str) -> DataFrame:
    """Compute each group's confusion matrix counts and ``missed_amount``, the amount lost to unblocked fraud."""
    blocked = col("blocked")
    return decisions.groupBy(*by).agg(
        *metrics.outcome_counts(blocked),
        sum_if(~blocked, "fraud_amount").alias("missed_amount"),
    )


def confusion_table(decisions: DataFrame) -> DataFrame:
    """Aggregate payments, customers and amounts per model version and outcome, with zeros for missing outcomes."""
    blocked = col("blocked")
    outcome = (
        when(is_fraud() & blocked, "tp")
        .when(blocked, "fp")
        .when(is_fraud(), "fn")
        .otherwise("tn")
    )
    observed = decisions.groupBy("model_version", outcome.alias("seen")).agg(
        count("*").alias("n_transactions"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("tx_amount").alias("total_amount"),
    )
    return (
        observed.withColumn("outcome", explode(lit(list(OUTCOMES))))
        .groupBy("model_version", "outcome")
        .agg(
            *[
                sum_if(col("seen") == col("outcome"), name).alias(name)
                for name in observed.columns[2:]
            ]
        )
    )


def quality_scores(decisions: DataFrame, beta: float) -> DataFrame:
    """Compute precision, recall, F1, F-beta and Matthews correlation per model version."""
    return count_outcomes(decisions, "model_version").select(
        "model_version",
        *OUTCOMES,
        metrics.precision().alias("precision_score"),
        metrics.recall().alias("recall_score"),
        metrics.f_score().alias("f1"),
        metrics.f_score(beta).alias("f_beta"),
        metrics.matthews_correlation().alias("mcc"),
    )


def monthly_quality(
    decisions: DataFrame, limits: BusinessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute monthly outcome counts, F1 and fraud loss, and check the three business limits."""
    return count_outcomes(
        decisions, month_of("tx_datetime").alias("tx_month")
    ).withColumns(
        {
            "n_total": metrics.decision_count(),
            "n_legitimate": col("fp") + col("tn"),
            "f1": metrics.f_score(),
            **limits.checks("missed_amount"),
        }
    )


def monthly_business_totals(decisions: DataFrame) -> DataFrame:
    """Compute monthly turnover, blocked and missed fraud amounts, and the false block rate."""
    blocked = col("blocked")
    monthly_totals = decisions.groupBy(month_of("tx_datetime").alias("tx_month")).agg(
        F.sum("tx_amount").alias("total_amount"),
        sum_if(blocked, "n_fraud").alias("n_blocked_fraud"),
        sum_if(blocked, "fraud_amount").alias("saved_amount"),
        sum_if(~blocked, "fraud_amount").alias("missed_amount"),
        (sum_if(~blocked, "fraud_amount") / F.sum("tx_amount")).alias("missed_share"),
        try_divide(sum_if(blocked, "n_legitimate"), F.sum("n_legitimate")).alias(
            "false_block_rate"
        ),
    )
    return monthly_totals.withColumn(
        "saved_to_date", F.sum("saved_amount").over(Window.orderBy("tx_month"))
    )


def scenario_recall(decisions: DataFrame) -> DataFrame:
    """Compute recall per model version and fraud scenario, and each scenario's share of the version's fraud loss."""
    blocked = col("blocked")
    scenarios = (
        decisions.filter(is_fraud())
        .groupBy("model_version", "tx_fraud_scenario")
        .agg(
            count("*").alias("n_fraud"),
            count_if(blocked).alias("n_blocked"),
            (count_if(blocked) / count("*")).alias("recall_score"),
            sum_if(~blocked, "fraud_amount").alias("missed_amount"),
        )
    )
    version_loss = F.sum("missed_amount").over(Window.partitionBy("model_version"))
    return scenarios.withColumn("loss_share", try_divide("missed_amount", version_loss))


def rolling_quality(
    decisions: DataFrame, days: int = 7, limits: BusinessLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count outcomes over a rolling window of ``days`` ending on each calendar day, and flag limit violations."""
    daily = fill_missing_dates(
        count_outcomes(decisions, day_of("tx_datetime").alias("tx_day")), "tx_day"
    ).fillna(0)
    rolling_sums = [
        F.sum(name).over(trailing_days_window("tx_day", days - 1)).alias(name)
        for name in OUTCOMES
    ]
    return daily.select("tx_day", *rolling_sums).withColumns(
        {"f1": metrics.f_score(), "alert": ~limits.errors_ok()}
    )


def churn_by_false_block(
    canonical_payments: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute monthly churn (no payment in any later month) for customers with and without a false block.

    A month's cohort is the customers with a verdict on at least one of that month's payments. The latest
    month is excluded because its customers have had no chance to return yet.
    """
    latest = get_latest_verdicts(verdicts, ["verdict_id", "blocked"])
    is_false_block = ((col("tx_is_fraud") == 0) & col("blocked")).eqNullSafe(True)
    customer_months = (
        canonical_payments.join(latest, "tx_id", "left")
        .groupBy("customer_id", month_of("tx_datetime").alias("tx_month"))
        .agg(
            (count("verdict_id") > 0).alias("served"),
            bool_or(is_false_block).alias("falsely_blocked"),
        )
        .withColumn(
            "churned",
            col("tx_month")
            == F.max("tx_month").over(Window.partitionBy("customer_id")),
        )
    )
    cohorts = customer_months.groupBy("tx_month", "served", "falsely_blocked").agg(
        count("*").alias("n_customers"), count_if("churned").alias("n_churned")
    )
    return (
        cohorts.withColumn("latest_month", F.max("tx_month").over(Window.partitionBy()))
        .filter(col("served") & (col("tx_month") < col("latest_month")))
        .select("tx_month", "falsely_blocked", "n_customers", "n_churned")
        .withColumn("churn_rate", col("n_churned") / col("n_customers"))
    )


def compare_rollouts(decisions: DataFrame, z_score: float = 1.96) -> DataFrame:
    """Compare F1 for each pair of model versions over the days when both served traffic.

    The old version is the one that served first. The ``outcome`` is 'unclear' unless the F1 difference
    exceeds ``z_score`` standard errors. The self-join runs on daily counts rather than individual payments.
    """
    daily = count_outcomes(
        decisions, "model_version", day_of("received_at").alias("day")
    ).select(
        "day",
        struct(
            F.min("day").over(Window.partitionBy("model_version")).alias("since"),
            "model_version",
        ).alias("rank"),
        metrics.decision_count().alias("n"),
        "tp",
        (col("fp") + col("fn")).alias("errors"),
    )

    def build_metrics(side: str) -> list[Column]:
        tp = F.sum(f"{side}.tp").cast("double")
        errors = F.sum(f"{side}.errors").cast("double")
        return [
            F.sum(f"{side}.n").alias(f"n_{side}"),
            try_divide(2 * tp, 2 * tp + errors).alias(f"f1_{side}"),
            try_divide(4 * tp * errors * (tp + errors), (2 * tp + errors) ** 4).alias(
                f"variance_{side}"
            ),
        ]

    daily = materialize(daily, "version-days")
    version_cols = [
        col(f"{side}.rank.model_version").alias(f"{side}_version")
        for side in ("old", "new")
    ]
    pairs = (
        daily.alias("old")
        .join(daily.alias("new"), "day")
        .filter(col("old.rank") < col("new.rank"))
        .groupBy(version_cols)
        .agg(count("*").alias("n_days"), *build_metrics("old"), *build_metrics("new"))
    )
    std_error = sqrt(col("variance_old") + col("variance_new"))
    f1_delta = col("f1_new") - col("f1_old")
    is_significant = (
        (col("variance_old") > 0)
        & (col("variance_new") > 0)
        & (F.abs(f1_delta) > z_score * std_error)
    )
    outcome = (
        when(is_significant & (f1_delta > 0), "better")
        .when(is_significant, "worse")
        .otherwise("unclear")
    )
    output_cols = [
        "old_version",
        "new_version",
        "n_days",
        "n_old",
        "n_new",
        "f1_old",
        "f1_new",
    ]
    return pairs.select(
        *output_cols, std_error.alias("std_error"), outcome.alias("outcome")
    )
