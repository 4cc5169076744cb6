"""Amount and label distributions, and analysis of payments that follow zero-amount attempts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log2,
    struct,
    when,
)

from cardsieve.functions import rules
from cardsieve.functions.aggregates import fraction_of_total
from cardsieve.functions.times import day_of, seconds_between
from cardsieve.operators.joins import prefilter
from cardsieve.operators.ordering import with_running_totals
from cardsieve.sources.scratch import materialize

# There are 2**23 32-bit floats between consecutive powers of two, so a block has at most about 100,000 values.
_BLOCKS_PER_DOUBLING = 128


def class_balance(df: DataFrame) -> DataFrame:
    """Summarise each combination of fraud flag and scenario, and check that the two are consistent."""
    flag = col("tx_is_fraud")
    scenario = col("tx_fraud_scenario")
    is_consistent = ((flag == 0) & (scenario == 0)) | ((flag == 1) & (scenario > 0))
    class_stats = df.groupBy(flag, scenario).agg(
        count("*").alias("n_rows"),
        count_distinct("customer_id").alias("n_customers"),
        avg(rules.finite_amount()).alias("mean_amount"),
    )
    return class_stats.select(
        flag,
        scenario,
        "n_rows",
        "n_customers",
        fraction_of_total("n_rows").alias("row_share"),
        "mean_amount",
        is_consistent.eqNullSafe(True).alias("is_consistent"),
    )


def log2_histogram(payments: DataFrame) -> DataFrame:
    """Count rows and frauds in amount bins bounded by consecutive powers of two."""
    amount = col("tx_amount").cast("double")
    # log2 of an exact power of two can have rounding error, so pick the bin with an exact comparison.
    exponent = floor(log2(amount) + 0.5).cast("int")
    bins = payments.groupBy(
        (exponent - (amount < F.pow(2, exponent)).cast("int")).alias("bin_no")
    ).agg(count("*").alias("n_rows"), count_if(rules.is_fraud()).alias("n_fraud"))
    cumulative_rows = F.sum("n_rows").over(Window.orderBy("bin_no"))
    return bins.select(
        "bin_no",
        F.pow(2, "bin_no").alias("lower_bound"),
        "n_rows",
        "n_fraud",
        (col("n_fraud") / col("n_rows")).alias("fraud_rate"),
        (cumulative_rows / F.sum("n_rows").over(Window.partitionBy())).alias(
            "cumulative_share"
        ),
    )


def drift_from_first_file(payments: DataFrame) -> DataFrame:
    """Measure each file's amount drift from the first file: ratio of means and exact Kolmogorov-Smirnov distance.

    A file's empirical CDF is constant between its amounts, so the maximum distance occurs at or just below
    one of them. The baseline is therefore joined only on those amounts instead of being replicated per file.
    """
    counts = materialize(
        payments.groupBy("tx_amount", "source_file").agg(count("*").alias("n")),
        "amounts",
    )
    baseline_file = (
        counts.select("source_file").distinct().agg(F.min("source_file")).first()[0]
    )
    in_baseline = col("source_file") == baseline_file
    counts = counts.withColumn("block", floor(log2("tx_amount") * _BLOCKS_PER_DOUBLING))

    baseline_counts = counts.groupBy("block", "tx_amount").agg(
        F.sum(col("n") * in_baseline.cast("int")).alias("base")
    )
    baseline = with_running_totals(baseline_counts, [], ["tx_amount"], ["base"]).drop(
        "block"
    )
    other_files = with_running_totals(
        counts.filter(~in_baseline), ["source_file"], ["tx_amount"], ["n"]
    )

    def cdf_distance(file_expr: str, baseline_expr: str):
        return F.abs(
            expr(file_expr) / col("total_n") - expr(baseline_expr) / col("total_base")
        )

    mean = F.sum(col("tx_amount").cast("double") * col("n")) / F.sum("n")
    distance = greatest(
        cdf_distance("running_n", "running_base"),
        cdf_distance("running_n - n", "running_base - base"),
    )
    per_file = (
        other_files.join(baseline, "tx_amount")
        .groupBy("source_file", "total_n", "total_base")
        .agg(mean.alias("mean"), F.max(distance).alias("ks_distance"))
    )
    return per_file.select(
        "source_file",
        lit(baseline_file).cast("string").alias("baseline_file"),
        col("total_n").alias("n_rows"),
        col("total_base").alias("n_baseline"),
        (col("mean") / counts.filter(in_baseline).agg(mean).scalar()).alias(
            "mean_ratio"
        ),
        "ks_distance",
    )


def next_payment_after_zero(df: DataFrame) -> DataFrame:
    """Find the customer's next valid payment after each zero-amount attempt, with no time limit.

    This is a forward as-of join. Rows are aggregated per customer and timestamp, then searched within
    each day; only a day's first payment is backfilled to earlier days. This limits skew: even a customer
    with a third of all rows is spread over as many tasks as there are days.
    """
    tx_time = col("tx_datetime")
    is_attempt = rules.has_zero_amount()
    eligible = df.filter(
        col("tx_id").isNotNull() & tx_time.isNotNull() & rules.has_trusted_customer()
    )
    attempts = materialize(
        eligible.filter(is_attempt).select("tx_id", "customer_id", tx_time).distinct(),
        "attempts",
    )

    payment = when(
        rules.is_valid_payment(), struct("tx_datetime", "tx_id", "tx_amount")
    )
    per_timestamp = (
        prefilter(eligible, attempts.select("customer_id"), attempts.count())
        .groupBy("customer_id", "tx_datetime")
        .agg(F.min(payment).alias("payment"), bool_or(is_attempt).alias("has_attempt"))
        .withColumn("tx_day", day_of("tx_datetime"))
    )
    desc_window = Window.partitionBy("customer_id", "tx_day").orderBy(tx_time.desc())
    next_same_day = F.min("payment").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first_of_day = lead(tx_time).over(desc_window).isNull()
    attempts_and_day_starts = materialize(
        per_timestamp.withColumns(
            {"same_day": next_same_day, "opens_day": is_first_of_day}
        ).filter("has_attempt OR opens_day"),
        "attempts-and-day-openings",
    )

    later_days_window = (
        Window.partitionBy("customer_id")
        .orderBy(desc("tx_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backfilled = attempts_and_day_starts.filter("opens_day").select(
        "customer_id",
        "tx_day",
        F.min(coalesce("payment", "same_day"))
        .over(later_days_window)
        .alias("later_day"),
    )
    next_payment = coalesce("same_day", "later_day")
    return (
        attempts_and_day_starts.filter("has_attempt")
        .join(backfilled, ["customer_id", "tx_day"])
        .join(attempts, ["customer_id", "tx_datetime"])
        .select(
            *attempts.columns,
            next_payment.tx_id.alias("next_tx_id"),
            next_payment.tx_amount.alias("next_amount"),
            seconds_between(tx_time, next_payment.tx_datetime).alias("gap_seconds"),
        )
    )
