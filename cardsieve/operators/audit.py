"""Audit reports on the rows removed by cleaning.

Deduplication is the only expensive part of cleaning, and it also yields each row's occurrence count.
Both the cleaned rows and the row counts after each stage (the *funnel*) are derived from that result,
so no stage is recomputed just to count its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from cardsieve.functions import rules
from cardsieve.functions.aggregates import fraction_of_total, total, sum_if
from cardsieve.functions.rules import DUPLICATE_STAGE, RULES, CleaningRule
from cardsieve.operators.joins import HotKeys, sieve
from cardsieve.operators.parsing import parse_all_lines, parse_lines
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.scratch import materialize


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def count_parsed_row_occurrences(lines: DataFrame) -> DataFrame:
    """Return each file's distinct parsed rows with their occurrence count in ``copies``.

    Comment and blank lines are grouped into the file's all-null row without being counted, so a file
    with no data lines still appears in the result.
    """
    parsed = parse_all_lines(lines)
    return parsed.groupBy(*TRANSACTION_COLUMNS, "source_file").agg(
        count_if("is_data").alias("copies")
    )


def filter_valid_rows(row_counts: DataFrame) -> DataFrame:
    """Keep the rows that pass the cleaning rules and drop the ``copies`` column."""
    return row_counts.filter(rules.is_valid()).drop("copies")


def funnel_counts(row_rules: Sequence[CleaningRule] = RULES) -> list[Column]:
    """Build aggregates over occurrence counts for the input rows and the rows remaining after each stage."""
    is_retained = col("copies") > 0
    counts = [
        total("copies").alias("rows_in"),
        count_if(is_retained).alias("after_duplicates"),
    ]
    for rule in row_rules:
        is_retained = is_retained & rule.keeps()
        counts.append(count_if(is_retained).alias(rule.counter))
    return counts


def compute_funnel(
    row_counts: DataFrame, row_rules: Sequence[CleaningRule] = RULES
) -> DataFrame:
    """Compute :func:`funnel_counts` per file. Pass custom rules to preview what they would remove."""
    return row_counts.groupBy("source_file").agg(*funnel_counts(row_rules))


def list_stages(
    row_rules: Sequence[CleaningRule] = RULES,
) -> list[tuple[str, str, str]]:
    """Return each stage's name and the funnel columns holding its input and output row counts."""
    names = [DUPLICATE_STAGE, *(rule.stage for rule in row_rules)]
    counters = ["rows_in", "after_duplicates", *(rule.counter for rule in row_rules)]
    return list(zip(names, counters, counters[1:]))


def build_stage_report(
    funnels: DataFrame, row_rules: Sequence[CleaningRule] = RULES
) -> DataFrame:
    """Unpivot funnels to one row per file and stage, with before, after and removed row counts."""
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(before).alias("rows_before"),
            col(after).alias("rows_after"),
            (col(before) - col(after)).alias("rows_removed"),
        )
        for stage_no, (stage, before, after) in enumerate(
            list_stages(row_rules), start=1
        )
    ]
    return funnels.select("source_file", inline(array(*stage_structs)))


def grand_totals(funnels: DataFrame) -> DataFrame:
    """Aggregate all files into one row. The percentage removed is relative to the input, counting each row once."""
    removed = total("rows_in") - total("after_amount")
    return funnels.agg(
        count("*").alias("n_files"),
        total("rows_in").alias("rows_in"),
        (total("rows_in") - total("after_duplicates")).alias("removed_duplicates"),
        (total("after_duplicates") - total("after_customer")).alias("removed_customer"),
        (total("after_customer") - total("after_amount")).alias("removed_amount"),
        removed.alias("rows_removed"),
        total("after_amount").alias("rows_out"),
        try_divide(100.0 * removed, total("rows_in")).alias("removed_percent"),
    )


def removal_impact(df: DataFrame) -> DataFrame:
    """Summarise row counts, frauds and amounts for each removal reason and for the retained rows."""
    customer = col("customer_id")
    amount = col("tx_amount")
    copies = col("copies")
    first_occurrence_outcome = (
        when(customer.isNull(), "null_customer")
        .when(customer < 0, "negative_customer")
        .when(amount.isNull(), "null_amount")
        .when(amount == 0, "zero_amount")
        .when(amount < 0, "negative_amount")
        .otherwise("kept")
    )
    outcomes = stack(
        lit(2),
        first_occurrence_outcome,
        lit(1).cast("long"),
        lit("duplicate"),
        copies - 1,
    )
    return (
        count_row_occurrences(df)
        .select("tx_is_fraud", "tx_amount", outcomes.alias("outcome", "n_rows"))
        .filter(col("n_rows") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_if(rules.is_fraud(), "n_rows").alias("n_fraud"),
            total(F.abs(rules.finite_amount()) * col("n_rows")).alias(
                "absolute_amount"
            ),
        )
        .select(
            "outcome",
            "n_rows",
            fraction_of_total("n_rows").alias("row_share"),
            "n_fraud",
            (col("n_fraud") / col("n_rows")).alias("fraud_rate"),
            "absolute_amount",
        )
    )


def removed_lines(lines: DataFrame) -> DataFrame:
    """Return each line removed by cleaning, with its stage and, for duplicates, the original's line number.

    The first occurrence of each duplicated row is found by aggregation and joined back, because a window
    would put all its duplicates in one task. Removals are determined from the parsed rows alone. Raw text
    is joined only for removed lines, and a prefilter keeps the other lines out of that join.
    """
    line_keys = ["source_file", "line_no"]
    dedup_keys = ["row", "source_file"]
    row = struct(*TRANSACTION_COLUMNS).alias("row")
    failed_rule = rules.first_failed_rule().alias("broken_rule")
    parsed = materialize(
        parse_lines(lines).select(*line_keys, row, failed_rule), "parsed-rows"
    )
    duplicate_groups = materialize(
        parsed.groupBy(*dedup_keys)
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("copies"))
        .filter(col("copies") > 1),
        "repeated-rows",
    )
    duplicates = (
        HotKeys.from_sizes(duplicate_groups, dedup_keys, "copies")
        .join(
            sieve(parsed, duplicate_groups.select(dedup_keys)),
            duplicate_groups,
            spread_by="line_no",
        )
        .filter(col("line_no") > col("first_line_no"))
        .select(*line_keys, "first_line_no")
    )
    duplicate_of = F.min("first_line_no")
    stage = when(duplicate_of.isNotNull(), DUPLICATE_STAGE).otherwise(
        F.min("broken_rule")
    )
    removed = materialize(
        parsed.filter(col("broken_rule").isNotNull())
        .select(*line_keys, "broken_rule")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy(line_keys)
        .agg(stage.alias("stage"), duplicate_of.alias("duplicate_of")),
        "removed-lines",
    )
    return (
        sieve(lines, removed.select(line_keys))
        .join(removed, line_keys)
        .select(*line_keys, "line_text", "stage", "duplicate_of")
    )


def reconcile_stored_totals(funnels: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the input row count with the stored totals for each file that has data lines."""
    stored_totals = stored.groupBy("source_file").agg(
        count("*").alias("rows_stored"),
        count_if(rules.is_fraud()).alias("fraud_stored"),
        total(rules.finite_amount()).alias("amount_stored"),
    )
    input_counts = funnels.filter(col("rows_in") > 0).select("source_file", "rows_in")
    return input_counts.join(stored_totals, "source_file", "left").fillna(0)


def build_run_report(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Report each cleaned file's stage counts, sizes and time, and check its stored row count against the manifest."""
    stored_counts = stored.groupBy("source_file").agg(count("*").alias("rows_stored"))
    return (
        manifest.join(stored_counts, "source_file", "left")
        .fillna(0, ["rows_stored"])
        .withColumns(
            {
                "is_intact": col("rows_stored") == col(RULES[-1].counter),
                "compression_ratio": try_divide("text_bytes", "parquet_bytes"),
            }
        )
    )
