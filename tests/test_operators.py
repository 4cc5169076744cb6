"""Tests for operators that partition hot keys and large sorts, checked against brute force on adversarial inputs."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    when,
)
from pyspark.sql.types import StructType

from cardsieve.operators import amounts, graph, history, identifiers, joins, ordering
from cardsieve.operators.joins import HotKeys, StoredHotKeys
from cardsieve.schema import LOADED_SCHEMA
from cardsieve.session import session_settings
from cardsieve.sources.tables import create_local_dataframe, read_transactions
from tests.builders import timestamp_at, payment, transactions, write_parquet
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("kind", [HotKeys, StoredHotKeys])
def test_salted_join_matches_plain_join(spark, kind, how):
    join_key = when(col("id") < 100, 0).when(col("id") > 120, floor(sqrt("id")))
    skewed_df = spark.range(300).withColumn("key", join_key)
    lookup_df = spark.range(0, 18, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    hot_keys = kind.of(skewed_df, ["key"])
    assert dict(collect_rows(hot_keys.table))[0] == 34
    assert_same_rows(
        hot_keys.join(skewed_df, lookup_df, "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch, hot_key):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 1_000)
    skewed_df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        joined_df = HotKeys.of(skewed_df, ["key"]).join(
            skewed_df, spark.range(100).toDF("key"), "id", "left"
        )
        partition_sizes = [
            n_rows
            for _, n_rows in collect_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_bloom_filter_splits_rows_without_false_negatives(spark, monkeypatch, n_words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
    probe_df = spark.range(500).toDF("word")
    build_df = spark.range(0, 40, 2)
    keys = [col("word") * 2]
    candidates, rejected = (
        [
            value
            for (value,) in collect_rows(joins.sieve(probe_df, build_df, keys, invert))
        ]
        for invert in (False, True)
    )
    assert sorted(candidates + rejected) == list(range(500)) and min(rejected) >= 20


def test_running_totals_accumulate_across_blocks(spark):
    df = spark.range(200).withColumn("key", (col("id") > 180).cast("int"))
    order_by = [desc("id")]
    blocks_df = ordering.with_range_blocks(df, "key", *order_by)
    assert blocks_df.filter("key = 0").select("block").distinct().count() == 3
    totals_df = ordering.with_running_totals(blocks_df, ["key"], order_by, ["id"])
    groups = [range(181), range(181, 200)]
    expected = [
        (n, sum(range(n, group.stop)), sum(group)) for group in groups for n in group
    ]
    assert_same_rows(totals_df.select("id", "running_id", "total_id"), expected)


@pytest.mark.parametrize(
    ("n_rows", "n_scores"), [(1, 1), (50, 50), (51, 1), (5001, 7), (5000, 5000)]
)
def test_top_percent_is_exact_with_ties(spark, n_rows, n_scores):
    scored_df = spark.range(n_rows).withColumn(
        "score", pmod(F.hash("id"), lit(n_scores)) / 3
    )
    expected = sorted(collect_rows(scored_df), key=lambda row: (-row[1], row[0]))[
        : math.ceil(n_rows / 50)
    ]
    assert_same_rows(
        scored_df.filter(ordering.in_top_percent(scored_df, "score", "id", 2)), expected
    )


@pytest.mark.parametrize("busy_from", [0, 1_000], ids=["day by day", "sliding window"])
def test_customer_history_strategies_match_brute_force(spark, monkeypatch, busy_from):
    monkeypatch.setattr(history, "BUSY_CUSTOMER_ROWS", busy_from)
    rng = random.Random(1)
    timestamps = [
        timestamp_at(
            days=rng.randrange(45),
            hours=rng.choice([0, 2.5]),
            microseconds=rng.choice([-1, 0, 1]),
        )
        for _ in range(150)
    ]
    rows = [
        payment(n, tx_datetime=timestamp, tx_amount=rng.randrange(1, 99) / 4)
        for n, timestamp in enumerate(timestamps)
    ]
    rows += [
        payment(-1, tx_datetime=timestamp_at(days=-1), tx_amount=2.0**120),
        payment(-2, tx_datetime=timestamp_at(days=-30_000)),
    ]

    def brute_force_history(row):
        ages_and_amounts = [
            (
                (row["tx_datetime"] - other["tx_datetime"]).total_seconds(),
                other["tx_amount"],
            )
            for other in rows
        ]
        windows = [
            [amount for age, amount in ages_and_amounts if 0 < age <= days * 86_400]
            for days in (1, 7, 30)
        ]
        means = [sum(window) / len(window) if window else None for window in windows]
        return (
            row["tx_id"],
            *map(len, windows),
            *means,
            min((age for age, _ in ages_and_amounts if age > 0), default=None),
        )

    payments_df = transactions(spark, rows)
    assert_same_rows(
        history.with_customer_history(payments_df).drop(*payments_df.columns[1:]),
        map(brute_force_history, rows),
    )


def test_connected_components_converge_in_logarithmic_iterations_on_long_chain(
    spark, monkeypatch
):
    materialized_labels = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, label: materialized_labels.append(label)
        or original_materialize(df, label),
    )
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1040)]
    schema = StructType().add("node", "long").add("other", "long")
    edges = [*chain, *star, (2001, 2000), (3000, 3000)]
    edges_df = create_local_dataframe(
        spark, [{"node": src, "other": dst} for src, dst in edges], schema
    )

    components_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert_same_rows(
        components_df.drop("component"),
        [(0, 400, 401), (1000, 1039, 40), (2000, 2001, 2)],
    )
    assert materialized_labels.count("edges") <= 2 * math.log2(len(chain))


@pytest.mark.parametrize(
    "handover", [150, 10_000], ids=["after contraction", "at once"]
)
def test_connected_components_match_brute_force_across_single_task_thresholds(
    spark, monkeypatch, handover
):
    monkeypatch.setattr(graph, "MAX_EDGES_IN_ONE_TASK", handover)
    rng = random.Random(3)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *(rng.sample(nodes[201:], 2) for _ in range(330)),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    schema = StructType().add("node", "long").add("other", "long")
    edges_df = create_local_dataframe(
        spark, [{"node": src, "other": dst} for src, dst in edges], schema
    )
    min_node = F.min("node").over(Window.partitionBy("component"))
    components_df = graph.connected_components(edges_df).select("node", min_node)
    assert_same_rows(
        components_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_finds_missing_id_ranges_across_boundaries(spark):
    boundaries = [0, 2**6, 2**26, 2**46, 2**62, -(2**6), -(2**26), -(2**62)]
    ids = sorted(
        {
            boundary + offset
            for n, boundary in enumerate(boundaries)
            for offset in [(-1, 0), (-2, 0), (-1, 1, 3)][n % 3]
        }
    )
    ids = [-(2**63), *ids, 2**63 - 3, 2**63 - 1]
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in zip(ids, ids[1:])
        if high - low > 1
    ]
    assert_same_rows(
        identifiers.find_missing_id_ranges(transactions(spark, map(payment, ids * 2))),
        expected,
    )


def test_log2_histogram_bins_start_at_powers_of_two(spark):
    lower_bound_rows = [payment(n, tx_amount=2.0**n) for n in range(-149, 128)]
    upper_bound_rows = [
        payment(n, tx_amount=2.0**n * (2 - 2**-23)) for n in range(-126, 128)
    ]
    histogram_df = amounts.log2_histogram(
        transactions(spark, lower_bound_rows + upper_bound_rows)
    )
    assert_same_rows(
        histogram_df.select("bin_no", "n_rows"),
        [(n, 1 if n < -126 else 2) for n in range(-149, 128)],
    )


def test_negative_zero_counts_as_zero_amount_in_row_group_without_positive_zero(
    spark, tmp_path
):
    rows = [payment(1, tx_amount=-0.0), payment(2, tx_datetime=timestamp_at(seconds=3))]
    write_parquet(tmp_path / "card_tx.parquet", rows, LOADED_SCHEMA)
    retries_df = amounts.next_payment_after_zero(
        read_transactions(spark, str(tmp_path))
    )
    assert_same_rows(
        retries_df.select("tx_id", "next_tx_id", "gap_seconds"), [(1, 2, 3.0)]
    )
