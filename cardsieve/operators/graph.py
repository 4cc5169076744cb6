"""Fraud ring detection and risk propagation on the customer-terminal graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from cardsieve.functions.rules import has_real_terminal, is_fraud, is_labelled
from cardsieve.operators.joins import HotKeys, StoredHotKeys, broadcast_if_small
from cardsieve.sources.scratch import materialize

# Switch from contraction to a single task once at most this many edges (3 MB) remain.
MAX_EDGES_IN_ONE_TASK = 200_000
# Reusing a hash contracts a star graph of any size in two steps; a new hash per step would only halve it.
STEPS_PER_HASH = 4
STEPS_PER_CHECKPOINT = 5


def connected_components(
    edges_df: DataFrame, contract_fully: bool = False
) -> DataFrame:
    """Assign a ``component`` label to each node in an undirected edge list of ``node`` and ``other``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each node merges into the node with the lowest hash among itself and its neighbours. This repeats on the
    contracted graph, with the hash reseeded periodically. The graph never grows, and the expected number of steps
    is logarithmic even for a long chain. Each step is materialized, so losing an executor costs at most one step.

    The label is one of the component's nodes. With ``contract_fully``, contraction continues until no edges
    remain, so only joins and aggregations are used.
    """
    steps: list[tuple[DataFrame, HotKeys, int]] = []
    edges_df = materialize(_to_simple_graph(edges_df), "edges")
    n_edges = edges_df.count()
    while n_edges > (MAX_EDGES_IN_ONE_TASK if steps and not contract_fully else 0):
        leaders_df = materialize(
            _choose_leaders(edges_df, seed=len(steps) // STEPS_PER_HASH), "leaders"
        )
        hubs = StoredHotKeys.from_sizes(leaders_df, ["node"], "degree", n_rows=n_edges)
        edges_df = materialize(
            _contract_edges(
                edges_df, broadcast_if_small(leaders_df, 2 * n_edges), hubs
            ),
            "edges",
        )
        n_edges = edges_df.count()
        steps.append((leaders_df, hubs, n_edges))

    labels_df = (
        _label_remaining_components(edges_df)
        if n_edges
        else edges_df.toDF("node", "component")
    )
    for leaders_df, hubs, n_remaining_edges in reversed(steps):
        leader_labels_df = broadcast_if_small(
            labels_df.withColumnRenamed("node", "leader"), 2 * n_remaining_edges
        )
        # Only neighbours can merge into a node, so any hot leader keys are among the hubs (high-degree nodes).
        labelled_df = hubs.renamed("leader").join(
            leaders_df, leader_labels_df, spread_by="node", how="left"
        )
        labels_df = labelled_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels_df


def _to_simple_graph(edges_df: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return edges_df.filter(col("node") != col("other")).select(*endpoints).distinct()


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    symmetric_df = edges_df.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )
    neighbours_df = symmetric_df.groupBy("node").agg(
        min_by("other", hash_node("other")).alias("best"), count("*").alias("degree")
    )
    leader = when(hash_node("best") < hash_node("node"), col("best")).otherwise(
        col("node")
    )
    return neighbours_df.select("node", leader.alias("leader"), "degree")


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, hubs: HotKeys
) -> DataFrame:
    def relabel_and_swap(pairs_df: DataFrame) -> DataFrame:
        joined_df = hubs.join(
            pairs_df, leaders_df.select("node", "leader"), spread_by="edge"
        )
        return joined_df.select(
            col("other").alias("node"), col("leader").alias("other"), "edge"
        )

    return _to_simple_graph(
        relabel_and_swap(
            relabel_and_swap(edges_df.withColumn("edge", F.hash("node", "other")))
        )
    )


def _label_remaining_components(edges_df: DataFrame) -> DataFrame:
    """Label the remaining graph in one task, avoiding the overhead of more steps. The caller checks its size."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.concatenate(
            [
                np.empty((0, 2), np.int64),
                *(np.column_stack(batch.columns) for batch in batches),
            ]
        )
        nodes = np.unique(pairs)
        endpoints = np.searchsorted(nodes, pairs)
        parent = np.arange(len(nodes))
        while np.diff(roots := np.sort(parent[endpoints])).any():
            np.minimum.at(parent, roots[:, 1], roots[:, 0])
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges_df.coalesce(1).mapInArrow(run_union_find, "node long, component long")


def find_fraud_rings(df: DataFrame) -> DataFrame:
    """Assign each customer with fraud at a real terminal to a ring of customers connected by shared terminals.

    A ring's id is its smallest customer id. The customers of each terminal are linked to the one with the
    smallest id (the anchor), which connects them all without generating every pair.
    """
    links_df = materialize(
        df.filter(is_fraud() & has_real_terminal())
        .select("customer_id", "terminal_id")
        .distinct(),
        "links",
    )
    anchors_df = links_df.groupBy("terminal_id").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("size")
    )
    edges_df = HotKeys.from_sizes(anchors_df, ["terminal_id"], "size").join(
        links_df, anchors_df, spread_by="customer_id"
    )
    components_df = connected_components(
        edges_df.select("customer_id", "anchor").toDF("node", "other")
    )

    members_df = materialize(
        edges_df.groupBy("customer_id")
        .agg(count_if(col("customer_id") == col("anchor")).alias("anchored_terminals"))
        .join(
            components_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .withColumn("component", coalesce("component", "customer_id")),
        "ring-members",
    )
    rings_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        count("*").alias("n_customers"),
        F.sum("anchored_terminals").alias("n_terminals"),
    )
    return (
        HotKeys.from_sizes(rings_df, ["component"], "n_customers")
        .join(members_df, rings_df, spread_by="customer_id")
        .select("customer_id", "ring_id", "n_customers", "n_terminals")
    )


def propagate_risk(
    df: DataFrame, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Return the fraud rate of each customer and real terminal, and its ``risk`` after ``steps`` of smoothing.

    Each step blends a node's own fraud rate with its neighbours' mean risk, weighted by the number of rows
    they share. Fraud counts are stored on the edges, so each step needs one join and one aggregation.
    """
    pairs_df = (
        df.filter(is_labelled() & has_real_terminal())
        .groupBy("customer_id", "terminal_id")
        .agg(count("*").alias("n_rows"), count_if(is_fraud()).alias("n_fraud"))
    )
    node_keys = ["is_customer", "node_id"]
    endpoints = stack(
        lit(2),
        lit(True),
        "customer_id",
        "terminal_id",
        lit(False),
        "terminal_id",
        "customer_id",
    )
    edges_df = materialize(
        pairs_df.select(
            endpoints.alias(*node_keys, "neighbour_id"), "n_rows", "n_fraud"
        ),
        "edges",
    )
    hubs = HotKeys.of(edges_df, node_keys)

    own_rate = F.sum("n_fraud") / F.sum("n_rows")
    neighbour_risk = F.sum(col("risk") * col("n_rows")) / F.sum("n_rows")
    nodes_df = edges_df.groupBy(*node_keys).agg(
        own_rate.alias("own_rate"), own_rate.alias("risk")
    )
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            nodes_df = materialize(nodes_df, "risks")
        nodes_df = (
            hubs.join(edges_df, nodes_df.drop("own_rate"), spread_by="neighbour_id")
            .groupBy(
                (~col("is_customer")).alias("is_customer"),
                col("neighbour_id").alias("node_id"),
            )
            .agg(
                own_rate.alias("own_rate"),
                (own_weight * own_rate + (1 - own_weight) * neighbour_risk).alias(
                    "risk"
                ),
            )
        )
    node_kind = when(col("is_customer"), "customer").otherwise("terminal")
    return nodes_df.select(node_kind.alias("node_kind"), "node_id", "own_rate", "risk")
