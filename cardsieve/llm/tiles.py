"""Similarity joins with bounded task sizes that output a spanning forest instead of all matching pairs."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cardsieve.llm.corpus import broadcast_if_small
from cardsieve.sources.scratch import materialize

_ROWS_PER_ESTIMATE = 64


def assign_tiles(
    nodes: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    rows_per_side: int,
) -> DataFrame:
    """Apply ``assign_buckets`` to ``nodes`` and add a ``tile`` column that subdivides skewed buckets.

    ``assign_buckets`` must return ``node``, ``bucket`` and ``is_probe``, which separates probe rows from build rows.
    Each probe/build pair in a bucket shares exactly one tile, and a tile holds at most about ``rows_per_side`` rows
    from each side. Bucket sizes are estimated from a sample, which affects only load balancing.
    """
    sample_interval = max(1, rows_per_side // _ROWS_PER_ESTIMATE)
    is_probe = col("is_probe")
    split_counts = (
        assign_buckets(nodes.filter(pmod(F.hash("node"), lit(sample_interval)) == 0))
        .groupBy("bucket")
        .agg(
            ceil(count_if(is_probe) * sample_interval / rows_per_side).alias(
                "probe_pieces"
            ),
            ceil(count_if(~is_probe) * sample_interval / rows_per_side).alias(
                "resident_pieces"
            ),
        )
    )
    skewed = materialize(
        split_counts.filter(greatest("probe_pieces", "resident_pieces") > 1),
        "crowded-buckets",
    )

    grid_cols = greatest("probe_pieces", lit(1))
    grid_rows = greatest("resident_pieces", lit(1))
    salt = pmod(xxhash64("node"), when(is_probe, grid_cols).otherwise(grid_rows))
    other_salt = col("met")
    return (
        assign_buckets(nodes)
        .join(broadcast_if_small(skewed), "bucket", "left")
        .withColumn(
            "met",
            explode(
                sequence(lit(0), when(is_probe, grid_rows).otherwise(grid_cols) - 1)
            ),
        )
        .withColumn(
            "tile",
            when(is_probe, other_salt * grid_cols + salt).otherwise(
                salt * grid_cols + other_salt
            ),
        )
        .drop("probe_pieces", "resident_pieces", "met")
    )


class UnionFind:
    """Tracks the connected components of one task's nodes. Edges are given as indices into ``nodes``."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.number_of = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of nodes."""
        left = self.number_of[left]
        right = self.number_of[right]
        while (is_disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[is_disjoint]]
            right = self._root[right[is_disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while (self._root != (grandparents := self._root[self._root])).any():
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in each distinct node's component."""
        return self.nodes[self._root]
