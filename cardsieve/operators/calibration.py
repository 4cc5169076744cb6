"""Calibration of risk scores to fraud probabilities using exact isotonic regression, without binning.

The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order. Contiguous score ranges are
therefore pooled in parallel, and adjacent ranges are merged recursively. No task has to load all scores.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from cardsieve.operators.ordering import with_range_blocks
from cardsieve.sources.scratch import materialize

BLOCKS_PER_MERGE = 64


def calibrate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the payment count, fraud count and ``fraud_probability`` per group and distinct score in [0, 1].

    The probabilities minimise squared error subject to being non-decreasing in the score.
    """
    score_counts = (
        scored.filter(col("score").between(0, 1))
        .groupBy(*by, "score")
        .agg(count("*").alias("n_rows"), F.sum("n_fraud").alias("n_fraud"))
    )
    blocks = with_range_blocks(score_counts, *by, "score")
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    return _fit_isotonic(blocks, by, last_block + 1).select(
        *score_counts.columns, "fraud_probability"
    )


def _fit_isotonic(
    score_counts: DataFrame, by: Sequence[str], n_blocks: int
) -> DataFrame:
    def pool_adjacent_violators(block: pa.Table) -> pa.Table:
        block, pools = block.sort_by("score"), []
        for start, (n_rows, n_fraud) in enumerate(
            zip(block["n_rows"].to_pylist(), block["n_fraud"].to_pylist())
        ):
            while pools and pools[-1][2] * n_rows >= n_fraud * pools[-1][1]:
                start, prev_n_rows, prev_n_fraud = pools.pop()
                n_rows = n_rows + prev_n_rows
                n_fraud = n_fraud + prev_n_fraud
            pools.append((start, n_rows, n_fraud))
        sizes = np.diff([pool[0] for pool in pools], append=len(block))
        starts, row_counts, fraud_counts = np.repeat(pools, sizes, axis=0).T
        pool_cols = {
            "pool": block["score"].take(starts),
            "pool_rows": row_counts,
            "pool_fraud": fraud_counts,
        }
        return pa.table(dict(zip(block.column_names, block.columns)) | pool_cols)

    schema = (
        f"{score_counts.schema.toDDL()}, pool double, pool_rows long, pool_fraud long"
    )
    pooled = score_counts.groupBy(*by, "block").applyInArrow(
        pool_adjacent_violators, schema
    )
    if n_blocks == 1:
        return pooled.withColumn(
            "fraud_probability", col("pool_fraud") / col("pool_rows")
        )
    pooled = materialize(pooled, "pooled-scores")
    pools = pooled.filter(col("score") == col("pool")).select(
        *by,
        "score",
        col("pool_rows").alias("n_rows"),
        col("pool_fraud").alias("n_fraud"),
        floor(col("block") / BLOCKS_PER_MERGE).alias("block"),
    )
    fitted = _fit_isotonic(pools, by, math.ceil(n_blocks / BLOCKS_PER_MERGE))
    return pooled.join(
        fitted.select(*by, col("score").alias("pool"), "fraud_probability"),
        [*by, "pool"],
    )
