"""Exact near-duplicate detection for embeddings using a subspace pigeonhole join.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A rotation preserves that distance and spreads it
evenly across the coordinates, which are then split into blocks. Two similar vectors are within a block's proportional
share of the distance threshold in at least one block, so a range join per block finds every matching pair.

The joins use coordinates quantized to integers, with the threshold widened by the quantization error. The arithmetic
is exact, so all tasks agree on the first block that finds a pair, and only that block verifies and counts it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.tiles import UnionFind, assign_tiles
from cardsieve.operators.graph import connected_components
from cardsieve.operators.joins import HotKeys
from cardsieve.sources.scratch import materialize

VECTORS_PER_CELL = 8_192
TILE_SIDE = 32_768
# Cap on the vector elements sampled to compute the k-d tree median splits. The splits only affect load balancing.
MAX_SAMPLED_NUMBERS = 4_000_000

_SCALE = 1_024
_SAMPLES_PER_CELL = 8
_PROBES_AT_ONCE, _PAIRS_AT_ONCE = 64, 16_384
_DIGEST = ["digest", "second_digest"]


@dataclass(frozen=True)
class _Subspaces:
    min_cosine: float
    block_dimensions: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Apply a randomized Hadamard rotation, normalize and quantize. The result has shape [block, vector, axis]."""
        n_vectors, dim = vectors.shape
        padded_dim = max(1 << (dim - 1).bit_length(), self.block_dimensions)
        rotated = np.zeros((n_vectors, padded_dim))
        rotated[:, :dim] = vectors * np.random.RandomState(0).choice([-1.0, 1.0], dim)
        for level in range(padded_dim.bit_length() - 1):
            halves = rotated.reshape(n_vectors, -1, 2, 1 << level)
            halves[:, :, 0], halves[:, :, 1] = (
                halves[:, :, 0] + halves[:, :, 1],
                halves[:, :, 0] - halves[:, :, 1],
            )
        rotated *= _SCALE / np.sqrt(
            padded_dim * np.square(vectors).cumsum(axis=1)[:, -1:]
        )
        blocks = np.rint(rotated, out=rotated).reshape(
            n_vectors, -1, self.block_dimensions
        )
        return np.ascontiguousarray(blocks.transpose(1, 0, 2), np.float32)

    def budget(self, n_blocks: int) -> int:
        """Return the per-block squared distance threshold in quantized coordinates."""
        radius = _SCALE * math.sqrt((2 - 2 * self.min_cosine) / n_blocks)
        return math.ceil((radius + math.sqrt(self.block_dimensions)) ** 2) + 1


def group_similar_vectors(
    embeddings: DataFrame, min_cosine: float = 0.9, block_dimensions: int = 8
) -> DataFrame:
    """Cluster rows by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two rows match if their double-precision cosine similarity is at least ``min_cosine``; no match is missed.
    ``n_links`` counts a row's direct matches. ``component_id`` is the smallest ``vec_id`` in its connected component,
    and the row with that id is marked ``kept``. Identical vectors are deduplicated before the search, and tasks return
    counts and a spanning forest instead of pairs. Each vector is shuffled a few times per block, so increase
    ``block_dimensions`` (a power of two) for high-dimensional vectors.

    Vectors that are null, empty, all zero, or contain a null or non-finite element never match, nor do vectors of
    different dimensions. Duplicate rows match like any other identical vectors and each produce an output row.
    A row with a null id can match, but never supplies the component id and is never kept. Other columns are ignored,
    and empty input returns an empty result.
    """
    if (
        not -1 <= min_cosine <= 1
        or block_dimensions < 1
        or block_dimensions & (block_dimensions - 1)
    ):
        raise ValueError(
            "min_cosine must be from -1 to 1, and block_dimensions a power of two"
        )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    digests = {name: xxhash64(lit(name), "embedding") for name in _DIGEST}
    valid_df = (
        embeddings.select("vec_id", "embedding").filter(is_valid).withColumns(digests)
    )
    nodes = materialize(
        valid_df.groupBy(*_DIGEST)
        .agg(
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )
    edges = materialize(
        _search(nodes, _Subspaces(min_cosine, block_dimensions)), "vector-links"
    )
    labels = connected_components(edges.select("node", "other"), contract_fully=True)
    nodes = materialize(
        nodes.drop("embedding")
        .join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(labels, "node", "left")
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
        .withColumn("component", coalesce("component", "node")),
        "labelled-vectors",
    )
    groups = materialize(
        nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id"), F.count("*").alias("size")
        ),
        "groups",
    )
    members = HotKeys.from_sizes(groups, ["component"], "size").join(
        nodes, groups, spread_by="node"
    )
    joined = HotKeys.from_sizes(nodes, _DIGEST, "copies").join(
        valid_df.drop("embedding"), members, spread_by="vec_id"
    )
    invalid_df = embeddings.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    is_kept = coalesce(col("vec_id") == col("component_id"), lit(False))
    return (
        joined.select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", is_kept)
    )


def _search(nodes: DataFrame, subspaces: _Subspaces) -> DataFrame:
    """Return the match count (``n_links``) and union-find root (``other``) of each matched ``node``, per tile."""
    trees = _fit_kd_trees(nodes, subspaces)
    vectors = nodes.select("node", "copies", "embedding")
    bucketed_schema = f"{vectors.schema.toDDL()}, block int, bucket long, is_probe boolean, is_home boolean"

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                yield from _assign_cells(
                    batch.filter(dims == dim), subspaces, trees.get(dim)
                )

    def assign_buckets(df: DataFrame) -> DataFrame:
        bucket = struct(
            size("embedding").alias("length"), "block", col("bucket").alias("cell")
        )
        return df.mapInArrow(bucket_batches, bucketed_schema).withColumn(
            "bucket", bucket
        )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, subspaces)

    tiles = assign_tiles(vectors, assign_buckets, TILE_SIDE).groupBy("bucket", "tile")
    return tiles.applyInArrow(join_tile, "node long, other long, n_links long")


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1], out=vectors
    )


def _fit_kd_trees(nodes: DataFrame, subspaces: _Subspaces) -> dict[int, np.ndarray]:
    """Fit one k-d tree per block for each frequent embedding dimension, stored as split values in heap order."""
    trees = {}
    dim_counts = nodes.groupBy(size("embedding").alias("length")).count()
    for dim, count in dim_counts.filter(col("count") > VECTORS_PER_CELL).collect():
        dim_nodes = nodes.filter(size("embedding") == dim)
        sample_size = max(
            1, min(MAX_SAMPLED_NUMBERS // dim, 1_024 * count // VECTORS_PER_CELL)
        )
        sample_df = dim_nodes.filter(
            pmod("digest", lit(max(1, count // sample_size))) == 0
        ).limit(sample_size)
        sample = sample_df.select("embedding").toArrow()["embedding"]
        n_cells = min(
            math.ceil(count / VECTORS_PER_CELL), len(sample) // _SAMPLES_PER_CELL
        )
        if n_cells > 1:
            depth = (n_cells - 1).bit_length()
            trees[dim] = np.array(
                [
                    _compute_median_splits(block, depth)
                    for block in subspaces.codes(_to_scaled_matrix(sample))
                ]
            )
    return trees


def _compute_median_splits(points: np.ndarray, depth: int) -> list[float]:
    splits, cells = [0.0], [points]
    for level in range(depth):
        axis = level % points.shape[1]
        cells = [cell[cell[:, axis].argsort()] for cell in cells]
        splits += [cell[len(cell) // 2, axis] for cell in cells]
        cells = [half for cell in cells for half in np.split(cell, [len(cell) // 2])]
    return splits


def _assign_cells(
    batch: pa.RecordBatch, subspaces: _Subspaces, trees: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Per block, emit a build row for each vector's home cell and probe rows for that and all later cells in range."""
    codes = subspaces.codes(_to_scaled_matrix(batch["embedding"]))
    depth = 0 if trees is None else trees.shape[1].bit_length() - 1
    for block, points in enumerate(codes):
        all_rows = np.arange(len(points))
        row = all_rows
        cell = np.ones_like(all_rows)
        home_cell = np.ones_like(all_rows)
        sq_dists = np.zeros_like(points)
        for level in range(depth):
            axis = level % points.shape[1]
            home_cell = 2 * home_cell + (points[:, axis] >= trees[block, home_cell])
            offset = points[row, axis] - trees[block, cell]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[:, axis] = np.maximum(sq_dists[:, axis], np.square(offset))
            in_range = far_sq_dists.sum(axis=1) <= subspaces.budget(len(codes))
            near_child = 2 * cell + (offset >= 0)
            row = np.concatenate([row, row[in_range]])
            cell = np.concatenate([near_child, near_child[in_range] ^ 1])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[in_range]])
        probe_mask = cell >= home_cell[row]
        for indices, bucket, is_probe in (
            (all_rows, home_cell, False),
            (row[probe_mask], cell[probe_mask], True),
        ):
            bucket_columns = {
                "block": np.full(len(indices), block, np.int32),
                "bucket": bucket,
                "is_probe": np.full(len(indices), is_probe),
                "is_home": bucket == home_cell[indices],
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.take(indices).columns))
                | bucket_columns
            )


def _range_join(
    points: np.ndarray, is_probe: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, build) indices of pairs within squared distance ``max_sq_dist``, sweeping along the last axis."""
    order = points[:, -1].argsort()
    probe_rows = order[is_probe[order]]
    build_rows = order[~is_probe[order]]
    sq_norms = np.square(points).sum(axis=1)
    sweep_keys = points[build_rows, -1]
    radius = math.isqrt(max_sq_dist)
    probe_matrix = np.column_stack([points, np.ones_like(sq_norms)])
    build_matrix = np.column_stack([2 * points, -sq_norms])[build_rows]
    for start in range(0, len(probe_rows), _PROBES_AT_ONCE):
        chunk = probe_rows[start : start + _PROBES_AT_ONCE]
        low, high = np.searchsorted(
            sweep_keys,
            [points[chunk[0], -1] - radius, points[chunk[-1], -1] + radius + 1],
        )
        matches = np.flatnonzero(
            probe_matrix[chunk] @ build_matrix[low:high].T
            >= sq_norms[chunk, None] - max_sq_dist
        )
        for offset in range(0, len(matches), _PAIRS_AT_ONCE):
            probe_idx, build_idx = np.divmod(
                matches[offset : offset + _PAIRS_AT_ONCE], high - low
            )
            yield chunk[probe_idx], build_rows[low + build_idx]


def _join_tile(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    node, copies, is_probe, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "is_probe", "is_home")
    )
    vectors = _to_scaled_matrix(tile["embedding"])
    block = tile["block"][0].as_py()
    codes = subspaces.codes(vectors)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    max_sq_dist = subspaces.budget(len(codes))
    forest = UnionFind(node)
    n_links = np.zeros(len(forest.nodes), np.int64)
    for probe_rows, build_rows in _range_join(codes[block], is_probe, max_sq_dist):
        pairs = np.array([probe_rows, build_rows])[
            :, ~is_home[probe_rows] | (node[probe_rows] < node[build_rows])
        ]
        for prior_codes in codes[:block]:
            diffs = prior_codes.take(pairs[0], axis=0) - prior_codes.take(
                pairs[1], axis=0
            )
            pairs = pairs[:, np.einsum("ij,ij->i", diffs, diffs) > max_sq_dist]
        dot_products = np.einsum(
            "ij,ij->i", vectors.take(pairs[0], axis=0), vectors.take(pairs[1], axis=0)
        )
        pairs = pairs[
            :,
            dot_products / np.sqrt(sq_norms[pairs].prod(axis=0))
            >= subspaces.min_cosine,
        ]
        np.add.at(n_links, forest.number_of[pairs].ravel(), copies[pairs[::-1]].ravel())
        forest.link(*pairs)
    return pa.table(
        {"node": forest.nodes, "other": forest.roots(), "n_links": n_links}
    ).filter(n_links > 0)
