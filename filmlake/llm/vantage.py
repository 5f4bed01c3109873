"""An exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node partitions fingerprints by their distance to a vantage point. By the triangle inequality, that
distance differs by at most ``radius`` for two fingerprints within ``radius`` of each other. Extending the
inner branch ``radius`` past the split threshold therefore puts every near pair entirely within a branch,
so no cross-branch comparisons are needed. The top levels of the tree define overlapping shards, and each
task continues splitting its shard into small leaves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import hash_bucket, stored
from filmlake.operators.arrays import label_components
from filmlake.operators.bounded import collect_bounded
from filmlake.operators.joins import lookup_small_table

_BITS = 64
_MAX_LEAF_ROWS = 384
_NUM_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_ROWS = 256
_MAX_SPLIT_COST_RATIO = 0.98
_COMPARISONS_PER_BATCH = 2**20

type Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class PartitionConfig:
    """Settings for partitioning the search into tasks. They do not affect the result.

    The top-level tree is built from ``sample_rows`` fingerprints and targets ``shard_rows`` rows per shard.
    Overlap compounds with tree depth, so inputs larger than ``tree_rows`` are split across multiple trees.
    """

    shard_rows: int = 50_000
    sample_rows: int = 50_000
    tree_rows: int = 1_000_000


def find_near_pairs(
    fingerprints: DataFrame, radius: int, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return ``(source, target, distance)`` for distinct fingerprints within ``radius``, with ``source < target``."""
    pairs_df = _search_pairs(fingerprints, radius, config, lambda _, pairs: pairs)
    ordered_df = pairs_df.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return ordered_df.distinct().withColumn(
        "distance", F.bit_count(F.col("source").bitwiseXOR(F.col("target")))
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, config: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as ``find_near_pairs``.

    Each search task emits at most one edge per fingerprint.
    """
    return _search_pairs(fingerprints, radius, config, _build_spanning_forest)


def _search_pairs(
    fingerprints: DataFrame,
    radius: int,
    config: PartitionConfig,
    reducer: Callable[[int, Pairs], Pairs],
) -> DataFrame:
    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.unique(
            np.concatenate([batch["fingerprint"].to_numpy() for batch in batches])
        )
        for source, target in reducer(
            len(points), _iter_pairs_within_radius(points.view(np.uint64), radius)
        ):
            yield pa.record_batch({"source": points[source], "target": points[target]})

    tiles_df = _assign_tiles(
        stored(_assign_shards(fingerprints, radius, config), "fingerprint-shards"),
        config,
    )
    # These partitions are small but CPU-heavy, so adaptive query execution must not coalesce them.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys = ["tree", "leaf", "tile"]
    return (
        tiles_df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(search_tile, "source bigint, target bigint")
    )


def _assign_shards(
    fingerprints: DataFrame, radius: int, config: PartitionConfig
) -> DataFrame:
    """Return one row for each fingerprint and ``(tree, leaf)`` shard it belongs to."""
    num_rows = fingerprints.count()
    tree_ids, rows_per_tree = _assign_trees(num_rows, radius, config)
    sample_key = F.xxhash64("fingerprint") / 2.0**64 + 0.5
    candidates_df = fingerprints.select("fingerprint").filter(
        sample_key * num_rows <= 2 * config.sample_rows
    )
    sample_df = candidates_df.orderBy(sample_key).limit(config.sample_rows)
    sample = np.sort(
        collect_bounded(sample_df, config.sample_rows)["fingerprint"].to_numpy()
    ).view(np.uint64)
    root = _build_tree(
        sample,
        radius,
        max(
            _NUM_VANTAGE_CANDIDATES,
            len(sample) * config.shard_rows / max(1, rows_per_tree),
        ),
    )

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for leaf_id, indices in enumerate(
                _iter_leaf_rows(root, points, np.arange(len(points)))
            ):
                yield batch.take(indices).append_column(
                    "leaf", pa.array(np.full(len(indices), leaf_id, np.int32))
                )

    exploded_df = fingerprints.select("fingerprint", F.explode(tree_ids).alias("tree"))
    return exploded_df.mapInArrow(
        route_to_leaves, "fingerprint bigint, tree int, leaf int"
    )


def _assign_trees(
    num_rows: int, radius: int, config: PartitionConfig
) -> tuple[Column, float]:
    """Return an array column of each fingerprint's tree ids, and the expected number of rows per tree.

    Fingerprints within ``radius`` match in at least one of ``radius + 1`` disjoint bit bands. Each band
    is hashed to a tree, so every near pair shares at least one tree.
    """
    num_bands = radius + 1
    band_width = _BITS // num_bands
    if num_rows <= config.tree_rows or band_width == 0:
        return F.array(F.lit(0)), num_rows
    num_buckets = min(math.ceil(num_rows / config.shard_rows), 2**band_width)
    bands = [
        F.shiftleft(F.shiftright("fingerprint", i * band_width), _BITS - band_width)
        for i in range(num_bands)
    ]
    return (
        F.array(
            *[
                hash_bucket(num_buckets, band) * num_bands + i
                for i, band in enumerate(bands)
            ]
        ),
        num_rows / num_buckets,
    )


def _assign_tiles(shards_df: DataFrame, config: PartitionConfig) -> DataFrame:
    """Hash-partition shards that are still oversized into slices. Each ``tile`` is a pair of slices."""
    slice_counts_df = shards_df.groupBy("tree", "leaf").agg(
        F.ceil(F.count("*") / config.shard_rows).cast("int").alias("slices")
    )
    joined_df = lookup_small_table(
        shards_df,
        slice_counts_df.filter("slices > 2"),
        on=["tree", "leaf"],
        spread_by=["fingerprint"],
    )
    num_slices = F.coalesce("slices", F.lit(2))
    slice_id = F.pmod(F.hash("fingerprint"), num_slices)
    paired_df = joined_df.withColumn(
        "partner",
        F.explode(F.array_remove(F.sequence(F.lit(0), num_slices - 1), slice_id)),
    )
    tile_id = F.least(slice_id, "partner").cast("long") * num_slices + F.greatest(
        slice_id, "partner"
    )
    return paired_df.select("tree", "leaf", tile_id.alias("tile"), "fingerprint")


@dataclass
class _Node:
    """An internal tree node. Leaves are represented by ``None``.

    Points within ``border + radius`` of ``vantage`` go to ``inner``, and those beyond ``border`` go to ``outer``.
    """

    vantage: np.uint64
    border: int
    radius: int
    inner: _Node | None = None
    outer: _Node | None = None

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return distances <= self.border + self.radius, distances > self.border


def _find_best_split(points: np.ndarray, radius: int) -> _Node | None:
    """Return the split with the fewest estimated comparisons, or None if no split saves enough work.

    Every threshold is evaluated for a small sample of vantage points.
    """
    candidates = points[:: math.ceil(len(points) / _NUM_VANTAGE_CANDIDATES)]
    sample = points[:: math.ceil(len(points) / _SPLIT_SAMPLE_ROWS)]
    bins = (
        np.bitwise_count(candidates[:, None] ^ sample)
        + (_BITS + 1) * np.arange(len(candidates))[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=(_BITS + 1) * len(candidates)).reshape(
        len(candidates), -1
    )
    cdf = counts.cumsum(axis=1) / len(sample)
    cost = (
        cdf[:, np.minimum(np.arange(_BITS + 1) + radius, _BITS)] ** 2 + (1 - cdf) ** 2
    )
    best_index, threshold = np.unravel_index(cost.argmin(), cost.shape)
    return (
        _Node(candidates[best_index], int(threshold), radius)
        if cost.min() <= _MAX_SPLIT_COST_RATIO
        else None
    )


def _build_tree(points: np.ndarray, radius: int, leaf_size: float) -> _Node | None:
    node = _find_best_split(points, radius) if len(points) > leaf_size else None
    if node:
        node.inner, node.outer = (
            _build_tree(points[mask], radius, leaf_size)
            for mask in node.branches(points)
        )
    return node


def _iter_leaf_rows(
    node: _Node | None, points: np.ndarray, indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of each leaf under ``node``, from left to right."""
    if node is None:
        yield indices
        return
    for child, mask in zip((node.inner, node.outer), node.branches(points[indices])):
        yield from _iter_leaf_rows(child, points, indices[mask])


def _iter_pairs_within_radius(points: np.ndarray, radius: int) -> Pairs:
    """Yield batches of index pairs for points within ``radius``. Overlapping leaves may produce duplicates."""
    for indices in _iter_leaf_rows(
        _build_tree(points, radius, _MAX_LEAF_ROWS), points, np.arange(len(points))
    ):
        leaf_points = points[indices]
        batch_size = max(1, _COMPARISONS_PER_BATCH // len(indices))
        for start in range(0, len(indices), batch_size):
            is_near = (
                np.bitwise_count(
                    leaf_points[start : start + batch_size, None] ^ leaf_points[start:]
                )
                <= radius
            )
            left, right = np.divmod(np.flatnonzero(is_near), is_near.shape[1])
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _build_spanning_forest(size: int, pairs: Pairs) -> Pairs:
    """Link each row to the lowest index in its connected component, merging incrementally to bound memory."""
    roots, edge_buffer, num_buffered = np.arange(size), [], 0

    def merge_components() -> np.ndarray:
        return (
            label_components(size, *map(np.concatenate, zip(*edge_buffer)))[roots]
            if edge_buffer
            else roots
        )

    for left, right in pairs:
        roots_differ = roots[left] != roots[right]
        edge_buffer.append((roots[left[roots_differ]], roots[right[roots_differ]]))
        num_buffered += np.count_nonzero(roots_differ)
        if num_buffered > size:
            roots, edge_buffer, num_buffered = merge_components(), [], 0
    roots = merge_components()
    non_roots = np.flatnonzero(roots != np.arange(size))
    yield non_roots, roots[non_roots]
