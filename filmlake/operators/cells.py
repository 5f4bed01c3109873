"""Spatial partitioning with k-d trees, so that nearby points are processed in the same task."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.arrays import group_rows, to_list_array, to_matrix
from filmlake.operators.bounded import collect_bounded, task_count
from filmlake.operators.ranking import top_k
from filmlake.operators.tiles import apply_in_tiles
from filmlake.storage import checkpoint

CELL_ROWS = 2**14
LEAF_ROWS = 256
MAX_REGIONS = 2**12

_MIN_CELL_ROWS = 1000
_SAMPLE_PER_CELL = 256
_MAX_SAMPLE_ROWS = 2**19
_CELL_BITS = 32
_PAIRS_PER_CHUNK = 2**13


@dataclass(frozen=True)
class KdTree:
    """A k-d tree built from median splits. Node ``n`` has children ``child[n]`` and ``child[n] + 1``.

    ``child`` is 0 for leaf nodes.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, leaf_rows: int = LEAF_ROWS, is_sample: bool = False
    ) -> KdTree:
        """Build a tree by splitting until each leaf has at most ``leaf_rows`` points or only identical points.

        Bounding boxes fit the points tightly, unless ``is_sample`` is set, in which case they cover the whole space.
        """
        unbounded = np.full(points.shape[1], np.inf)
        queue = [(np.arange(len(points)), -unbounded, unbounded)]
        nodes = []
        # Transpose because NumPy reduces long contiguous arrays several times faster than many short rows.
        coords = np.ascontiguousarray(points.T)
        for rows, low, high in queue:
            axis = (
                _widest_axis(coords.take(rows, axis=1))
                if len(rows) > leaf_rows
                else None
            )
            if axis is None:
                leaf_coords = coords.take(rows, axis=1)
                nodes.append(
                    (
                        0,
                        0.0,
                        0,
                        *(
                            (low, high)
                            if is_sample
                            else (leaf_coords.min(axis=1), leaf_coords.max(axis=1))
                        ),
                    )
                )
                continue
            values = coords[axis].take(rows)
            split_value = min(np.median(values), values[values < values.max()].max())
            axis_mask = np.arange(len(low)) == axis
            is_left = values <= split_value
            nodes.append((axis, split_value, len(queue), low, high))
            queue.append(
                (rows.compress(is_left), low, np.where(axis_mask, split_value, high))
            )
            queue.append(
                (rows.compress(~is_left), np.where(axis_mask, split_value, low), high)
            )
        tree = cls(*map(np.array, zip(*nodes)))
        leaves = np.flatnonzero(tree.child == 0)
        return (
            tree
            if is_sample
            else tree.around(leaves, tree.low[leaves], tree.high[leaves])
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int32)
        while len(rows := np.flatnonzero(self.child[nodes])):
            parents = nodes[rows]
            nodes[rows] = self.child[parents] + (
                points[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def rows_by_leaf(self, points: np.ndarray) -> dict[int, np.ndarray]:
        """Group the row indices of ``points`` by leaf."""
        return dict(group_rows(self.leaf_of(points), np.arange(len(points))))

    def leaves_within(
        self,
        points: np.ndarray,
        radius: Callable[[np.ndarray, np.ndarray], np.ndarray | float],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired leaf and row indices where the leaf's box is within ``radius(rows, nodes)`` of the point."""
        leaves, matched_rows = [], []
        stack = [(np.zeros(len(points), dtype=np.int64), np.arange(len(points)))]
        while stack:
            nodes, rows = stack.pop()
            coords = points[rows]
            deltas = np.clip(coords, self.low[nodes], self.high[nodes]) - coords
            in_range = np.sqrt(np.einsum("ij,ij->i", deltas, deltas)) <= radius(
                rows, nodes
            ) * (1 + 1e-12)
            child = self.child[nodes]
            at_leaf = in_range & (child == 0)
            descends = in_range & (child > 0)
            leaves.append(nodes[at_leaf])
            matched_rows.append(rows[at_leaf])
            nodes = np.concatenate([child[descends], child[descends] + 1])
            rows = np.tile(rows[descends], 2)
            for start in range(0, len(rows), _PAIRS_PER_CHUNK):
                stack.append(
                    (
                        nodes[start : start + _PAIRS_PER_CHUNK],
                        rows[start : start + _PAIRS_PER_CHUNK],
                    )
                )
        return np.concatenate(leaves), np.concatenate(matched_rows)

    def walk(
        self, points: np.ndarray, radius: Callable[[np.ndarray, int], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the rows within ``radius(rows, node)`` of its bounding box. Intended for small trees.

        Nodes are tested lazily, so shrinking the radii during traversal prunes later leaves.
        """
        stack = [(0, np.arange(len(points)), np.ascontiguousarray(points.T))]
        while stack:
            node, rows, coords = stack.pop()
            deltas = np.maximum(coords, self.low[node, :, None])
            np.minimum(deltas, self.high[node, :, None], out=deltas)
            deltas -= coords
            in_range = np.flatnonzero(
                np.sqrt(np.einsum("ij,ij->j", deltas, deltas))
                <= radius(rows, node) * (1 + 1e-12)
            )
            if len(in_range) and self.child[node]:
                rows, coords = rows[in_range], coords.take(in_range, axis=1)
                stack += [(self.child[node] + side, rows, coords) for side in (1, 0)]
            elif len(in_range):
                yield node, rows[in_range]

    def lowest_below(self, leaves: Sequence[int], values: Sequence[int]) -> np.ndarray:
        """Return the minimum of the given integer leaf values in each node's subtree."""
        node_mins = np.full(len(self.child), np.iinfo(np.int64).max)
        node_mins[leaves] = values
        for node in np.flatnonzero(self.child)[::-1]:
            node_mins[node] = min(
                node_mins[self.child[node]], node_mins[self.child[node] + 1]
            )
        return node_mins

    def around(self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> KdTree:
        """Return a tree with the same splits and the tightest bounding boxes that enclose the given leaf bounds."""
        low = np.full_like(self.low, np.inf)
        high = np.full_like(self.high, -np.inf)
        np.minimum.at(low, leaves, lows)
        np.maximum.at(high, leaves, highs)
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)


class SpatialPartitioner:
    """Partitions space into cells with roughly equal point counts. A row's ``bucket`` is its cell id.

    As with Spark's range partitioning, boundaries are estimated from a bounded sample, and every point
    is then assigned to a cell. Dense areas get smaller cells, which avoids skewed buckets.

    A broadcast tree splits space into at most ``MAX_REGIONS`` regions. If these are too large, executors
    split each region further with its own subtree. Subtrees are kept in a DataFrame and shuffled only to
    the tasks that process their region.
    """

    def __init__(
        self, spark: SparkSession, tree: KdTree, subtrees: DataFrame | None = None
    ):
        self._tree, self._subtrees = tree, subtrees
        # Broadcast only the arrays, so that they can be deserialised without importing this package.
        self._shared = spark.sparkContext.broadcast(vars(tree))

    @classmethod
    def fit(
        cls, points: DataFrame, count: int, cell_rows: int = CELL_ROWS
    ) -> SpatialPartitioner:
        """Compute cell boundaries for ``count`` rows of ``(id, vector)``. ``count`` must be positive."""
        spark = points.sparkSession
        num_cells = task_count(spark, count, _MIN_CELL_ROWS, cell_rows)
        num_regions = min(MAX_REGIONS, num_cells)
        sample_size = min(num_regions * _SAMPLE_PER_CELL, _MAX_SAMPLE_ROWS)
        sampled_points = (
            points.filter(_lot() <= 2 * sample_size / count)
            .orderBy(_lot())
            .limit(sample_size)
        )
        sample = to_matrix(
            collect_bounded(sampled_points.select("vector"), sample_size)["vector"]
        )
        coarse = cls(
            spark,
            KdTree.fit(sample, math.ceil(len(sample) / num_regions), is_sample=True),
        )
        return (
            coarse
            if num_cells == num_regions
            else cls(spark, coarse._tree, coarse._fit_subtrees(points, cell_rows))
        )

    def place(self, points: DataFrame) -> DataFrame:
        """Add a ``bucket`` column with the cell that contains each ``vector``."""
        broadcast_tree = self._shared

        @F.arrow_udf("bigint")
        def assign_regions(vectors: pa.Array) -> pa.Array:
            return pa.array(
                KdTree(**broadcast_tree.value).leaf_of(to_matrix(vectors)), pa.int64()
            )

        def assign_cells(
            tree: KdTree, rows: pa.Table, _: dict
        ) -> tuple[np.ndarray, np.ndarray]:
            return tree.leaf_of(to_matrix(rows["vector"])), np.arange(rows.num_rows)

        bucketed = checkpoint(points.withColumn("bucket", assign_regions("vector")))
        return (
            bucketed
            if self._subtrees is None
            else _expand_regions_to_cells(bucketed, self._subtrees, assign_cells)
        )

    def around(self, bucketed: DataFrame) -> SpatialPartitioner:
        """Return a partitioner with the same cells and region bounds tightened to the ``bucketed`` points.

        Queries then skip regions whose points are out of range. In high dimensions a region is split along
        only a few axes, and its points cover little of it along the others.
        """
        region = (
            F.col("bucket")
            if self._subtrees is None
            else F.shiftright("bucket", _CELL_BITS)
        )
        coords = [F.col("vector")[axis] for axis in range(self._tree.low.shape[1])]
        bounds = bucketed.groupBy(region).agg(
            F.array(*map(F.min, coords)), F.array(*map(F.max, coords))
        )
        regions, lows, highs = collect_bounded(
            bounds.toDF("region", "low", "high"), len(self._tree.child)
        ).columns
        tree = self._tree.around(regions.to_numpy(), to_matrix(lows), to_matrix(highs))
        return SpatialPartitioner(bucketed.sparkSession, tree, self._subtrees)

    def visit(
        self,
        points: DataFrame,
        by: str | None = None,
        reach: Callable[..., np.ndarray] | None = None,
        residents: DataFrame | None = None,
    ) -> DataFrame:
        """Replicate each row to every ``bucket`` within its ``radius``.

        If ``by`` names an integer column, the radius is computed per cell as
        ``reach(radius, row_value, cell_min)``. Here ``cell_min`` is the minimum of that column over the
        cell's rows in ``residents``, which must already be bucketed and defaults to ``points``.
        """
        broadcast_tree, subtrees, region_node_mins = self._shared, self._subtrees, None
        if by:
            cell_mins = (
                (points if residents is None else residents)
                .groupBy("bucket")
                .agg(F.min(by).alias("lowest"))
            )
            region_mins = cell_mins
            if subtrees is not None:
                region_mins = checkpoint(_aggregate_by_region(cell_mins))
                subtrees = subtrees.join(region_mins, "bucket")
            collected = collect_bounded(
                region_mins.select("bucket", "lowest"), len(self._tree.child)
            )
            region_node_mins = self._tree.lowest_below(
                collected["bucket"].to_numpy(), collected["lowest"].to_numpy()
            )

        def find_leaves(
            tree: KdTree, node_mins: np.ndarray | None, *columns: pa.Array
        ) -> tuple[np.ndarray, np.ndarray]:
            vectors = to_matrix(columns[0])
            radii = columns[1].to_numpy()
            values = columns[2].to_numpy()
            return tree.leaves_within(
                vectors,
                lambda rows, nodes: (
                    reach(radii[rows], values[rows], node_mins[nodes])
                    if by
                    else radii[rows]
                ),
            )

        input_columns = ["vector", "radius", by or "id"]

        @F.arrow_udf("array<bigint>")
        def find_regions(
            vectors: pa.Array, radii: pa.Array, values: pa.Array
        ) -> pa.Array:
            regions, rows = find_leaves(
                KdTree(**broadcast_tree.value), region_node_mins, vectors, radii, values
            )
            return to_list_array(
                regions[np.argsort(rows)], np.bincount(rows, minlength=len(radii))
            )

        def find_cells(
            tree: KdTree, rows: pa.Table, region: dict
        ) -> tuple[np.ndarray, np.ndarray]:
            node_mins = (
                tree.lowest_below(region["cells"], region["lowest_in_cells"])
                if by
                else None
            )
            return find_leaves(tree, node_mins, *rows.select(input_columns).columns)

        routed = checkpoint(points.withColumn("bucket", find_regions(*input_columns)))
        routed = routed.withColumn("bucket", F.explode("bucket"))
        return (
            routed
            if subtrees is None
            else _expand_regions_to_cells(routed, subtrees, find_cells)
        )

    def _fit_subtrees(self, points: DataFrame, cell_rows: int) -> DataFrame:
        """Fit a subtree to a bounded sample of each region's points and return ``(bucket, id, tree)``."""
        sample_fraction = min(1.0, _SAMPLE_PER_CELL / cell_rows)
        fallback_sample = np.zeros((1, self._tree.low.shape[1]))

        def fit_subtree(region: pa.Table, sample: pa.Table) -> pa.Table:
            vectors = (
                to_matrix(sample["vector"]) if sample.num_rows else fallback_sample
            )
            tree = KdTree.fit(
                vectors, math.ceil(cell_rows * sample_fraction), is_sample=True
            )
            return region.append_column("tree", pa.array([pickle.dumps(vars(tree))]))

        leaves = np.flatnonzero(self._tree.child == 0)
        regions = points.sparkSession.createDataFrame(
            pa.table({"bucket": leaves, "id": leaves})
        )
        sampled_points = self.place(
            points.select("id", "vector").filter(_lot() <= sample_fraction)
        )
        samples = top_k(sampled_points, ["bucket"], [_lot()], _MAX_SAMPLE_ROWS).groupBy(
            "bucket"
        )
        subtrees = (
            regions.groupBy("bucket")
            .cogroup(samples)
            .applyInArrow(fit_subtree, "bucket bigint, id bigint, tree binary")
        )
        return checkpoint(subtrees)


def _widest_axis(coords: np.ndarray) -> int | None:
    """Return the axis with the largest mean absolute deviation, or ``None`` if all points are identical."""
    varies = (coords != coords[:, :1]).any(axis=1)
    return (
        np.argmax(
            np.abs(coords - coords.mean(axis=1, keepdims=True)).sum(axis=1) * varies
        )
        if varies.any()
        else None
    )


def _lot() -> Column:
    return F.xxhash64("id") / 2.0**64 + 0.5


def _aggregate_by_region(cell_mins: DataFrame) -> DataFrame:
    """Return each region's minimum (``lowest``), its ``cells`` and their minimums (``lowest_in_cells``)."""
    cell = F.struct(
        F.col("bucket").bitwiseAND(2**_CELL_BITS - 1).alias("cell"), "lowest"
    )
    return (
        cell_mins.select(
            F.shiftright("bucket", _CELL_BITS).alias("bucket"), cell.alias("cell")
        )
        .groupBy("bucket")
        .agg(
            F.min("cell.lowest").alias("lowest"), F.collect_list("cell").alias("listed")
        )
        .selectExpr(
            "bucket",
            "lowest",
            "listed.cell AS cells",
            "listed.lowest AS lowest_in_cells",
        )
    )


def _expand_regions_to_cells(
    rows: DataFrame,
    subtrees: DataFrame,
    find_cells: Callable[[KdTree, pa.Table, dict], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Replace region buckets with cell buckets, emitting one row per cell matched by ``find_cells``."""
    data_columns = [name for name in rows.columns if name != "bucket"]

    def route_to_cells(region_rows: pa.Table, regions: pa.Table) -> pa.Table:
        region = regions.to_pylist()[0]
        cells, row_indices = find_cells(
            KdTree(**pickle.loads(region["tree"])), region_rows, region
        )
        buckets = region["bucket"] << _CELL_BITS | cells.astype(np.int64)
        return (
            region_rows.select(data_columns)
            .take(row_indices)
            .append_column("bucket", pa.array(buckets))
        )

    schema = rows.select(*data_columns, "bucket").schema.toDDL()
    return checkpoint(apply_in_tiles(rows, subtrees, route_to_cells, schema))
