"""Exact Euclidean k-nearest-neighbour join between two tables of points, without broadcasting either.

Each query first searches its own cell. The k-th nearest distance in that cell is an upper bound on
the search radius, so only the other cells within that radius are searched next (Lu et al., 2012).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.arrays import (
    cheapest_cells,
    top_k_mask,
    group_rows,
    min_dot_products,
    paired_distances,
    squared_distances,
    to_matrix,
)
from filmlake.operators.bounded import disable_broadcast
from filmlake.operators.cells import CELL_ROWS, SpatialPartitioner, KdTree
from filmlake.operators.ranking import limit_duplicates, top_k
from filmlake.operators.tiles import apply_in_tiles
from filmlake.storage import checkpoint

_NEIGHBOURS_SCHEMA = "id bigint, neighbour_id bigint, distance double, value bigint"
_ROUNDING_TOLERANCE = 1e-12


class NeighbourIndex:
    """Spatial index of ``(id, vector, value)`` points, built once and reused for ``k``-nearest-neighbour searches.

    ``value`` is an integer, such as a class label, that is returned with its point.
    """

    def __init__(self, points: DataFrame, k: int, cell_rows: int = CELL_ROWS):
        # Ties are broken by lowest id, so duplicates of a vector beyond the first k can never be returned.
        points = checkpoint(
            limit_duplicates(points.select("id", "vector", "value"), ["vector"], k)
        )
        n_points = points.count()
        if not n_points:
            raise ValueError("there are no points to search")
        self._k, self._cell_rows = k, cell_rows
        partitioner = SpatialPartitioner.fit(points, n_points, cell_rows)
        self._residents = partitioner.place(points)
        self._cells = partitioner.around(self._residents)

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the ``k`` nearest neighbours of each ``(id, vector)`` query, breaking ties by lowest id.

        Returns ``(id, neighbour_id, distance, value, rank)`` rows.
        """
        search = partial(
            search_cells,
            residents=self._residents,
            k=self._k,
            cell_rows=self._cell_rows,
        )
        queries = self._cells.place(queries.select("id", "vector"))
        same_cell_df = checkpoint(search(queries.withColumn("radius", F.lit(math.inf))))
        radii = disable_broadcast(
            same_cell_df.filter(F.col("rank") == self._k).selectExpr(
                "id", "distance AS radius"
            )
        )
        bounded_df = (
            queries.withColumnRenamed("bucket", "home")
            .join(radii, "id", "left")
            .fillna(math.inf, "radius")
        )
        other_cells_df = search(self._cells.visit(bounded_df).filter("bucket != home"))
        return _keep_k_nearest(same_cell_df.unionByName(other_cells_df), self._k)


def search_cells(
    visitors: DataFrame, residents: DataFrame, k: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Find each query's ``k`` nearest points within its ``radius``, across all buckets it is assigned to.

    ``visitors`` holds the queries and ``residents`` holds the indexed points.
    """
    candidates = apply_in_tiles(
        visitors.select("bucket", "id", "vector", "radius"),
        residents.select("bucket", "id", "vector", F.col("value").cast("bigint")),
        partial(_search_tile, k=k),
        _NEIGHBOURS_SCHEMA,
        tile_rows=2 * cell_rows,
    )
    return _keep_k_nearest(candidates, k)


def _keep_k_nearest(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["id"], ["distance", "neighbour_id"], k)


def _search_tile(visitors: pa.Table, residents: pa.Table, k: int) -> pa.Table:
    """Search one tile with a k-d tree: first each query's own leaf, then the other leaves within its radius.

    After each leaf, a query's radius shrinks to the k-th nearest distance found so far.
    """
    queries = to_matrix(visitors["vector"])
    points = to_matrix(residents["vector"])
    tree = KdTree.fit(points)
    points_by_leaf = tree.rows_by_leaf(points)

    radii = visitors["radius"].to_numpy().copy()
    knn_distances = np.full((len(queries), k), np.inf)
    candidates = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    q_vecs, p_vecs = queries - points[0], points - points[0]
    q_sq_norms = np.einsum("ij,ij->i", q_vecs, q_vecs)
    p_sq_norms = np.einsum("ij,ij->i", p_vecs, p_vecs)
    q_vecs, p_vecs = np.column_stack([q_vecs, np.ones(len(q_vecs))]), np.column_stack(
        [-2 * p_vecs, p_sq_norms]
    )

    def search_leaf(rows: np.ndarray, leaf_rows: np.ndarray) -> None:
        # In high dimensions, most queries that overlap a leaf's bounding box have none of its points in range.
        min_sq = min_dot_products(q_vecs[rows], p_vecs[leaf_rows]) + q_sq_norms[rows]
        rows = rows[
            min_sq
            <= radii[rows] ** 2
            + _ROUNDING_TOLERANCE * (q_sq_norms[rows] + p_sq_norms[leaf_rows].max())
        ]
        if not len(rows):
            return
        sq_distances, error = squared_distances(queries[rows], points[leaf_rows])
        row, column = cheapest_cells(sq_distances, radii[rows] ** 2, k, error)
        distances = paired_distances(queries[rows[row]], points[leaf_rows[column]])
        candidates.append((rows[row], leaf_rows[column], distances))
        knn_distances[rows] = _merge_k_smallest(knn_distances[rows], row, distances)
        radii[rows] = np.minimum(radii[rows], knn_distances[rows, -1])

    query_leaves = tree.leaf_of(queries)
    for leaf, rows in group_rows(query_leaves, np.arange(len(queries))):
        search_leaf(rows, points_by_leaf[leaf])
    for leaf, rows in tree.walk(queries, lambda rows, _: radii[rows]):
        search_leaf(rows[query_leaves[rows] != leaf], points_by_leaf[leaf])

    query_idx, point_idx, distance = map(np.concatenate, zip(*candidates))
    matches = np.flatnonzero(distance <= radii[query_idx])
    nearest = matches[
        top_k_mask(
            query_idx[matches],
            distance[matches],
            residents["id"].to_numpy()[point_idx[matches]],
            k,
        )
    ]
    return pa.table(
        {
            "id": visitors["id"].take(query_idx[nearest]),
            "neighbour_id": residents["id"].take(point_idx[nearest]),
            "distance": distance[nearest],
            "value": residents["value"].take(point_idx[nearest]),
        }
    )


def _merge_k_smallest(
    least: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Merge ``values`` into the ``(n, k)`` matrix ``least`` and return the k smallest values per row.

    ``rows`` gives the row index of each value and must be sorted.
    """
    col_idx = np.arange(len(rows)) - np.searchsorted(rows, rows)
    padded_values = np.full((len(least), col_idx.max(initial=0) + 1), np.inf)
    padded_values[rows, col_idx] = values
    return np.sort(np.hstack([least, padded_values]), axis=1)[:, : least.shape[1]]
