"""Exact DBSCAN without materialising all neighbour pairs.

In a dense area, each point has a fixed fraction of all other points as neighbours, so a range self-join
grows quadratically with the input. This implementation avoids that in two ways:

* A point is a core point as soon as enough neighbours are found. Most points find them locally;
  only the rest search other cells, and for at most ``min_samples`` neighbours.
* Core points are connected within their cell first. Across cells, a point probes only cells containing
  a component with a lower label, so the interior of a large cluster is never searched twice.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.arrays import (
    group_rows,
    label_components,
    to_matrix,
    within_radius,
)
from filmlake.operators.bounded import disable_broadcast
from filmlake.operators.cells import CELL_ROWS, SpatialPartitioner, KdTree
from filmlake.operators.components import connected_components
from filmlake.operators.joins import lookup
from filmlake.operators.neighbours import search_cells
from filmlake.operators.ranking import top_k, with_row_index
from filmlake.operators.tiles import apply_in_slices, apply_in_tiles
from filmlake.storage import checkpoint

NOISE = -1

_PROBES_PER_FRAGMENT = 8
_CELLS_PER_PROBE = 16
_FRONTIER_ROWS = 128


def dbscan(
    points: DataFrame,
    eps: float = 0.5,
    min_samples: int = 5,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Cluster distinct ``(id, vector, weight)`` points by density and return ``(id, cluster_id)``.

    A point is a core point if the total weight within ``eps``, including its own, is at least ``min_samples``.
    Clusters are numbered from 0 in order of their minimum core point id. Any other point is assigned to the
    lowest-numbered cluster with a core point within ``eps``, or to ``NOISE`` if there is none.
    """
    count = points.count()
    partitioner = SpatialPartitioner.fit(points, count, cell_rows)
    points = checkpoint(
        apply_in_slices(
            partitioner.place(points),
            partial(_cluster_tile, eps=eps, min_samples=min_samples),
            "bucket bigint, id bigint, vector array<double>, weight bigint, fragment bigint",
            tile_rows=2 * cell_rows,
        ).withColumn("radius", F.lit(float(eps)))
    )
    partitioner = partitioner.around(points)

    # A non-core point has fewer than min_samples neighbours, so this capped search returns all of them.
    unresolved = partitioner.visit(points.filter(F.col("fragment").isNull()))
    neighbours = checkpoint(
        search_cells(
            unresolved,
            points.withColumnRenamed("weight", "value"),
            min_samples,
            cell_rows,
        )
    )
    neighbour_weights = neighbours.groupBy("id").agg(F.sum("value").alias("crowd"))
    core_points = checkpoint(
        points.join(disable_broadcast(neighbour_weights), "id", "left")
        .filter(F.col("fragment").isNotNull() | (F.col("crowd") >= min_samples))
        .select(
            "bucket",
            "id",
            "vector",
            "radius",
            F.coalesce("fragment", "id").alias("fragment"),
        )
    )

    core_labels = checkpoint(
        _label_core_points(
            core_points, partitioner, eps, cell_rows, scout=count > 2 * cell_rows
        ).select("id", "label")
    )
    cluster_ids = with_row_index(
        core_labels.filter("id = label").select("label"), ["label"], "cluster_id"
    )
    core_clusters = checkpoint(
        lookup(core_labels, cluster_ids, on=["label"], spread_by=["id"]).select(
            "id", "cluster_id"
        )
    )
    # Every unresolved point is its own neighbour, so these rows also include noise points.
    cluster_lookup = core_clusters.toDF("neighbour_id", "cluster_id")
    neighbour_clusters = lookup(
        neighbours,
        cluster_lookup,
        on=["neighbour_id"],
        spread_by=["id"],
        both_large=True,
    )
    cluster_id = F.coalesce(F.min("cluster_id"), F.lit(NOISE))
    return (
        core_clusters.union(neighbour_clusters.select("id", "cluster_id"))
        .groupBy("id")
        .agg(cluster_id.alias("cluster_id"))
    )


def _label_core_points(
    core_points: DataFrame,
    partitioner: SpatialPartitioner,
    eps: float,
    cell_rows: int,
    scout: bool,
) -> DataFrame:
    """Add a ``label`` column with the minimum core point id in each point's cluster."""

    def find_edges(visitors: DataFrame, residents: DataFrame) -> DataFrame:
        sides = (
            side.select("bucket", "id", "vector", "label")
            for side in (visitors, residents)
        )
        return apply_in_tiles(
            *sides,
            partial(_find_tile_edges, eps=eps),
            "source bigint, target bigint",
            2 * cell_rows,
        )

    def assign_labels(edges: DataFrame) -> DataFrame:
        # A fragment (local cluster) is confined to one tile, so this join key is not skewed even for large clusters.
        labels = disable_broadcast(
            connected_components(edges).toDF("fragment", "label")
        )
        return core_points.join(labels, "fragment", "left").withColumn(
            "label", F.coalesce("label", "fragment")
        )

    labelled = core_points.withColumn("label", F.col("fragment"))
    if scout:
        # Probing with a few points per fragment merges most of each cluster, so other points can skip those cells.
        # The full search below finds any edges that the sample misses.
        sampled_points = top_k(
            labelled, ["fragment"], [F.xxhash64("id")], _PROBES_PER_FRAGMENT
        )
        sampled_probes = top_k(
            partitioner.visit(sampled_points),
            ["id"],
            [F.xxhash64("id", "bucket")],
            _CELLS_PER_PROBE,
        )
        labelled = checkpoint(assign_labels(find_edges(sampled_probes, labelled)))

    # When two neighbours have different labels, the one with the higher label always probes the other's cell.
    probes = partitioner.visit(
        labelled,
        by="label",
        reach=lambda radius, label, min_label: np.where(min_label < label, radius, -1),
    )
    remaining_edges = find_edges(probes, labelled)
    return assign_labels(
        remaining_edges.union(
            labelled.filter("id = fragment").select("fragment", "label")
        )
    )


def _cluster_tile(tile: pa.Table, eps: float, min_samples: int) -> pa.Table:
    """Add a ``fragment`` column with the minimum id in each core point's connected component within the tile.

    It is null for points that cannot be confirmed as core points from their own k-d tree leaf.
    """
    tile = tile.sort_by("id").select(["bucket", "id", "vector", "weight"])
    vectors = to_matrix(tile["vector"])
    weights = tile["weight"].to_numpy()
    ids = tile["id"].to_numpy()
    is_core = np.zeros(len(ids), dtype=bool)
    for rows in KdTree.fit(vectors).rows_by_leaf(vectors).values():
        is_core[rows] = (
            within_radius(vectors[rows], vectors[rows], eps) @ weights[rows]
            >= min_samples
        )
    fragments = ids.copy()
    fragments[is_core] = ids[is_core][_flood_fill(vectors[is_core], eps)]
    return tile.append_column("fragment", pa.array(fragments, mask=~is_core))


def _flood_fill(vectors: np.ndarray, eps: float) -> np.ndarray:
    """Return the first row index in each row's connected component, where rows within ``eps`` are adjacent."""
    seeds = np.empty(len(vectors), dtype=int)
    unvisited = np.arange(len(vectors))
    while len(unvisited):
        seed = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier):
            batch = frontier[-_FRONTIER_ROWS:]
            frontier = frontier[:-_FRONTIER_ROWS]
            seeds[batch] = seed
            in_range = within_radius(vectors[batch], vectors[unvisited], eps).any(
                axis=0
            )
            frontier = np.concatenate([frontier, unvisited[in_range]])
            unvisited = unvisited[~in_range]
    return seeds


def _find_tile_edges(visitors: pa.Table, residents: pa.Table, eps: float) -> pa.Table:
    """Merge the labels of ``visitors`` and ``residents`` within ``eps`` and return one edge per label to its root."""
    residents = residents.sort_by("label")
    queries = to_matrix(visitors["vector"])
    points = to_matrix(residents["vector"])
    labels, label_indices = np.unique(
        np.concatenate([visitors["label"], residents["label"]]), return_inverse=True
    )
    sources, targets = np.split(label_indices, [len(queries)])
    roots = np.arange(len(labels))
    tree = KdTree.fit(points)
    rows_by_leaf = tree.rows_by_leaf(points)
    for leaf, rows in group_rows(*tree.leaves_within(queries, lambda *_: eps)):
        leaf_targets, starts = np.unique(targets[rows_by_leaf[leaf]], return_index=True)
        # Skip queries that are already connected to every point in the leaf.
        query_roots = roots[sources[rows]]
        rows = rows[
            (query_roots != roots[leaf_targets].min())
            | (query_roots != roots[leaf_targets].max())
        ]
        if len(rows):
            in_range = within_radius(queries[rows], points[rows_by_leaf[leaf]], eps)
            row, column = np.nonzero(np.logical_or.reduceat(in_range, starts, axis=1))
            roots = label_components(
                len(roots), roots[sources[rows[row]]], roots[leaf_targets[column]]
            )[roots]
    return pa.table({"source": labels, "target": labels[roots]})
