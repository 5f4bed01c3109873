"""k-means with random restarts, which Spark ML's estimator does not support.

Fitted separately, each restart would cache its own copy of the points and scan it once per iteration. Here
Spark ML only samples the initial centres, and each pass over the points updates the centres of all restarts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.arrays import to_matrix
from filmlake.operators.bounded import collect_bounded, repartition_for_fitting
from filmlake.session import map_concurrently
from filmlake.storage import checkpoint

_ELEMENTS_PER_CHUNK = 2**16
# Rounding error can make equal distances differ; treat them as tied within this fraction of the squared norms.
_ROUNDING_TOLERANCE = 1e-14


def kmeans(
    points: DataFrame,
    n_clusters: int = 5,
    restarts: int = 10,
    max_iter: int = 300,
    tol: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Cluster distinct ``(id, vector, weight)`` points and return ``(id, cluster_id)``.

    Uses the restart with the lowest inertia and numbers the clusters in order of their minimum id.
    A restart converges when no centre's squared shift exceeds ``tol / n_clusters``.
    """
    n_points = points.count()
    n_clusters = min(n_clusters, n_points)
    if n_clusters <= 1:
        return points.select("id", F.lit(0).cast("bigint").alias("cluster_id"))
    points = points.select("id", F.col("vector").cast("array<double>"), "weight")
    partitioned_df = repartition_for_fitting(points, "id", n_points)
    initial_centres = _sample_initial_centres(
        partitioned_df, n_clusters, range(seed, seed + restarts)
    )
    origin = np.median(initial_centres, axis=(0, 1))
    blocks = checkpoint(
        partitioned_df.mapInArrow(
            partial(_pack_batches, origin=origin), "points binary"
        )
    )
    centres = _fit_best_centres(
        blocks, initial_centres - origin, max_iter, tol / n_clusters
    )

    @F.arrow_udf("bigint")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        chunks = _iter_chunks(
            _augment_points((to_matrix(vectors) - origin).T), n_clusters
        )
        return pa.array(
            np.concatenate(
                [
                    _nearest_centre_mask(centres[None], c)[0].argmax(axis=0)
                    for c in chunks
                ]
            )
        )

    assignments = checkpoint(
        points.select("id", find_nearest_centre("vector").alias("centre"))
    )
    min_ids = collect_bounded(
        assignments.groupBy("centre").agg(F.min("id").alias("first")), n_clusters
    )
    centre_order = F.lit(min_ids.sort_by("first")["centre"].to_pylist()).cast(
        "array<bigint>"
    )
    return assignments.select(
        "id", (F.array_position(centre_order, F.col("centre")) - 1).alias("cluster_id")
    )


def _sample_initial_centres(
    partitioned_df: DataFrame, n_clusters: int, seeds: range
) -> np.ndarray:
    """Sample initial centres for each seed. Spark ML samples by row position, so it is only given row ids."""
    indexed = partitioned_df.withColumn(
        "place", F.monotonically_increasing_id().cast("double")
    )
    id_vectors = indexed.select(
        array_to_vector(F.array("place")).alias("features")
    ).persist()

    def sample_row_ids(seed: int) -> np.ndarray:
        estimator = KMeans(
            k=n_clusters, initMode="random", maxIter=0, solver="row", seed=seed
        )
        return np.resize(estimator.fit(id_vectors).clusterCenters(), n_clusters)

    try:
        ids = np.array(
            map_concurrently(partitioned_df.sparkSession, sample_row_ids, seeds)
        )
    finally:
        id_vectors.unpersist()
    sampled = collect_bounded(
        indexed.filter(F.col("place").isin(ids.ravel().tolist())), ids.size
    ).sort_by("place")
    return to_matrix(sampled["vector"])[
        np.searchsorted(sampled["place"].to_numpy(), ids)
    ]


def _fit_best_centres(
    blocks: DataFrame, centres: np.ndarray, max_iter: int, shift_tol: float
) -> np.ndarray:
    """Run Lloyd's algorithm from each set of ``centres`` and return the final centres with the lowest inertia."""
    inertia = np.zeros(len(centres))
    active = np.arange(len(centres))
    for _ in range(max_iter):
        previous = centres[active]
        # Each task returns one row. Summing them in task order makes reruns bitwise reproducible.
        task_sums = blocks.mapInArrow(
            partial(_cluster_sums, centres=previous), "sums array<double>"
        ).toArrow()
        sums = to_matrix(task_sums["sums"]).sum(axis=0).reshape(*previous.shape[:2], -1)
        totals, weights, sq_norms = np.split(sums, [-2, -1], axis=2)
        inertia[active] = sq_norms.sum(axis=(1, 2)) + (
            previous * (weights * previous - 2 * totals)
        ).sum(axis=(1, 2))
        centres[active] = updated = np.divide(
            totals, weights, out=previous.copy(), where=weights > 0
        )
        active = active[
            np.square(updated - previous).sum(axis=2).max(axis=1) > shift_tol
        ]
        if not len(active):
            break
    return centres[inertia.argmin()]


def _pack_batches(
    batches: Iterator[pa.RecordBatch], origin: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's augmented points, then their weights, into one binary row for much cheaper repeated scans."""
    for batch in batches:
        block = np.vstack(
            [
                _augment_points((to_matrix(batch["vector"]) - origin).T),
                batch["weight"].to_numpy(),
            ]
        )
        yield pa.record_batch({"points": [block.tobytes()]})


def _cluster_sums(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted sum of the augmented points assigned to each centre of each restart."""
    restarts, n_clusters, n_dims = centres.shape
    sums = np.zeros((restarts * n_clusters, n_dims + 2))
    for batch in batches:
        for block in batch["points"]:
            for chunk in _iter_chunks(
                np.frombuffer(block.as_buffer()).reshape(n_dims + 3, -1), len(sums)
            ):
                points, weights = chunk[:-1], chunk[-1]
                sums += (
                    _nearest_centre_mask(centres, points)
                    .reshape(len(sums), -1)
                    .astype(float)
                    @ (points * weights).T
                )
    yield pa.record_batch({"sums": [sums.ravel()]})


def _augment_points(points: np.ndarray) -> np.ndarray:
    """Augment each column vector ``p`` to ``(p, 1, |p|^2)``."""
    return np.vstack([points, np.ones(points.shape[1]), np.square(points).sum(axis=0)])


def _iter_chunks(points: np.ndarray, centres: int) -> Iterator[np.ndarray]:
    """Split ``points`` into column chunks whose distances to the centres fit in the CPU cache."""
    chunk_size = max(1, _ELEMENTS_PER_CHUNK // centres)
    return (
        points[:, start : start + chunk_size]
        for start in range(0, points.shape[1], chunk_size)
    )


def _nearest_centre_mask(
    centres: np.ndarray, augmented_points: np.ndarray
) -> np.ndarray:
    """Return a ``(restart, centre, point)`` mask of each point's nearest centre, breaking ties by lowest index."""
    flat = centres.reshape(-1, centres.shape[2])
    sq_distances = (
        np.column_stack([-2 * flat, np.square(flat).sum(axis=1), np.ones(len(flat))])
        @ augmented_points
    )
    sq_distances = sq_distances.reshape(*centres.shape[:2], -1)
    min_sq_dist = sq_distances.min(axis=1, keepdims=True)
    is_nearest = sq_distances <= min_sq_dist + _ROUNDING_TOLERANCE * (
        np.abs(min_sq_dist) + augmented_points[-1]
    )
    if np.count_nonzero(is_nearest) > min_sq_dist.size:
        is_nearest &= is_nearest.cumsum(axis=1) == 1
    return is_nearest
