"""Two silhouette metrics, each with the same definition regardless of data size or cluster count.

Both take distinct ``(id, vector, weight, cluster_id)`` points in at least two clusters. A point
in a singleton cluster scores 0.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.arrays import group_rows, to_matrix
from filmlake.operators.bounded import collect_bounded, disable_broadcast, task_count
from filmlake.operators.joins import lookup_small_table
from filmlake.operators.neighbours import NeighbourIndex
from filmlake.storage import checkpoint

DEFAULT_NUM_PROBES = 2**17
SMALL_CLUSTER_COUNT = 64

_MAX_GROUPS = 2**12
_BLOCK_ROWS = 256
_BLOCK_ELEMENTS = 3 * 2**14
_MIN_FLOAT32_ROWS = 1024
_FLOAT32_SAFE_RANGE = 2.0**50
_MIN_ROWS_PER_TASK = 1000
_MAX_ROWS_PER_TASK = 100_000


class SilhouetteEstimate(NamedTuple):
    value: float | None = None
    standard_error: float | None = None


def cluster_moments(points: DataFrame) -> DataFrame:
    """Compute each cluster's ``size``, ``centre`` and ``scatter`` (sum of squared distances to the centre)."""
    weight = F.col("weight")
    value = F.col("value")
    size = F.sum("weight")
    axis_scatter = F.greatest(
        F.sum(weight * value * value) - F.sum(weight * value) ** 2 / size, F.lit(0.0)
    )
    centre = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    return (
        points.select(
            "cluster_id", "weight", F.posexplode("vector").alias("axis", "value")
        )
        .groupBy("cluster_id", "axis")
        .agg(
            size.alias("size"),
            (F.sum(weight * value) / size).alias("mean"),
            axis_scatter.alias("scatter"),
        )
        .groupBy("cluster_id")
        .agg(
            F.max("size").alias("size"),
            centre.alias("centre"),
            F.sum("scatter").alias("scatter"),
        )
    )


def squared_silhouette(points: DataFrame) -> float:
    """Compute the exact mean silhouette of all points using squared Euclidean distance.

    The mean squared distance to a cluster is the squared distance to its centre plus its variance. Appending
    the square root of the variance to each centre makes finding the nearest other cluster a nearest-neighbour
    search. Up to ``SMALL_CLUSTER_COUNT`` centres are sent to every task, which avoids the search and its shuffle.
    """
    augmented_centre = F.array_append(
        "centre", F.sqrt(F.col("scatter") / F.col("size"))
    )
    clusters = checkpoint(
        cluster_moments(points).select(
            "cluster_id", "size", augmented_centre.alias("centre")
        )
    )
    points = points.withColumn("vector", F.array_append("vector", 0.0))
    distance_fn = (
        _compute_centre_distances
        if clusters.count() <= SMALL_CLUSTER_COUNT
        else _search_centre_distances
    )
    score = _silhouette_coefficient(
        F.col("inside") * F.col("size"), F.col("size"), F.col("outside")
    )
    return (
        distance_fn(points, clusters)
        .agg(F.sum(score * F.col("weight")) / F.sum("weight"))
        .first()[0]
    )


def _compute_centre_distances(points: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each point's squared distance to its own centre (``inside``) and the nearest other (``outside``)."""
    collected = collect_bounded(clusters, SMALL_CLUSTER_COUNT).sort_by("cluster_id")
    ids = collected["cluster_id"].to_numpy()
    sizes = collected["size"].to_numpy()
    centres = to_matrix(collected["centre"])

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, own_idx = to_matrix(batch["vector"]), np.searchsorted(
                ids, batch["cluster_id"].to_numpy()
            )
            sq_distances = np.column_stack(
                [np.square(vectors - centre).sum(axis=1) for centre in centres]
            )
            is_own = own_idx[:, None] == np.arange(len(ids))
            inside = sq_distances[is_own]
            outside = np.where(is_own, np.inf, sq_distances).min(axis=1)
            yield pa.record_batch(
                {
                    "weight": batch["weight"],
                    "size": sizes[own_idx],
                    "inside": inside,
                    "outside": outside,
                }
            )

    input_df = points.select("vector", F.col("weight").cast("bigint"), "cluster_id")
    return input_df.mapInArrow(
        compute_distances, "weight bigint, size bigint, inside double, outside double"
    )


def _search_centre_distances(points: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute ``inside`` and ``outside`` for any number of clusters using a nearest-neighbour search."""
    index = NeighbourIndex(
        clusters.selectExpr("cluster_id AS id", "centre AS vector", "0 AS value"), 2
    )
    nearest = (
        index.search(points)
        .groupBy("id")
        .agg(F.collect_list(F.struct("neighbour_id", "distance")).alias("two"))
    )

    other_clusters = F.filter(
        "two", lambda neighbour: neighbour["neighbour_id"] != F.col("cluster_id")
    )
    squared_diffs = F.zip_with(
        "vector", "centre", lambda own, centre: (own - centre) ** 2
    )
    inside = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    joined = lookup_small_table(
        points, clusters, on=["cluster_id"], spread_by=["id"]
    ).join(disable_broadcast(nearest), "id")
    return joined.withColumns(
        {"inside": inside, "outside": F.array_min(other_clusters["distance"]) ** 2}
    )


def euclidean_silhouette(
    points: DataFrame, probes: int = DEFAULT_NUM_PROBES
) -> SilhouetteEstimate:
    """Estimate the mean Euclidean silhouette by comparing ``probes`` sampled points against all points.

    Scoring every point would require all pairwise distances. The probes are a weighted priority sample
    (Duffield, Lund and Thorup, 2007), so for any data the standard error is at most ``1 / sqrt(probes)``,
    under 0.003 by default. It falls to 0 as the sample approaches the full dataset.
    """
    (estimate,) = _probed(points, probes, _distance_totals)
    return estimate


def euclidean_silhouettes(
    points: DataFrame, clusterings: Sequence[str], probes: int = DEFAULT_NUM_PROBES
) -> list[SilhouetteEstimate]:
    """Compute ``euclidean_silhouette`` for each cluster id column named in ``clusterings``.

    All clusterings need the same distances. With few clusters, distances are summed once per group of
    points that share a cluster in every clustering, and the group totals are then rolled up to clusters.
    """
    groups = points.select(*clusterings).distinct().limit(_MAX_GROUPS + 1).toArrow()
    if (
        groups.num_rows > _MAX_GROUPS
        or sum(len(ids.unique()) for ids in groups.columns) > SMALL_CLUSTER_COUNT
    ):
        labelled_dfs = (
            points.select("id", "vector", "weight", F.col(name).alias("cluster_id"))
            for name in clusterings
        )
        return [euclidean_silhouette(df, probes) for df in labelled_dfs]
    groups = groups.sort_by([(name, "ascending") for name in clusterings])
    group_lookup = points.sparkSession.createDataFrame(
        groups.append_column("_group", pa.array(range(groups.num_rows)))
    )
    grouped = points.join(F.broadcast(group_lookup), list(clusterings))
    grouped = grouped.selectExpr("id", "vector", "weight", "_group AS cluster_id")
    return _probed(
        grouped,
        probes,
        partial(
            _multi_clustering_distance_totals, clusters=np.column_stack(groups.columns)
        ),
        len(clusterings),
    )


def _probed(
    points: DataFrame, probes: int, totals: Callable, clusterings: int = 1
) -> list[SilhouetteEstimate]:
    """Sample the probes and estimate each clustering's silhouette from the distance sums yielded by ``totals``.

    Probe ids are numbered consecutively across clusterings.
    """
    spark = points.sparkSession
    num_points = points.count()
    priority = F.col("weight") / (
        (F.shiftrightunsigned(F.xxhash64("id"), 11) + 1) / 2.0**53
    )
    # About four times the required number of points pass this filter, so the rest need not be sorted.
    candidates = points.withColumn("priority", priority).filter(
        F.col("priority") * 4 * probes >= num_points
    )
    sample = collect_bounded(
        candidates.orderBy(F.desc("priority")).limit(probes + 1), probes + 1
    )
    threshold, sample = (
        sample["priority"][probes].as_py() if sample.num_rows > probes else 0
    ), sample[:probes]

    probes_broadcast = spark.sparkContext.broadcast(
        (to_matrix(sample["vector"]), sample["cluster_id"].to_numpy())
    )
    num_tasks = task_count(spark, num_points, _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK)
    # Round up to full waves: tasks are long and evenly sized, so a small final wave would leave most cores idle.
    num_tasks += -num_tasks % min(num_tasks, spark.sparkContext.defaultParallelism)
    is_own = F.col("is_own")
    mean_distance = F.col("total") / F.col("size")
    own_total, own_size = (
        F.max(F.when(is_own, F.col(name))) for name in ("total", "size")
    )
    scores = (
        points.repartitionByRange(num_tasks, "cluster_id", "id")
        .sortWithinPartitions("cluster_id")
        .mapInArrow(
            lambda batches: totals(batches, *probes_broadcast.value),
            "probe bigint, cluster_id bigint, is_own boolean, total double, size bigint",
        )
        .groupBy("probe", "cluster_id", "is_own")
        .agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
        .groupBy("probe")
        .agg(
            _silhouette_coefficient(
                own_total, own_size, F.min(F.when(~is_own, mean_distance))
            ).alias("score")
        )
    )
    scores = (
        collect_bounded(scores, probes * clusterings)
        .sort_by("probe")["score"]
        .to_numpy()
    )
    probes_broadcast.unpersist()
    return [
        _estimate_mean_score(probe_scores, sample["weight"].to_numpy(), threshold)
        for probe_scores in np.split(scores, clusterings)
    ]


def _estimate_mean_score(
    scores: np.ndarray, weights: np.ndarray, threshold: float
) -> SilhouetteEstimate:
    adjusted_weights = np.maximum(weights, threshold)
    mean_score = float(np.average(scores, weights=adjusted_weights))
    variance = np.square(scores - mean_score) @ (
        adjusted_weights * (adjusted_weights - weights)
    )
    return SilhouetteEstimate(
        mean_score, math.sqrt(variance) / float(adjusted_weights.sum())
    )


def _silhouette_coefficient(
    own_total: Column, own_size: Column, outside: Column
) -> Column:
    inside = F.try_divide(own_total, own_size - 1)
    return F.coalesce(
        F.try_divide(outside - inside, F.greatest(inside, outside)), F.lit(0.0)
    )


def _distance_totals(
    batches: Iterator[pa.RecordBatch], probes: np.ndarray, own: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's total distance to the relevant clusters in a partition sorted by cluster.

    The first and last clusters may span other partitions, so they are always emitted. Of the complete
    clusters in between, only the probe's own cluster and its nearest other cluster are emitted.
    """

    def build_batch(mask: np.ndarray, *columns: np.ndarray | int) -> pa.RecordBatch:
        cluster, total, size = (
            np.broadcast_to(column, own.shape)[mask] for column in columns
        )
        names = ["probe", "cluster_id", "is_own", "total", "size"]
        return pa.record_batch(
            [np.flatnonzero(mask), cluster, cluster == own[mask], total, size],
            names=names,
        )

    all_probes, nearest, previous = (
        np.ones(len(own), bool),
        (own, np.full(len(own), np.inf), 1),
        None,
    )
    for i, current in enumerate(_cluster_distance_totals(batches, probes)):
        if i == 1:
            yield build_batch(all_probes, *previous)
        elif i > 1:
            yield build_batch(own == previous[0], *previous)
            is_nearer = (own != previous[0]) & (
                previous[1] / previous[2] < nearest[1] / nearest[2]
            )
            nearest = tuple(
                np.where(is_nearer, new, old) for new, old in zip(previous, nearest)
            )
        previous = current
    if previous:
        yield build_batch(all_probes, *previous)
        yield build_batch(nearest[0] != own, *nearest)


def _multi_clustering_distance_totals(
    batches: Iterator[pa.RecordBatch],
    probes: np.ndarray,
    own: np.ndarray,
    clusters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's total distance to every cluster of several clusterings.

    Points must be sorted by group. ``clusters`` maps each group to its cluster id in each clustering.
    """
    totals = defaultdict(float)
    sizes = defaultdict(int)
    for group, total, size in _cluster_distance_totals(batches, probes):
        for key in enumerate(clusters[group]):
            totals[key], sizes[key] = totals[key] + total, sizes[key] + size
    for (clustering, cluster), total in totals.items():
        yield pa.record_batch(
            {
                "probe": clustering * len(own) + np.arange(len(own)),
                "cluster_id": np.full(len(own), cluster, np.int64),
                "is_own": clusters[own, clustering] == cluster,
                "total": total,
                "size": np.full(len(own), sizes[clustering, cluster], np.int64),
            }
        )


def _cluster_distance_totals(
    batches: Iterator[pa.RecordBatch], probes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each cluster's id, total distance per probe and size, from points sorted by cluster."""
    current_cluster = None
    total = None
    size = 0
    origin = probes[0]
    augmented_probes = _augment_probes(probes - origin)
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        for cluster_id, members in group_rows(
            batch["cluster_id"].to_numpy(), np.arange(batch.num_rows)
        ):
            if cluster_id != current_cluster:
                if size:
                    yield current_cluster, total, size
                current_cluster = cluster_id
                total = np.zeros(len(probes))
                size = 0
            size += weights[members].sum()
            is_low_weight = weights[members] * _MIN_FLOAT32_ROWS <= len(members)
            if is_low_weight.sum() >= _MIN_FLOAT32_ROWS:
                total += _sum_distances_float32(
                    probes,
                    vectors[members[is_low_weight]],
                    weights[members[is_low_weight]],
                )
                members = members[~is_low_weight]
            total += _sum_distances(
                augmented_probes, vectors[members] - origin, weights[members]
            )
    if size:
        yield current_cluster, total, size


def _sum_distances_float32(
    probes: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run ``_sum_distances`` in single precision, for large sets of points in which no weight dominates.

    Centring on the points' mean keeps vector norms from being large relative to a probe's mean distance,
    so the sums retain about six significant digits regardless of where the points lie.
    """
    centre = np.average(points, axis=0, weights=weights)
    probes, points = probes - centre, points - centre
    scale = max(np.abs(points).max(), np.abs(probes).max() / _FLOAT32_SAFE_RANGE) or 1.0
    return scale * _sum_distances(
        _augment_probes(probes / scale).astype(np.float32), points / scale, weights
    )


def _augment_probes(probes: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [-2 * probes, np.square(probes).sum(axis=1), np.ones(len(probes))]
    )


def _sum_distances(
    augmented_probes: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weighted distances to ``points`` for each probe ``p``, given as ``(-2p, |p|^2, 1)``.

    All steps reuse one buffer that fits in the CPU cache; allocating new matrices would cost more than the arithmetic.
    """
    total = np.zeros(len(augmented_probes))
    block_sums = np.empty(len(augmented_probes), augmented_probes.dtype)
    for offset in range(0, len(points), _BLOCK_ROWS):
        block = points[offset : offset + _BLOCK_ROWS]
        block_weights = weights[offset : offset + _BLOCK_ROWS].astype(
            augmented_probes.dtype
        )
        augmented_block = np.vstack(
            [block.T, np.ones(len(block)), np.square(block).sum(axis=1)]
        ).astype(augmented_probes.dtype, "C")
        buffer = np.empty(
            (_BLOCK_ELEMENTS // len(block), len(block)), augmented_probes.dtype
        )
        for start in range(0, len(augmented_probes), len(buffer)):
            rows = slice(start, start + len(buffer))
            sq_distances = np.matmul(
                augmented_probes[rows],
                augmented_block,
                out=buffer[: len(augmented_probes) - start],
            )
            # Rounding error can make the square of a zero distance slightly negative.
            np.dot(
                np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances),
                block_weights,
                out=block_sums[rows],
            )
        total += block_sums
    return total
