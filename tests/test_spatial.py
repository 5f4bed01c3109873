"""Tests for neighbour search and clustering against brute force, on points with duplicates, ties and outliers."""

import numpy as np
import pytest

from filmlake.operators import cells, silhouette, tiles
from filmlake.operators.arrays import label_components
from filmlake.operators.bounded import create_local_df
from filmlake.operators.components import connected_components
from filmlake.operators.dbscan import NOISE, dbscan
from filmlake.operators.kmeans import kmeans
from filmlake.operators.neighbours import NeighbourIndex
from filmlake.operators.silhouette import euclidean_silhouette, squared_silhouette
from filmlake.operators.ward import build_dendrogram, ward
from tests import brute_force
from tests.support import collect_sorted_tuples


def blobs(size=900, dimensions=4, seed=0):
    """Generate four blobs with sparse noise, an outlier and a constant column; a third of the rows are identical."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(scale=5, size=(4, dimensions))
    points = centres[rng.integers(0, 4, size)] + rng.normal(
        scale=0.6, size=(size, dimensions)
    )
    points[: size // 10] = rng.uniform(-10, 10, (size // 10, dimensions))
    points[-size // 3 :] = points[size // 2]
    points[1] = 40
    return np.column_stack([rng.permutation(points), np.zeros(size)])


def lattice(size=700, seed=0):
    """Generate points with integer coordinates, so that many distances tie or equal the radius."""
    return np.random.default_rng(seed).integers(0, 32, (size, 2)).astype(float)


def deduplicate_points(spark, points, labels=None):
    """Return a DataFrame of distinct points weighted by count, and the point id of each input row."""
    vectors, ids, inverse, weights = np.unique(points, True, True, True, axis=0)
    cluster_ids = np.zeros(len(ids), dtype=int) if labels is None else labels[ids]
    rows = zip(ids.tolist(), vectors.tolist(), weights.tolist(), cluster_ids.tolist())
    points_df = create_local_df(
        spark, rows, "id bigint, vector array<double>, weight bigint, cluster_id bigint"
    )
    return (points_df.drop("cluster_id") if labels is None else points_df), ids[
        inverse.ravel()
    ]


def compute_cluster_labels(spark, points, cluster_fn, **settings):
    points_df, point_ids = deduplicate_points(spark, points)
    assignments = collect_sorted_tuples(cluster_fn(points_df, **settings))
    assert len(assignments) == len(set(point_ids))
    return np.array(list(map(dict(assignments).get, point_ids)))


def make_points_table(spark, points):
    rows = [
        (point_id, point, point_id % 7)
        for point_id, point in enumerate(points.tolist())
    ]
    return create_local_df(spark, rows, "id bigint, vector array<double>, value int")


@pytest.mark.parametrize("make, cell_rows", [(blobs, 20), (blobs, 5000), (lattice, 40)])
def test_nearest_neighbours(spark, make, cell_rows):
    points, queries = make(), make(300, seed=1)
    actual = NeighbourIndex(make_points_table(spark, points), 5, cell_rows).search(
        make_points_table(spark, queries)
    )
    assert collect_sorted_tuples(actual, "id", "rank", "neighbour_id", "value") == [
        (query_id, rank, neighbour_id, neighbour_id % 7)
        for query_id, neighbour_ids in enumerate(
            brute_force.find_nearest_neighbours(queries, points, 5)
        )
        for rank, neighbour_id in enumerate(neighbour_ids, start=1)
    ]


def test_neighbours_with_few_points_or_no_queries(spark):
    points_df = make_points_table(spark, np.array([[0.0], [3.0]]))
    index = NeighbourIndex(points_df, 5)
    assert collect_sorted_tuples(index.search(points_df), "id", "distance") == [
        (0, 0.0),
        (0, 3.0),
        (1, 0.0),
        (1, 3.0),
    ]
    assert index.search(points_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no points"):
        NeighbourIndex(points_df.limit(0), 5)


@pytest.mark.parametrize(
    "make, eps, min_samples, cell_rows",
    [
        (blobs, 0.7, 5, 20),
        (blobs, 1.5, 5, 5000),
        (lattice, 1.0, 4, 25),
        (lattice, 2.0, 11, 100),
        (lattice, 1.0, 1, 25),
    ],
)
def test_dbscan(spark, make, eps, min_samples, cell_rows):
    points = make()
    actual = compute_cluster_labels(
        spark, points, dbscan, eps=eps, min_samples=min_samples, cell_rows=cell_rows
    )
    expected = brute_force.dbscan(points, eps, min_samples)
    assert expected.max() > 1 and actual.tolist() == expected.tolist()


def test_dbscan_assigns_border_point_to_lowest_cluster_id(spark):
    points = np.array(
        [[0.0], [1.0], [1.5], [1.6], [1.7], [-1.0], [-1.5], [-1.6], [-1.7], [9.0]]
    )
    assert compute_cluster_labels(
        spark, points, dbscan, eps=1.0, min_samples=4
    ).tolist() == [0] * 5 + [1] * 4 + [NOISE]


def test_dbscan_with_only_noise(spark):
    assert compute_cluster_labels(spark, np.array([[0.0], [5.0]]), dbscan).tolist() == [
        NOISE,
        NOISE,
    ]


def test_connected_components_by_contraction(spark):
    chain = [(node, node + 1) for node in range(10, 300)]
    star = [(5000, node) for node in range(1000, 1200)]
    edges = create_local_df(
        spark, [*chain, *star, (8, 7), (7, 8), (3, 3)], "source bigint, target bigint"
    )
    expected = (
        {7: 7, 8: 7}
        | dict.fromkeys(range(10, 301), 10)
        | dict.fromkeys([*range(1000, 1200), 5000], 1000)
    )
    assert (
        dict(collect_sorted_tuples(connected_components(edges, one_task_edges=100)))
        == expected
    )
    assert dict(collect_sorted_tuples(connected_components(edges))) == expected


@pytest.mark.parametrize("n_clusters", [1, 5, 40])
def test_ward_on_small_dataset(spark, n_clusters):
    points = blobs()
    assert (
        compute_cluster_labels(spark, points, ward, n_clusters=n_clusters)
        == brute_force.ward(points, n_clusters)
    ).all()


def test_ward_is_exact_across_cells(spark):
    # The two outliers merge in the first iteration, but cutting the dendrogram must undo that merge.
    points = np.vstack([blobs(1200), np.full(5, 300.0), np.full(5, 400.0)])
    actual = compute_cluster_labels(
        spark, points, ward, n_clusters=200, top_clusters=250, cell_rows=40
    )
    assert actual.tolist() == brute_force.ward(points, 200).tolist()


@pytest.mark.parametrize(
    "sizes",
    [{}, {"top_clusters": 200}, {"top_clusters": 230, "cell_rows": 30}],
    ids=str,
)
def test_ward_breaks_ties_by_lowest_id_on_every_code_path(spark, sizes):
    points = lattice(400)
    points_df, point_ids = deduplicate_points(spark, points)
    merges = build_dendrogram(points_df, **sizes).toPandas()
    expected = [
        merge
        for merge in brute_force.exact_ward_merges(points)
        if merge[1] in point_ids
    ]
    assert sorted(zip(merges.id, merges.absorbed)) == sorted(expected)
    assert merges.cost.sum() == pytest.approx(
        brute_force.inertia(points, np.zeros(len(points)))
    )


def test_ward_cut_between_tied_merges_matches_sequential_merging(spark):
    points = lattice(400)
    applied_merges = np.array(
        brute_force.exact_ward_merges(points)[: len(points) - 280]
    )
    expected = np.unique(
        label_components(len(points), *applied_merges.T), return_inverse=True
    )[1]
    assert (
        compute_cluster_labels(spark, points, ward, n_clusters=280).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"top_clusters": 600, "cell_rows": 200}, {"top_clusters": 800}],
    ids=str,
)
def test_ward_is_exact_on_collinear_points_with_one_mutual_nearest_pair(spark, sizes):
    points = np.log(np.arange(2000.0, 2800.0))[:, None]
    assert (
        compute_cluster_labels(spark, points, ward, **sizes).tolist()
        == brute_force.ward(points, 5).tolist()
    )


def test_plan_size_estimates_do_not_compound_across_ward_iterations(spark):
    points = spark.range(200).selectExpr(
        "id", "array(double(hash(id)), double(hash(id, 1))) AS vector", "1L AS weight"
    )
    merges = build_dendrogram(points, top_clusters=50)
    assert merges.count() == 199
    assert (
        int(
            merges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        ).bit_length()
        < 64
    )


def test_ward_with_too_few_points(spark):
    assert compute_cluster_labels(
        spark, np.array([[1.0], [2.0], [1.0]]), ward
    ).tolist() == [0, 1, 0]
    assert compute_cluster_labels(spark, np.array([[1.0], [1.0]]), ward).tolist() == [
        0,
        0,
    ]


def test_kmeans_recovers_well_separated_blobs(spark):
    rng = np.random.default_rng(2)
    true_labels = np.concatenate([[0, 1, 2], rng.integers(0, 3, 300)])
    points = 20 * np.eye(3)[true_labels] + rng.normal(size=(len(true_labels), 3))
    assert (
        compute_cluster_labels(spark, points, kmeans, n_clusters=3) == true_labels
    ).all()
    assert compute_cluster_labels(spark, points[:2], kmeans, restarts=2).tolist() == [
        0,
        1,
    ]


@pytest.mark.parametrize("n_clusters", [5, 1200])
def test_both_silhouettes_match_brute_force_with_duplicates_and_many_clusters(
    spark, n_clusters
):
    points = blobs(2100)
    labels = brute_force.find_nearest_neighbours(
        points, np.unique(points, axis=0)[-n_clusters:], 1
    )[:, 0]
    points_df, _ = deduplicate_points(spark, points, labels)
    assert squared_silhouette(points_df) == pytest.approx(
        brute_force.silhouette(points, labels, power=2), abs=1e-9
    )
    expected = brute_force.silhouette(points, labels)
    assert euclidean_silhouette(points_df) == (pytest.approx(expected, abs=1e-6), 0)
    estimate, standard_error = euclidean_silhouette(points_df, probes=700)
    assert abs(estimate - expected) < 3 * standard_error < 0.03


def test_few_centroids_are_broadcast_without_neighbour_search(spark, monkeypatch):
    monkeypatch.setattr(
        silhouette, "NeighbourIndex", lambda *_: pytest.fail("shuffled the points")
    )
    points = blobs(300)
    labels = brute_force.find_nearest_neighbours(
        points, np.unique(points, axis=0)[-8:], 1
    )[:, 0]
    points_df, _ = deduplicate_points(spark, points, 3 * labels + 2)
    assert squared_silhouette(points_df) == pytest.approx(
        brute_force.silhouette(points, labels, power=2), abs=1e-9
    )


def test_oversized_regions_are_spatially_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_REGIONS", 2)
    points, queries = blobs(), blobs(300, seed=1)
    points_df, _ = deduplicate_points(spark, points)
    partitioner = cells.SpatialPartitioner.fit(
        points_df, points_df.count(), cell_rows=40
    )
    bucketed_df = partitioner.place(points_df)
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(bucketed_df.groupBy("bucket").count())
        )
        <= 40
    )
    assert (
        bucketed_df.count()
        <= partitioner.visit(points_df.selectExpr("*", "0.01d AS radius")).count()
        < 1.3 * bucketed_df.count()
    )

    actual = NeighbourIndex(make_points_table(spark, points), 5, 40).search(
        make_points_table(spark, queries)
    )
    neighbour_ids = [
        neighbour_id
        for _, _, neighbour_id in collect_sorted_tuples(
            actual, "id", "rank", "neighbour_id"
        )
    ]
    assert (
        neighbour_ids
        == brute_force.find_nearest_neighbours(queries, points, 5).ravel().tolist()
    )
    actual = compute_cluster_labels(
        spark, points, dbscan, eps=0.7, min_samples=5, cell_rows=40
    )
    assert actual.tolist() == brute_force.dbscan(points, 0.7, 5).tolist()
    monkeypatch.setattr(tiles, "BROADCAST_BUCKETS", 3)
    actual = compute_cluster_labels(
        spark, points, ward, n_clusters=400, top_clusters=500, cell_rows=40
    )
    assert actual.tolist() == brute_force.ward(points, 400).tolist()
