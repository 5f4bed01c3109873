"""Validate the small catalogue's stored clusterings against brute-force implementations and pandas."""

import numpy as np
import pytest

from filmlake.films.features import CLUSTER_FEATURES
from filmlake.models.clustering import Clusterings
from filmlake.models.library import CLUSTERINGS
from tests import brute_force
from tests.films import make_sample_catalogue
from tests.support import collect_sorted_tuples

CLUSTERING_NAMES = ["hierarchical", "kmeans-5", "dbscan"]


@pytest.fixture(scope="module")
def clusterings(library):
    return library.get(CLUSTERINGS)


@pytest.fixture(scope="module")
def films(clusterings):
    """Return the clustered films in file order, with one label column per clustering."""
    labels_pdf = clusterings.labels.toPandas().pivot(
        index="row_id", columns="clustering", values="cluster_id"
    )
    return (
        clusterings.features.toPandas()
        .set_index("row_id")
        .join(labels_pdf)
        .sort_index()
    )


@pytest.fixture(scope="module")
def points(films):
    features = films[list(CLUSTER_FEATURES)].to_numpy()
    return (features - features.mean(axis=0)) / features.std(axis=0)


def test_ward_labels_match_brute_force(films, points):
    assert films["hierarchical"].tolist() == brute_force.ward(points, 5).tolist()


def test_dbscan_labels_match_brute_force(films, points):
    assert films["dbscan"].tolist() == brute_force.dbscan(points, 1.5, 5).tolist()


def test_kmeans_converges_and_assigns_cluster_ids_in_file_order(films, points):
    labels = films["kmeans-5"].to_numpy()
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]
    assert (
        brute_force.find_nearest_neighbours(points, centroids, 1)[:, 0] == labels
    ).mean() > 0.995


def test_metrics_match_brute_force(clusterings, films, points):
    metrics = {row.clustering: row for row in clusterings.metrics.collect()}
    for name in CLUSTERING_NAMES[:2]:
        labels = films[name].to_numpy()
        assert metrics[name].silhouette_score == pytest.approx(
            brute_force.silhouette(points, labels), abs=1e-6
        )
        assert metrics[name].inertia == pytest.approx(
            brute_force.inertia(points, labels)
        )
        assert (
            metrics[name].films,
            metrics[name].n_clusters,
            metrics[name].n_noise,
        ) == (len(films), 5, 0)
    dbscan_metrics = metrics["dbscan"]
    assert (dbscan_metrics.n_clusters, dbscan_metrics.n_noise) == (
        films["dbscan"].max() + 1,
        (films["dbscan"] == -1).sum(),
    )
    assert (
        dbscan_metrics.eps,
        dbscan_metrics.min_samples,
        dbscan_metrics.silhouette_score,
    ) == (1.5, 5, None)


def test_distribution_and_profiles_match_pandas(clusterings, films):
    cluster_sizes = {
        (name, cluster_id): size
        for name in CLUSTERING_NAMES
        for cluster_id, size in films[name].value_counts().items()
    }
    assert collect_sorted_tuples(clusterings.distribution()) == [
        (*key, size, pytest.approx(100 * size / len(films), abs=0.05))
        for key, size in sorted(cluster_sizes.items())
    ]
    profiles = clusterings.profiles().collect()
    assert len(profiles) == len(cluster_sizes) * len(CLUSTER_FEATURES)
    for name, cluster_id, feature, *stats, stddev in profiles:
        values = films.loc[films[name] == cluster_id, feature]
        assert stats == pytest.approx(
            [len(values), values.mean(), values.median()], abs=1e-6, rel=1e-9
        )
        assert stddev == (
            pytest.approx(values.std(), abs=1e-6, rel=1e-9) if len(values) > 1 else None
        )


def test_fit_when_film_count_equals_cluster_count(spark):
    fitted = Clusterings.fit(make_sample_catalogue(spark).facts)
    assert collect_sorted_tuples(
        fitted.metrics, "clustering", "n_clusters", "n_noise", "silhouette_score"
    ) == [
        ("dbscan", 0, 5, None),
        ("hierarchical", 5, 0, 0.0),
        ("kmeans-5", 5, 0, 0.0),
    ]
