"""Queries that cluster the films and report on the clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.films.catalogue import NUMERIC_COLUMNS, Catalogue, cast_film_columns
from filmlake.models.clustering import (
    DBSCAN,
    HIERARCHICAL,
    KMEANS,
    Clusterings,
    ClusterSpec,
    FilmFeatureSpace,
)
from filmlake.operators.ranking import explode_ranked
from filmlake.serving.answers import list_members
from filmlake.sources.tables import read_table


def hierarchical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film to one of five clusters using Ward linkage."""
    return _compute_labels(spark, data_dir, HIERARCHICAL)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each film to one of five clusters using the best of ten k-means runs."""
    return _compute_labels(spark, data_dir, KMEANS)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films using DBSCAN with radius 1.5 and at least five samples per core point; -1 marks noise."""
    return _compute_labels(spark, data_dir, DBSCAN)


def clustering_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clustering method: cluster count, noise, inertia, and squared and Euclidean silhouettes."""
    return Clusterings.fit(Catalogue.read(spark, data_dir).facts).metrics


def kmeans_by_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-means inertia and silhouette scores for k = 3, 5 and 8, to help select k."""
    specs = [KMEANS.tuned(n_clusters=k) for k in (3, 5, 8)]
    metrics = Clusterings.fit(Catalogue.read(spark, data_dir).facts, specs).metrics
    silhouette_columns = ["squared_silhouette", "silhouette_score", "silhouette_error"]
    return metrics.select(
        "clustering", "films", "n_clusters", "inertia", *silhouette_columns
    )


def cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and percentage of each cluster for all three methods."""
    return Clusterings.fit(
        Catalogue.read(spark, data_dir).facts, with_silhouette=False
    ).distribution()


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean, median and standard deviation per cluster for all three methods."""
    return Clusterings.fit(
        Catalogue.read(spark, data_dir).facts, with_silhouette=False
    ).profiles()


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and first twenty films of each requested cluster, one row per film."""
    clusterings = Clusterings.fit(
        Catalogue.read(spark, data_dir).facts,
        [HIERARCHICAL, KMEANS],
        with_silhouette=False,
    )
    responses = list_members(
        read_table(spark, data_dir, "cluster_requests"), clusterings
    )
    return explode_ranked(
        responses.select("request_id", "status", "size", "titles"), "titles", "title"
    )


def cluster_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new or updated film to its nearest k-means cluster, or null if it has no votes or runtime."""
    catalogue = Catalogue.read(spark, data_dir)
    clusterings = Clusterings.fit(catalogue.facts, [KMEANS], with_silhouette=False)
    updates = cast_film_columns(read_table(spark, data_dir, "movie_updates")).select(
        "update_id", "film_id", *NUMERIC_COLUMNS
    )
    assignments = clusterings.assign(
        catalogue.with_cast_count(updates.distinct(), "update_id")
    )
    return assignments.select("update_id", "film_id", "cluster_id", "distance")


def _compute_labels(spark: SparkSession, data_dir: str, spec: ClusterSpec) -> DataFrame:
    return (
        FilmFeatureSpace(Catalogue.read(spark, data_dir).facts)
        .labels(spec)
        .select("row_id", "cluster_id")
    )
