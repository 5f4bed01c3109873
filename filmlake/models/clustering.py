"""Cluster films on standardised numeric features and profile the resulting clusters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.films.features import (
    CLUSTER_FEATURES,
    can_cluster,
    require_films,
    with_features,
)
from filmlake.functions.display import percent
from filmlake.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    disable_broadcast,
    create_local_df,
)
from filmlake.operators.dbscan import NOISE, dbscan
from filmlake.operators.joins import lookup, lookup_small_table
from filmlake.operators.kmeans import kmeans
from filmlake.operators.metrics import describe_features
from filmlake.operators.ranking import collect_ranked, top_k, with_row_index
from filmlake.operators.scaling import Scaler
from filmlake.operators.silhouette import (
    SilhouetteEstimate,
    cluster_moments,
    euclidean_silhouettes,
    squared_silhouette,
)
from filmlake.operators.ward import ward
from filmlake.session import map_concurrently
from filmlake.storage import checkpoint

MAX_DISPLAYED_MEMBERS = 20

_MAX_CENTRES = 1000
_MAX_CLUSTERINGS = 10_000
_ALGORITHMS = {"hierarchical": ward, "kmeans": kmeans, "dbscan": dbscan}

_METRICS_SCHEMA = (
    "clustering string, films bigint, n_clusters bigint, n_noise bigint, inertia double, squared_silhouette double, "
    "silhouette_score double, silhouette_error double, eps double, min_samples int"
)


@dataclass(frozen=True)
class ClusterSpec:
    """A clustering ``method`` (hierarchical, kmeans or dbscan) and its hyperparameter ``settings``."""

    method: str
    settings: Mapping[str, float]

    @property
    def name(self) -> str:
        """The storage key for the result. K-means keys include the cluster count, allowing one result per k."""
        return (
            f"kmeans-{self.settings['n_clusters']}"
            if self.method == "kmeans"
            else self.method
        )

    def tuned(self, **settings: float) -> ClusterSpec:
        """Return a copy with the given settings overridden, such as ``n_clusters=8``."""
        return ClusterSpec(self.method, {**self.settings, **settings})


HIERARCHICAL = ClusterSpec("hierarchical", {"n_clusters": 5})
KMEANS = ClusterSpec("kmeans", {"n_clusters": 5})
DBSCAN = ClusterSpec("dbscan", {"eps": 1.5, "min_samples": 5})
DEFAULT_CLUSTERINGS = (HIERARCHICAL, KMEANS, DBSCAN)


def extract_method(clustering: Column | str) -> Column:
    """Extract the method from a clustering name."""
    return F.substring_index(clustering, "-", 1)


def cluster_features(films: DataFrame) -> DataFrame:
    """Return the row id, title and unscaled features of each ``Catalogue.facts`` film eligible for clustering."""
    eligible_df = require_films(films.filter(can_cluster()), "clustering")
    return with_features(eligible_df, CLUSTER_FEATURES).select(
        "row_id", "title", *CLUSTER_FEATURES
    )


class FilmFeatureSpace:
    """Standardised film feature vectors, with identical vectors deduplicated into one weighted point."""

    def __init__(self, films: DataFrame):
        self.features = cluster_features(films)
        self.scaler = Scaler.fit(self.features, CLUSTER_FEATURES)
        vector = F.array(*self.scaler.scaled())
        vectors_df = self.features.select("row_id", vector.alias("vector")).withColumn(
            "digest", F.xxhash64("vector")
        )
        # Use the hash as the leading key so that sorts rarely need to compare full vectors.
        point_keys = ["digest", "vector"]
        points_df = checkpoint(
            vectors_df.groupBy(*point_keys).agg(
                F.min("row_id").alias("id"), F.count("*").alias("weight")
            )
        )
        duplicates_df = lookup(
            vectors_df,
            points_df.filter("weight > 1"),
            point_keys,
            ["row_id"],
            how="inner",
            both_large=True,
        )
        self.points = points_df.drop("digest")
        self._copies = checkpoint(
            duplicates_df.filter("row_id != id").select("row_id", "id")
        )

    def labels(self, spec: ClusterSpec) -> DataFrame:
        """Cluster the films and return ``(clustering, row_id, cluster_id)``, with clusters numbered in file order."""
        point_labels_df = checkpoint(
            _ALGORITHMS[spec.method](self.points, **spec.settings)
        )
        duplicate_labels_df = lookup(
            self._copies, point_labels_df, ["id"], ["row_id"], both_large=True
        ).select("row_id", "cluster_id")
        return checkpoint(
            duplicate_labels_df.union(point_labels_df).select(
                F.lit(spec.name).alias("clustering"), "*"
            )
        )

    def measure(
        self, spec: ClusterSpec, labels_df: DataFrame, with_silhouette: bool = True
    ) -> DataFrame:
        """Return one row of quality metrics. Silhouettes are null if there is noise or only one cluster.

        ``squared_silhouette`` is exact; ``silhouette_score`` uses Euclidean distance and has a standard error.
        """
        return self.measure_all([spec], [labels_df], with_silhouette)

    def measure_all(
        self,
        specs: Sequence[ClusterSpec],
        label_dfs: Sequence[DataFrame],
        with_silhouette: bool = True,
    ) -> DataFrame:
        """Evaluate several clusterings as in ``measure``, sharing one shuffle and all distance computations."""
        spark, points_df = self.points.sparkSession, self.points
        label_cols = [f"cluster_{i}" for i in range(len(label_dfs))]
        for name, df in zip(label_cols, label_dfs):
            points_df = points_df.join(
                disable_broadcast(
                    df.selectExpr("row_id AS id", f"cluster_id AS {name}")
                ),
                "id",
            )
        points_df, estimates = checkpoint(points_df), {}
        labelled_point_dfs = [
            points_df.select(*self.points.columns, F.col(name).alias("cluster_id"))
            for name in label_cols
        ]
        summaries = map_concurrently(
            spark, lambda df: self._summary(df, with_silhouette), labelled_point_dfs
        )
        scorable_cols = {
            i: label_cols[i]
            for i, (*_, squared_score) in enumerate(summaries)
            if squared_score is not None
        }
        if scorable_cols:
            estimates = dict(
                zip(
                    scorable_cols,
                    euclidean_silhouettes(points_df, list(scorable_cols.values())),
                )
            )
        rows = [
            (
                spec.name,
                *summary,
                *estimates.get(i, SilhouetteEstimate()),
                *map(spec.settings.get, ("eps", "min_samples")),
            )
            for i, (spec, summary) in enumerate(zip(specs, summaries))
        ]
        return create_local_df(spark, rows, _METRICS_SCHEMA)

    def _summary(
        self, points_df: DataFrame, with_silhouette: bool
    ) -> tuple[int, int, int, float | None, float | None]:
        """Return the film, cluster and noise counts, inertia and squared silhouette for points with a ``cluster_id``."""
        is_noise = F.col("cluster_id") == NOISE
        n_films, n_clusters, n_noise, inertia = (
            cluster_moments(points_df)
            .agg(
                F.sum("size"),
                F.count_if(~is_noise),
                F.sum(F.when(is_noise, F.col("size")).otherwise(0)),
                F.sum(F.when(~is_noise, F.col("scatter"))),
            )
            .first()
        )
        can_score = with_silhouette and n_noise == 0 and n_clusters > 1
        return (
            n_films,
            n_clusters,
            n_noise,
            inertia,
            squared_silhouette(points_df) if can_score else None,
        )


@dataclass(frozen=True)
class Clusterings:
    """Clustering results: the shared ``features`` and ``scaler``, plus each clustering's ``labels`` and ``metrics``."""

    features: DataFrame
    scaler: Scaler
    labels: DataFrame
    metrics: DataFrame

    @classmethod
    def fit(
        cls,
        films: DataFrame,
        specs: Sequence[ClusterSpec] = DEFAULT_CLUSTERINGS,
        with_silhouette: bool = True,
    ) -> Clusterings:
        """Fit all specs on ``Catalogue.facts`` concurrently. Silhouettes are the only expensive metrics."""
        feature_space = FilmFeatureSpace(films)
        label_dfs = map_concurrently(films.sparkSession, feature_space.labels, specs)
        metrics_df = feature_space.measure_all(specs, label_dfs, with_silhouette)
        return cls(
            feature_space.features,
            feature_space.scaler,
            reduce(DataFrame.unionByName, label_dfs),
            metrics_df,
        )

    def names(self) -> list[str]:
        """Return the clustering names."""
        return collect_bounded(self.metrics.select("clustering"), _MAX_CLUSTERINGS)[
            "clustering"
        ].to_pylist()

    def distribution(self) -> DataFrame:
        """Return each cluster's ``size`` and ``percent`` of the films. Noise is cluster -1."""
        sizes_df = self.labels.groupBy("clustering", "cluster_id").agg(
            F.count("*").alias("size")
        )
        totals_df = broadcast_if_small(self.metrics.select("clustering", "films"))
        percentage = percent(F.col("size") / F.col("films"))
        return sizes_df.join(totals_df, "clustering").select(
            *sizes_df.columns, percentage.alias("percent")
        )

    def profiles(self) -> DataFrame:
        """Return size, mean, median and sample standard deviation per cluster and feature. Noise is profiled separately."""
        labelled_df = self.labels.join(disable_broadcast(self.features), "row_id")
        stats_df = describe_features(
            labelled_df, CLUSTER_FEATURES, {"median": 0.5}, ["clustering", "cluster_id"]
        )
        return stats_df.select(
            "clustering", "cluster_id", "feature", "size", "mean", "median", "std"
        )

    def films_of(self, clustering: str, cluster_id: int) -> DataFrame:
        """Return ``(row_id, title)`` for every film in a cluster, in file order."""
        members_df = self.labels.filter(
            (F.col("clustering") == clustering) & (F.col("cluster_id") == cluster_id)
        )
        return self._titles().join(members_df, "row_id", "left_semi").orderBy("row_id")

    def listing(self) -> DataFrame:
        """Return every cluster member with its ``title``, ``cluster_size`` and 1-based ``position`` in the cluster."""
        cluster_keys = ["clustering", "cluster_id"]
        members_df = self.labels.join(self._titles(), "row_id")
        indexed_df = with_row_index(
            members_df, ["row_id"], "position", cluster_keys
        ).withColumn("position", F.col("position") + 1)
        sizes_df = self.labels.groupBy(*cluster_keys).agg(
            F.count("*").alias("cluster_size")
        )
        return lookup_small_table(
            indexed_df, sizes_df, on=cluster_keys, spread_by=["row_id"]
        )

    def members(self, max_titles: int = MAX_DISPLAYED_MEMBERS) -> DataFrame:
        """Return each cluster's total ``size`` and the ``titles`` of its first ``max_titles`` films."""
        cluster_keys = ["clustering", "cluster_id"]
        first_members_df = top_k(
            self.labels, cluster_keys, ["row_id"], max_titles
        ).join(self._titles(), "row_id")
        titles_df = first_members_df.groupBy(*cluster_keys).agg(
            collect_ranked(F.col("title")).alias("titles")
        )
        return (
            self.labels.groupBy(*cluster_keys)
            .agg(F.count("*").alias("size"))
            .join(titles_df, cluster_keys)
        )

    def centres(self, clustering: str) -> DataFrame:
        """Return ``(cluster_id, centre)`` with each cluster's centroid in standardised space, excluding noise."""
        members_df = self.labels.filter(
            (F.col("clustering") == clustering) & (F.col("cluster_id") != NOISE)
        )
        centre = F.array(*map(F.avg, self.scaler.scaled()))
        return (
            members_df.join(disable_broadcast(self.features), "row_id")
            .groupBy("cluster_id")
            .agg(centre.alias("centre"))
        )

    def assign(self, films: DataFrame, clustering: str = KMEANS.name) -> DataFrame:
        """Add the nearest centroid's ``cluster_id`` and ``distance`` to each film without refitting.

        ``films`` must have typed columns and a ``cast_count``, and may be a streaming DataFrame. Films
        that are not eligible for clustering get nulls.
        """
        centres = collect_bounded(self.centres(clustering), _MAX_CENTRES).to_pylist()
        if not centres:
            raise ValueError(f"there are no clusters in {clustering!r}")

        def build_distance_struct(cluster_id: int, centre: list[float]) -> Column:
            squared_diffs = F.zip_with(
                "vector", F.lit(centre), lambda x, y: (x - y) ** 2
            )
            distance = F.sqrt(
                F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
            )
            return F.struct(
                distance.alias("distance"),
                F.lit(cluster_id).cast("bigint").alias("cluster_id"),
            )

        nearest = F.when(
            can_cluster(),
            F.array_min(F.array(*[build_distance_struct(**row) for row in centres])),
        )
        vectors_df = with_features(films, CLUSTER_FEATURES).withColumn(
            "vector", F.array(*self.scaler.scaled())
        )
        return (
            vectors_df.withColumn("nearest", nearest)
            .select("*", "nearest.*")
            .drop("vector", "nearest")
        )

    def write(self, path: str) -> None:
        """Write the scaler, features, labels, metrics and k-means centroids to a new directory."""
        self.scaler.write(self.features.sparkSession, f"{path}/scaler")
        self.features.write.parquet(f"{path}/features")
        self.labels.write.partitionBy("clustering").parquet(f"{path}/labels")
        self.metrics.write.parquet(f"{path}/metrics")
        for name in self.names():
            if name.startswith(KMEANS.method):
                self.centres(name).write.parquet(f"{path}/centres/clustering={name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Clusterings:
        """Load clustering results saved by ``write``."""
        features_df, labels_df, metrics_df = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("features", "labels", "metrics")
        )
        scaler = Scaler.read(spark, f"{path}/scaler")
        return cls(
            features_df,
            scaler,
            labels_df.select("clustering", "row_id", "cluster_id"),
            metrics_df,
        )

    def _titles(self) -> DataFrame:
        return disable_broadcast(self.features.select("row_id", "title"))
