"""JSON documents describing the stored models and clusterings, keyed by endpoint ``path``."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.models.clustering import DBSCAN, KMEANS, Clusterings, extract_method
from filmlake.models.library import CLUSTERINGS, RECOMMENDER
from filmlake.models.specs import REVENUE, SPECS, SUCCESS, Task, get_served_models
from filmlake.operators.bounded import create_local_df
from filmlake.serving.responses import json_object
from filmlake.sources.tables import FILM_TABLE

MODELS_INFO = "models-info"

# Maps each client-facing system name to its required models.
_SYSTEMS = {
    "recommendation_system": [RECOMMENDER],
    "clustering_system": [CLUSTERINGS],
    "revenue_predictor_gb": ["revenue_boosting"],
    "revenue_predictor_tree": ["revenue_tree"],
    "movie_classifier_lr_knn": ["logistic", "knn"],
    "movie_classifier_tree": ["decision_tree"],
    "ensemble_classifier": ["random_forest", "gradient_boosting"],
}


def build_models_document(
    spark: SparkSession, loaded_models: Collection[str]
) -> DataFrame:
    """Build the document reporting which systems and model types are available given ``loaded_models``."""

    def get_model_types(task: Task) -> list[str]:
        return list(
            dict.fromkeys(
                SPECS[name].model_type
                for name in get_served_models(task)
                if name in loaded_models
            )
        )

    document = {
        "models": {
            system: set(required) <= set(loaded_models)
            for system, required in _SYSTEMS.items()
        },
        "available_classification_models": get_model_types(SUCCESS),
        "available_revenue_models": get_model_types(REVENUE),
    }
    return create_local_df(
        spark, [(MODELS_INFO, json.dumps(document))], "path string, document string"
    )


def build_cluster_documents(clusterings: Clusterings) -> DataFrame:
    """Build one document per hierarchical and k-means cluster, with its size and first titles."""
    method = extract_method("clustering")
    fields = [
        "cluster_id",
        method.alias("method"),
        "size",
        F.col("titles").alias(FILM_TABLE),
    ]
    kmeans_document = json_object(
        *fields, _cluster_count().cast("int").alias("n_clusters")
    )
    path = F.concat_ws("/", F.lit("clustering"), method, _cluster_count(), "cluster_id")
    document = F.when(method == KMEANS.method, kmeans_document).otherwise(
        json_object(*fields)
    )
    return (
        clusterings.members()
        .filter(method != DBSCAN.method)
        .select(path.alias("path"), document.alias("document"))
    )


def build_overview_document(clusterings: Clusterings) -> DataFrame:
    """Build one document with each method's quality metrics and cluster sizes; k-means has one summary per k."""
    sizes = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("cluster_id", "size")))
    )
    distributions = (
        clusterings.distribution()
        .groupBy("clustering")
        .agg(sizes.alias("cluster_distribution"))
    )
    method = F.col("method")
    common_fields = ["n_clusters", "silhouette_score", "cluster_distribution"]
    summary = (
        F.when(
            method == KMEANS.method,
            _format_json_member(
                _cluster_count(), json_object(*common_fields, "inertia")
            ),
        )
        .when(
            method == DBSCAN.method,
            json_object(*common_fields, "eps", "min_samples", "n_noise"),
        )
        .otherwise(json_object(*common_fields))
    )
    method_summary = F.when(
        method == KMEANS.method, _collect_json_object(summary)
    ).otherwise(F.max(summary))
    return (
        clusterings.metrics.join(distributions, "clustering")
        .withColumn("method", extract_method("clustering"))
        .groupBy("method")
        .agg(method_summary.alias("summary"))
        .agg(
            F.lit("clustering-info").alias("path"),
            _collect_json_object(_format_json_member(method, F.col("summary"))).alias(
                "document"
            ),
        )
    )


def _cluster_count() -> Column:
    return F.get(F.split("clustering", "-"), 1)


def _format_json_member(name: Column, value: Column) -> Column:
    return F.format_string('"%s":%s', name, value)


def _collect_json_object(members: Column) -> Column:
    return F.format_string(
        "{%s}", F.array_join(F.sort_array(F.collect_list(members)), ",")
    )
