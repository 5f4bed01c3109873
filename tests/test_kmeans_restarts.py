"""K-means restarts share passes over the data and produce the same result as independent fits."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from filmlake.operators.bounded import repartition_for_fitting
from filmlake.operators.kmeans import kmeans
from tests.support import collect_sorted_tuples
from tests.test_spatial import blobs, deduplicate_points


@pytest.mark.parametrize("max_iter, offset", [(300, 0), (2, 1e8)])
def test_shared_passes_match_best_independent_fit(spark, monkeypatch, max_iter, offset):
    points_df, _ = deduplicate_points(spark, blobs(300) + offset)
    features_df = points_df.withColumn("features", array_to_vector("vector"))
    repartitioned_df = repartition_for_fitting(features_df, "id", points_df.count())
    reference_kmeans = KMeans(
        k=4,
        initMode="random",
        maxIter=max_iter,
        tol=0.005,
        weightCol="weight",
        solver="row",
    )
    best_model = min(
        (reference_kmeans.setSeed(seed).fit(repartitioned_df) for seed in range(3)),
        key=lambda model: model.summary.trainingCost,
    )
    ids, labels = zip(
        *collect_sorted_tuples(best_model.transform(features_df), "id", "prediction")
    )
    expected = list(zip(ids, map(list(dict.fromkeys(labels)).index, labels)))
    mllib_iteration_counts = []
    original_fit = KMeans.fit

    def spy_fit(estimator, df):
        model = original_fit(estimator, df)
        if df.sparkSession is spark:
            mllib_iteration_counts.append(model.summary.numIter)
        return model

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    assert (
        collect_sorted_tuples(
            kmeans(points_df, n_clusters=4, restarts=3, max_iter=max_iter)
        )
        == expected
    )
    assert sum(mllib_iteration_counts) == 0
