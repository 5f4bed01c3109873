"""Euclidean silhouette scores for multiple clusterings of the same points share distance computations."""

import numpy as np
import pytest

from filmlake.operators import silhouette
from tests import brute_force
from tests.test_spatial import blobs, deduplicate_points


@pytest.mark.parametrize("n_clusters, passes", [(5, 1), (100, 2)])
def test_clusterings_with_few_clusters_are_scored_in_one_pass(
    spark, monkeypatch, n_clusters, passes
):
    points = blobs(600)
    labels = brute_force.find_nearest_neighbours(
        points, np.unique(points, axis=0)[-n_clusters:], 1
    )[:, 0]
    points_df, point_ids = deduplicate_points(spark, points, labels)
    sessions, original_probed = [], silhouette._probed

    def spy_probed(df, *args):
        sessions.append(df.sparkSession)
        return original_probed(df, *args)

    monkeypatch.setattr(silhouette, "_probed", spy_probed)
    actual = silhouette.euclidean_silhouettes(
        points_df.selectExpr("*", "id % 3 AS dealt"), ["cluster_id", "dealt"]
    )
    assert actual == [
        (pytest.approx(brute_force.silhouette(points, cluster_ids), abs=1e-6), 0)
        for cluster_ids in (labels, point_ids % 3)
    ]
    assert sessions.count(spark) == passes
