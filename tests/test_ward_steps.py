"""Tests for shuffles between iterations of Ward clustering."""

import numpy as np

from filmlake.operators import cells
from filmlake.operators.ward import ward
from tests import brute_force
from tests.test_spatial import compute_cluster_labels


def test_ward_reuses_tile_assignments_across_iterations(spark, monkeypatch):
    place_calls = []
    original_place = cells.SpatialPartitioner.place

    def spy_place(partitioner, points):
        place_calls.append(points.sparkSession is spark)
        return original_place(partitioner, points)

    monkeypatch.setattr(cells.SpatialPartitioner, "place", spy_place)
    points = np.random.default_rng(4).normal(size=(600, 3))
    actual = compute_cluster_labels(
        spark, points, ward, n_clusters=150, top_clusters=250, cell_rows=40
    )
    assert actual.tolist() == brute_force.ward(points, 150).tolist()
    assert sum(place_calls) == 1
