"""Spatial searches prune cells whose points are all out of range, even when the cell boundary is in range."""

import numpy as np
import pytest

from filmlake.operators.cells import SpatialPartitioner
from filmlake.operators.dbscan import dbscan
from filmlake.operators.neighbours import NeighbourIndex
from tests import brute_force
from tests.support import collect_sorted_tuples
from tests.test_spatial import compute_cluster_labels, make_points_table


@pytest.fixture
def visits(spark, monkeypatch):
    visit_counts = []
    original_visit = SpatialPartitioner.visit

    def spy_visit(*args, **kwargs):
        visits_df = original_visit(*args, **kwargs)
        if visits_df.sparkSession is spark:
            visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(SpatialPartitioner, "visit", spy_visit)
    return visit_counts


def make_diagonal_points():
    """Return points spaced 4 units apart along the diagonal of a 16-dimensional space."""
    return np.arange(400.0)[:, None] * np.ones(16)


def test_nearest_neighbour_search_prunes_distant_cells(spark, visits):
    points = make_diagonal_points()
    queries = make_diagonal_points() + 0.25
    neighbours_df = NeighbourIndex(
        make_points_table(spark, points), 5, cell_rows=25
    ).search(make_points_table(spark, queries))
    neighbour_ids = [
        neighbour_id
        for _, _, neighbour_id in collect_sorted_tuples(
            neighbours_df, "id", "rank", "neighbour_id"
        )
    ]
    assert (
        neighbour_ids
        == brute_force.find_nearest_neighbours(queries, points, 5).ravel().tolist()
    )
    assert visits[0] < 1.3 * len(queries)


def test_dbscan_prunes_distant_cells(spark, visits):
    points = make_diagonal_points()
    labels = compute_cluster_labels(
        spark, points, dbscan, eps=9.0, min_samples=6, cell_rows=25
    )
    assert labels.tolist() == brute_force.dbscan(points, 9.0, 6).tolist()
    assert visits[0] < 1.3 * len(points)
