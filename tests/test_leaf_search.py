"""Within a tile, each query fully scans only the leaves that contain a point within its search radius."""

import numpy as np
import pyarrow as pa

from filmlake.operators import neighbours
from tests import brute_force


def test_most_candidate_leaves_are_pruned_before_ranking(monkeypatch):
    points, queries = np.split(
        np.random.default_rng(7).normal(size=(8300, 12)) + 1000, [8192]
    )
    points_table = pa.table(
        {
            "id": range(len(points)),
            "vector": points.tolist(),
            "value": range(len(points)),
        }
    )
    queries_table = pa.table(
        {
            "id": range(len(queries)),
            "vector": queries.tolist(),
            "radius": [2.0] * len(queries),
        }
    )
    ranked_counts = []
    original_cheapest_cells = neighbours.cheapest_cells
    monkeypatch.setattr(
        neighbours,
        "cheapest_cells",
        lambda *args: ranked_counts.append(args[0].size)
        or original_cheapest_cells(*args),
    )
    actual = neighbours._search_tile(queries_table, points_table, 1).to_pydict()

    nearest_pairs = enumerate(
        brute_force.find_nearest_neighbours(queries, points, 1)[:, 0]
    )
    expected = [
        (query_id, point_id)
        for query_id, point_id in nearest_pairs
        if np.linalg.norm(queries[query_id] - points[point_id]) <= 2
    ]
    assert sorted(zip(actual["id"], actual["neighbour_id"])) == expected != []
    assert sum(ranked_counts) < 0.15 * len(points) * len(queries)
