"""Ward merging within a tile avoids an all-pairs comparison of its clusters."""

import numpy as np
import pyarrow as pa

from filmlake.operators import ward


def test_large_tile_prunes_most_pairs_without_changing_merges(monkeypatch):
    points = np.random.default_rng(5).normal(size=(4000, 3))
    pair_counts = []
    original_squared_distances = ward.squared_distances
    ids = np.arange(len(points))
    tile = pa.table(
        {
            "id": ids,
            "vector": points.tolist(),
            "weight": 1 + ids % 3,
            "partner": ids,
            "cost": ids + np.inf,
        }
    )

    def spy_squared_distances(left, right):
        pair_counts.append(len(left) * len(right))
        return original_squared_distances(left, right)

    monkeypatch.setattr(ward, "squared_distances", spy_squared_distances)
    merges = ward._merge_tile(tile)
    assert sum(pair_counts) < len(points) ** 2 / 2
    monkeypatch.setattr(ward, "_SEEKERS_WORTH_A_TREE", len(points))
    assert merges == ward._merge_tile(tile)
