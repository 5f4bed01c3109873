"""Per-film tables are never collected to the driver for a broadcast, regardless of Spark's size estimate."""

import re

import numpy as np

from filmlake.films.catalogue import NUMERIC_COLUMNS
from filmlake.models.clustering import DBSCAN, HIERARCHICAL, Clusterings
from filmlake.operators.bounded import create_local_df
from filmlake.storage import materialize
from tests.support import plan_of


def test_clustering_does_not_broadcast_per_film_tables(spark, monkeypatch):
    columns = [*NUMERIC_COLUMNS, "cast_count"]
    feature_rows = np.random.default_rng(0).uniform(1, 9, (200, len(columns))).tolist()
    schema = ", ".join(
        ["row_id bigint", "title string", *(f"{name} double" for name in columns)]
    )
    films_df = materialize(
        create_local_df(
            spark, [(i, f"t{i}", *row) for i, row in enumerate(feature_rows)], schema
        ),
        "facts",
    )

    plans, original_checkpoint = [], type(films_df).checkpoint

    def spy_checkpoint(df):
        if df.sparkSession is spark:
            plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(films_df), "checkpoint", spy_checkpoint)
    fitted = Clusterings.fit(films_df, [HIERARCHICAL, DBSCAN], with_silhouette=False)
    plans += map(
        plan_of,
        [
            fitted.members(),
            fitted.centres("dbscan"),
            fitted.films_of("hierarchical", 0),
        ],
    )
    assert (
        re.findall(
            r"BroadcastHashJoin \[(row_id|id|neighbour_id|digest|fragment)#",
            "".join(plans),
        )
        == []
    )
    assert fitted.labels.count() == 2 * len(feature_rows)
