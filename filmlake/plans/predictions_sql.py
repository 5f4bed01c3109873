"""DuckDB reference SQL for the k-NN classifier, the only model whose predictions can be expressed in SQL."""

from filmlake.films.features import SUCCESS_FEATURES
from filmlake.plans.features_sql import (
    FEATURES,
    hash_fraction_sql,
    build_standardize_query,
)

KNN_PREDICTIONS = f"""
WITH {FEATURES},
sides AS (SELECT *, {hash_fraction_sql(42)} >= 0.2 AS trains FROM success_features),
scaled AS ({build_standardize_query("sides", "trains", "row_id, label, trains")}),
points AS (SELECT row_id, label, trains, [{", ".join(SUCCESS_FEATURES)}] AS vector FROM scaled),
votes AS (
    SELECT row_id, label, (
        SELECT avg(label) FROM (
            SELECT label FROM points AS known WHERE trains
            ORDER BY list_distance(known.vector, asked.vector), row_id LIMIT 5
        )
    ) AS vote_share
    FROM points AS asked WHERE NOT trains
)
SELECT *, (vote_share > 0.5)::INTEGER AS prediction FROM votes
"""
