"""DuckDB reference SQL for the ingestion queries."""

from filmlake.sources.tables import FILM_TABLE

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

ROUTED_REQUESTS = rf"""
keyed AS (
    SELECT DISTINCT *,
        lower(regexp_replace(coalesce(movie_title, ''), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS search_key,
        CASE
            WHEN route = 'recommendations' THEN 'tfidf'
            WHEN route = 'predict-revenue' AND model_type = 'tree' THEN 'revenue_tree'
            WHEN route = 'predict-revenue' THEN 'revenue_boosting'
            WHEN route <> 'classify-movie' THEN NULL
            WHEN model_type = 'tree' THEN 'decision_tree'
            WHEN model_type = 'ensemble' AND ensemble_model <> 'random_forest' THEN 'gradient_boosting'
            WHEN model_type = 'ensemble' THEN 'random_forest'
            WHEN model = 'logistic' THEN 'logistic'
            ELSE 'knn'
        END AS model_used
    FROM title_requests
),
routed AS (
    SELECT request_id, route, search_key, model_used, coalesce(n_recommendations, 10) AS wanted,
        CASE
            WHEN model_used IS NULL THEN 'unknown_route'
            WHEN search_key = '' THEN 'blank'
            WHEN route = 'recommendations' AND n_recommendations NOT BETWEEN 1 AND 50 THEN 'bad_count'
            ELSE 'accepted'
        END AS status
    FROM keyed
)"""

ROUTE_REQUESTS = (
    f"WITH {ROUTED_REQUESTS} SELECT request_id, model_used, status FROM routed"
)

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
        (SELECT array_to_string(names[:10], ',') FROM (SELECT list(column_name) AS names FROM (DESCRIBE {table})))
        AS first_columns
    FROM {table}""" for table in (FILM_TABLE, "movie_keywords", "movie_credits")
)
