"""DuckDB reference SQL for the feature queries."""

from filmlake.plans.catalogue_sql import FILMS, typed_records_sql


def hash_fraction_sql(seed: int) -> str:
    """Build SQL that hashes ``row_id`` to a value in [0, 1) for the train/test split."""
    return f"(('0x' || md5(row_id || ':{seed}')[:8])::BIGINT / 4294967296)"


def _log1p_sql(column: str) -> str:
    return f"ln(CASE WHEN {column} > -1 THEN 1 + {column} ELSE 1 END) AS log_{column}"


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_IMPUTED_COLUMNS = """* REPLACE (
    coalesce(vote_average, 0) AS vote_average, coalesce(vote_count, 0) AS vote_count, coalesce(runtime, 0) AS runtime,
    coalesce(popularity, 0) AS popularity, coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue,
    cast_count::DOUBLE AS cast_count
)"""

_ENCODED_COLUMNS = """(dense_rank() OVER (ORDER BY coalesce(main_genre, 'unknown')) - 1)::DOUBLE AS main_genre_encoded,
    (dense_rank() OVER (ORDER BY original_language) - 1)::DOUBLE AS original_language_encoded"""

FEATURES = f"""
{FILMS},
revenue_features AS (
    SELECT row_id, budget, vote_average, vote_count, runtime, popularity, cast_count,
        {_log1p_sql("budget")}, {_log1p_sql("vote_count")}, {_ratio("budget", "runtime")} AS budget_per_runtime,
        {_ENCODED_COLUMNS}, revenue AS label
    FROM (SELECT {_IMPUTED_COLUMNS} FROM facts) WHERE revenue > 0 AND budget > 0
),
success_features AS (
    SELECT row_id, vote_average, vote_count, runtime, popularity, cast_count, budget,
        {_log1p_sql("vote_count")}, {_log1p_sql("popularity")}, {_log1p_sql("budget")},
        {_ratio("vote_count", "cast_count")} AS vote_per_cast, {_ratio("budget", "runtime")} AS budget_per_runtime,
        {_ENCODED_COLUMNS}, label
    FROM (SELECT {_IMPUTED_COLUMNS} FROM rated)
),
clustering_features AS (
    SELECT row_id, vote_average, vote_count, runtime, popularity, budget, revenue,
        {_log1p_sql("vote_count")}, {_log1p_sql("popularity")}, {_log1p_sql("budget")}, {_log1p_sql("revenue")},
        cast_count, {_log1p_sql("cast_count")}, {_ratio("vote_count", "cast_count")} AS vote_per_cast,
        {_ratio("revenue", "budget")} AS revenue_per_budget, {_ratio("budget", "runtime")} AS budget_per_runtime,
        revenue - budget AS profit, {_ratio("revenue - budget", "budget")} AS roi
    FROM (SELECT {_IMPUTED_COLUMNS} FROM rated) WHERE runtime > 0
),
codes AS (
    SELECT category, value, row_number() OVER (PARTITION BY category ORDER BY value) - 1 AS code
    FROM (
        SELECT 'main_genre' AS category, coalesce(main_genre, 'unknown') AS value FROM rated
        UNION SELECT 'original_language', original_language FROM rated
    )
)"""


def build_standardize_query(
    source: str, fit_condition: str, passthrough_columns: str
) -> str:
    """Build a query that standardises every column of ``source`` except ``passthrough_columns``.

    The mean and standard deviation are computed from the rows matching ``fit_condition``.
    """
    features = f"COLUMNS(* EXCLUDE ({passthrough_columns}))"
    return f"""SELECT {passthrough_columns}, ({features} - avg({features}) FILTER ({fit_condition}) OVER ())
        / coalesce(nullif(stddev_pop({features}) FILTER ({fit_condition}) OVER (), 0), 1) FROM {source}"""


REVENUE_FEATURES = f"WITH {FEATURES} FROM revenue_features"

SUCCESS_FEATURES = f"WITH {FEATURES} FROM success_features"

CLUSTERING_FEATURES = f"WITH {FEATURES} FROM clustering_features"

STANDARDIZED_FEATURES = f"WITH {FEATURES} {build_standardize_query('clustering_features', 'true', 'row_id')}"

FEATURE_SUMMARY = f"""
WITH {FEATURES}
SELECT feature, count(*) AS size, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
    quantile_cont(value, 0.25) AS lower_quartile, median(value) AS median, quantile_cont(value, 0.75) AS upper_quartile
FROM (UNPIVOT clustering_features ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE value)
GROUP BY feature
"""

CATEGORY_CODES = f"WITH {FEATURES} FROM codes"

ENCODE_UPDATES = f"""
WITH {FEATURES},
genres AS (SELECT value AS main_genre, code FROM codes WHERE category = 'main_genre'),
languages AS (SELECT value AS original_language, code FROM codes WHERE category = 'original_language')
SELECT DISTINCT update_id, main_genre, original_language,
    coalesce(genres.code, (SELECT code FROM genres WHERE main_genre = 'Unknown')) AS main_genre_encoded,
    coalesce(languages.code, (SELECT code FROM languages WHERE original_language = 'en')) AS original_language_encoded
FROM ({typed_records_sql("movie_updates", "update_id")})
LEFT JOIN genres USING (main_genre) LEFT JOIN languages USING (original_language)
"""

HOLDOUT_SPLIT = f"""
WITH {FILMS}
SELECT row_id,
    if(row_number() OVER (ORDER BY {hash_fraction_sql(42)}, row_id) <= ceil(0.2::DOUBLE * count(*) OVER ()), 'test', 'train')
        AS exact_split,
    if({hash_fraction_sql(42)} < 0.2, 'test', 'train') AS split
FROM rated
"""

CLASS_WEIGHTS = f"""
WITH {FILMS}
SELECT label, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight, count(*) AS films
FROM rated WHERE {hash_fraction_sql(0)} >= 0.2 GROUP BY label
"""
