"""DuckDB reference SQL for the catalogue queries."""

from filmlake.sources.tables import FILM_TABLE


def _parse_number_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END AS {column}"""


def _parse_list_sql(column: str) -> str:
    """Build SQL that parses a Python list literal by converting it to JSON token by token."""
    as_json = rf"""array_to_string([
        CASE
            WHEN token = 'None' THEN 'null'
            WHEN token IN ('True', 'False') THEN lower(token)
            WHEN regexp_full_match(token, '[A-Za-z]+') THEN '?'
            WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '"' || replace(replace(replace(replace(replace(
                token[2:-2], '\\', '\' || 'u005c'), '\x', '\' || 'u00'), '\''', ''''), '\"', '"'), '"', '\"') || '"'
            ELSE token
        END
        FOR token IN regexp_extract_all({column}, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|[A-Za-z]+|.')
    ], '')"""
    return f"coalesce(json_extract(try_cast({as_json} AS JSON), '$[*]'), [])"


def _join_names_sql(elements: str) -> str:
    return f"""CASE WHEN list_bool_and([json_type(element) = 'OBJECT' FOR element IN {elements}])
        THEN array_to_string([element ->> 'name' FOR element IN {elements} IF (element ->> 'name') <> ''], ' ')
        ELSE '' END"""


def _escape_html_sql(text: str) -> str:
    return f"""replace(replace(replace(replace(replace(coalesce({text}, ''),
        '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#039;')"""


FILM_ID = (
    r"CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN try_cast(id AS BIGINT) END"
)


def typed_records_sql(table: str, key: str) -> str:
    """Build a query that selects typed records from the film table or ``movie_updates``."""
    return f"""
    SELECT {key}, {FILM_ID} AS film_id, title, overview, release_date, {_join_names_sql("listed")} AS genres,
        CASE WHEN json_exists(listed[1], '$.name') THEN listed[1] ->> 'name' ELSE 'Unknown' END AS main_genre,
        {_parse_number_sql("vote_average")}, {_parse_number_sql("vote_count")}, {_parse_number_sql("popularity")},
        {_parse_number_sql("runtime")}, {_parse_number_sql("budget")}, {_parse_number_sql("revenue")},
        coalesce(original_language, 'en') AS original_language
    FROM (SELECT *, {_parse_list_sql("genres")} AS listed FROM {table})"""


FILMS = f"""
films AS ({typed_records_sql(FILM_TABLE, "row_id")}),
casts AS (
    SELECT {FILM_ID} AS film_id, arg_min(len({_parse_list_sql("cast_list")}), row_id) AS cast_size
    FROM movie_credits GROUP BY ALL
),
facts AS (SELECT films.*, coalesce(cast_size, 0)::INTEGER AS cast_count FROM films LEFT JOIN casts USING (film_id)),
rated AS (
    SELECT *, (vote_average >= 6.5 AND vote_count >= median(vote_count) OVER ())::INTEGER AS label
    FROM facts WHERE vote_count > 0 AND vote_average > 0 AND popularity > 0
),
keyword_texts AS (
    SELECT film_id, row_id AS keyword_row_id, {_join_names_sql("listed")} AS keyword_text
    FROM (SELECT row_id, {FILM_ID} AS film_id, {_parse_list_sql("keywords")} AS listed FROM movie_keywords)
),
texts AS (
    SELECT row_id, keyword_row_id, concat(genres, ' ', overview, ' ', keyword_text) AS text
    FROM films LEFT JOIN keyword_texts USING (film_id)
),
cards AS (
    SELECT * REPLACE (
        CASE WHEN length(overview) > 200 THEN overview[:200] || '...' ELSE coalesce(overview, '') END AS overview
    ) FROM films
)"""

CLEAN_FILMS = f"""
WITH {FILMS}
SELECT row_id, film_id, title, genres, main_genre, coalesce(release_date[:4], 'N/A') AS release_year,
    vote_average, vote_count, popularity, runtime, budget, revenue, original_language
FROM films
"""

FILM_DISPLAY_CARDS = f"""
WITH {FILMS}
SELECT row_id, {_escape_html_sql("title")} AS title,
    {_escape_html_sql("array_to_string(regexp_extract_all(genres, '[^ ]+')[:3], ', ')")} AS tags,
    {_escape_html_sql("overview")} AS overview,
    format('{{:,}}', floor(coalesce(budget, 0) + 0.5)::BIGINT) AS budget,
    format('{{:,}}', floor(coalesce(revenue, 0) + 0.5)::BIGINT) AS revenue,
    format('{{:,}}', floor(coalesce(vote_count, 0) + 0.5)::BIGINT) AS vote_count
FROM cards
"""

FILM_TEXTS = f"WITH {FILMS} FROM texts"

CAST_COUNTS = f"WITH {FILMS} SELECT row_id, film_id, cast_count FROM facts"

TRAINING_COVERAGE = f"""
WITH {FILMS},
counted AS (
    SELECT 'revenue' AS task, count(*) AS films, count(*) FILTER (cast_count > 0) AS films_with_cast
    FROM facts WHERE revenue > 0 AND budget > 0
    UNION ALL SELECT 'success', count(*), count(*) FILTER (cast_count > 0) FROM rated
    UNION ALL SELECT 'clustering', count(*), count(*) FILTER (cast_count > 0) FROM rated WHERE runtime > 0
)
SELECT *, coalesce(films_with_cast / nullif(films, 0), 0) AS share_with_cast FROM counted
"""

SUCCESS_LABELS = f"WITH {FILMS} SELECT row_id, vote_average, vote_count, label AS is_successful FROM rated"

SUCCESS_BY_GENRE = f"""
WITH {FILMS}
SELECT main_genre, grouping(main_genre) = 1 AS is_total, count(*) FILTER (label = 1) AS successful,
    count(*) FILTER (label = 0) AS unsuccessful, avg(label) AS success_share
FROM rated GROUP BY ROLLUP (main_genre)
"""

CURRENT_CATALOGUE = f"""
WITH records AS (SELECT *, {FILM_ID} AS film_id FROM {FILM_TABLE}),
versions AS (SELECT *, {FILM_ID} AS film_id FROM movie_updates),
latest AS (
    SELECT *, min(update_id) OVER film AS first_update FROM versions
    WINDOW film AS (PARTITION BY film_id, CASE WHEN film_id IS NULL THEN update_id END)
    QUALIFY row_number() OVER (film ORDER BY updated_at DESC, update_id DESC) = 1
),
combined AS (
    SELECT * FROM records ANTI JOIN latest USING (film_id)
    UNION ALL BY NAME
    SELECT row_id, latest.* FROM records JOIN latest USING (film_id)
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(row_id), -1) FROM {FILM_TABLE}) + row_number() OVER (ORDER BY first_update) AS row_id, *
    FROM latest ANTI JOIN records USING (film_id)
)
SELECT row_id, id, title, genres, overview, release_date, vote_average, vote_count, popularity, runtime, budget,
    revenue, original_language, update_id
FROM combined
"""
