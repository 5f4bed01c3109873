"""DuckDB reference SQL for the recommender, using brute-force pairwise text similarity."""

from filmlake.plans.catalogue_sql import FILMS
from filmlake.plans.titles_sql import RESOLVED_REQUESTS

_TFIDF = rf"""
{FILMS},
numbered AS (SELECT *, row_number() OVER (ORDER BY row_id, keyword_row_id) AS text_no FROM texts),
counts AS (
    SELECT text_no, term, count(*) AS times
    FROM (SELECT text_no, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}')) AS term FROM numbered)
    WHERE term NOT IN (FROM stop_words) GROUP BY ALL
),
vocabulary AS (
    SELECT term, sum(times)::BIGINT AS occurrences, count(*) AS documents,
        ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term HAVING count(*) <= 0.95 * (SELECT count(*) FROM texts)
    ORDER BY occurrences DESC, term LIMIT 5000
),
weights AS (
    SELECT text_no, term, times * idf / sqrt(sum((times * idf) ^ 2) OVER (PARTITION BY text_no)) AS weight
    FROM counts JOIN vocabulary USING (term)
),
firsts AS (SELECT row_id AS asked, min(text_no) AS text_no, count(*) AS own_texts FROM numbered GROUP BY row_id),
products AS (
    SELECT asked, other.text_no, one.weight * other.weight AS product
    FROM firsts JOIN weights AS one USING (text_no) JOIN weights AS other USING (term)
    UNION ALL SELECT asked, unnest(range(1, 51 + own_texts)), 0 FROM firsts
),
scores AS (SELECT asked, text_no, round(sum(product), 9) AS similarity_score FROM products GROUP BY ALL),
ranked AS (
    SELECT asked AS row_id, numbered.row_id AS similar_row_id, similarity_score,
        (row_number() OVER (PARTITION BY asked ORDER BY similarity_score DESC, text_no))::INTEGER AS rank
    FROM scores JOIN numbered USING (text_no) WHERE asked <> numbered.row_id QUALIFY rank <= 50
)"""

TFIDF_VOCABULARY = f"""
WITH {_TFIDF} SELECT (row_number() OVER (ORDER BY documents, term) - 1)::INTEGER AS term_id, * FROM vocabulary
"""

TFIDF_WEIGHTS = f"""
WITH {_TFIDF} SELECT row_id, keyword_row_id, term, weight FROM weights JOIN numbered USING (text_no)
"""

SIMILAR_FILMS = f"WITH {_TFIDF} SELECT row_id, rank, similar_row_id, similarity_score FROM ranked WHERE rank <= 10"

RECOMMEND_FILMS = f"""
WITH {_TFIDF}, {RESOLVED_REQUESTS},
lists AS (
    SELECT ranked.row_id AS asked_row_id, rank, similar_row_id AS row_id, coalesce(title, '') AS title,
        coalesce(release_date[:4], '') AS release_year, coalesce(vote_average, 0) AS vote_average,
        coalesce(popularity, 0) AS popularity, genres, overview, similarity_score
    FROM ranked JOIN cards ON cards.row_id = similar_row_id
)
SELECT request_id, coalesce(matched, status) AS status, resolved.row_id AS asked_row_id, lists.* EXCLUDE (asked_row_id)
FROM resolved LEFT JOIN lists ON resolved.row_id = lists.asked_row_id AND rank <= wanted
WHERE route = 'recommendations'
"""
