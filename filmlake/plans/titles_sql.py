"""DuckDB reference SQL for the title queries, using brute-force matching of every search against every title."""

from filmlake.plans.intake_sql import ROUTED_REQUESTS, WHITE_SPACE
from filmlake.sources.tables import FILM_TABLE

RESOLVED_REQUESTS = f"""
{ROUTED_REQUESTS},
matches AS (
    SELECT search_key, min(row_id) FILTER (lower(title) = search_key) AS exact_row, min(row_id) AS partial_row
    FROM (SELECT DISTINCT search_key FROM routed) JOIN {FILM_TABLE} ON contains(lower(title), search_key)
    GROUP BY search_key
),
resolved AS (
    SELECT request_id, route, wanted, routed.search_key, coalesce(exact_row, partial_row) AS row_id,
        CASE WHEN status <> 'accepted' THEN status WHEN partial_row IS NULL THEN 'not_found' ELSE 'ok' END AS status,
        CASE WHEN exact_row IS NOT NULL THEN 'exact' WHEN partial_row IS NOT NULL THEN 'partial' END AS matched
    FROM routed LEFT JOIN matches ON routed.search_key = matches.search_key AND status = 'accepted'
)"""

_SUGGESTIONS = f"""
suggestions AS (
    SELECT search_key, title, (row_number() OVER (PARTITION BY search_key ORDER BY min(row_id)))::INTEGER AS rank
    FROM (SELECT DISTINCT search_key FROM searches WHERE search_key <> '')
    JOIN {FILM_TABLE} ON contains(lower(title), search_key)
    GROUP BY search_key, title QUALIFY rank <= 10
)"""

RESOLVE_TITLES = f"""
WITH {RESOLVED_REQUESTS} SELECT request_id, coalesce(matched, status) AS status, row_id FROM resolved
"""

SUGGEST_TITLES = f"""
WITH searches AS (
    SELECT DISTINCT request_id, lower(regexp_replace(q, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS search_key
    FROM search_requests
), {_SUGGESTIONS}
SELECT request_id, rank, title FROM searches LEFT JOIN suggestions USING (search_key)
"""

UNANSWERED_REQUESTS = f"""
WITH {RESOLVED_REQUESTS}, searches AS (FROM resolved WHERE status <> 'ok'), {_SUGGESTIONS}
SELECT request_id, status, rank, title FROM searches LEFT JOIN suggestions USING (search_key)
"""
