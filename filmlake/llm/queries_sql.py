"""DuckDB reference SQL for the corpus queries, limited to the columns that do not depend on a model.

For simplicity, each query enumerates every window of every document by brute force.
"""

import string

_WORD = r"'[^\x20\x09-\x0D]+'"
_BENCHMARK_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte,
        unnest([encode(digits)[2 * i + 1 : 2 * i + 100] FOR i IN range(n_bytes - 49)]) AS content
    FROM texts
),
judged AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM bytes
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged),
runs AS (SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id, n_bytes
"""

REPEATED_WORDS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
        unnest([array_to_string(words[i + 1 : i + 13], ' ') FOR i IN range(len(words) - 12)]) AS content
    FROM texts
),
judged AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats FROM placed
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS content FROM placed
),
repeated AS (FROM windows WHERE place >= 7 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS words_covered FROM repeated, range(8) AS steps(back) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(words_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_HITS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_BENCHMARK_WORD}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERED}, {_BENCHMARK_WORD}) AS words FROM benchmark),
wanted AS (
    SELECT item, unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS content
    FROM items WHERE len(words) > 0
),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM placed
),
found AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, next[:width] AS content FROM ahead, (SELECT DISTINCT len(content) AS width FROM wanted))
    JOIN wanted USING (content) WHERE len(content) = width
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item))) AS items
    FROM found GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
