"""Test the corpus queries on full datasets against DuckDB, Python references and the tokenizers library."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from filmlake.llm import queries, queries_sql
from filmlake.llm.tokenizing import resolve_tokenizer_path
from filmlake.operators.arrays import label_components
from filmlake.sources.tables import table_path
from tests.llm.corpora import has_same_rows, read_table_rows
from tests.llm.test_lm_scoring import assert_base_scores_match
from tests.llm.test_simhash import find_pairs_within_radius, reference_fingerprint
from tests.llm.test_tokens import reference_token_ids, pack_token_ids
from tests.support import precompute_concurrently

SQL_BY_QUERY = {
    queries.suffix_array_dedup: queries_sql.REPEATED_BYTES,
    queries.quality_rules: queries_sql.QUALITY_COUNTS,
    queries.benchmark_decontamination: queries_sql.BENCHMARK_HITS,
    queries.substring_dedup: queries_sql.REPEATED_WORDS,
}
QUERIES_WITHOUT_SQL = [
    queries.html_extraction,
    queries.lm_scoring,
    queries.token_id_output,
    queries.sharding,
    queries.simhash_near_dedup,
    queries.bpe_round_trip,
]


@pytest.fixture(scope="module")
def run(spark, each_dir):
    return precompute_concurrently(
        spark,
        lambda query: query(spark, each_dir).collect(),
        [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL],
    )


@pytest.fixture(scope="module")
def rows(each_dir):
    return sorted(read_table_rows(each_dir))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(run, each_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(each_dir, name)}'")
    expected = connection.sql(SQL_BY_QUERY[query])
    assert has_same_rows(
        [tuple(row[name] for name in expected.columns) for row in run(query)],
        expected.fetchall(),
    )


def test_quality_rules_agree_with_labels(run, each_dir):
    labels = dict(read_table_rows(each_dir, "labels", ("doc_id", "quality")))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in run(queries.quality_rules)
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    assert not any(row.kept and row.base_failed for row in run(queries.quality_rules))


def test_html_extraction_returns_article_text(run, each_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        each_dir, "pages", ("page_id", "url", "html")
    ):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert has_same_rows(map(tuple, run(queries.html_extraction)), expected)


def test_model_outperforms_unigram_baseline_on_held_out_documents(run, rows):
    assert_base_scores_match(run(queries.lm_scoring), rows)
    gains = [
        row.score - row.base_score for row in run(queries.lm_scoring) if row.held_out
    ]
    assert sum(gains) > 0 and np.mean(np.array(gains) > 0) > 0.8


def test_token_store_matches_reference_tokenizer(run, rows):
    encoded = [
        [*ids, queries.END_ID]
        for ids in reference_token_ids(
            queries.BYTE_TOKENIZER, [text for _, text in rows]
        )
    ]
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    expected = [
        (row[0], offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert has_same_rows(map(tuple, run(queries.token_id_output)), expected)


def test_shards_contain_each_document_exactly_once(run, rows):
    assignments = run(queries.sharding)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert has_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert sorted(16 * row.slot + row.shard for row in assignments) == list(
        range(len(rows))
    )


def test_near_duplicate_groups_match_brute_force(run, rows):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    component_roots = label_components(
        len(rows), *find_pairs_within_radius(fingerprints, 3)
    )
    expected = [
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, component_roots)
    ]
    assert has_same_rows(map(tuple, run(queries.simhash_near_dedup)), expected)


def test_bpe_digests_match_reference_tokenizer(run, rows):
    decode = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER)).decode
    expected = [
        (
            row[0],
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), decode(ids, False).encode())
            ),
        )
        for row, ids in zip(
            rows,
            reference_token_ids(queries.WORD_TOKENIZER, [text for _, text in rows]),
        )
    ]
    assert has_same_rows(map(tuple, run(queries.bpe_round_trip)), expected)
