"""Large batches of cosine queries are scored against full vectors and match brute-force results."""

from dataclasses import replace

import numpy as np
import pytest

from filmlake.operators import cosine
from filmlake.operators.bounded import create_local_df
from filmlake.operators.cosine import CosineIndex
from tests.support import collect_sorted_tuples

SIZE, TERMS = 1200, 400


def varied():
    """Generate vectors of varying sparsity over rare and common terms; some are duplicates and some share no terms."""
    rng = np.random.default_rng(0)
    matrix = rng.poisson(
        rng.exponential(2, (SIZE, 1)) / np.arange(TERMS, 0, -1)
    ) * rng.uniform(1, 3, TERMS)
    matrix[::9], matrix[:, :5], matrix[100:105] = matrix[1], 0, np.eye(5, TERMS)
    return matrix


def nearly_equal():
    matrix = np.zeros((SIZE, TERMS))
    matrix[:, -20:], matrix[np.arange(SIZE), np.arange(SIZE) % 300] = (
        1,
        1 + np.arange(SIZE) % 7 / 100,
    )
    return matrix


def make_unit_vectors(spark, matrix):
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-9)
    rows = [
        (vector_id, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for vector_id, row in enumerate(matrix)
    ]
    return matrix, create_local_df(
        spark, rows, "id bigint, term_ids array<int>, weights array<double>"
    )


def assert_matches_brute_force(index, matrix, vectors):
    matches_df = index.search(
        vectors.selectExpr("*", "int(1 + id % 12) AS k", "id + id % 5 AS last_skipped")
    )
    scores = (matrix @ matrix.T).round(9)
    for query_id in range(SIZE):
        scores[query_id, query_id : query_id + query_id % 5 + 1] = 0
    assert collect_sorted_tuples(matches_df, "id", "rank", "match_id", "score") == [
        (query_id, rank, match_id, pytest.approx(scores[query_id, match_id], abs=2e-9))
        for query_id in range(SIZE)
        for rank, match_id in enumerate(
            np.argsort(-scores[query_id], kind="stable")[: 1 + query_id % 12], start=1
        )
        if scores[query_id, match_id] > 0
    ]


@pytest.mark.parametrize(
    "make, tile_rows", [(varied, 150), (varied, 10_000), (nearly_equal, 300)]
)
def test_large_batch_searches_stored_index_without_postings(
    spark, tmp_path, make, tile_rows
):
    matrix, vectors = make_unit_vectors(spark, make())
    CosineIndex.build(vectors, 12, tile_rows, most_skipped=5).write(str(tmp_path))
    index = replace(
        CosineIndex.read(spark, str(tmp_path)), postings=None, champions=None
    )
    assert_matches_brute_force(index, matrix, vectors)


@pytest.mark.parametrize("make", [varied, nearly_equal])
def test_search_falls_back_to_postings_for_too_many_pairs(spark, monkeypatch, make):
    monkeypatch.setattr(cosine, "_PAIRS_WORTH_A_ROW", 10)
    monkeypatch.setattr(cosine, "sweep", None)
    matrix, vectors = make_unit_vectors(spark, make())
    assert_matches_brute_force(
        CosineIndex.build(vectors, 12, 300, most_skipped=5), matrix, vectors
    )
