"""Tests for substring search, TF-IDF and cosine search against Python reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from filmlake.models.recommender import Recommender
from filmlake.operators import cosine
from filmlake.operators.bounded import create_local_df
from filmlake.operators.cosine import CosineIndex
from filmlake.operators.substring import AnchorIndex, find_texts_containing
from filmlake.operators.tfidf import fit_vocabulary, vectorize
from filmlake.session import session_setting
from filmlake.storage import checkpoint
from tests.support import plan_of, collect_sorted_tuples


def make_text_table(spark, texts):
    return create_local_df(spark, enumerate(texts), "id bigint, text string")


def stop_words(spark):
    return create_local_df(spark, [("the",)], "word string")


def made_up_texts():
    """Generate texts with skewed word frequencies; a third are duplicates and some have no vocabulary terms."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    texts = [
        " ".join(["lead", "the", *rng.choices(words, weights, k=rng.randrange(1, 14))])
        for _ in range(400)
    ]
    texts += ["lead w0 w7 w7 w50"] * 200 + [None, "", "the lead", " ".join(words)]
    return rng.sample(texts, len(texts))


def nearly_equal_texts():
    """Append two random words to each non-empty text from `made_up_texts` to create near-duplicates."""
    rng = random.Random(6)
    return [
        text and f"{text} w{rng.randrange(400)} w{rng.randrange(3)}"
        for text in made_up_texts()
    ]


def reference_search(needles, texts, k):
    return [
        (needle, rank, text_id)
        for needle in sorted(needles)
        for rank, text_id in enumerate(
            [i for i, text in enumerate(texts) if needle in (text or "")][:k], start=1
        )
    ]


def reference_tfidf(texts, max_terms):
    term_counts = [
        Counter(word for word in (text or "").split() if word != "the")
        for text in texts
    ]
    corpus_freq = sum(term_counts, Counter())
    doc_freq = Counter(word for counts in term_counts for word in counts)
    candidates = [word for word in corpus_freq if doc_freq[word] <= 0.95 * len(texts)]
    words = sorted(candidates, key=lambda word: (-corpus_freq[word], word))[:max_terms]
    idf = (
        np.log((1 + len(texts)) / (1 + np.array([doc_freq[word] for word in words])))
        + 1
    )
    matrix = (
        np.array([[counts[word] for word in words] for counts in term_counts]) * idf
    )
    return words, matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
    )


@pytest.mark.parametrize("k", [1, 3])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_substring_search(spark, many_partitions, broadcast_bytes, k):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab é🎬%_", k=rng.randrange(14))) for _ in range(400)
    ] + [None, "x" * 900 + "tail"]
    needles = {
        text[start:end]
        for text in texts[:400]
        for start, end in [sorted(rng.sample(range(14), 2))]
    }
    needles = (needles | {"%", "a.b", "zz", "xtail", "x" * 900 + "t", "x" * 1600}) - {
        ""
    }
    needles_df = create_local_df(spark, zip(needles), "needle string")
    matches_df = find_texts_containing(
        needles_df, make_text_table(spark, texts), k, broadcast_bytes
    )
    assert collect_sorted_tuples(matches_df) == reference_search(needles, texts, k)
    assert "NestedLoop" not in plan_of(matches_df) and "Cartesian" not in plan_of(
        matches_df
    )


def test_anchor_index_prunes_texts_for_small_batch_without_changing_results(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = [f"the {''.join(rng.choices('abcdé🎬%', k=8))}" for _ in range(600)] + [
        None,
        "",
        "zq",
        "x" * 900 + "tail",
    ]
    texts_df = make_text_table(spark, texts)
    AnchorIndex.write(texts_df, 3, str(tmp_path / "anchors"))
    index = AnchorIndex.read(spark, str(tmp_path / "anchors"))

    needles = {
        "t",
        "é🎬",
        "the",
        "zq",
        "none",
        texts[300],
        texts[599][2:9],
        texts[400][-4:],
        "xtail",
        "x" * 100 + "t",
    }
    needles_df = create_local_df(spark, zip(needles), "needle string")
    candidates_df = index.narrow(texts_df, needles_df)
    assert candidates_df.count() < 30
    assert collect_sorted_tuples(
        find_texts_containing(needles_df, candidates_df, 3)
    ) == reference_search(needles, texts, 3)
    assert (
        index.narrow(texts_df, needles_df, few_needles=9) is texts_df
        and index.narrow(texts_df, needles_df.limit(0)).isEmpty()
    )


def test_long_text_is_fully_searched_across_chunk_boundaries(spark):
    text = "".join(random.Random(2).choices("abcdé", k=100_000))
    needles = {text[start : start + 30] for start in (0, 227, 255, 256, 50_000, 99_970)}
    needles_df = create_local_df(spark, zip([*needles, "z"]), "needle string")
    assert collect_sorted_tuples(
        find_texts_containing(needles_df, make_text_table(spark, [text]), 1), "needle"
    ) == sorted(zip(needles))


@pytest.mark.parametrize("k, cut", [(1, "partial_min"), (3, "WindowGroupLimit")])
def test_frequent_substrings_are_limited_before_shuffle_join(
    spark, many_partitions, k, cut
):
    needles_df = create_local_df(spark, [("a",), ("abcd",)], "needle string")
    plan = plan_of(
        find_texts_containing(
            needles_df, make_text_table(spark, ["abcde"]), k, broadcast_bytes=0
        )
    )
    assert plan.index("SortMergeJoin [needle") < plan.index(cut)


def test_tfidf_weights(spark):
    texts = made_up_texts()
    words, expected = reference_tfidf(texts, 300)
    vocabulary = fit_vocabulary(
        make_text_table(spark, texts), stop_words(spark), max_terms=300
    )
    columns = [
        words.index(term)
        for _, term in collect_sorted_tuples(vocabulary, "term_id", "term")
    ]
    actual = np.zeros_like(expected)
    for text_id, term_ids, weights in vectorize(
        make_text_table(spark, texts), vocabulary
    ).collect():
        actual[text_id, [columns[term_id] for term_id in term_ids]] = weights
    assert "lead" not in words and len(columns) == 300
    np.testing.assert_allclose(actual, expected, atol=1e-12)


@pytest.mark.parametrize(
    "make, tile_rows",
    [(made_up_texts, 40), (made_up_texts, 10_000), (nearly_equal_texts, 100)],
)
def test_cosine_search_matches_brute_force(spark, make, tile_rows):
    texts = make()
    texts_df = make_text_table(spark, texts)
    vectors = checkpoint(
        vectorize(texts_df, fit_vocabulary(texts_df, stop_words(spark), max_terms=300))
    )
    query_limits = [(text_id, 1 + text_id % 12) for text_id in range(len(texts))]
    queries = vectors.join(
        create_local_df(spark, query_limits, "id bigint, k int"), "id"
    )
    index = CosineIndex.build(vectors, 12, tile_rows, most_skipped=5)
    matches_df = index.search(queries.selectExpr("*", "id + id % 5 AS last_skipped"))

    _, matrix = reference_tfidf(texts, 300)
    scores = (matrix @ matrix.T).round(9)
    for text_id in range(len(texts)):
        scores[text_id, text_id : text_id + text_id % 5 + 1] = 0
    assert collect_sorted_tuples(matches_df, "id", "rank", "match_id", "score") == [
        (text_id, rank, match_id, pytest.approx(scores[text_id, match_id], abs=2e-9))
        for text_id, k in query_limits
        for rank, match_id in enumerate(
            np.argsort(-scores[text_id], kind="stable")[:k], start=1
        )
        if scores[text_id, match_id] > 0
    ]


def test_small_batch_pushes_bucket_filters_down_to_stored_index(spark, tmp_path):
    texts_df = make_text_table(spark, made_up_texts())
    vectors = checkpoint(
        vectorize(texts_df, fit_vocabulary(texts_df, stop_words(spark), max_terms=300))
    )
    index = CosineIndex.build(vectors, 3, tile_rows=100)
    index.write(str(tmp_path))
    queries = checkpoint(
        vectors.filter("size(term_ids) = 2")
        .limit(2)
        .selectExpr("*", "3 AS k", "id AS last_skipped")
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        matches_df = CosineIndex.read(spark, str(tmp_path)).search(queries)
        pushed_buckets = re.findall(r"EqualTo\(bucket,(\d+)\)", plan_of(matches_df))
    assert 0 < len(pushed_buckets) < index.posting_counts.count() / 3
    assert (
        collect_sorted_tuples(matches_df)
        == collect_sorted_tuples(index.search(queries))
        != []
    )


def test_tfidf_postings_are_compact_and_lossless(spark):
    texts = [*made_up_texts(), "w3 w3 w9 w9 w9", "w5 " * 70 + "w9", "w5 " * 6 + "w9"]
    texts_df = make_text_table(spark, texts)
    vocabulary = fit_vocabulary(texts_df, stop_words(spark), max_terms=300)
    vectors = checkpoint(
        vectorize(texts_df, vocabulary).selectExpr("*", "id AS row_id")
    )
    index = Recommender(vocabulary, vectors).index(1)
    assert index.postings.toArrow().nbytes < 60 * index.postings.count()

    _, matrix = reference_tfidf(texts, 300)
    scores = (matrix @ matrix.T).round(9) * (1 - np.eye(len(texts)))
    matches_df = index.search(vectors.selectExpr("*", "1 AS k", "id AS last_skipped"))
    assert collect_sorted_tuples(matches_df, "id", "match_id", "score") == [
        (text_id, row.argmax(), pytest.approx(row.max(), abs=2e-9))
        for text_id, row in enumerate(scores)
        if row.any()
    ]


def test_chunked_tile_search_matches_unchunked_search(spark, monkeypatch):
    texts_df = make_text_table(spark, nearly_equal_texts())
    vectors = checkpoint(
        vectorize(texts_df, fit_vocabulary(texts_df, stop_words(spark), max_terms=300))
    )
    index = CosineIndex.build(vectors, 4)
    documents = index.postings.dropDuplicates(["id"]).toArrow()
    queries = spark.createDataFrame(documents).selectExpr(
        "*", "4 AS k", "id AS last_skipped", "id % 3 / 4 AS floor"
    )

    def find_matches():
        matches = cosine._search_tile(queries.toArrow(), documents, index.scales)
        return sorted(zip(*matches.to_pydict().values()))

    unchunked_matches = find_matches()
    monkeypatch.setattr(cosine, "TILE_ROWS", 50)
    assert find_matches() == unchunked_matches != []


def test_read_returns_none_for_unpacked_index_format(spark, tmp_path):
    create_local_df(
        spark, [(50, 2**15, 1)], "max_k int, tile_rows int, waves int"
    ).write.parquet(f"{tmp_path}/settings")
    assert CosineIndex.read(spark, str(tmp_path)) is None


@pytest.mark.parametrize("texts", [[], ["the", None], ["same text"] * 3])
def test_empty_vocabulary_yields_no_matches(spark, texts):
    texts_df = make_text_table(spark, texts)
    vectors = vectorize(texts_df, fit_vocabulary(texts_df, stop_words(spark)))
    assert collect_sorted_tuples(vectors) == [
        (text_id, [], []) for text_id in range(len(texts))
    ]
    assert (
        CosineIndex.build(vectors, 2)
        .search(vectors.selectExpr("*", "2 AS k", "id AS last_skipped"))
        .count()
        == 0
    )


def test_pairs_sharing_only_a_frequent_low_weight_term_are_not_scored(
    spark, monkeypatch
):
    rows = [
        (vector_id, [vector_id // 2, 1000], [0.96, 0.28]) for vector_id in range(1000)
    ]
    vectors = create_local_df(
        spark, rows, "id bigint, term_ids array<int>, weights array<double>"
    )
    documents = cosine.pack_vectors(vectors, np.ones(1001))
    queries = documents.selectExpr(
        "*", "1 AS k", "id AS last_skipped", "0.2d AS floor"
    ).toArrow()
    pair_counts = []
    original_cheapest_cells = cosine.cheapest_cells
    monkeypatch.setattr(
        cosine,
        "cheapest_cells",
        lambda *args: pair_counts.append(args[0].size)
        or original_cheapest_cells(*args),
    )
    matches = cosine._search_tile(queries, documents.toArrow(), np.ones(1001))
    assert sorted(zip(*matches.to_pydict().values())) == [
        (vector_id, 1, vector_id ^ 1, 1.0) for vector_id in range(1000)
    ]
    assert sum(pair_counts) < 10 * len(rows)
