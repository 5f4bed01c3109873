"""Tests for the language model: exact counts, normalized probabilities and improved scores on held-out text."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from filmlake.llm.batches import unpack_binary_array
from filmlake.llm.lm_scoring import LanguageModel, ModelConfig, score_documents
from filmlake.llm.log_bilinear import END, LogBilinear
from tests.llm.corpora import ascii_lower, documents, make_edge_case_rows, words

SMALL_MODEL_SHAPE = ModelConfig(
    words=40, context_sizes=(30, 20), rounds=2, lane_tokens=15_000, head_words=100
)


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def reference_base_scores(rows):
    """Yield the counts and unigram base score that ``score_documents`` should return for each row."""
    tokenized = [(doc_id, [*words(ascii_lower(text)), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_base_scores_match(scored, rows):
    actual, expected = (
        sorted(scores, key=lambda row: repr(tuple(row[:4])))
        for scores in (scored, reference_base_scores(rows))
    )
    assert [tuple(row[:6]) for row in actual] == [
        (*row[:5], pytest.approx(row[5], abs=1e-6)) for row in expected
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(None, "never seen"), (None, None)], [(1, "")], []],
    ids=len,
)
def test_counts_and_base_scores(spark, rows):
    scored = score_documents(documents(spark, rows), SMALL_MODEL_SHAPE).collect()
    assert_base_scores_match(scored, rows)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_untrained_model_matches_base_model(spark):
    scored_df = score_documents(
        documents(spark, make_edge_case_rows()),
        ModelConfig(words=40, width=1, rounds=0, head_words=100),
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-6)
        for row in scored_df.collect()
    )


def test_model_learns_second_order_dependencies(spark, many_partitions):
    rng = random.Random(0)

    def generate_tokens():
        word_ids = [rng.randrange(12), rng.randrange(12)]
        while len(word_ids) < 100:
            word_ids.append((word_ids[-2] + rng.choice([1, 2])) % 12)
        return [f"w{word_id}" for word_id in word_ids]

    rows = [(doc_id, " ".join(generate_tokens())) for doc_id in range(900)] + [
        (None, " ".join(rng.sample(generate_tokens(), 100)))
    ]
    scored, scored_reversed = (
        score_documents(documents(spark, input_rows), SMALL_MODEL_SHAPE).toPandas()
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(scored.score) == pytest.approx(
        sorted(scored_reversed.score), rel=1e-6
    )
    held_out = scored[scored.held_out & scored.doc_id.notna()]
    shuffled = scored[scored.doc_id.isna()]
    assert (
        100 * math.log10(1 / 2)
        > held_out.score.mean()
        > 0.4 * held_out.base_score.mean()
    )
    assert shuffled.score.item() < shuffled.base_score.item()


@pytest.mark.parametrize(
    "head_words", [100, 40], ids=["broadcast counts", "joined counts"]
)
def test_model_learns_word_order_of_minority_language(spark, head_words):
    rng = random.Random(1)
    majority_texts = [
        " ".join(f"common{rng.randrange(40)}" for _ in range(200)) for _ in range(400)
    ]
    minority_tokens = [f"rare{i % 12}" for i in range(96)]
    rows = list(enumerate(majority_texts + [" ".join(minority_tokens)] * 100))
    model = LanguageModel.fit(
        documents(spark, rows), replace(SMALL_MODEL_SHAPE, head_words=head_words)
    )
    docs_df = documents(
        spark,
        [
            (0, " ".join(minority_tokens)),
            (1, " ".join(rng.sample(minority_tokens, 96))),
        ],
    )
    ordered, shuffled = model.score(docs_df).orderBy("doc_id").collect()
    assert ordered.score > 0.5 * shuffled.score


def test_class_counts_match_member_words_and_exclude_unseen_words(spark):
    rng = random.Random(2)
    tokens = [f"é{rng.randrange(400)}" for _ in range(5000)]
    model = LanguageModel.fit(
        documents(spark, [(1, " ".join(tokens))]),
        replace(SMALL_MODEL_SHAPE, classes=16),
    )
    counts = Counter(tokens)
    symbols = unpack_binary_array(
        model.vocabulary.encode(pa.array(list(counts)))["symbols"], np.uint16
    )[0][::2]
    smoothed_counts = np.bincount(symbols, [count + 0.1 for count in counts.values()])
    assert smoothed_counts[END + 1 :] == pytest.approx(
        model.vocabulary.symbol_counts()[END + 1 :]
    )

    docs_df = documents(spark, [(i, f"é1 é2 new{i} é3") for i in range(20)])
    first_score, *other_scores = (row.score for row in model.score(docs_df).collect())
    assert other_scores == pytest.approx([first_score] * 19)


def test_saved_model_scores_match_held_out_scores(spark, tmp_path):
    rows = make_edge_case_rows()
    train_rows, held_out_rows = (
        [row for row in rows if is_held_out(row[0]) == held_out]
        for held_out in (False, True)
    )
    LanguageModel.fit(documents(spark, train_rows), SMALL_MODEL_SHAPE).write(
        str(tmp_path / "model")
    )
    model = LanguageModel.read(spark, str(tmp_path / "model"))

    held_out_df = (
        score_documents(documents(spark, rows), SMALL_MODEL_SHAPE)
        .where("held_out")
        .drop("held_out")
    )
    actual_df, expected_df = (
        df.orderBy("doc_id", "n_tokens")
        for df in (model.score(documents(spark, held_out_rows)), held_out_df)
    )
    assert (
        [tuple(row) for row in actual_df.collect()]
        == [pytest.approx(tuple(row)) for row in expected_df.collect()]
        != []
    )
    assert model.score(documents(spark, [])).count() == 0


def test_model_fit_on_empty_corpus_can_be_saved_and_used(spark, tmp_path):
    LanguageModel.fit(documents(spark, []), SMALL_MODEL_SHAPE).write(
        str(tmp_path / "model")
    )
    scored = (
        LanguageModel.read(spark, str(tmp_path / "model"))
        .score(documents(spark, [(1, "two words")]))
        .first()
    )
    assert scored.n_known == 0 and scored.score == pytest.approx(3 * math.log10(1 / 2))


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(np.arange(50.0, 0, -1), (20, 10), 8, seed=0)
    model.learn(
        np.tile(np.arange(50), 301).astype(np.uint16), np.array([0, 50 * 301]), rng
    )
    normalizers = model.log_normalizers()
    for prev2, prev1 in [(END, END), (3, 4), (15, 19), (49, 30)]:
        trigrams = np.array([[prev2, prev1, symbol] for symbol in range(50)]).ravel()
        log_probs = model.log_probabilities(
            trigrams, np.arange(0, 151, 3), normalizers
        )[2::3]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
