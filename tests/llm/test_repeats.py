"""Test byte- and word-level substring deduplication and their suffix indexes against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmlake.llm.batches import lengths_to_offsets
from filmlake.llm.hashing import GOLDEN_RATIO_64
from filmlake.llm.passages import MATCH_SCHEMA, WindowConfig, with_repeated_spans
from filmlake.llm.substring_dedup import WordSequences, remove_repeated_words
from filmlake.llm.suffix_array import Suffixes
from filmlake.llm.suffix_automaton import SuffixAutomaton
from filmlake.llm.suffix_dedup import remove_repeated_bytes, strip_repeats
from filmlake.operators.bounded import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    has_same_rows,
    words,
)

SPANS_EXPR = "transform(spans, span -> array(span.start, span.stop))"


def brute_force_remove_repeats(rows, tokenize, width):
    """Yield the document ID, token count, removed spans and retained tokens for each row."""
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        tokens = tokenize(text)
        for start in range(len(tokens) - width + 1):
            first_doc_by_window.setdefault(tokens[start : start + width], doc_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        duplicate_mask = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - width + 1 if doc_id is not None else 0):
            if first_doc_by_window[tokens[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = True
        runs = [
            list(positions)
            for is_duplicate, positions in groupby(
                range(len(tokens)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained = [
            token
            for token, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        ]
        yield doc_id, len(tokens), [[run[0], run[-1] + 1] for run in runs], retained


@pytest.mark.parametrize(
    "width, sizes",
    [(50, {}), (50, {"shard_bytes": 40_000, "block_bytes": 50_000}), (7, {})],
    ids=str,
)
def test_removes_repeated_bytes(spark, width, sizes):
    rows = make_edge_case_rows()
    actual_df = remove_repeated_bytes(
        documents(spark, rows), width, **sizes
    ).selectExpr("doc_id", SPANS_EXPR, "kept", "home")
    expected = brute_force_remove_repeats(
        rows, lambda text: (text or "").encode(), width
    )
    assert has_same_rows(
        actual_df,
        [
            (doc_id, spans, bytes(retained), "extra")
            for doc_id, _, spans, retained in expected
        ],
    )


@pytest.mark.parametrize(
    "width, sizes",
    [
        (13, {}),
        (13, {"shard_words": 6_000, "broadcast_bytes": 10**6}),
        (2, {"broadcast_bytes": 0}),
    ],
    ids=["all broadcast", "some broadcast", "none broadcast"],
)
def test_removes_repeated_words(spark, width, sizes):
    rows = make_edge_case_rows(1)
    actual_df = remove_repeated_words(
        documents(spark, rows), width, **sizes
    ).selectExpr("doc_id", "n_words", SPANS_EXPR, "kept")
    expected = brute_force_remove_repeats(rows, lambda text: tuple(words(text)), width)
    assert has_same_rows(
        actual_df, [(*fields, " ".join(retained)) for *fields, retained in expected]
    )


def test_hot_phrase_is_deduplicated_without_shard_skew(spark):
    rng = random.Random(2)
    phrase = prose(rng, 11)
    rows = [
        (doc_id, f"{prose(rng, 3)} {phrase} {prose(rng, 3)}") for doc_id in range(1500)
    ]
    docs_df, shard_sizes = documents(spark, rows), []

    def record_shard_sizes(passages_df, _):
        shard_sizes.extend(
            row[1] for row in passages_df.groupBy("shard").sum("length").collect()
        )
        return create_local_df(spark, [], MATCH_SCHEMA)

    with_repeated_spans(
        docs_df, WindowConfig(WordSequences, 13, 8_000), record_shard_sizes
    )
    assert len(shard_sizes) > 5 and max(shard_sizes) < 1.3 * 8_000
    word_level_expected = brute_force_remove_repeats(
        rows, lambda text: tuple(words(text)), 13
    )
    actual_df = remove_repeated_words(docs_df, shard_words=8_000).selectExpr(
        "doc_id", SPANS_EXPR
    )
    assert has_same_rows(
        actual_df, [(doc_id, spans) for doc_id, _, spans, _ in word_level_expected]
    )
    actual_df = remove_repeated_bytes(docs_df, shard_bytes=80_000).selectExpr(
        "doc_id", SPANS_EXPR
    )
    assert has_same_rows(
        actual_df,
        [
            (doc_id, spans)
            for doc_id, _, spans, _ in brute_force_remove_repeats(rows, str.encode, 50)
        ],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, remove, rows):
    assert has_same_rows(
        remove(documents(spark, rows)).select("spans", F.length("kept")),
        [([], 0)] * len(rows),
    )


def test_strip_repeats_preserves_valid_utf8_and_drops_emptied_documents(spark):
    shared = prose(random.Random(3), 30)
    # The two accented letters share their first UTF-8 byte.
    rows = [
        (1, f"{shared}é"),
        (2, f"own {shared}è."),
        (3, f"{shared}\n"),
        (4, None),
        (5, " "),
        (None, shared),
    ]
    docs_df = documents(
        spark,
        [(*row, -1) for row in rows],
        "doc_id bigint, text string, n_chars bigint",
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    expected = [
        (1, f"{shared}é", -1),
        (2, "own .", 5),
        (4, None, -1),
        (5, " ", -1),
        (None, shared, -1),
    ]
    assert has_same_rows(stripped_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize(
    "base", [GOLDEN_RATIO_64, 1], ids=["good hash", "colliding hash"]
)
def test_suffix_sort_is_correct_despite_hash_collisions(base):
    rng = np.random.default_rng(0)
    data = b"".join(
        rng.choice([b"\x00\x00\x00\x00\xff", b"aaaaaaaab", b"ab", b"ba"], 600)
    )
    starts = np.arange(len(data))
    lengths = np.minimum(len(data) - starts, rng.integers(1, 90, len(data)))
    suffix_array, lcp_array = Suffixes(
        np.frombuffer(data, np.uint8), starts, lengths, base
    ).sort()
    suffixes = [data[start : start + lengths[start]] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and suffixes == sorted(suffixes)
    for previous, current, lcp in zip(suffixes, suffixes[1:], lcp_array[1:]):
        assert previous[:lcp] == current[:lcp] and (
            lcp == len(previous) or previous[lcp] != current[lcp]
        )


def test_matching_statistics_count_only_earlier_documents():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(60)]
    doc_ids = np.array(sorted(rng.choices(range(40), k=len(texts))))
    tokens = pa.array(list("".join(texts)))
    offsets = lengths_to_offsets(list(map(len, texts)))
    automaton = SuffixAutomaton.build(tokens, offsets, doc_ids)
    assert len(automaton.link) <= 2 * len(tokens) and len(automaton.edges) <= 3 * len(
        tokens
    )

    expected = []
    for text, doc_id in zip(texts, doc_ids):
        earlier_text = "|".join(
            other_text
            for other_text, other_id in zip(texts, doc_ids)
            if other_id < doc_id
        )
        for stop in range(1, len(text) + 1):
            expected.append(
                max(
                    length
                    for length in range(stop + 1)
                    if text[stop - length : stop] in earlier_text
                )
            )
    assert automaton.matching_statistics(tokens, offsets, doc_ids).tolist() == expected
