"""Test the prefix-filtered join against a brute-force sliding-window match. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest

from filmlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from filmlake.operators.bounded import create_local_df
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    has_same_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, max_changed):
    for doc_id, text in rows:
        doc_hashes = np.array(list(map(hash, tokenize_words(text))))
        matched_positions = set()
        item_ids = set()
        for item_id, item in items:
            item_hashes = list(map(hash, tokenize_words(item)))
            for window in (
                item_hashes[start : start + 10]
                for start in range(max(1, len(item_hashes) - 9))
            ):
                if 0 < len(window) <= len(doc_hashes):
                    mismatches = (
                        np.lib.stride_tricks.sliding_window_view(
                            doc_hashes, len(window)
                        )
                        != window
                    ).sum(axis=1)
                    for start in np.flatnonzero(
                        mismatches <= min(max_changed, max(0, len(window) - 3) // 3)
                    ).tolist():
                        matched_positions.update(range(start, start + len(window)))
                        item_ids.add(item_id)
        yield doc_id, len(doc_hashes), sorted(matched_positions), sorted(
            map(str, item_ids - {None})
        ), bool(matched_positions)


def make_synthetic_case():
    rng = random.Random(5)
    rows = make_edge_case_rows()
    question = prose(rng, 25)
    items = [
        (10, question),
        (9, " ".join(question.split()[5:16])),
        (9, "ONE"),
        (3, "two, words!"),
        (None, rows[4][1]),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, rows[7][1]),
        (6, rows[7][1]),
        (7, "ab ab ab ab ab"),
        (8, prose(rng, 30)),
    ]
    perturbed_words = question.split()
    perturbed_words[8] = perturbed_words[16] = "wrong"
    variants = [
        question.replace(" ", "--").replace("k", "K"),
        " ".join(question.split()[:9]),
        " ".join(perturbed_words),
    ]
    return (
        rows
        + [(20_000 + i, f"x {variant}") for i, variant in enumerate(variants)]
        + [(None, question)],
        items,
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(broadcast_bytes=0, shingle_words=2),
        MatchConfig(max_changed=1),
    ],
    ids=["broadcast", "shuffled", "one changed word"],
)
def test_matches_brute_force(spark, many_partitions, matching):
    rows, items = make_synthetic_case()
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA), matching
    )
    assert has_same_rows(
        result_df.drop("row_hash"),
        brute_force_contamination(rows, items, matching.max_changed),
    )


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    assert has_same_rows(
        drop_contaminated(docs_df, create_local_df(spark, [], BENCHMARK_SCHEMA)),
        map(tuple, docs_df.collect()),
    )
