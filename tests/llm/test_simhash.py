"""Test SimHash fingerprints against a bitwise majority vote, and vantage-point search against brute force."""

import random

import numpy as np
import pytest
import xxhash

from filmlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from filmlake.llm.vantage import PartitionConfig, find_near_pairs, find_spanning_edges
from filmlake.operators.arrays import label_components
from filmlake.operators.bounded import create_local_df
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    has_same_rows,
    words,
)


def reference_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)


def make_clustered_fingerprints():
    """Generate random fingerprints, neighbors within Hamming distance 5, and a dense cluster (about a third of the total)."""
    rng = random.Random(0)

    def flip_random_bits(value, n_bits, bit_positions):
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    centers = [rng.getrandbits(64) for _ in range(900)] + [0, 2**64 - 1]
    neighbors = [
        flip_random_bits(value, rng.randint(1, 5), range(64)) for value in centers
    ]
    dense_cluster = [
        flip_random_bits(centers[0], rng.randint(1, 7), range(0, 64, 5))
        for _ in range(1200)
    ]
    return np.unique(
        np.array(centers + neighbors + dense_cluster, np.uint64).view(np.int64)
    )


@pytest.mark.parametrize(
    "radius, layout",
    [
        (3, PartitionConfig()),
        (3, PartitionConfig(150, 400)),
        (3, PartitionConfig(150, 400, tree_rows=500)),
        (6, PartitionConfig(300, tree_rows=500)),
    ],
    ids=["one shard", "many shards", "forest", "wide radius"],
)
def test_near_pairs_match_brute_force(spark, radius, layout):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_local_df(
        spark, zip(fingerprints.tolist()), "fingerprint bigint"
    )
    left, right = find_pairs_within_radius(fingerprints.view(np.uint64), radius)
    actual = (
        find_near_pairs(fingerprints_df, radius, layout)
        .toArrow()
        .sort_by([("source", "ascending"), ("target", "ascending")])
    )
    assert actual["source"].to_pylist() == fingerprints[left[left < right]].tolist()
    assert actual["target"].to_pylist() == fingerprints[right[left < right]].tolist()


def test_spanning_edges_connect_dense_cluster_without_enumerating_all_pairs(spark):
    fingerprints = make_clustered_fingerprints()
    edges = find_spanning_edges(
        create_local_df(spark, zip(fingerprints.tolist()), "fingerprint bigint"),
        3,
        PartitionConfig(400),
    ).toArrow()
    pairs = find_pairs_within_radius(fingerprints.view(np.uint64), 3)
    components = label_components(
        len(fingerprints),
        *(np.searchsorted(fingerprints, column) for column in edges.columns),
    )
    assert (
        components == label_components(len(fingerprints), *pairs)
    ).all() and edges.num_rows < len(pairs[0]) / 8


def test_near_duplicate_groups_match_brute_force(spark):
    base_text = prose(random.Random(1), 300)
    rows = make_edge_case_rows() + [(20_000 + i, f"{base_text} {i}") for i in range(60)]
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    groups = label_components(len(rows), *find_pairs_within_radius(fingerprints, 3))
    assert len(set(groups)) < len(set(fingerprints))
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    expected = [
        (doc_id, fingerprint, min(ids_by_group[group], default=None))
        for (doc_id, _), fingerprint, group in zip(
            rows, fingerprints.view(np.int64).tolist(), groups
        )
    ]
    actual_df = find_near_duplicate_groups(
        documents(spark, rows), layout=PartitionConfig(shard_rows=30)
    )
    assert has_same_rows(
        actual_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A  B c"),
        (None, "a b c"),
        (3, "other words"),
        (5, None),
        (4, " "),
    ]
    docs_df = documents(spark, [*rows, (None, "no id"), (None, "no id")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert has_same_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "a b c"), (3, "other words"), (4, " "), (None, "no id")],
    )
