"""Tests for the Feistel shuffle: bijectivity, balanced shards and independence from input order and partitioning."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from filmlake.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    read_shard,
    write_shards,
)
from tests.llm.corpora import documents, make_edge_case_rows, has_same_rows


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 4_097, 100_000])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert (np.sort(positions) == indices).all() and (
        permutation.invert(positions) == indices
    ).all()


def test_positions_are_uncorrelated_with_input_order_and_across_seeds():
    indices = np.arange(50_000)
    first, second = (
        FeistelPermutation(len(indices), seed).apply(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.02


def test_permutation_supports_random_access_on_large_domain():
    permutation = FeistelPermutation(10**15)
    indices = np.array([0, 7, 10**15 - 1])
    assert (permutation.invert(permutation.apply(indices)) == indices).all()
    with pytest.raises(ValueError, match="permuted"):
        permutation.apply(indices + 1)


def test_shard_assignment_follows_id_rank_regardless_of_partitioning(
    spark, many_partitions
):
    rows = make_edge_case_rows()
    columns = ["row_number", "doc_id", "text", "shard", "slot", "part"]
    assignments = sorted(
        assign_shards(documents(spark, rows), 7).select(columns).collect()
    )
    assert has_same_rows(
        assign_shards(documents(spark, rows[::-1]).coalesce(1), 7).select(columns),
        map(tuple, assignments),
    )
    assert has_same_rows(
        [(row.doc_id, row.text, row.part) for row in assignments],
        [(*row, "extra") for row in rows],
    )
    assert [row.doc_id for row in assignments] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    positions = FeistelPermutation(len(rows)).apply(np.arange(len(rows)))
    assert [(row.slot, row.shard) for row in assignments] == [
        divmod(position, 7) for position in positions
    ]
    assert np.ptp(list(Counter(row.shard for row in assignments).values())) <= 1


def test_output_files_are_sorted_by_shard_and_slot(spark, tmp_path):
    rows = make_edge_case_rows()
    path = tmp_path / "shards"
    write_shards(documents(spark, rows), str(path), shards=3, file_bytes=40_000)
    files = [
        pq.read_table(file, columns=["shard", "slot"]).to_pylist()
        for file in sorted(path.glob("*.parquet"))
    ]
    assignments = [(row["shard"], row["slot"]) for file in files for row in file]
    assert len(files) > 3 and assignments == sorted(
        (position % 3, position // 3) for position in range(len(rows))
    )
    slots = [slot for shard, slot in assignments if shard == 1]
    assert [
        row.slot for row in read_shard(spark, str(path), 1, first_slot=5).collect()
    ] == slots[5:]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=len)
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    write_shards(documents(spark, rows), str(tmp_path / "shards"))
    assert has_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("shard", "slot"),
        [(0, 0)] * len(rows),
    )
