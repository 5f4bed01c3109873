"""Tests for lookup joins, top-k, row indexes and quantiles, with one hot key holding a third of the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.operators.bounded import collect_bounded, create_local_df
from filmlake.operators.joins import lookup, lookup_many_to_many, lookup_small_table
from filmlake.operators.ranking import exact_quantiles, top_k, with_row_index
from tests.support import plan_of, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") < 1000, 7).when(F.col("id") >= 1100, F.col("id") % 200)
    return spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join(spark, skewed, many_partitions, how):
    lookup_df = create_local_df(
        spark,
        [(7, "hot"), (7, "again"), (8, "cold"), (None, "none")],
        "key bigint, value string",
    )
    salted_df = lookup(skewed, lookup_df, ["key"], ["id"], how, slice_rows=50)
    assert collect_sorted_tuples(
        salted_df, "id", "key", "value"
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how), "id", "key", "value")


@pytest.mark.parametrize("max_rows", [9, 10])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, skewed, many_partitions, max_rows
):
    lookup_df = spark.range(10).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_small_table(skewed, lookup_df, ["key"], ["id"], max_rows)
    assert ("SortMergeJoin" in plan_of(joined_df)) == (max_rows < 10)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", "left")
    )


def test_lookup_spreads_hot_key_across_partitions(spark, skewed, many_partitions):
    joined_df = lookup(
        skewed, spark.range(200).toDF("key"), ["key"], ["id"], slice_rows=50
    )
    partition_ids = [
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 7
    ]
    assert len(partition_ids) > 1000 and np.bincount(partition_ids).max() < 400


def test_lookup_detects_hot_key_by_sampling(spark, many_partitions):
    df = spark.range(3_000_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000)
    )
    joined_df = lookup(
        df, spark.range(5000).selectExpr("id AS key", "1 AS found"), ["key"], ["id"]
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(F.spark_partition_id()).sum("found").collect()
    ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 1_000_000


def test_top_k_applies_group_limit_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [F.desc("id")], 2)
    assert collect_sorted_tuples(top_df.filter("key = 7"), "rank", "id") == [
        (1, 2807),
        (2, 2607),
    ]
    assert "Partial" in next(
        line
        for line in reversed(plan_of(top_df).splitlines())
        if "WindowGroupLimit" in line
    )


def test_row_index_is_consecutive_across_range_partitions_and_in_null_groups(
    spark, many_partitions
):
    rows = [
        (group, int(value))
        for group in ("a", "b", None)
        for value in np.random.default_rng(0).permutation(500)
    ]
    df = create_local_df(spark, rows, "name string, value int")
    assert all(
        row.value == row.at
        for row in with_row_index(df, ["value"], "at", ["name"]).collect()
    )
    assert collect_sorted_tuples(with_row_index(df, ["value", "name"], "at"), "at") == [
        (i,) for i in range(1500)
    ]


def test_quantiles_match_numpy(spark, many_partitions):
    rng = np.random.default_rng(1)
    groups = {
        "ties": np.concatenate([np.zeros(400), rng.integers(0, 50, 800)]),
        "spread": rng.normal(size=1001),
        "pair": np.array([1.0, 4.0]),
        None: np.array([3.0]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("pair", None)]
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1}
    actual = exact_quantiles(
        create_local_df(spark, rows, "name string, value double"),
        "value",
        probabilities,
        ["name"],
    ).collect()
    assert len(actual) == len(groups)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values()))
        )


def test_collect_bounded_raises_above_row_limit(spark):
    assert collect_bounded(spark.range(5), 5).num_rows == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4)


def test_many_to_many_lookup_matches_plain_join_and_spreads_hot_key(
    spark, many_partitions
):
    df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(450).selectExpr(
        "id AS entry", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 2 * id END AS key"
    )
    joined_df = lookup_many_to_many(
        df, lookup_df, ["key"], ["id"], ["entry"], slice_rows=30
    )
    assert collect_sorted_tuples(joined_df, "id", "entry") == collect_sorted_tuples(
        df.join(lookup_df, "key", "left"), "id", "entry"
    )
    assert (
        joined_df.selectExpr("spark_partition_id()")
        .filter("key = 0")
        .distinct()
        .count()
        > 4
    )
