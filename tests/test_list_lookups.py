"""List aggregation reuses the join partitioning to avoid an extra shuffle."""

from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_aggregate
from tests.support import plan_of, collect_sorted_tuples


def test_lookup_aggregate_shuffles_each_side_once_and_handles_salted_hot_keys(
    spark, many_partitions
):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 290 THEN id % 7 END AS key"
    )
    lookup_df = spark.range(15).selectExpr("id % 5 AS key", "id AS item")
    items_agg = F.sort_array(F.collect_list("item")).alias("items")
    actual_df = lookup_aggregate(
        skewed_df, lookup_df, items_agg, on=["key"], spread_by=["id"], slice_rows=50
    )
    assert plan_of(actual_df).count("Exchange hashpartitioning") == 2
    expected_df = skewed_df.join(lookup_df.groupBy("key").agg(items_agg), "key", "left")
    assert collect_sorted_tuples(
        actual_df, "id", "key", "items"
    ) == collect_sorted_tuples(expected_df, "id", "key", "items")
