"""The request log and postings, the largest tables used by a request stream, are not shuffled unnecessarily."""

import re

from pyspark.sql import DataFrameWriter

from filmlake.operators.bounded import create_local_df
from filmlake.operators.cosine import CosineIndex
from filmlake.serving.titles import TitleIndex
from tests.films import make_request_log
from tests.support import plan_of, collect_sorted_tuples


def test_deduplicates_requests_and_resolves_titles_in_one_shuffle(
    spark, many_partitions
):
    title_index = TitleIndex.build(
        create_local_df(
            spark, [(1, "Red Sky"), (2, "Sky")], "row_id bigint, title string"
        )
    )
    requests = [
        {"route": "predict-revenue", "movie_title": title}
        for title in (" SKY", "sky", "red", "sea", " ", None)
    ]
    log_df = make_request_log(
        spark,
        "title_requests",
        [*requests, {"route": "elsewhere", "movie_title": "sky"}],
    )
    resolved_df = title_index.resolve(log_df.union(log_df))

    plan = plan_of(resolved_df)
    assert resolved_df.inputFiles() == [] and not re.search(
        r"Exchange \w+\([^)]*request_id", plan
    )
    assert [
        outcome
        for _, *outcome in collect_sorted_tuples(
            resolved_df, "request_id", "status", "row_id", "matched"
        )
    ] == [
        ["ok", 2, "exact"],
        ["ok", 2, "exact"],
        ["ok", 1, "partial"],
        ["not_found", None, None],
        ["blank", None, None],
        ["blank", None, None],
        ["unknown_route", None, None],
    ]


def test_postings_are_exploded_after_repartitioning_for_write(
    spark, tmp_path, monkeypatch
):
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        plans[path] = plan_of(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    term_ids_expr = "array(int(id % 10), 10 + int(id div 10)) AS term_ids"
    index = CosineIndex.build(
        spark.range(100).selectExpr(
            "id", term_ids_expr, "array(0.6d, 0.8d) AS weights"
        ),
        1,
    )
    index.write(str(tmp_path))
    plan = plans[f"{tmp_path}/postings"]
    assert plan.index("Generate") < plan.index("- Exchange")
    assert collect_sorted_tuples(
        CosineIndex.read(spark, str(tmp_path)).postings
    ) == collect_sorted_tuples(index.postings)
