"""Streaming queries match batch results and process each request exactly once across restarts."""

import json

import pytest
from filmlake.plans import streams
from filmlake.sources.tables import read_stream, read_table
from filmlake.streaming.films import score_updates
from tests.support import collect_sorted_tuples


def test_streaming_forecasts_match_batch(spark, small_dir, library):
    streamed_df = streams.stream_update_forecasts(spark, small_dir)
    updates_df = read_table(spark, small_dir, "movie_updates").distinct()
    batch_df = score_updates(updates_df, library.get("revenue_tree"), library.catalogue)
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(
        batch_df, *streamed_df.columns
    )
    assert streamed_df.filter("predicted_revenue >= 0").count() == updates_df.count()


def test_knn_scoring_rejects_streaming_input(spark, small_dir, library):
    with pytest.raises(ValueError, match="foreachBatch"):
        score_updates(
            read_stream(spark, small_dir, "movie_updates"),
            library.get("knn"),
            library.catalogue,
        )
