"""Queries that run a streaming job over all available input and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from filmlake.models.library import RECOMMENDER, TITLES, ModelLibrary
from filmlake.models.specs import SERVED_MODELS
from filmlake.operators.bounded import create_local_df
from filmlake.serving.answers import FORECAST_SCHEMA
from filmlake.serving.outcomes import OUTCOME_SCHEMA, StoredModels
from filmlake.serving.responses import RESPONSE_SCHEMA, suggestion_responses
from filmlake.sources.tables import read_stream
from filmlake.storage import path_exists, scratch_path
from filmlake.streaming.films import score_stream
from filmlake.streaming.requests import answer_stream


def stream_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the autocomplete stream from the stored title index, with exactly one JSON response per request."""
    output_path = scratch_path(spark, "suggestions")
    checkpoint_path = scratch_path(spark, "progress")
    title_index = ModelLibrary.stored(spark, data_dir).from_store(TITLES)
    requests = read_stream(spark, data_dir, "search_requests")
    writer = answer_stream(
        requests,
        lambda batch: suggestion_responses(title_index.suggest(batch)),
        output_path,
        checkpoint_path,
    )
    return _run_stream_and_read_output(spark, writer, output_path, RESPONSE_SCHEMA)


def stream_title_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    stream_dir: str | None = None,
) -> DataFrame:
    """Process the title request stream with exactly-once semantics, loading the models only once.

    Reusing the ``stream_dir`` of an earlier run resumes from its checkpoint.
    """
    stream_dir = stream_dir or scratch_path(spark, "title-stream")
    library = ModelLibrary.stored(spark, data_dir, model_dir)
    models = StoredModels(
        library, [TITLES, RECOMMENDER, *SERVED_MODELS], library.catalogue.facts
    )
    requests = read_stream(spark, data_dir, "title_requests")
    writer = answer_stream(
        requests, models.outcomes, f"{stream_dir}/answers", f"{stream_dir}/progress"
    )
    return _run_stream_and_read_output(
        spark, writer, f"{stream_dir}/answers", OUTCOME_SCHEMA
    ).drop("requested_at")


def stream_update_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for each streamed film update, using the tree model fitted on the catalogue."""
    output_path = scratch_path(spark, "forecasts")
    checkpoint_path = scratch_path(spark, "progress")
    library = ModelLibrary.open(spark, data_dir)
    updates = read_stream(spark, data_dir, "movie_updates")
    writer = score_stream(
        updates,
        library.get("revenue_tree"),
        library.catalogue,
        output_path,
        checkpoint_path,
    )
    forecasts = _run_stream_and_read_output(
        spark,
        writer,
        output_path,
        f"update_id bigint, updated_at timestamp, {FORECAST_SCHEMA}",
    )
    return forecasts.drop("model_metrics")


def _run_stream_and_read_output(
    spark: SparkSession, writer: DataStreamWriter, output_path: str, schema: str
) -> DataFrame:
    writer.trigger(availableNow=True).start().awaitTermination()
    if not path_exists(spark, output_path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(output_path).drop("day")
