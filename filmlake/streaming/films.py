"""Score a stream of film updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from filmlake.films.catalogue import Catalogue, cast_film_columns
from filmlake.models.specs import REVENUE
from filmlake.models.training import FittedModel
from filmlake.serving.answers import forecasts, verdicts
from filmlake.streaming.sink import append_exactly_once


def score_updates(
    updates: DataFrame, model: FittedModel, catalogue: Catalogue
) -> DataFrame:
    """Return a revenue forecast or classification for each ``movie_updates`` row, in streaming or batch mode.

    Scoring is stateless: cast sizes and category codes are static tables, and the rest is a projection.
    """
    if updates.isStreaming and model.spec.algorithm == "knn":
        raise ValueError(
            "a neighbour vote searches in several steps; use score_stream, which runs it in foreachBatch"
        )
    predict = forecasts if model.spec.task is REVENUE else verdicts
    return predict(
        model,
        catalogue.with_cast_count(cast_film_columns(updates), "update_id"),
        "update_id",
        "updated_at",
    )


def score_stream(
    updates: DataFrame,
    model: FittedModel,
    catalogue: Catalogue,
    scores_dir: str,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Return an unstarted stream writer that appends exactly one score per update to ``scores_dir``."""
    score_batch = partial(
        score_updates, model=model, catalogue=catalogue.with_casts_counted()
    )
    return append_exactly_once(
        updates, "update_id", "updated_at", score_batch, scores_dir, checkpoint_dir
    )
