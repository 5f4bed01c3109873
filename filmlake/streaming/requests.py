"""Generate responses for streaming request logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from filmlake.streaming.sink import append_exactly_once


def answer_stream(
    requests_df: DataFrame,
    handler: Callable[[DataFrame], DataFrame],
    responses_dir: str,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Return an unstarted stream writer that appends exactly one response per request to ``responses_dir``.

    ``handler`` is a ``FilmService`` method or ``StoredModels.outcomes``; these deduplicate their own input.
    """
    return append_exactly_once(
        requests_df,
        "request_id",
        "requested_at",
        handler,
        responses_dir,
        checkpoint_dir,
        drops_repeats=True,
    )
