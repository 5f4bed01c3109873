"""Upsert updates into the film table so that models can be trained on the latest records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.numbers import parse_film_id
from filmlake.operators.joins import lookup
from filmlake.operators.ranking import with_row_index
from filmlake.sources.tables import FILM_FIELDS
from filmlake.storage import checkpoint


def apply_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``records``, returning each film's latest version and its source ``update_id``.

    Versions are ordered by ``updated_at``, then ``update_id``, so late or duplicate deliveries do not
    affect the result. Updated records keep their ``row_id``. New films are appended in the order of
    their first update; an update without a parseable id is inserted as a new film.
    """
    film_id = parse_film_id(F.col("id"))
    version = F.struct(*FILM_FIELDS, "update_id")
    latest = checkpoint(
        updates.groupBy(
            film_id.alias("film_id"),
            F.when(film_id.isNull(), F.col("update_id")).alias("loner"),
        )
        .agg(
            F.max_by(version, F.struct("updated_at", "update_id")).alias("latest"),
            F.min("update_id").alias("first_update"),
        )
        .drop("loner")
    )
    current = records.withColumns(
        {"film_id": film_id, "update_id": F.lit(None).cast("bigint")}
    )
    merged = lookup(current, latest, on=["film_id"], spread_by=["row_id"]).select(
        "row_id", F.coalesce("latest", version).alias("latest")
    )

    next_row_id = records.agg(F.coalesce(F.max("row_id") + 1, F.lit(0))).first()[0]
    # Updates with a null id bypass the join to avoid skew: they would all land in one partition.
    has_id = F.col("film_id").isNotNull()
    existing_ids = current.select("film_id").distinct()
    unmatched = (
        latest.filter(has_id)
        .join(existing_ids, "film_id", "left_anti")
        .unionByName(latest.filter(~has_id))
    )
    inserts = with_row_index(unmatched, ["first_update"], "position").select(
        F.col("position") + next_row_id, "latest"
    )
    return merged.union(inserts).select("row_id", "latest.*")
