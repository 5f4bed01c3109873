"""Catalogue queries: typed records, texts, labels and training coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.films.catalogue import NUMERIC_COLUMNS, Catalogue
from filmlake.films.features import (
    can_cluster,
    has_box_office,
    has_votes,
    label_success,
)
from filmlake.films.updates import apply_updates
from filmlake.functions.display import (
    escape_html,
    genre_tags,
    grouped_digits,
    preview,
    release_year,
)
from filmlake.functions.numbers import safe_ratio
from filmlake.sources.tables import FILM_TABLE, read_table


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every film record with typed numeric columns, parsed genres and its release year."""
    year = release_year(F.col("release_date")).alias("release_year")
    return Catalogue.read(spark, data_dir).films.select(
        "row_id",
        "film_id",
        "title",
        "genres",
        "main_genre",
        year,
        *NUMERIC_COLUMNS,
        "original_language",
    )


def film_display_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each film for web display with HTML-escaped text, up to three genre tags and thousands separators."""
    return Catalogue.read(spark, data_dir).films.select(
        "row_id",
        escape_html(F.col("title")).alias("title"),
        escape_html(F.array_join(genre_tags(F.col("genres")), ", ")).alias("tags"),
        escape_html(preview(F.col("overview"))).alias("overview"),
        *[
            grouped_digits(F.col(name)).alias(name)
            for name in ("budget", "revenue", "vote_count")
        ],
    )


def film_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommender's input texts: a film's genres and overview combined with each of its keyword records."""
    return Catalogue.read(spark, data_dir).texts()


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's cast size from its first credits record, or 0 if it has none."""
    catalogue = Catalogue.read(spark, data_dir)
    return catalogue.with_cast_count(catalogue.films).select(
        "row_id", "film_id", "cast_count"
    )


def training_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films eligible for each training task, and how many of those have cast data.

    A share near 0 indicates a join key mismatch between the film table and the credits.
    """
    catalogue = Catalogue.read(spark, data_dir)
    task_filters = {
        "revenue": has_box_office(),
        "success": has_votes(),
        "clustering": can_cluster(),
    }
    counts = [
        F.struct(
            F.lit(task).alias("task"),
            F.count_if(is_eligible).alias("films"),
            F.count_if(is_eligible & (F.col("cast_count") > 0)).alias(
                "films_with_cast"
            ),
        )
        for task, is_eligible in task_filters.items()
    ]
    totals = (
        catalogue.with_cast_count(catalogue.films)
        .agg(F.array(*counts).alias("tasks"))
        .select(F.inline("tasks"))
    )
    return totals.withColumn(
        "share_with_cast", safe_ratio(F.col("films_with_cast"), F.col("films"))
    )


def success_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rated film as successful if its rating is at least 6.5 and its vote count is at least the median."""
    labelled = label_success(Catalogue.read(spark, data_dir).films)
    return labelled.select(
        "row_id", "vote_average", "vote_count", F.col("label").alias("is_successful")
    )


def success_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success label's class balance per main genre, plus a grand total row flagged by ``is_total``."""
    return (
        label_success(Catalogue.read(spark, data_dir).films)
        .rollup("main_genre")
        .agg(
            (F.grouping("main_genre") == 1).alias("is_total"),
            F.count_if(F.col("label") == 1).alias("successful"),
            F.count_if(F.col("label") == 0).alias("unsuccessful"),
            F.avg("label").alias("success_share"),
        )
    )


def current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film table with all updates upserted, ready for retraining the models."""
    return apply_updates(
        read_table(spark, data_dir, FILM_TABLE),
        read_table(spark, data_dir, "movie_updates"),
    )
