"""Typed film records, joined with their cast sizes and keywords."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.literals import extract_first_name, joined_names, list_length
from filmlake.functions.numbers import parse_film_id, parse_number
from filmlake.functions.text import is_blank
from filmlake.operators.bounded import BROADCAST_ROWS
from filmlake.operators.joins import lookup, lookup_many_to_many
from filmlake.sources.tables import FILM_TABLE, read_optional_table, read_table
from filmlake.storage import checkpoint, materialize

NUMERIC_COLUMNS = (
    "vote_average",
    "vote_count",
    "popularity",
    "runtime",
    "budget",
    "revenue",
)
TEXT_KEY = ("row_id", "keyword_row_id")

UNKNOWN_GENRE = "Unknown"
DEFAULT_LANGUAGE = "en"


def cast_film_columns(records: DataFrame) -> DataFrame:
    """Convert the twelve raw film fields to typed columns, passing other columns through. Supports streaming.

    ``id`` becomes ``film_id``, unparseable numbers become null, and ``genres`` becomes the genre names.
    ``main_genre`` is the first name, ``UNKNOWN_GENRE`` if there is none, or null if it is ``None``.
    """
    return records.withColumns(
        {
            "id": parse_film_id(F.col("id")),
            "genres": joined_names(F.col("genres")),
            "main_genre": extract_first_name(F.col("genres"), UNKNOWN_GENRE),
            "original_language": F.coalesce(
                "original_language", F.lit(DEFAULT_LANGUAGE)
            ),
            **{name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS},
        }
    ).withColumnRenamed("id", "film_id")


@dataclass(frozen=True)
class Catalogue:
    """The film table and the optional keywords and credits tables, all as unparsed strings.

    ``row_id`` is the primary key of a film record. Film ids can be duplicated or unparseable, so
    they are used only as the join key for keywords and credits.
    """

    records: DataFrame
    keywords: DataFrame | None = None
    credits: DataFrame | None = None
    counted_casts: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalogue:
        """Read the catalogue tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, FILM_TABLE),
            read_optional_table(spark, data_dir, "movie_keywords"),
            read_optional_table(spark, data_dir, "movie_credits"),
        )

    @cached_property
    def films(self) -> DataFrame:
        """All film records with typed columns."""
        return cast_film_columns(self.records)

    @cached_property
    def facts(self) -> DataFrame:
        """Model inputs for each record, including ``cast_count``; materialized once and shared by all models."""
        return materialize(
            self.with_cast_count(self.films.drop("genres", "overview")), "facts"
        )

    def narrowed_to(
        self, row_ids: DataFrame, max_rows: int = BROADCAST_ROWS
    ) -> Catalogue:
        """Return a catalogue containing at least the records in the ``row_id`` column of ``row_ids``.

        With at most ``max_rows`` distinct ids, all other records are filtered out before parsing or
        shuffling, so a small batch of requests does not process the whole catalogue.
        """
        row_ids = checkpoint(row_ids.select("row_id").distinct())
        if row_ids.count() > max_rows:
            return self
        records = self.records.join(F.broadcast(row_ids), "row_id", "left_semi")
        film_ids = F.broadcast(_with_film_id(records).select("film_id"))
        keywords, credits = (
            (
                None
                if table is None
                else _with_film_id(table).join(film_ids, "film_id", "left_semi")
            )
            for table in (self.keywords, self.credits)
        )
        return Catalogue(records, keywords, credits)

    def facts_of(self, row_ids: DataFrame) -> DataFrame:
        """Return ``facts`` for at least the given records, reusing the full table if it is already cached."""
        return self.facts if "facts" in vars(self) else self.narrowed_to(row_ids).facts

    def cast_counts(self) -> DataFrame | None:
        """Return ``(film_id, cast_count)`` from each film's first credits record. Only the counts are shuffled."""
        if self.credits is None or self.counted_casts is not None:
            return self.counted_casts
        counts = _with_film_id(self.credits).select(
            "film_id", "row_id", list_length(F.col("cast_list")).alias("size")
        )
        return counts.groupBy("film_id").agg(
            F.min_by("size", "row_id").alias("cast_count")
        )

    def with_casts_counted(self) -> Catalogue:
        """Return the catalogue with materialized cast counts, so streams do not reparse credits every micro-batch."""
        counts = self.cast_counts()
        return (
            self
            if counts is self.counted_casts
            else replace(self, counted_casts=materialize(counts, "casts"))
        )

    def with_cast_count(self, films: DataFrame, key_col: str = "row_id") -> DataFrame:
        """Add ``cast_count`` to typed films keyed by ``key_col``, defaulting to 0 for films without credits."""
        counts = (
            self.with_casts_counted() if films.isStreaming else self
        ).cast_counts()
        if counts is None:
            return films.withColumn("cast_count", F.lit(0))
        return lookup(films, counts, on=["film_id"], spread_by=[key_col]).fillna(
            0, "cast_count"
        )

    def texts(self, drop_blank: bool = False) -> DataFrame:
        """Return ``(row_id, keyword_row_id, text)``, concatenating genres, overview and keywords with spaces.

        Each film gets one row per keyword record. A film with no keyword records gets a single row
        with a null ``keyword_row_id``.
        """
        films = self.films.select("row_id", "film_id", "genres", "overview")
        if self.keywords is None:
            films = films.withColumns(
                {"keyword_row_id": F.lit(None).cast("bigint"), "keywords": F.lit("")}
            )
        else:
            names = joined_names(F.col("keywords")).alias("keywords")
            keywords = _with_film_id(self.keywords).select(
                "film_id", F.col("row_id").alias("keyword_row_id"), names
            )
            films = lookup_many_to_many(
                films,
                keywords,
                ["film_id"],
                spread_by=["row_id"],
                table_spread_by=["keyword_row_id"],
            )
        texts = films.fillna("").select(
            *TEXT_KEY, F.concat_ws(" ", "genres", "overview", "keywords").alias("text")
        )
        return texts.filter(~is_blank(F.col("text"))) if drop_blank else texts


def _with_film_id(records: DataFrame) -> DataFrame:
    return records.withColumn("film_id", parse_film_id(F.col("id")))
