"""Title resolution and autocomplete suggestions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import is_blank, search_key
from filmlake.operators.joins import lookup, lookup_distinct
from filmlake.operators.ranking import collect_ranked
from filmlake.operators.substring import AnchorIndex, find_texts_containing
from filmlake.serving.requests import deduplicate_requests, route
from filmlake.storage import checkpoint

MAX_SUGGESTIONS = 10


def match_status() -> Column:
    """Return the ``status`` of a resolved request, replacing ``ok`` with ``exact`` or ``partial``."""
    return (
        F.when(F.col("status") == "ok", F.col("matched"))
        .otherwise(F.col("status"))
        .alias("status")
    )


@dataclass(frozen=True)
class TitleIndex:
    """Search index holding the ``(row_id, title)`` of all ``films`` and each distinct title's lowest ``row_id``.

    Matching is literal and case-insensitive. Each distinct search is evaluated once and then
    joined back with salting, so frequently requested titles do not cause skew.
    A stored index also includes a substring index, so a small batch searches only candidate titles.
    """

    films: DataFrame
    _titles: DataFrame
    _anchors: AnchorIndex | None = None

    @classmethod
    def build(cls, records: DataFrame) -> TitleIndex:
        """Index the titles of the film table."""
        titles = (
            records.filter(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.min("row_id").alias("id"))
        )
        return cls(
            records.select("row_id", "title"),
            checkpoint(titles.withColumn("text", F.lower("title"))),
        )

    def write(self, path: str) -> None:
        """Write the index to a new directory."""
        self.films.write.parquet(f"{path}/films")
        self._titles.write.parquet(f"{path}/titles")
        AnchorIndex.write(self._titles, MAX_SUGGESTIONS, f"{path}/anchors")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TitleIndex:
        """Load an index saved by ``write``."""
        films, titles = (
            spark.read.parquet(f"{path}/{name}") for name in ("films", "titles")
        )
        return cls(films, titles, AnchorIndex.read(spark, f"{path}/anchors"))

    def exact_titles(self) -> DataFrame:
        """Return ``(search_key, row_id)`` for the first film with each lowercased title."""
        return self._titles.groupBy(F.col("text").alias("search_key")).agg(
            F.min("id").alias("row_id")
        )

    def resolve(self, title_requests: DataFrame) -> DataFrame:
        """Return one routed row per request, with the matching film's ``row_id`` and the match type.

        Uses the first exact title match, falling back to the first substring match.
        ``status`` is ``ok``, ``not_found``, or the rejection reason from ``route``.
        The requests are shuffled once, but their titles are scanned first, so the input should be cheap to read.
        """
        title = F.col("movie_title")
        requested_titles = (
            title_requests.select(title)
            .distinct()
            .withColumn("search_key", search_key(title))
        )
        exact = checkpoint(
            requested_titles.join(self.exact_titles(), "search_key", "left")
        ).filter(~is_blank(title))
        unmatched = exact.filter(F.col("row_id").isNull()).select(
            title, F.col("search_key").alias("needle")
        )
        partial = unmatched.join(
            self._first_containing(unmatched.select("needle").distinct(), 1), "needle"
        )
        matches = exact.filter(F.col("row_id").isNotNull()).select(
            title, "row_id", F.lit("exact").alias("matched")
        )
        matches = matches.union(partial.select(title, "id", F.lit("partial")))
        joined = lookup_distinct(
            title_requests, matches, on=["movie_title"], spread_by=["request_id"]
        )

        is_accepted = F.col("status") == "accepted"
        lookup_status = F.when(F.col("row_id").isNull(), "not_found").otherwise("ok")
        routed = route(joined, "row_id", "matched")
        return routed.select(
            "search_key", *routed.drop("search_key").columns
        ).withColumns(
            {
                "status": F.when(is_accepted, lookup_status).otherwise(F.col("status")),
                "row_id": F.when(is_accepted, F.col("row_id")),
                "matched": F.when(is_accepted, F.col("matched")),
            }
        )

    def suggest(
        self,
        search_requests: DataFrame,
        limit: int = MAX_SUGGESTIONS,
        min_length: int = 1,
    ) -> DataFrame:
        """Return one row per autocomplete request, with the ``suggestions`` for its query ``q``."""
        keyed = search_requests.select(
            "request_id", "requested_at", search_key(F.col("q")).alias("search_key")
        )
        return self.with_suggestions(
            checkpoint(deduplicate_requests(keyed)), limit, min_length
        )

    def with_suggestions(
        self, requests: DataFrame, limit: int = MAX_SUGGESTIONS, min_length: int = 1
    ) -> DataFrame:
        """Add the first ``limit`` distinct titles containing ``search_key``; keys under ``min_length`` get none."""
        search_terms = requests.select(F.col("search_key").alias("needle")).filter(
            F.length("needle") >= min_length
        )
        suggestions = (
            self._first_containing(search_terms.distinct(), limit)
            .join(self._titles.select("id", "title"), "id")
            .groupBy(F.col("needle").alias("search_key"))
            .agg(collect_ranked(F.col("title")).alias("suggestions"))
        )
        joined = lookup(
            requests, suggestions, on=["search_key"], spread_by=["request_id"]
        )
        return joined.withColumn("suggestions", F.coalesce("suggestions", F.array()))

    def _first_containing(self, search_terms: DataFrame, k: int) -> DataFrame:
        can_use_index = self._anchors is not None and k <= MAX_SUGGESTIONS
        candidates = (
            self._anchors.narrow(self._titles, search_terms)
            if can_use_index
            else self._titles
        )
        return find_texts_containing(search_terms, candidates, k)
