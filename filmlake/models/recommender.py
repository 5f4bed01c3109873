"""Content-based film recommendations using genres, overviews and keywords."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.films.catalogue import TEXT_KEY, Catalogue
from filmlake.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from filmlake.operators.cosine import CosineIndex
from filmlake.operators.joins import lookup
from filmlake.operators.ranking import with_row_index
from filmlake.operators.tfidf import MAX_VOCABULARY_SIZE, fit_vocabulary, vectorize
from filmlake.session import OnceCache, run_concurrently
from filmlake.storage import checkpoint, materialize

MAX_RECOMMENDATIONS = 50


def build_film_vocabulary(
    texts_df: DataFrame, stop_words: DataFrame | None = None, **vocabulary_limits
) -> DataFrame:
    """Fit a vocabulary on film texts. ``stop_words`` has a ``word`` column and defaults to Spark's English list."""
    if stop_words is None:
        stop_word_rows = zip(StopWordsRemover.loadDefaultStopWords("english"))
        stop_words = create_local_df(
            texts_df.sparkSession, stop_word_rows, "word string"
        )
    return fit_vocabulary(texts_df, stop_words, **vocabulary_limits)


@dataclass(frozen=True)
class Recommender:
    """Recommend films by the cosine similarity of their TF-IDF vectors.

    ``vectors`` holds each text's key, ``id``, ``term_ids`` and ``weights``. ``id`` is a zero-based index in file
    order, so each film's texts have contiguous IDs. A loaded recommender also has a prebuilt search index.
    """

    vocabulary: DataFrame
    vectors: DataFrame
    stored_index: CosineIndex | None = None
    _indexes: OnceCache = field(default_factory=OnceCache, init=False, repr=False)

    @classmethod
    def fit(
        cls,
        catalogue: Catalogue,
        stop_words: DataFrame | None = None,
        **vocabulary_limits,
    ) -> Recommender:
        """Compute TF-IDF vectors for all catalogue texts. See ``build_film_vocabulary`` for the options."""
        texts_df = materialize(catalogue.texts(), "film-texts")
        vocabulary_df, text_ids_df = run_concurrently(
            texts_df.sparkSession,
            lambda: build_film_vocabulary(texts_df, stop_words, **vocabulary_limits),
            lambda: broadcast_if_small(
                with_row_index(
                    texts_df.select(F.struct(*TEXT_KEY).alias("key")), ["key"], "id"
                )
            ),
        )
        texts_df = texts_df.join(text_ids_df, F.struct(*TEXT_KEY) == F.col("key")).drop(
            "key"
        )
        return cls(
            vocabulary_df,
            materialize(vectorize(texts_df, vocabulary_df), "film-vectors"),
        )

    def index(self, max_k: int) -> CosineIndex:
        """Return a search index supporting up to ``max_k`` results per query, cached for later batches."""

        def build_index() -> CosineIndex:
            max_texts_per_film = (
                self.vectors.groupBy("row_id").count().agg(F.max("count")).first()[0]
                or 1
            )
            idf = {
                row["term_id"]: row["idf"]
                for row in collect_bounded(
                    self.vocabulary, MAX_VOCABULARY_SIZE
                ).to_pylist()
            }
            return CosineIndex.build(
                self.vectors, max_k, most_skipped=max_texts_per_film, idf=idf
            )

        use_stored_index = (
            self.stored_index is not None and max_k <= self.stored_index.max_k
        )
        return (
            self.stored_index if use_stored_index else self._indexes(max_k, build_index)
        )

    def similar_films(
        self, requests_df: DataFrame, max_k: int, pad: bool = True
    ) -> DataFrame:
        """For each ``(row_id, k)``, find the ``k <= max_k`` texts of other films most similar to its first text.

        Returns ``(row_id, rank, similar_row_id, similarity_score)``, with ties broken by file order. A film with
        several texts can appear more than once. If too few texts share a term, ``pad`` fills the results with the
        first catalogue texts at score 0. Films added after the recommender was fitted get no rows.
        """
        texts_by_request = self.vectors.join(
            requests_df.select("row_id", "k"), "row_id"
        ).groupBy("row_id", "k")
        id_ranges_df = checkpoint(
            texts_by_request.agg(
                F.min("id").alias("id"), F.max("id").alias("last_skipped")
            )
        )
        queries_df = self.vectors.drop("row_id").join(
            broadcast_if_small(id_ranges_df), "id"
        )
        matches_df = materialize(self.index(max_k).search(queries_df), "matches")
        if pad:
            matches_df = matches_df.unionByName(
                checkpoint(self._fillers(matches_df, id_ranges_df))
            )
        return (
            self._named(matches_df)
            .join(id_ranges_df, "id")
            .select("row_id", "rank", "similar_row_id", "similarity_score")
        )

    def best_matches(self, texts_df: DataFrame) -> DataFrame:
        """Return the best match's ``similar_row_id`` and ``similarity_score`` for each new ``(row_id, text)`` row.

        Texts that share no term with the catalogue are omitted.
        """
        # Negative IDs cannot collide with catalogue text IDs.
        queries_df = texts_df.selectExpr(
            "~row_id AS id", "~row_id AS last_skipped", "1 AS k", "text"
        )
        matches_df = self._named(
            checkpoint(self.index(1).search(vectorize(queries_df, self.vocabulary)))
        )
        return matches_df.selectExpr(
            "~id AS row_id", "similar_row_id", "similarity_score"
        )

    def _named(self, matches_df: DataFrame) -> DataFrame:
        film_ids_df = self.vectors.selectExpr(
            "id AS match_id", "row_id AS similar_row_id"
        )
        return lookup(
            matches_df, film_ids_df, on=["match_id"], spread_by=["id"]
        ).withColumnRenamed("score", "similarity_score")

    def _fillers(self, matches_df: DataFrame, id_ranges_df: DataFrame) -> DataFrame:
        # Padding comes from the start of the catalogue, so matches with higher IDs only need to be counted.
        max_padding_id = id_ranges_df.agg(
            F.max(F.expr("k + last_skipped - id"))
        ).first()[0]
        excluded_ids = F.collect_list(
            F.when(F.col("match_id") <= max_padding_id, F.col("match_id"))
        )
        match_summary_df = matches_df.groupBy("id").agg(
            excluded_ids.alias("listed"), F.count("*").cast("int").alias("found")
        )
        incomplete_df = (
            id_ranges_df.join(match_summary_df, "id", "left")
            .withColumn("listed", F.coalesce("listed", F.array()))
            .fillna(0, "found")
            .filter("found < k")
        )
        # The first k texts of other films provide enough padding, even if some of them are already matches.
        candidate_ids = F.expr(
            "transform(sequence(0L, k - 1), place -> if(place < id, place, place + last_skipped - id + 1))"
        )
        padding_ids = F.slice(
            F.array_except(candidate_ids, "listed"), 1, F.col("k") - F.col("found")
        )
        return (
            incomplete_df.select(
                "id", "found", F.posexplode(padding_ids).alias("place", "match_id")
            )
            .filter(F.col("match_id") < self.vectors.count())
            .selectExpr("id", "match_id", "0d AS score", "found + place + 1 AS rank")
        )

    def write(self, path: str) -> None:
        """Write the vocabulary, vectors and search index to a new directory."""
        self.vocabulary.coalesce(1).write.parquet(f"{path}/vocabulary")
        self.vectors.write.parquet(f"{path}/vectors")
        self.index(MAX_RECOMMENDATIONS).write(f"{path}/index")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Recommender:
        """Load a recommender saved by ``write``."""
        vocabulary_df, vectors_df = (
            spark.read.parquet(f"{path}/{name}") for name in ("vocabulary", "vectors")
        )
        return cls(vocabulary_df, vectors_df, CosineIndex.read(spark, f"{path}/index"))
