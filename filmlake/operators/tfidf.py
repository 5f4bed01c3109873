"""TF-IDF vectorization of whole texts over a size-limited vocabulary."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.text import terms
from filmlake.operators.bounded import collect_bounded

MAX_VOCABULARY_SIZE = 2**16

# Real terms are never empty, so this sentinel can be appended to every text to count documents in the same pass.
_DOCUMENT_COUNT_SENTINEL = ""


def fit_vocabulary(
    texts: DataFrame,
    stop_words: DataFrame,
    max_terms: int = 5000,
    min_df: int = 1,
    max_df: float = 0.95,
) -> DataFrame:
    """Build a ``(term_id, term, occurrences, documents, idf)`` vocabulary from the ``text`` column.

    Stop words are dropped, as are terms in fewer than ``min_df`` texts or in more than a fraction ``max_df``
    of them. The ``max_terms`` most frequent remaining terms are kept, with ties broken alphabetically.
    Ids are assigned by ascending document frequency, the order in which the cosine search prunes best.
    """
    if max_terms > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"the vocabulary is sent to every task, so it is limited to {MAX_VOCABULARY_SIZE} terms"
        )
    # Each text emits all of its terms, then its distinct terms; the position distinguishes the two.
    emitted_terms = F.concat(
        "terms", F.array_distinct("terms"), F.array(F.lit(_DOCUMENT_COUNT_SENTINEL))
    )
    is_occurrence = F.col("position") < F.col("length")
    term_counts = (
        texts.select(terms(F.col("text")).alias("terms"))
        .select(F.size("terms").alias("length"), emitted_terms.alias("emitted"))
        .select("length", F.posexplode_outer("emitted").alias("position", "term"))
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("documents"),
        )
        .persist()
    )
    try:
        num_documents = term_counts.agg(F.max("documents")).first()[0] or 0
        top_terms = collect_bounded(
            term_counts.filter(
                (F.col("term") != _DOCUMENT_COUNT_SENTINEL)
                & F.col("documents").between(min_df, max_df * num_documents)
            )
            .join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")
            .orderBy(F.desc("occurrences"), "term")
            .limit(max_terms),
            max_terms,
        )
    finally:
        term_counts.unpersist()
    top_terms = top_terms.sort_by([("documents", "ascending"), ("term", "ascending")])
    vocabulary = top_terms.add_column(
        0, "term_id", pa.array(range(top_terms.num_rows), pa.int32())
    )
    idf = F.log((1 + num_documents) / (1 + F.col("documents"))) + 1
    return texts.sparkSession.createDataFrame(vocabulary).withColumn("idf", idf)


def vectorize(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``text`` with ascending ``term_ids`` and their L2-normalized TF-IDF ``weights``.

    No shuffle is needed. A text with no vocabulary terms gets two empty arrays.
    """
    passthrough_cols = [column for column in texts.columns if column != "text"]
    vocabulary_table = collect_bounded(vocabulary, MAX_VOCABULARY_SIZE).sort_by(
        "term_id"
    )
    if not vocabulary_table.num_rows:
        empty_array = F.array()
        return texts.select(
            *passthrough_cols,
            empty_array.cast("array<int>").alias("term_ids"),
            empty_array.cast("array<double>").alias("weights"),
        )
    df = texts.withColumn("terms", terms(F.col("text")))
    for stage in (
        CountVectorizerModel.from_vocabulary(
            vocabulary_table["term"].to_pylist(), inputCol="terms", outputCol="counts"
        ),
        ElementwiseProduct(
            scalingVec=vocabulary_table["idf"].to_numpy(),
            inputCol="counts",
            outputCol="weighted",
        ),
        Normalizer(inputCol="weighted", outputCol="unit"),
    ):
        df = stage.transform(df)
    sparse_vectors = df.select(*passthrough_cols, F.unwrap_udt("unit").alias("unit"))
    return sparse_vectors.select(
        *passthrough_cols,
        F.col("unit.indices").alias("term_ids"),
        F.col("unit.values").alias("weights"),
    )
