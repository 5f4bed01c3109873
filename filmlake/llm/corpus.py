"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.bounded import broadcast_if_small, collect_bounded
from filmlake.operators.ranking import top_k
from filmlake.session import session_setting
from filmlake.storage import materialize

ROW_KEY = ("doc_id", "row_hash")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALLEST_TASK_SHARE = 32
_CANDIDATES_PER_RESULT = 64


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key(content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return the ``ROW_KEY`` columns. The content hash distinguishes rows with the same id."""
    return [document_id(), F.xxhash64(*content_cols).alias("row_hash")]


def split_at_spaces(text: Column) -> Column:
    """Split on spaces and drop empty strings. A single literal delimiter avoids regex matching."""
    return F.array_remove(F.split(text, " "), "")


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return split_at_spaces(F.regexp_replace(text, r"[\x09-\x0D]", " "))


def window_starts(length: Column, width: Column | int, step: int = 1) -> Column:
    """Return zero-based sliding window offsets. A sequence shorter than ``width`` produces one window."""
    return F.sequence(F.lit(0), F.greatest(length - width, F.lit(0)), F.lit(step))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df, label)


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def get_most_frequent(counts: DataFrame, column: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count`` from a materialized table, breaking ties by ``column``.

    Values with a tiny share of the total count are filtered out first, which bounds the sort at any cardinality.
    """
    min_count = total(counts, "count") // (_CANDIDATES_PER_RESULT * max(1, limit))
    return collect_bounded(
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), column)
        .limit(limit),
        limit,
    )


def choose_partition_count(
    df: DataFrame, row_size: Column | str, max_partition_size: int
) -> int:
    """Return the partition count for ``max_partition_size``, using smaller partitions if cores would be idle."""
    required_partitions = total(df, row_size) / max_partition_size
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(required_partitions),
        min(parallelism, int(required_partitions * _SMALLEST_TASK_SHARE)),
    )


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``annotations_df``, which must have at most one row per ``ROW_KEY``."""
    annotation_cols = [name for name in annotations_df.columns if name not in ROW_KEY]
    joined_df = (
        docs.drop(*annotation_cols)
        .alias("docs")
        .join(annotations_df.alias("facts"), _row_key_join_condition(("text",)), "left")
    )
    return joined_df.select("docs.*", *[f"facts.{name}" for name in annotation_cols])


def drop_rejected(
    docs: DataFrame, rejected_df: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Anti-join ``docs`` to ``rejected_df`` on ``ROW_KEY``. Small key sets are broadcast to avoid shuffling text."""
    keys = broadcast_if_small(rejected_df.select(*ROW_KEY))
    return docs.alias("docs").join(
        keys.alias("facts"), _row_key_join_condition(content_cols), "left_anti"
    )


def deduplicate_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``ROW_KEY`` in ``keys``, breaking ties by a hash of all columns."""
    if keys.isEmpty():
        return docs.limit(0)
    matched_docs = docs.alias("docs").join(
        keys.alias("facts"), _row_key_join_condition(("text",)), "left_semi"
    )
    keyed_docs = matched_docs.select(*row_key(), F.struct("*").alias("document"))
    return top_k(keyed_docs, ROW_KEY, [F.xxhash64(F.to_json("document"))], 1).select(
        "document.*"
    )


def _row_key_join_condition(content_cols: Sequence[str]) -> Column:
    row_hash = F.xxhash64(*[f"docs.{name}" for name in content_cols])
    return F.col("docs.doc_id").eqNullSafe(F.col("facts.doc_id")) & (
        row_hash == F.col("facts.row_hash")
    )
