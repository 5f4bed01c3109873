"""Helpers for collecting, creating and broadcasting small DataFrames, and for sizing partitions by row count."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.storage import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
BROADCAST_ROWS = 500_000

_ENTRY_OVERHEAD_BYTES = 64
_MIN_FIT_ROWS_PER_TASK = 3_000
_MAX_FIT_ROWS_PER_TASK = 1_000_000


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a bounded-size result as an Arrow table. Raise ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {df.columns}")
    return table


def fits_broadcast(
    text_col: Column | str, max_bytes: int = MAX_BROADCAST_BYTES
) -> Column:
    """Return an aggregate that estimates whether a table keyed by ``text_col`` fits in ``max_bytes`` of memory."""
    return (
        F.coalesce(F.sum(F.octet_length(text_col) + _ENTRY_OVERHEAD_BYTES), F.lit(0))
        <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows.

    Adaptive query execution would also choose a broadcast join, but only after shuffling the other side.
    """
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a potentially large DataFrame is not broadcast in its next join.

    Spark estimates sizes from compressed files and counts an array as one element. Without the hint, it would
    collect a table of vectors on the driver even when it is dozens of times over the broadcast threshold.
    """
    return df.hint("merge")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no task or Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the number of tasks: one per core, adjusted to target ``min_rows`` to ``max_rows`` rows per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // min_rows)
    return max(1, parallelism, math.ceil(row_count / max_rows))


def repartition_for_fitting(
    df: DataFrame, key_col: str, row_count: int, min_rows: int = 0
) -> DataFrame:
    """Repartition and sort deterministically by the unique ``key_col``, then drop it and checkpoint.

    Spark ML's random numbers depend on partition and row position, so a deterministic layout makes a
    seeded fit reproducible, even after executor loss. Checkpointing also truncates the lineage, keeping the
    query plan out of the hundreds of short tasks that an iterative fit launches. For estimators with high
    fixed overhead per task, set ``min_rows`` to the minimum number of rows per task.
    """
    num_partitions = task_count(
        df.sparkSession,
        row_count,
        max(min_rows, _MIN_FIT_ROWS_PER_TASK),
        _MAX_FIT_ROWS_PER_TASK,
    )
    return checkpoint(
        df.repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
        .drop(key_col)
    )
