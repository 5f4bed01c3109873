"""Apply a kernel to the rows of each bucket, in chunks whose size stays bounded regardless of skew.

Inputs have a ``bucket`` and an ``id`` column. Buckets are spatial regions or ranges of vocabulary terms.
Bucket sizes are broadcast for up to ``BROADCAST_BUCKETS`` buckets, and joined otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.bounded import task_count
from filmlake.operators.joins import lookup
from filmlake.storage import checkpoint

BROADCAST_BUCKETS = 2**19
TILE_ROWS = 2**15

_MIN_ROWS_PER_TASK = 500
_TILES_PER_TASK = 4
_MAX_BUCKET_RANGES = 32


def apply_in_slices(
    rows: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Split each bucket into slices of about ``tile_rows`` rows and call ``kernel`` once per slice.

    The kernel receives the bucket's slice count in the ``slices`` column.
    """
    bucket_sizes = rows.groupBy("bucket").agg(F.count("*").alias("shipped"))
    grid = _TileGrid(bucket_sizes.withColumn("slices", _slices("shipped", tile_rows)))
    return (
        grid.attach(rows)
        .withColumn("slice", _assign_slice("slices"))
        .repartition(grid.tasks, "bucket", "slice")
        .groupBy("bucket", "slice")
        .applyInArrow(lambda tile: kernel(tile), schema)
    )


def apply_in_tiles(
    queries: DataFrame,
    residents: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
    query_slice_rows: int | None = None,
    resident_counts: DataFrame | None = None,
) -> DataFrame:
    """Cogroup queries with the indexed rows (``residents``) of their bucket and call ``kernel`` on each tile.

    Both sides of a large bucket are split into slices of about ``tile_rows`` rows; ``query_slice_rows``
    overrides this for the query (``visitor``) side. A tile pairs one slice from each side.
    ``kernel(queries, residents)`` returns only its results, never all the pairs it compared.

    An index with precomputed ``(bucket, count)`` rows passes them as ``resident_counts``, so that
    ``residents`` is scanned only once and, if file-backed, only in the ranges of the queried buckets.
    """
    index_counts = (
        residents.selectExpr("bucket", "1L")
        if resident_counts is None
        else resident_counts
    )
    combined_counts = queries.selectExpr("bucket", "0L AS r", "1L AS v").union(
        index_counts.selectExpr("*", "0L")
    )
    grid = _TileGrid(
        combined_counts.groupBy("bucket")
        .agg(F.sum("v").alias("v"), F.sum("r").alias("r"))
        .filter("v > 0 AND r > 0")
        .withColumn("visitor_slices", _slices("v", query_slice_rows or tile_rows))
        .withColumn("resident_slices", _slices("r", tile_rows))
        .withColumn("shipped", F.expr("v * resident_slices + r * visitor_slices"))
        .drop("v", "r")
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        tile_keys = ["bucket", "visitor_slice", "resident_slice"]
        replicated = grid.attach(df).select(
            *df.columns,
            _assign_slice(f"{side}_slices").alias(f"{side}_slice"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)).alias(
                f"{other_side}_slice"
            ),
        )
        # Assign new attribute ids to avoid ambiguous columns when both sides derive from the same table.
        return (
            replicated.toDF(*replicated.columns)
            .repartition(grid.tasks, *tile_keys)
            .groupBy(*tile_keys)
        )

    def search_tile(query_slice: pa.Table, index_slice: pa.Table) -> pa.Table:
        return (
            kernel(query_slice, index_slice)
            if query_slice.num_rows and index_slice.num_rows
            else pa.table({})
        )

    index_df = (
        grid.narrow(residents)
        if resident_counts is not None and residents.inputFiles()
        else residents
    )
    tiles = group_by_tile(queries, "visitor", "resident").cogroup(
        group_by_tile(index_df, "resident", "visitor")
    )
    return tiles.applyInArrow(search_tile, schema)


class _TileGrid:
    """Slice counts per bucket, and the number of ``tasks`` needed for the shuffled row count (``shipped``)."""

    def __init__(self, buckets: DataFrame):
        spark = buckets.sparkSession
        self._listed = buckets.limit(BROADCAST_BUCKETS + 1).toArrow()
        self._is_whole = self._listed.num_rows <= BROADCAST_BUCKETS
        if self._is_whole:
            self._table = spark.createDataFrame(self._listed, buckets.schema)
            shuffled_rows = int(self._listed["shipped"].to_numpy().sum())
        else:
            self._table = checkpoint(buckets)
            shuffled_rows = self._table.agg(F.sum("shipped")).first()[0]
        self.tasks = task_count(
            spark, shuffled_rows, _MIN_ROWS_PER_TASK, _TILES_PER_TASK * TILE_ROWS
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        slice_counts = self._table.drop("shipped")
        if self._is_whole:
            return rows.join(F.broadcast(slice_counts), "bucket")
        return lookup(rows, slice_counts, on=["bucket"], spread_by=["id"], how="inner")

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter to a few ranges covering the buckets; unlike a join, this allows Parquet predicate pushdown."""
        buckets = np.sort(self._listed["bucket"].to_numpy())
        if not self._is_whole or not len(buckets):
            return rows
        widest_gaps = np.sort(np.argsort(-np.diff(buckets))[: _MAX_BUCKET_RANGES - 1])
        predicates = [
            (
                f"bucket = {bucket_range[0]}"
                if len(bucket_range) == 1
                else f"bucket >= {bucket_range[0]} AND bucket <= {bucket_range[-1]}"
            )
            for bucket_range in np.split(buckets, widest_gaps + 1)
        ]
        return rows.filter(" OR ".join(predicates))


def _slices(rows: str, slice_rows: int) -> Column:
    return F.ceil(F.col(rows) / slice_rows).cast("int")


def _assign_slice(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id", "bucket"), slice_count_col).cast("int")
