"""Top-k lists, row numbers and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.bounded import BROADCAST_ROWS, broadcast_if_small
from filmlake.storage import checkpoint

_BINS_PER_LOG_UNIT = 64


def top_k(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark limits every group to ``k`` rows before the shuffle (``WindowGroupLimit``), so even the
    largest group shuffles only ``k`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def limit_duplicates(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Keep the ``k`` rows with the lowest ``id`` for each distinct combination of ``columns``."""
    # Sorting by a hash first avoids almost all full array comparisons.
    hashed_df = rows.withColumn("_digest", F.xxhash64(*columns))
    return top_k(hashed_df, ["_digest", *columns], ["id"], k).select(*rows.columns)


def collect_ranked(item: Column) -> Column:
    """Collect ``item`` from a group's ``top_k`` rows into an array of at most ``k`` elements, ordered by rank."""
    return F.sort_array(F.collect_list(F.struct("rank", item.alias("item"))))["item"]


def explode_ranked(rows: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode ``array_col`` into ``item_col`` and a 1-based ``rank``. Both are null for a null or empty array."""
    passthrough_cols = [name for name in rows.columns if name != array_col]
    exploded = rows.select(
        *passthrough_cols, F.posexplode_outer(array_col).alias("rank", item_col)
    )
    return exploded.withColumn("rank", F.col("rank") + 1)


def with_row_index(
    rows: DataFrame, order_by: Sequence[str], name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row index within each group, ordered by ``order_by``, which must be unique.

    Intended for a few large groups. Rows are range-partitioned, numbered within each partition, and
    offset by the group's row count in the preceding partitions.
    """
    sorted_df, range_stats = _sorted_ranges(rows, group_by, order_by, F.lit(1))
    row_index = F.col("_before") + F.col("_serial") - F.col("_first_serial")
    return sorted_df.join(range_stats, ["_group", "_range"]).select(
        *rows.columns, row_index.alias(name)
    )


def exact_quantiles(
    rows: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    many_values: bool = False,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``value``, one column per entry of ``quantiles``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function
    range-partitions the value counts instead, and rereads only the partitions that contain a quantile
    position. Nulls are ignored.

    Set ``many_values`` for high-cardinality data: the input is scanned twice, but only values near a
    quantile are sorted.
    """
    rows = rows.filter(F.col(value).isNotNull())
    counts = (
        _binned_value_counts(rows, value, quantiles, group_by)
        if many_values
        else _value_counts(rows, value, group_by)
    )
    sorted_df, range_stats = _sorted_ranges(counts, group_by, [value], F.col("_copies"))
    positions = {
        name: (F.col("_total") - 1) * float(quantile)
        for name, quantile in quantiles.items()
    }

    def is_in_range(position: Column, start_col: str, size_col: str) -> Column:
        return (position >= F.col(start_col)) & (
            position < F.col(start_col) + F.col(size_col)
        )

    def interpolate(position: Column) -> Column:
        lower = F.max(
            F.when(is_in_range(F.floor(position), "_start", "_copies"), F.col(value))
        )
        upper = F.max(
            F.when(is_in_range(F.ceil(position), "_start", "_copies"), F.col(value))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    range_filters = [
        is_in_range(fn(pos), "_before", "_size")
        for pos in positions.values()
        for fn in (F.floor, F.ceil)
    ]
    range_window = Window.partitionBy("_group", "_range").orderBy(value)
    return (
        sorted_df.join(
            range_stats.filter(reduce(or_, range_filters)), ["_group", "_range"]
        )
        .withColumn(
            "_start",
            F.col("_before") + F.sum("_copies").over(range_window) - F.col("_copies"),
        )
        .groupBy(*group_by)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )


def _value_counts(rows: DataFrame, value: str, group_by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*group_by, value).agg(F.count("*").alias("_copies"))


def _binned_value_counts(
    rows: DataFrame, value: str, quantiles: Mapping[str, float], group_by: Sequence[str]
) -> DataFrame:
    """Like ``_value_counts``, but collapse each bin that contains no quantile to its minimum value.

    Bins are logarithmic, so a group has fewer than 100,000 of them regardless of its size.
    """
    as_double = F.col(value).cast("double")
    rows = rows.withColumn(
        "_bin",
        F.signum(as_double) * F.rint(F.log1p(F.abs(as_double)) * _BINS_PER_LOG_UNIT),
    )
    keys = [*group_by, "_bin"]
    group_window = Window.partitionBy(*group_by)
    bin_size = F.col("_copies")
    bin_end = F.sum(bin_size).over(group_window.orderBy("_bin"))
    total = F.sum(bin_size).over(group_window)
    positions = [(total - 1) * float(quantile) for quantile in quantiles.values()]
    has_quantile = reduce(
        or_,
        [
            (F.ceil(pos) >= bin_end - bin_size) & (F.floor(pos) < bin_end)
            for pos in positions
        ],
    )
    bins = checkpoint(
        rows.groupBy(*keys)
        .agg(
            F.min(value).alias("_least"),
            F.max(value).alias("_most"),
            F.count("*").alias("_copies"),
        )
        .withColumn("_is_open", has_quantile & (F.col("_least") < F.col("_most")))
    )
    target_bins = (
        bins.filter("_is_open").select(*keys).toDF(*[f"_open_{c}" for c in keys])
    )
    if target_bins.count() > BROADCAST_ROWS:
        return _value_counts(rows, value, group_by)
    matched = rows.join(
        F.broadcast(target_bins),
        [F.col(c).eqNullSafe(F.col(f"_open_{c}")) for c in keys],
        "left_semi",
    )
    return _value_counts(matched, value, group_by).union(
        bins.filter("NOT _is_open").select(*group_by, "_least", "_copies")
    )


def _sorted_ranges(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Range-partition and sort ``rows``, and return them with statistics per group and partition.

    The statistics sum the group's ``weight`` within the partition, in preceding partitions and overall.
    """
    # Range boundaries come from a sample; the checkpoint pins them for both uses below.
    sorted_df = checkpoint(
        rows.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "_group": F.struct(*group_by) if group_by else F.lit(0),
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    range_stats = (
        sorted_df.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("_size"), F.min("_serial").alias("_first_serial"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
    return sorted_df, broadcast_if_small(range_stats)
