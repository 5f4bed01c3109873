"""Lookup joins that handle data skew by salting hot join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.bounded import (
    collect_bounded,
    fits_broadcast,
    disable_broadcast,
)
from filmlake.storage import checkpoint

ROWS_PER_SALT = 250_000
MANY_TO_MANY_ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000
SMALL_TABLE_ROWS = 50_000

_SAMPLES_PER_SALT = 100
_SALTS_PER_PARTITION = 4
_NUM_STREAMING_SALTS = 16


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    slice_rows: int = ROWS_PER_SALT,
    both_large: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting each join key that has more than ``slice_rows`` rows.

    A hot key's rows are salted with a hash of ``spread_by``, and its rows in ``lookup_df`` are
    replicated once per salt; other keys join as usual. The result is the same as an unsalted join.

    ``how`` is ``left`` or ``inner``. This call eagerly scans the key columns of ``df`` once, so ``df`` should be
    cheap to compute or checkpointed. Streaming keys cannot be counted in advance, so all of them are salted.
    With ``both_large``, neither side of a batch join is broadcast, regardless of Spark's size estimates.
    """
    if df.isStreaming:
        salted = df.withColumn(
            "_slice", F.pmod(F.hash(*spread_by), F.lit(_NUM_STREAMING_SALTS))
        )
        exploded = lookup_df.withColumn(
            "_slice", F.explode(F.lit(list(range(_NUM_STREAMING_SALTS))))
        )
        return salted.join(exploded, [*on, "_slice"], how).drop("_slice")

    salted, exploded = _salt_join_inputs(
        df, lookup_df, on, spread_by, slice_rows, "_slice"
    )
    return salted.join(
        disable_broadcast(exploded) if both_large else exploded, [*on, "_slice"], how
    ).drop("_slice")


def lookup_many_to_many(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    table_spread_by: Sequence[str],
    slice_rows: int = MANY_TO_MANY_ROWS_PER_SALT,
) -> DataFrame:
    """Run a many-to-many left ``lookup``, salting each join key on whichever side it is skewed."""
    salted, exploded = _salt_join_inputs(
        lookup_df.dropna(subset=list(on)), df, on, table_spread_by, slice_rows, "_part"
    )
    return lookup(
        exploded, salted, [*on, "_part"], spread_by, slice_rows=slice_rows
    ).drop("_part")


def lookup_aggregate(
    df: DataFrame,
    lookup_df: DataFrame,
    agg_expr: Column,
    on: Sequence[str],
    spread_by: Sequence[str],
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a left ``lookup`` against ``lookup_df`` aggregated per join key with ``agg_expr``. Batch only.

    The aggregation runs in the join task, so a result as large as its input, such as a list, is shuffled only once.
    """
    salted, exploded = _salt_join_inputs(
        df, lookup_df, on, spread_by, slice_rows, "_slice"
    )
    return salted.join(
        exploded.groupBy(*on, "_slice").agg(agg_expr), [*on, "_slice"], "left"
    ).drop("_slice")


def lookup_distinct(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Deduplicate ``df`` and run a left ``lookup`` against ``lookup_df``. Batch only.

    The join keys of ``lookup_df`` must be unique and must all occur in ``df``. Duplicate rows have
    the same key and salt, so one shuffle serves both the deduplication and the join.
    """
    salted, exploded = _salt_join_inputs(
        df, lookup_df, on, spread_by, slice_rows, "_slice"
    )
    deduplicated = salted.repartition(*on, "_slice").distinct()
    return deduplicated.join(
        exploded.hint("shuffle_hash"), [*on, "_slice"], "left"
    ).drop("_slice")


def lookup_small_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    max_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Run a left ``lookup``, broadcasting ``lookup_df`` to avoid a shuffle if it fits the row and byte limits."""
    lookup_df = checkpoint(lookup_df)
    if lookup_df.agg(
        (F.count("*") <= max_rows)
        & fits_broadcast(F.to_json(F.struct(*lookup_df.columns)))
    ).first()[0]:
        return df.join(F.broadcast(lookup_df), list(on), "left")
    return lookup(df, lookup_df, on, spread_by)


def copartition_and_sort(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Union both inputs, partition by salted key, and sort each key's ``lookup_df`` rows just before its ``df`` rows.

    Use this instead of ``lookup`` when values are too large to copy onto every row.
    The ``from_table`` column is true for rows from ``lookup_df``.
    """
    salted, exploded = _salt_join_inputs(
        df, lookup_df, on, spread_by, slice_rows, "_slice"
    )
    combined = salted.withColumn("from_table", F.lit(False)).unionByName(
        exploded.withColumn("from_table", F.lit(True)), allowMissingColumns=True
    )
    return (
        combined.repartition(*on, "_slice")
        .sortWithinPartitions(*on, F.desc("from_table"))
        .drop("_slice")
    )


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    slice_rows: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a salt in ``salt_col``, and ``lookup_df`` with each row replicated per salt of its key."""
    hot_keys = F.broadcast(_find_hot_keys(df, on, spread_by, slice_rows))
    is_hot = F.xxhash64(*on) == F.col("_hot_key")
    n_salts = F.coalesce("_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*spread_by), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        df.join(hot_keys, is_hot, "left").select(*df.columns, row_salt.alias(salt_col)),
        lookup_df.join(hot_keys, is_hot, "left").select(
            *lookup_df.columns, all_salts.alias(salt_col)
        ),
    )


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], spread_by: Sequence[str], slice_rows: int
) -> DataFrame:
    """Return the hash and salt count of up to ``MAX_HOT_KEYS`` hot keys, most frequent first.

    Any key past that limit has less than ``1 / MAX_HOT_KEYS`` of the rows. Counts are estimated from
    a hash-based sample, which keeps the shuffle minimal and is deterministic across retries.
    The result is a local DataFrame, so ``df`` is scanned once for both sides of the join and all later uses.
    """
    sample_interval = max(1, slice_rows // _SAMPLES_PER_SALT)
    max_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        df.filter(F.pmod(F.hash(*spread_by), F.lit(sample_interval)) == 0)
        .groupBy(F.xxhash64(*on).alias("_hot_key"))
        .agg(F.ceil(F.count("*") * sample_interval / slice_rows).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .withColumn("_slices", F.least("_slices", F.lit(max_salts)))
    )
    return df.sparkSession.createDataFrame(
        collect_bounded(hot_keys, MAX_HOT_KEYS), hot_keys.schema
    )
