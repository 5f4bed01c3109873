"""Train/test splitting and class weighting."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.ranking import with_row_index

TRAIN, TEST = "train", "test"


def with_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a train/test ``split`` column based on a hash of ``key``.

    The assignment depends only on the key and seed, so it is stable across retries, repartitioning and
    new rows, which ``randomSplit`` does not guarantee. On average, ``test_fraction`` of the rows are test rows.
    """
    return df.withColumn(
        "split", _split_name(_hash_fraction(key, seed) < test_fraction)
    )


def with_exact_split(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Like ``with_split``, but with exactly ``ceil(test_fraction * df.count())`` test rows. Requires a sort."""
    test_size = math.ceil(test_fraction * df.count())
    indexed_df = with_row_index(
        df.withColumn("_lot", _hash_fraction(key, seed)), ["_lot", key], "_drawn"
    )
    return indexed_df.select(
        *df.columns, _split_name(F.col("_drawn") < test_size).alias("split")
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes of a 0/1 ``label`` the same total weight."""
    total, positives = df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    n_classes = 2 if 0 < positives < total else 1
    class_size = F.when(F.col("label") == 1, float(positives)).otherwise(
        float(total - positives)
    )
    return df.withColumn("weight", total / (n_classes * class_size))


def _hash_fraction(key: str, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a number in [0, 1)."""
    digest = F.md5(F.concat_ws(":", F.col(key), F.lit(seed)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)
