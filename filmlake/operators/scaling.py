"""Standardisation of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.bounded import collect_bounded, create_local_df

_SCHEMA = "columns array<string>, means array<double>, scales array<double>"


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores a mean and scale for each column.

    Spark ML's scaler uses the sample standard deviation and operates on vectors. This one uses the
    population standard deviation and plain column expressions.
    """

    columns: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the scaler to a non-empty DataFrame in a single pass. Constant columns are centred but not scaled."""
        values_df = df.select(
            F.posexplode(F.array(*columns)).alias("position", "value")
        )
        stats_expr = F.array(
            *[agg_fn("value") for agg_fn in (F.min, F.max, F.avg, F.stddev_pop)]
        ).alias("measures")
        column_stats = collect_bounded(
            values_df.groupBy("position").agg(stats_expr), len(columns)
        ).sort_by("position")
        means, scales = zip(
            *(_mean_and_scale(*stats) for stats in column_stats["measures"].to_pylist())
        )
        return cls(list(columns), list(means), list(scales))

    @classmethod
    def identity(cls, columns: Sequence[str]) -> Scaler:
        """Return a scaler that leaves values unchanged."""
        return cls(list(columns), [0.0] * len(columns), [1.0] * len(columns))

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the scaler as a single-row Parquet table."""
        create_local_df(spark, [astuple(self)], _SCHEMA).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler saved by ``write``."""
        return cls(*spark.read.schema(_SCHEMA).parquet(path).first())

    def scaled(self) -> list[Column]:
        """Return the standardised columns, aliased to their original names."""
        return [
            ((F.col(name) - mean) / scale).alias(name)
            for name, mean, scale in zip(
                self.columns, self.means, self.scales, strict=True
            )
        ]


def _mean_and_scale(
    min_value: float, max_value: float, mean: float, stddev: float
) -> tuple[float, float]:
    if min_value == max_value:
        return min_value, 1.0
    if math.isfinite(mean) and 0 < stddev < math.inf:
        return mean, stddev
    # The variance overflowed or underflowed a double; scaling by the maximum absolute value keeps results finite.
    return 0.0, max(-min_value, max_value)
