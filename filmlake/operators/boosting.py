"""Adapt Spark ML's ``GBTRegressor`` to Friedman (2002): initialise with the mean and apply shrinkage to every tree.

Spark gives its first tree full weight. A deep first tree overfits and later trees only fit its residuals,
which makes a small learning rate ineffective. To prevent this, synthetic rows are added with near-zero
weights and labels so extreme that each level of the first tree splits off one group of them on a dedicated
feature. All real rows land in a single leaf, which predicts their mean. The synthetic rows are fitted
exactly, so they have no effect on subsequent trees.

When several thresholds split a node's rows identically, Spark picks the lowest rather than the midpoint.
Deep nodes have wide gaps between feature values, so unseen values would be biased towards the upper branch.
A negated copy of each feature is therefore added, since splits on those have the opposite bias.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Large enough for every synthetic group to survive subsampling and appear in the sample Spark uses for binning.
_MIN_SYNTHETIC_ROWS = 32
_MIN_SYNTHETIC_FRACTION = 1 / 256
_GROUP_WEIGHT_FRACTION = 1e-6
_GROWTH_FACTOR = -4.0
_ROWS_PER_BIN = 2


def booster(trees: int, learning_rate: float, **tree_settings) -> GBTRegressor:
    """Create an estimator for ``add_synthetic_rows`` output that fits the mean, then ``trees`` boosted trees."""
    # Spark fits each tree to twice the residuals, so halve the learning rate.
    return GBTRegressor(
        maxIter=1 + trees,
        stepSize=learning_rate / 2,
        weightCol="weight",
        **tree_settings,
    )


def min_rows_per_task(estimator: GBTRegressor) -> int:
    """Return the minimum number of rows needed to amortise a task's histogram overhead.

    For every tree, each task shuffles all bins of all nodes, including empty ones. With deep trees and few
    rows per task, the shuffle is thousands of times the input size and scales with cores rather than rows.
    """
    return _ROWS_PER_BIN * estimator.getMaxBins() * 2 ** estimator.getMaxDepth()


def build_booster_features(
    vector: Column | str, synthetic_group: Column | float = 0.0
) -> Column:
    """Build the booster's input array from the features, their negations and the synthetic group ID."""
    return F.array_append(
        F.concat(vector, F.transform(vector, lambda value: -value)), synthetic_group
    )


def booster_importances(model: GBTRegressionModel) -> list[float]:
    """Return each original feature's share of the squared error reduction, including splits on its negation."""
    gains = np.sum(np.split(model.featureImportances.toArray()[:-1], 2), axis=0)
    return (gains / (gains.sum() or 1)).tolist()


def add_synthetic_rows(df: DataFrame, key_col: str, max_depth: int) -> DataFrame:
    """Convert ``(key, vector, label)`` rows to weighted booster input and add one synthetic group per tree level."""
    row_count, mean, stddev = df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    sample_fraction = max(_MIN_SYNTHETIC_ROWS / row_count, _MIN_SYNTHETIC_FRACTION)
    groups = F.explode(
        F.lit(
            [float(group) for group in range(1, max_depth + 1)]
            * math.ceil(sample_fraction)
        )
    )
    # Even the least extreme group contributes more squared error than all real rows combined.
    label = mean + (stddev or 1.0) / math.sqrt(_GROUP_WEIGHT_FRACTION) * F.pow(
        _GROWTH_FACTOR, "group"
    )
    synthetic_df = (
        df.filter(F.xxhash64(key_col) / 2.0**64 + 0.5 <= sample_fraction)
        .withColumn("group", groups)
        .select(
            key_col,
            build_booster_features("vector", F.col("group")),
            label,
            F.lit(_GROUP_WEIGHT_FRACTION / sample_fraction),
        )
    )
    return df.select(
        key_col,
        build_booster_features("vector").alias("vector"),
        "label",
        F.lit(1.0).alias("weight"),
    ).union(synthetic_df)
