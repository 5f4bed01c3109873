"""Evaluation metrics and summary statistics, computed with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.numbers import safe_ratio
from filmlake.operators.ranking import exact_quantiles

CONFUSION_COUNTS = (
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
)
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
REGRESSION_METRICS = ("r2", "mae", "mse", "rmse")


def classification_metrics(
    scored: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and positive-class metrics for a 0/1 ``label`` and ``prediction``.

    Ratios with a zero denominator are 0. ``roc_auc`` is computed from the 0/1 predictions, so it equals
    the mean recall of the two classes, and is null if either class is missing.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    conditions = [
        (label == actual) & (prediction == predicted)
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    counts = [
        F.count_if(condition).alias(name)
        for condition, name in zip(conditions, CONFUSION_COUNTS)
    ]
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNTS)
    return (
        scored.groupBy(*group_by)
        .agg(F.count("*").alias("examples"), *counts)
        .withColumns(
            {
                "accuracy": safe_ratio(tp + tn, F.col("examples")),
                "precision": safe_ratio(tp, tp + fp),
                "recall": safe_ratio(tp, tp + fn),
                "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
                "roc_auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
            }
        )
    )


def probability_auc(scored: DataFrame) -> float:
    """Compute the exact ROC AUC from ``probability``. Both classes must be present in ``label``."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored)


def regression_metrics(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute R^2, MAE, MSE and RMSE. For a constant ``label``, R^2 is 1 if ``prediction`` is exact, otherwise 0."""
    error = F.col("prediction") - F.col("label")
    mse = F.avg(error * error)
    variance = F.var_pop("label")
    return scored.groupBy(*group_by).agg(
        F.count("*").alias("examples"),
        F.when(variance > 0, 1 - mse / variance)
        .when(mse == 0, 1.0)
        .otherwise(0.0)
        .alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


def describe_features(
    df: DataFrame,
    features: Sequence[str],
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact ``quantiles`` per group and feature."""
    values_df = df.unpivot(list(group_by), list(features), "feature", "value")
    keys = [*group_by, "feature"]
    stats_df = values_df.groupBy(*keys).agg(
        F.count("value").alias("size"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return stats_df.join(
        exact_quantiles(values_df, "value", quantiles, keys, many_values=True),
        keys,
        "left",
    )
