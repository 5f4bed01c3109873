"""Predictive model specifications and hyperparameters."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from filmlake.films.features import (
    REVENUE_FEATURES,
    SUCCESS_FEATURES,
    label_revenue,
    label_success,
)
from filmlake.operators.metrics import classification_metrics, regression_metrics


@dataclass(frozen=True)
class Task:
    """A prediction task with its feature columns, labelling function and evaluation function."""

    name: str
    features: tuple[str, ...]
    label: Callable[[DataFrame], DataFrame]
    measure: Callable[..., DataFrame]


REVENUE = Task("revenue", REVENUE_FEATURES, label_revenue, regression_metrics)
SUCCESS = Task("success", SUCCESS_FEATURES, label_success, classification_metrics)
TASKS = {task.name: task for task in (REVENUE, SUCCESS)}


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for a model. ``seed`` seeds both the hold-out split and the algorithm.

    ``model_type`` is the public name that callers use to request the model. Models without one are
    used only for comparison.
    """

    name: str
    task: Task
    algorithm: str
    settings: Mapping[str, Any]
    seed: int
    model_type: str | None = None
    test_share: float = 0.2

    def tuned(self, **settings) -> ModelSpec:
        """Return a copy with the given hyperparameters overridden, such as ``maxDepth=6``."""
        return replace(self, settings={**self.settings, **settings})


# Spark ML splits only at bin boundaries. Its default 32 bins are too coarse for long-tailed vote and monetary features.
_SHALLOW_TREE_PARAMS = {"maxDepth": 3, "maxBins": 512}
_FOREST_PARAMS = {"numTrees": 100, "featureSubsetStrategy": "3", **_SHALLOW_TREE_PARAMS}
_SHALLOW_BOOSTING_PARAMS = {"maxIter": 100, "stepSize": 0.1, **_SHALLOW_TREE_PARAMS}
_SINGLE_TREE_PARAMS = {"maxDepth": 4, "minInstancesPerNode": 2, "maxBins": 1024}
_DEEP_BOOSTING_PARAMS = {
    "trees": 300,
    "learning_rate": 0.05,
    "maxDepth": 8,
    "minInstancesPerNode": 2,
    "subsamplingRate": 0.8,
    "maxBins": 256,
}

SPECS = {
    spec.name: spec
    for spec in (
        ModelSpec(
            "revenue_boosting",
            REVENUE,
            "boosted_regression",
            _DEEP_BOOSTING_PARAMS,
            42,
            "gradient_boosting",
        ),
        ModelSpec(
            "revenue_tree", REVENUE, "regression_tree", _SINGLE_TREE_PARAMS, 42, "tree"
        ),
        ModelSpec("logistic", SUCCESS, "logistic", {"maxIter": 1000}, 42, "lr_knn"),
        ModelSpec("knn", SUCCESS, "knn", {"k": 5}, 42, "lr_knn"),
        ModelSpec("decision_tree", SUCCESS, "tree", _SINGLE_TREE_PARAMS, 42, "tree"),
        ModelSpec("random_forest", SUCCESS, "forest", _FOREST_PARAMS, 0, "ensemble"),
        ModelSpec(
            "gradient_boosting",
            SUCCESS,
            "boosting",
            _SHALLOW_BOOSTING_PARAMS,
            0,
            "ensemble",
        ),
        ModelSpec("baseline_logistic", SUCCESS, "logistic", {"maxIter": 1000}, 0),
        ModelSpec("baseline_svm", SUCCESS, "svm", {"maxIter": 1000}, 0),
        ModelSpec("baseline_knn", SUCCESS, "knn", {"k": 5}, 0),
        ModelSpec("baseline_tree", SUCCESS, "tree", _SHALLOW_TREE_PARAMS, 0),
    )
}

SERVED_MODELS = tuple(name for name, spec in SPECS.items() if spec.model_type)

# The four baselines and the ensembles share one hold-out split. This order breaks ties in accuracy.
COMPARED_MODELS = (
    "baseline_logistic",
    "baseline_svm",
    "baseline_knn",
    "baseline_tree",
    "random_forest",
    "gradient_boosting",
)


def get_served_models(task: Task) -> list[str]:
    """Return the names of the models that serve predictions for a task."""
    return [name for name in SERVED_MODELS if SPECS[name].task is task]
