"""Tests for the predictive models: metrics, test-set accuracy, inspection and persistence."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from filmlake.models.library import ModelLibrary, list_models
from filmlake.models.specs import REVENUE, SPECS, SUCCESS
from filmlake.models.store import ModelStore
from filmlake.models.training import LabelledDataset, FittedModel
from filmlake.operators.boosting import build_booster_features
from filmlake.operators.bounded import create_local_df
from filmlake.operators.holdout import with_split
from filmlake.operators.metrics import (
    CONFUSION_COUNTS,
    classification_metrics,
    regression_metrics,
)
from tests import brute_force
from tests.support import collect_sorted_tuples

CLASSIFIERS = [name for name, spec in SPECS.items() if spec.task is SUCCESS]
KNN_MODELS = [name for name, spec in SPECS.items() if spec.algorithm == "knn"]


def predict_on_split(library, model_name, split):
    model = library.get(model_name)
    examples_df = with_split(
        library.examples(model.spec.task).rows, "row_id", seed=model.spec.seed
    )
    return (
        model,
        model.predict(examples_df.where(examples_df["split"] == split)).toPandas(),
    )


def test_classification_metrics_match_hand_computed_values(spark):
    mixed_rows = (
        [("mixed", 1, 1)] * 3
        + [("mixed", 1, 0)]
        + [("mixed", 0, 1)] * 2
        + [("mixed", 0, 0)] * 4
    )
    predictions_df = create_local_df(
        spark, [*mixed_rows, ("quiet", 0, 0)], "name string, label int, prediction int"
    )
    assert collect_sorted_tuples(classification_metrics(predictions_df, ["name"])) == [
        pytest.approx(
            ("mixed", 10, 4, 2, 1, 3, 0.7, 0.6, 0.75, 2 / 3, (0.75 + 4 / 6) / 2)
        ),
        ("quiet", 1, 1, 0, 0, 0, 1.0, 0.0, 0.0, 0.0, None),
    ]


def test_regression_metrics_match_hand_computed_values(spark):
    rows = [
        ("a", 1e9, 1e9 + 1),
        ("a", 1e9 + 4, 1e9 + 1),
        ("met", 2.0, 2.0),
        ("missed", 2.0, 5.0),
    ]
    predictions_df = create_local_df(
        spark, rows, "name string, label double, prediction double"
    )
    assert collect_sorted_tuples(regression_metrics(predictions_df, ["name"])) == [
        pytest.approx(("a", 2, -0.25, 2.0, 5.0, 5**0.5)),
        ("met", 1, 1.0, 0.0, 0.0, 0.0),
        ("missed", 1, 0.0, 3.0, 9.0, 3.0),
    ]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifiers_beat_majority_class_baseline_on_test_set(library, name):
    model, test_pdf = predict_on_split(library, name, "test")
    test_metrics = model.metrics["test"]
    is_correct = test_pdf.label == test_pdf.prediction
    assert test_metrics["accuracy"] == pytest.approx(is_correct.mean())
    assert sum(test_metrics[key] for key in CONFUSION_COUNTS) == len(test_pdf)
    assert test_metrics["accuracy"] > 1 - test_pdf.label.mean() + 0.05
    assert test_metrics["roc_auc"] == pytest.approx(
        is_correct.groupby(test_pdf.label).mean().mean()
    )


@pytest.mark.parametrize(
    "name", [name for name in CLASSIFIERS if name not in KNN_MODELS]
)
def test_non_knn_classifiers_exceed_roc_auc_threshold(library, name):
    assert library.get(name).metrics["test"]["roc_auc"] > 0.75


@pytest.mark.parametrize("name", KNN_MODELS)
def test_knn_predictions_match_brute_force(library, name):
    model, test_pdf = predict_on_split(library, name, "test")
    examples_pdf = library.examples(SUCCESS).rows.toPandas().sort_values("row_id")
    train_pdf = examples_pdf[~examples_pdf.row_id.isin(test_pdf.row_id)]
    x_train, x_test = (
        pdf[list(SUCCESS.features)].to_numpy() for pdf in (train_pdf, test_pdf)
    )
    neighbour_indices = brute_force.find_nearest_neighbours(
        x_test / x_train.std(axis=0),
        x_train / x_train.std(axis=0),
        model.spec.settings["k"],
    )
    assert (
        test_pdf.prediction.tolist()
        == (train_pdf.label.to_numpy()[neighbour_indices].mean(axis=1) > 0.5).tolist()
    )


@pytest.mark.parametrize("name", ["revenue_boosting", "revenue_tree"])
def test_regressors_beat_mean_baseline_on_test_set(library, name):
    model, test_pdf = predict_on_split(library, name, "test")
    mae = (test_pdf.label - test_pdf.prediction).abs().mean()
    assert model.metrics["test"]["mae"] == pytest.approx(mae)
    assert mae < 0.75 * (test_pdf.label - test_pdf.label.mean()).abs().mean()


def test_logistic_regression_minimises_loss_with_unit_l2_penalty(library):
    model, train_pdf = predict_on_split(library, "logistic", "train")
    x_train = train_pdf[list(SUCCESS.features)].to_numpy()
    x_train = (x_train - x_train.mean(axis=0)) / x_train.std(axis=0)
    gradient = (
        x_train.T @ (train_pdf.probability - train_pdf.label)
        + model.predictor.stages[0].coefficients.toArray()
    )
    assert np.abs(gradient).max() < 0.02


def test_booster_has_mean_base_estimator_and_300_boosted_trees(library):
    (booster,) = library.get("revenue_boosting").predictor.stages
    assert (
        booster.treeWeights == [1.0] + [0.05 / 2] * 300 and booster.getMaxDepth() == 8
    )
    train_df = library.examples(REVENUE).split(SPECS["revenue_boosting"], "train")
    features_col = array_to_vector(
        build_booster_features(F.array(*REVENUE.features))
    ).alias("features")
    losses = booster.evaluateEachIteration(
        train_df.select(features_col, "label", F.lit(1.0).alias("weight")), "squared"
    )
    assert losses[0] == pytest.approx(
        train_df.agg(F.var_pop("label")).first()[0], rel=0.01
    )
    assert (np.diff(losses) < 0).mean() > 0.95


def test_boosting_starts_from_mean_and_applies_shrinkage(library):
    exact_params = {
        "subsamplingRate": 1.0,
        "maxDepth": 4,
        "maxBins": 1024,
        "minInstancesPerNode": 1,
    }
    single_tree_booster = library.fit_spec(
        SPECS["revenue_boosting"].tuned(trees=1, **exact_params)
    )
    decision_tree = library.fit_spec(SPECS["revenue_tree"].tuned(minInstancesPerNode=1))
    train_df = library.examples(REVENUE).split(single_tree_booster.spec, "train")
    booster_pdf, tree_pdf = (
        model.predict(train_df).toPandas().sort_values("row_id")
        for model in (single_tree_booster, decision_tree)
    )
    label_mean = tree_pdf.label.mean()
    np.testing.assert_allclose(
        booster_pdf.prediction,
        label_mean + 0.05 * (tree_pdf.prediction - label_mean),
        rtol=1e-4,
    )


def test_deep_boosting_partition_count_scales_with_rows_not_cores(spark, monkeypatch):
    partition_counts = []
    original_fit = GBTRegressor.fit
    spec = SPECS["revenue_boosting"]

    def fake_fit(estimator, df):
        return (
            partition_counts.append(df.rdd.getNumPartitions())
            if df.sparkSession is spark
            else original_fit(estimator, df)
        )

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    column_exprs = [
        f"double(hash(id, '{name}')) AS {name}" for name in (*REVENUE.features, "label")
    ]
    for num_rows in (20_000, 340_000):
        FittedModel.fit(
            spec,
            LabelledDataset(
                spark.range(num_rows).selectExpr("id AS row_id", *column_exprs), None
            ),
            measure=False,
        )
    assert partition_counts == [1, min(2, spark.sparkContext.defaultParallelism)]


def test_seeded_fit_is_independent_of_partitioning(
    spark, small_dir, library, many_partitions
):
    assert (
        ModelLibrary.open(spark, small_dir).get("random_forest").metrics
        == library.get("random_forest").metrics
    )


@pytest.mark.parametrize(
    "spec",
    [SPECS["revenue_boosting"].tuned(trees=15), SPECS["logistic"], SPECS["knn"]],
    ids=lambda spec: spec.name,
)
def test_loaded_model_scores_match_fitted_model(spark, library, tmp_path, spec):
    store = ModelStore(spark, str(tmp_path))
    films_df = library.catalogue.facts
    fitted = store.fit_or_load(spec.name, FittedModel, lambda: library.fit_spec(spec))
    loaded = store.fit_or_load(
        spec.name, FittedModel, lambda: pytest.fail("fitted a second time")
    )
    assert (loaded.spec, loaded.scaler, loaded.metrics) == (
        fitted.spec,
        fitted.scaler,
        fitted.metrics,
    )
    columns = ["row_id", "prediction", "probability"]
    assert collect_sorted_tuples(
        loaded.score(films_df), *columns
    ) == collect_sorted_tuples(fitted.score(films_df), *columns)


def test_store_retains_old_versions_and_ignores_incomplete_ones(
    spark, library, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load("logistic", FittedModel)
    first_version, second_version = (
        store.save("logistic", library.get("logistic")) for _ in range(2)
    )
    Path(tmp_path, "logistic", "99990101T000000000000-unfinished").mkdir()
    assert (
        store.latest_version("logistic") == second_version
        and Path(tmp_path, "logistic", first_version).exists()
    )
    assert collect_sorted_tuples(list_models(store).where("available")) == [
        ("logistic", "success", "lr_knn", True)
    ]
