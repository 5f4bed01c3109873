"""Training, hold-out evaluation and scoring of predictive models."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.films.features import CATEGORY_FALLBACKS, require_films, with_features
from filmlake.functions.numbers import finite, or_zero
from filmlake.models.knn import KnnClassifier
from filmlake.models.specs import SUCCESS, TASKS, ModelSpec, Task
from filmlake.operators.boosting import (
    booster,
    build_booster_features,
    min_rows_per_task,
    add_synthetic_rows,
)
from filmlake.operators.bounded import (
    collect_bounded,
    repartition_for_fitting,
    create_local_df,
)
from filmlake.operators.encoding import CategoryCodes
from filmlake.operators.holdout import TEST, TRAIN, with_balanced_weights, with_split
from filmlake.operators.scaling import Scaler
from filmlake.storage import checkpoint

# During training, a main genre with a null name is treated as a separate category.
UNKNOWN_GENRE = "unknown"

# Tree splits are invariant to standardisation, so features are left unscaled to keep thresholds interpretable.
_TREE_ESTIMATORS = {
    "regression_tree": DecisionTreeRegressor,
    "boosted_regression": booster,
    "tree": DecisionTreeClassifier,
    "forest": RandomForestClassifier,
    "boosting": GBTClassifier,
}

# Declare both classes so the probability vector has two entries even if the training data has only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def fit_category_codes(films_df: DataFrame) -> CategoryCodes:
    """Fit integer encodings for the main genres and languages in a task's dataset."""
    return CategoryCodes.fit(
        films_df.fillna(UNKNOWN_GENRE, "main_genre"), CATEGORY_FALLBACKS
    )


@dataclass(frozen=True)
class LabelledDataset:
    """A task's ``rows`` (row_id, features, label) and the category codes used to encode them."""

    rows: DataFrame
    codes: CategoryCodes

    @classmethod
    def prepare(cls, films_df: DataFrame, task: Task) -> LabelledDataset:
        """Label and encode ``Catalogue.facts`` into a dataset shared by all models for the task."""
        labelled_df = require_films(task.label(films_df), f"{task.name} models").fillna(
            UNKNOWN_GENRE, "main_genre"
        )
        codes = fit_category_codes(labelled_df)
        features_df = with_features(codes.encode(labelled_df, "row_id"), task.features)
        return cls(
            checkpoint(features_df.select("row_id", *task.features, "label")), codes
        )

    def split(self, spec: ModelSpec, *split_names: str) -> DataFrame:
        """Add the model's hold-out ``split`` column and return the rows in the given splits."""
        return with_split(self.rows, "row_id", spec.test_share, spec.seed).filter(
            F.col("split").isin(*split_names)
        )


@dataclass(frozen=True)
class FittedModel:
    """A fitted predictor with its category codes, scaler and evaluation ``metrics`` per split."""

    spec: ModelSpec
    codes: CategoryCodes
    scaler: Scaler
    predictor: PipelineModel | KnnClassifier
    metrics: Mapping[str, Mapping[str, float]]

    @classmethod
    def fit(
        cls, spec: ModelSpec, dataset: LabelledDataset, measure: bool = True
    ) -> FittedModel:
        """Fit on the training split. If ``measure`` is set, evaluate on both splits (test only for k-NN)."""
        train_df = require_films(dataset.split(spec, TRAIN), f"training {spec.name}")
        feature_cols = spec.task.features
        scaler = (
            Scaler.identity(feature_cols)
            if spec.algorithm in _TREE_ESTIMATORS
            else Scaler.fit(train_df, feature_cols)
        )
        predictor = _fit_predictor(
            spec,
            train_df.select(
                "row_id", F.array(*scaler.scaled()).alias("vector"), "label"
            ),
        )
        model = cls(spec, dataset.codes, scaler, predictor, metrics={})
        if not measure:
            return model

        eval_df = (
            dataset.split(spec, TEST)
            if spec.algorithm == "knn"
            else dataset.split(spec, TRAIN, TEST)
        )
        metric_rows = collect_bounded(
            spec.task.measure(model.predict(eval_df), ["split"]), max_rows=2
        ).to_pylist()
        return replace(model, metrics={row.pop("split"): row for row in metric_rows})

    def score(
        self,
        films_df: DataFrame,
        key_col: str = "row_id",
        default_code: int | None = None,
    ) -> DataFrame:
        """Encode typed film records, which must include ``cast_count``, and add features and predictions.

        A genre or language with neither a code nor a fallback code uses ``default_code``. If that is ``None``,
        the film gets no prediction. Unlike in training, a negative runtime sets ``budget_per_runtime`` to 0.
        All models except k-NN also support streaming DataFrames.
        """
        features_df = with_features(
            self.codes.encode(films_df, key_col, default_code), self.spec.task.features
        )
        budget_per_minute = F.when(
            F.col("runtime") > 0, F.col("budget_per_runtime")
        ).otherwise(0.0)
        return self.predict(
            features_df.withColumn("budget_per_runtime", budget_per_minute), key_col
        )

    def predict(self, features_df: DataFrame, key_col: str = "row_id") -> DataFrame:
        """Add ``prediction`` and the ``probability`` of success, which is null if the model provides none."""
        scaled_df = features_df.withColumn(
            "vector", F.array(*map(finite, self.scaler.scaled()))
        )
        input_df = scaled_df.withColumns(
            {
                "scorable": F.forall("vector", lambda value: value.isNotNull()),
                "vector": F.transform("vector", or_zero),
            }
        )
        if isinstance(self.predictor, KnnClassifier):
            scored_df = self.predictor.transform(input_df, key_col)
        else:
            vector = (
                build_booster_features("vector")
                if self.spec.algorithm == "boosted_regression"
                else "vector"
            )
            scored_df = self.predictor.transform(
                input_df.withColumn("features", array_to_vector(vector))
            )
        has_probability = "probability" in scored_df.columns
        probability = (
            vector_to_array("probability")[1]
            if has_probability
            else F.lit(None).cast("double")
        )
        output_cols = {"prediction": F.col("prediction"), "probability": probability}
        masked_df = scored_df.withColumns(
            {
                name: F.when(F.col("scorable"), value)
                for name, value in output_cols.items()
            }
        )
        return masked_df.drop("scorable", "vector", "features", "rawPrediction")

    def write(self, path: str) -> None:
        """Write the model to a new directory."""
        spec = {**asdict(self.spec), "task": self.spec.task.name}
        metadata_json = json.dumps(
            {"spec": spec, "scaler": asdict(self.scaler), "metrics": self.metrics}
        )
        create_local_df(
            self.codes.table.sparkSession, [[metadata_json]], "value string"
        ).write.text(f"{path}/description")
        self.codes.table.write.parquet(f"{path}/codes")
        if isinstance(self.predictor, KnnClassifier):
            self.predictor.examples.write.parquet(f"{path}/examples")
        else:
            self.predictor.save(f"{path}/predictor")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> FittedModel:
        """Load a model saved by ``write``."""
        metadata = json.loads(spark.read.text(f"{path}/description").first()["value"])
        spec = ModelSpec(
            **{**metadata["spec"], "task": TASKS[metadata["spec"]["task"]]}
        )
        if spec.algorithm == "knn":
            predictor = KnnClassifier(
                spark.read.parquet(f"{path}/examples"), **spec.settings
            )
        else:
            predictor = PipelineModel.load(f"{path}/predictor")
        codes = CategoryCodes(spark.read.parquet(f"{path}/codes"), CATEGORY_FALLBACKS)
        return cls(
            spec,
            codes,
            Scaler(**metadata["scaler"]),
            predictor,
            metadata.get("metrics", {}),
        )


def _fit_predictor(
    spec: ModelSpec, train_df: DataFrame
) -> PipelineModel | KnnClassifier:
    if spec.algorithm == "knn":
        return KnnClassifier(train_df.toDF("id", "vector", "value"), **spec.settings)

    row_count = train_df.count()
    if spec.algorithm == "boosted_regression":
        train_df = add_synthetic_rows(train_df, "row_id", spec.settings["maxDepth"])
    label = (
        F.col("label")
        .cast("double")
        .alias("label", metadata=_BINARY_LABEL_METADATA if spec.task is SUCCESS else {})
    )
    passthrough_cols = [
        name for name in train_df.columns if name not in ("vector", "label")
    ]
    train_df = train_df.select(
        *passthrough_cols, array_to_vector("vector").alias("features"), label
    )
    # Spark averages the loss over the examples, so an L2 penalty with C = 1 corresponds to regParam = 1 / row_count.
    reg_params = {"regParam": 1 / row_count, "standardization": False}
    if spec.algorithm == "logistic":
        estimator = LogisticRegression(**{**reg_params, **spec.settings})
    elif spec.algorithm == "svm":
        estimator = LinearSVC(**{**reg_params, **spec.settings}, weightCol="weight")
        train_df = with_balanced_weights(train_df)
    else:
        estimator = _TREE_ESTIMATORS[spec.algorithm](**spec.settings, seed=spec.seed)
    min_rows = (
        min_rows_per_task(estimator) if spec.algorithm == "boosted_regression" else 0
    )
    return PipelineModel(
        [
            estimator.fit(
                repartition_for_fitting(train_df, "row_id", row_count, min_rows)
            )
        ]
    )
