"""Queries that build the feature tables for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.films.catalogue import Catalogue, cast_film_columns
from filmlake.films.features import (
    CATEGORY_FALLBACKS,
    CLUSTER_FEATURES,
    has_votes,
    label_success,
)
from filmlake.models.clustering import cluster_features
from filmlake.models.specs import REVENUE, SUCCESS
from filmlake.models.training import LabelledDataset, fit_category_codes
from filmlake.operators.holdout import (
    TRAIN,
    with_balanced_weights,
    with_exact_split,
    with_split,
)
from filmlake.operators.metrics import describe_features
from filmlake.operators.scaling import Scaler
from filmlake.sources.tables import read_table


def revenue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven features of each film with box office data, with revenue as ``label``."""
    return LabelledDataset.prepare(Catalogue.read(spark, data_dir).facts, REVENUE).rows


def success_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thirteen features of each rated film, with success as ``label``."""
    return LabelledDataset.prepare(Catalogue.read(spark, data_dir).facts, SUCCESS).rows


def clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seventeen features of each film eligible for clustering."""
    return cluster_features(Catalogue.read(spark, data_dir).facts).drop("title")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering features scaled to zero mean and unit variance, as used by the clustering methods."""
    features = clustering_features(spark, data_dir)
    return features.select("row_id", *Scaler.fit(features, CLUSTER_FEATURES).scaled())


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each clustering feature."""
    quartiles = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
    return describe_features(
        clustering_features(spark, data_dir), CLUSTER_FEATURES, quartiles
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal encodings of main genre and language used by the success models."""
    return fit_category_codes(_read_rated_films(spark, data_dir)).table


def encode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each updated film's genre and language, using the fallback code for categories unseen in training."""
    updates = cast_film_columns(read_table(spark, data_dir, "movie_updates")).select(
        "update_id", *CATEGORY_FALLBACKS
    )
    return fit_category_codes(_read_rated_films(spark, data_dir)).encode(
        updates.distinct(), "update_id"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rated film to train or test under both the approximate and the exact 80/20 split."""
    exact_split = with_exact_split(
        _read_rated_films(spark, data_dir).select("row_id"), "row_id"
    )
    return with_split(exact_split.withColumnRenamed("split", "exact_split"), "row_id")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights on the training split for the support vector machine."""
    films = with_split(
        label_success(Catalogue.read(spark, data_dir).films), "row_id", seed=0
    )
    weighted = with_balanced_weights(films.filter(F.col("split") == TRAIN))
    return weighted.groupBy("label", "weight").agg(F.count("*").alias("films"))


def _read_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalogue.read(spark, data_dir).films.filter(has_votes())
