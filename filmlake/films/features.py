"""Training set filters, labels and feature definitions for the film models.

Training and scoring share the same feature definitions to prevent training-serving skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.films.catalogue import DEFAULT_LANGUAGE, NUMERIC_COLUMNS, UNKNOWN_GENRE
from filmlake.functions.numbers import (
    finite,
    or_zero,
    roi_ratio,
    safe_log1p,
    safe_ratio,
)
from filmlake.operators.ranking import exact_quantiles

# Input features for each model type, in feature vector order.
REVENUE_FEATURES = (
    "budget",
    "vote_average",
    "vote_count",
    "runtime",
    "popularity",
    "cast_count",
    "log_budget",
    "log_vote_count",
    "budget_per_runtime",
    "main_genre_encoded",
    "original_language_encoded",
)
SUCCESS_FEATURES = (
    "vote_average",
    "vote_count",
    "runtime",
    "popularity",
    "cast_count",
    "budget",
    "log_vote_count",
    "log_popularity",
    "log_budget",
    "vote_per_cast",
    "budget_per_runtime",
    "main_genre_encoded",
    "original_language_encoded",
)
CLUSTER_FEATURES = (
    "vote_average",
    "vote_count",
    "runtime",
    "popularity",
    "budget",
    "revenue",
    "log_vote_count",
    "log_popularity",
    "log_budget",
    "log_revenue",
    "cast_count",
    "log_cast_count",
    "vote_per_cast",
    "revenue_per_budget",
    "budget_per_runtime",
    "profit",
    "roi",
)

# Categorical columns and their fallback values for categories not seen during training.
CATEGORY_FALLBACKS = {
    "main_genre": UNKNOWN_GENRE,
    "original_language": DEFAULT_LANGUAGE,
}

SUCCESS_VOTE_THRESHOLD = 6.5


class NoFilmsError(ValueError):
    """Raised when no film in the catalogue has the values that a model requires."""


def has_box_office() -> Column:
    """Return the training filter for revenue models. A revenue or budget of 0 means unknown."""
    return (F.col("revenue") > 0) & (F.col("budget") > 0)


def has_votes() -> Column:
    """Return the training filter for success models."""
    return (
        (F.col("vote_count") > 0)
        & (F.col("vote_average") > 0)
        & (F.col("popularity") > 0)
    )


def can_cluster() -> Column:
    """Return the filter for films eligible for clustering."""
    return has_votes() & (F.col("runtime") > 0)


def require_films(films: DataFrame, purpose: str) -> DataFrame:
    """Return ``films``, or raise ``NoFilmsError`` if it is empty."""
    if films.isEmpty():
        raise NoFilmsError(f"no film has the values needed for {purpose}")
    return films


def label_revenue(films: DataFrame) -> DataFrame:
    """Keep films with known revenue and budget, and add their revenue as ``label``."""
    return films.filter(has_box_office()).withColumn("label", F.col("revenue"))


def label_success(
    films: DataFrame, min_vote: float = SUCCESS_VOTE_THRESHOLD
) -> DataFrame:
    """Keep rated films; ``label`` is 1 if the rating is at least ``min_vote`` and the vote count at least the median."""
    rated = films.filter(has_votes())
    median = exact_quantiles(rated, "vote_count", {"median": 0.5}).first()["median"]
    is_success = (F.col("vote_average") >= min_vote) & (
        F.col("vote_count") >= F.lit(median)
    )
    return rated.withColumn("label", is_success.cast("int"))


def with_features(films: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add the requested features as finite doubles. Null numbers count as 0; encoded columns must already exist."""
    base = {name: or_zero(F.col(name)) for name in (*NUMERIC_COLUMNS, "cast_count")}
    feature_exprs = {
        **base,
        **{f"log_{name}": safe_log1p(value) for name, value in base.items()},
        **{
            f"{name}_encoded": F.col(f"{name}_encoded").cast("double")
            for name in CATEGORY_FALLBACKS
        },
        "vote_per_cast": safe_ratio(base["vote_count"], base["cast_count"]),
        "budget_per_runtime": safe_ratio(base["budget"], base["runtime"]),
        "revenue_per_budget": safe_ratio(base["revenue"], base["budget"]),
        "profit": or_zero(finite(base["revenue"] - base["budget"])),
        "roi": roi_ratio(base["revenue"], base["budget"]),
    }
    return films.withColumns({name: feature_exprs[name] for name in feature_names})
