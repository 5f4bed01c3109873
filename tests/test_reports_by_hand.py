"""Tests for reports on the seven sample films, checked against hand-calculated results."""

import pytest

from filmlake.plans import catalogue, features, intake
from filmlake.sources.tables import FILM_TABLE, table_path
from tests.films import make_sample_catalogue, make_request_log
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("by_hand"))
    films = make_sample_catalogue(spark)
    requests = [
        ("recommendations", "Alpha", 3),
        ("recommendations", "alph", 0),
        ("classify-movie", "zzz", None),
    ]
    requests = [
        dict(zip(["route", "movie_title", "n_recommendations"], request))
        for request in requests
    ]
    tables = {
        FILM_TABLE: films.records,
        "movie_keywords": films.keywords.selectExpr(
            "keywords", "'x' AS extra", "id", "row_id"
        ),
        "movie_credits": films.credits,
        "title_requests": make_request_log(spark, "title_requests", requests),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(base_dir, name))
    return base_dir


def test_profile_reports_columns_from_file_schema(spark, data_dir):
    profile = {
        name: stats for name, *stats in intake.profile_tables(spark, data_dir).collect()
    }
    assert profile["movie_keywords"] == [4, "keywords,extra,id,row_id"]
    assert profile[FILM_TABLE][0] == 7 and profile[FILM_TABLE][1].count(",") == 9


def test_training_coverage(spark, data_dir):
    expected = [
        ("clustering", 5, 2, 2 / 5),
        ("revenue", 5, 2, 2 / 5),
        ("success", 6, 2, 2 / 6),
    ]
    assert (
        collect_sorted_tuples(catalogue.training_coverage(spark, data_dir)) == expected
    )


def test_success_by_genre(spark, data_dir):
    assert set(collect_sorted_tuples(catalogue.success_by_genre(spark, data_dir))) == {
        ("Drama", False, 1, 0, 1.0),
        ("Unknown", False, 1, 1, 0.5),
        ("Director's cut", False, 0, 1, 0.0),
        ("café", False, 0, 1, 0.0),
        (None, False, 0, 1, 0.0),
        (None, True, 2, 4, 2 / 6),
    }


def test_class_weights_are_balanced(spark, data_dir):
    # All six rated films are in the training split, and two of them are successes.
    assert collect_sorted_tuples(features.class_weights(spark, data_dir)) == [
        (0, 6 / (2 * 4), 4),
        (1, 6 / (2 * 2), 2),
    ]


def test_feature_summary(spark, data_dir):
    runtime_stats = (
        features.feature_summary(spark, data_dir).filter("feature = 'runtime'").first()
    )
    # The five runtimes are 60, 60, 80, 90 and 100.
    assert sorted(runtime_stats[1:]) == pytest.approx(
        sorted([5, 78, 320**0.5, 60, 60, 80, 90, 100]), abs=0.005
    )
