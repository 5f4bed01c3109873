"""Tests for type casting, joins, labels, features and updates on the sample catalogue."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from filmlake.films.catalogue import Catalogue
from filmlake.films.features import (
    CLUSTER_FEATURES,
    NoFilmsError,
    can_cluster,
    has_box_office,
    has_votes,
    label_success,
    with_features,
)
from filmlake.films.updates import apply_updates
from filmlake.models.clustering import cluster_features
from filmlake.models.specs import REVENUE, SUCCESS
from filmlake.models.training import LabelledDataset
from filmlake.operators.bounded import create_local_df
from filmlake.operators.encoding import CategoryCodes
from filmlake.operators.holdout import with_exact_split, with_split
from filmlake.operators.scaling import Scaler
from filmlake.sources.tables import FILM_TABLE
from tests.films import make_sample_catalogue
from tests.support import plan_of, make_table, collect_sorted_tuples


@pytest.fixture(scope="module")
def catalogue(spark):
    return make_sample_catalogue(spark)


def collect_column(df, column_name):
    return [
        value
        for _, value in collect_sorted_tuples(
            df, "row_id", F.col(column_name).alias("value")
        )
    ]


def test_parses_raw_film_columns(catalogue):
    assert collect_column(catalogue.films, "film_id") == [1, 2, 3, 4, None, 5, 6]
    assert collect_column(catalogue.films, "genres") == [
        "Drama War",
        "",
        "Director's cut",
        "",
        "",
        "",
        "café",
    ]
    assert collect_column(catalogue.films, "main_genre")[1:5] == [
        "Unknown",
        "Director's cut",
        None,
        "Unknown",
    ]
    assert collect_column(catalogue.films, "original_language")[2] == "en"


def test_cast_count_comes_from_the_first_credits_record(catalogue):
    assert collect_column(catalogue.facts, "cast_count") == [2, 0, 0, 0, 0, 1, 0]


def test_film_has_one_text_per_keyword_record(catalogue):
    texts = sorted(map(tuple, catalogue.texts().collect()))
    assert texts[:2] == [
        (0, 0, "Drama War A ship at war. sea"),
        (0, 1, "Drama War A ship at war. ship"),
    ]
    assert [text[:2] for text in texts[2:]] == [
        (row_id, None) for row_id in range(1, 7)
    ] and texts[4][2] == "  "
    assert collect_column(catalogue.texts(drop_blank=True), "row_id") == [
        0,
        0,
        1,
        2,
        4,
        6,
    ]


def test_keywords_and_credits_are_optional(catalogue):
    films_only_catalogue = Catalogue(catalogue.records)
    assert collect_column(films_only_catalogue.facts, "cast_count") == [0] * 7
    assert (
        collect_column(films_only_catalogue.texts(), "text")[0]
        == "Drama War A ship at war. "
    )


def test_filtered_catalogue_preserves_facts_and_texts(spark, catalogue):
    requested_ids_df = create_local_df(
        spark, [(0,), (0,), (4,), (None,), (99,)], "row_id bigint"
    )
    filtered_catalogue = catalogue.narrowed_to(requested_ids_df)
    assert collect_sorted_tuples(filtered_catalogue.facts) == collect_sorted_tuples(
        catalogue.facts.filter("row_id IN (0, 4)")
    )
    assert collect_sorted_tuples(filtered_catalogue.texts()) == collect_sorted_tuples(
        catalogue.texts().filter("row_id IN (0, 4)")
    )
    assert catalogue.narrowed_to(requested_ids_df, max_rows=1) is catalogue


def test_task_filters_select_eligible_films(catalogue):
    assert collect_column(catalogue.films.filter(has_votes()), "row_id") == [
        0,
        1,
        2,
        3,
        5,
        6,
    ]
    assert collect_column(catalogue.films.filter(has_box_office()), "row_id") == [
        0,
        2,
        3,
        5,
        6,
    ]
    assert collect_column(catalogue.films.filter(can_cluster()), "row_id") == [
        0,
        1,
        3,
        5,
        6,
    ]


def test_success_label_requires_min_rating_and_median_vote_count(catalogue):
    assert collect_column(label_success(catalogue.films), "label") == [1, 0, 0, 0, 1, 0]
    assert collect_column(label_success(catalogue.films, min_vote=5), "label") == [
        1,
        1,
        0,
        0,
        1,
        1,
    ]


def test_features_stay_finite_for_sentinel_and_extreme_values(spark):
    records = [
        {"row_id": 0, "budget": "-1", "runtime": "-1"},
        {"row_id": 1, "budget": "1e-300", "revenue": "1e308", "runtime": "0"},
        {"row_id": 2, "budget": "-1e308", "revenue": "1e308"},
    ]
    features_df = with_features(
        Catalogue(make_table(spark, FILM_TABLE, records)).facts, CLUSTER_FEATURES
    )
    assert collect_sorted_tuples(
        features_df, "row_id", "log_budget", "budget_per_runtime", "roi"
    )[0] == (0, 0.0, 1.0, -1.0)
    scaled_df = features_df.select(*Scaler.fit(features_df, CLUSTER_FEATURES).scaled())
    assert all(abs(value) < 2 for row in scaled_df.collect() for value in row)


@pytest.mark.parametrize(
    "prepare",
    [
        lambda df: LabelledDataset.prepare(df, REVENUE),
        lambda df: LabelledDataset.prepare(df, SUCCESS),
        cluster_features,
    ],
)
def test_raises_when_no_films_are_eligible(catalogue, prepare):
    with pytest.raises(NoFilmsError):
        prepare(catalogue.facts.filter("row_id = 4"))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_unseen_categories_use_fallback_code(spark, many_partitions, broadcast_bytes):
    schema = "id int, genre string, language string"
    fallbacks = {"genre": "Unknown", "language": "en"}
    train_df = create_local_df(
        spark,
        [(0, "war", "fr"), (1, "Unknown", "de"), (2, "Drama", "de"), (3, "Été", "de")],
        schema,
    )
    codes = CategoryCodes(
        CategoryCodes.fit(train_df, fallbacks).table, fallbacks, broadcast_bytes
    )
    encoded_df = codes.encode(
        train_df.union(
            create_local_df(spark, [(4, "New", "xx"), (5, None, "fr")], schema)
        ),
        "id",
    )
    expected = [(0, 2, 1), (1, 1, 0), (2, 0, 0), (3, 3, 0), (4, 1, None), (5, 1, 1)]
    assert (
        collect_sorted_tuples(encoded_df, "id", "genre_encoded", "language_encoded")
        == expected
    )
    assert ("SortMergeJoin" in plan_of(encoded_df)) == (broadcast_bytes == 0)


def test_scaler_uses_population_stddev(spark):
    df = create_local_df(
        spark, [(1.0, 0.1), (3.0, 0.1)], "spread double, constant double"
    )
    assert collect_sorted_tuples(df, *Scaler.fit(df, df.columns).scaled()) == [
        (-1.0, 0.0),
        (1.0, 0.0),
    ]


def test_split_is_independent_of_partitioning_and_other_rows(spark):
    assignments = collect_sorted_tuples(with_split(spark.range(1001), "id"))
    assert (
        collect_sorted_tuples(with_split(spark.range(500).repartition(7), "id"))
        == assignments[:500]
    )
    assert (
        collect_sorted_tuples(with_split(spark.range(1001), "id", seed=0))
        != assignments
    )
    assert 160 < sum(split == "test" for _, split in assignments) < 240
    assert (
        with_exact_split(spark.range(1001), "id").filter("split = 'test'").count()
        == 201
    )


def test_upsert_keeps_latest_version_regardless_of_update_order(spark, catalogue):
    versions = [
        (1, 9, "1", "Kept"),
        (2, 5, "01", "Late"),
        (3, 5, "70", "New"),
        (5, 5, "70", "Newer"),
    ]
    versions.append((4, 5, None, "?"))
    records = [
        {
            "update_id": update_id,
            "updated_at": datetime(2024, 3, day, tzinfo=UTC),
            "id": film_id,
            "title": title,
        }
        for update_id, day, film_id, title in versions * 2
    ]
    updated_df = apply_updates(
        catalogue.records, make_table(spark, "movie_updates", records)
    )
    assert collect_column(updated_df, "title") == [
        "Kept",
        "alpha",
        "Alphabet",
        None,
        "Beta",
        "Gamma",
        "Gamma",
        "Newer",
        "?",
    ]
    assert collect_column(updated_df, "row_id") == list(range(9))
    assert collect_column(updated_df, "budget")[0] is None
