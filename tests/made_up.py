"""Generate a synthetic dataset of films and requests, with a learnable signal and edge-case rows.

The data is skewed: a third of the film records are duplicates of one film, and a third of the requests reference it.
"""

import random

from filmlake.sources.tables import FILM_TABLE, table_path
from tests.films import make_sample_catalogue, make_request_log
from tests.support import make_table

FILMS = 400

_REVENUE_MULTIPLIERS = {"Drama": 1.5, "Comedy": 2.5, "War": 4.0}
_MODEL_CHOICES = [
    {"route": "recommendations", "n_recommendations": 3},
    {"route": "predict-revenue"},
    {"route": "predict-revenue", "model_type": "tree"},
    {"route": "classify-movie"},
    {"route": "classify-movie", "model": "logistic"},
    {"route": "classify-movie", "model_type": "tree"},
    {"route": "classify-movie", "model_type": "ensemble"},
    {
        "route": "classify-movie",
        "model_type": "ensemble",
        "ensemble_model": "gradient_boosting",
    },
]


def write_data_folder(spark, data_dir):
    rng = random.Random(11)
    edge_cases = make_sample_catalogue(spark)
    films = [_make_film(rng, film_id) for film_id in range(100, 100 + FILMS)]
    records = [
        {"row_id": row_id, **film}
        for row_id, film in enumerate(films + films[:1] * (FILMS // 2), start=100)
    ]
    credits = [
        {
            "row_id": row_id,
            "id": film["id"],
            "cast_list": repr([{"lead": None}] * rng.randrange(30)),
        }
        for row_id, film in enumerate(films, start=100)
    ]
    titles = [film["title"].upper() for film in films[1:15]] + [
        " alpha\t",
        "phabet",
        "Beta",
        "zzz",
        "",
        None,
    ]
    title_requests = [
        {"movie_title": title, **choice}
        for title in titles + ["Film 100"] * 10
        for choice in _MODEL_CHOICES
    ]
    cluster_requests = [
        {"cluster_method": method, "n_clusters": n_clusters, "cluster_no": cluster_no}
        for method, n_clusters in [
            ("hierarchical", None),
            ("kmeans", 5),
            ("kmeans", 4),
            ("other", 5),
        ]
        for cluster_no in range(6)
    ]
    updates = [
        {"update_id": update_id, **film}
        for update_id, film in enumerate([*films, {"id": "x", "runtime": "0"}])
    ]
    title_requests_df = make_request_log(spark, "title_requests", title_requests)
    tables = {
        FILM_TABLE: edge_cases.records.union(make_table(spark, FILM_TABLE, records)),
        "movie_keywords": edge_cases.keywords,
        "movie_credits": edge_cases.credits.union(
            make_table(spark, "movie_credits", credits)
        ),
        "movie_updates": make_table(spark, "movie_updates", updates + updates[:9]),
        "title_requests": title_requests_df.union(title_requests_df.limit(9)),
        "cluster_requests": make_request_log(
            spark, "cluster_requests", cluster_requests
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(table_path(data_dir, name))


def _make_film(rng, film_id):
    genre = rng.choice(list(_REVENUE_MULTIPLIERS))
    budget = rng.uniform(1e6, 5e7)
    vote_count = int(rng.lognormvariate(4, 1.2)) + 1
    return {
        "id": str(film_id),
        "title": f"Film {film_id}",
        "genres": repr([{"id": 1, "name": genre}]),
        "overview": " ".join(f"word{rng.randrange(60)}" for _ in range(8)),
        "release_date": f"{rng.randrange(1950, 2020)}-01-01",
        "vote_average": f"{rng.uniform(4, 9):.1f}",
        "vote_count": str(vote_count),
        "popularity": f"{vote_count * rng.uniform(0.05, 0.15):.4f}",
        "runtime": str(rng.randrange(70, 160)),
        "budget": f"{budget:.0f}",
        "revenue": f"{budget * _REVENUE_MULTIPLIERS[genre] * rng.uniform(0.9, 1.1):.0f}",
        "original_language": rng.choice(["en", "en", "fr", None]),
    }
