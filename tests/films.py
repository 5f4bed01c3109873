"""A hand-written catalogue of seven synthetic films, each covering different edge cases."""

from datetime import UTC, datetime

from filmlake.films.catalogue import Catalogue
from filmlake.sources.tables import FILM_TABLE
from tests.support import make_table

_COLUMNS = "id title genres vote_average vote_count popularity runtime budget revenue original_language".split()
_DRAMA_AND_WAR = "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'War'}]"
_FILMS = [
    ("1", "Alpha", _DRAMA_AND_WAR, "7.0", "100", "5.0", "100", "1000", "3000", "en"),
    ("2", "alpha", "[]", "6.4", "100", "5.0", "90", "0", "50", "fr"),
    (
        "3",
        "Alphabet",
        """[{'id': 1, 'name': "Director's cut"}]""",
        "6.5",
        "10",
        "1.0",
        "0",
        "10",
        "20",
        None,
    ),
    ("4", None, "[{'id': 1, 'name': None}]", "8.0", "1", "0.5", "80", "5", "1", "en"),
    ("x-y", "Beta", "broken [", "abc", "NaN", "1d", "80", "/a.jpg", "1", "xx"),
    ("5", "Gamma", None, "6.5", "40", "2.0", "60", "7", "9", "en"),
    (
        "6",
        "Gamma",
        r"[{'id': 1, 'name': 'caf\xe9'}]",
        "5.0",
        "40",
        "2.0",
        "60",
        "7",
        "9",
        "de",
    ),
]
_OVERVIEWS = [
    "A ship at war.",
    "The ship sinks.",
    "Letters.",
    None,
    "The sea, the sea.",
    "",
    "And then it was not.",
]
_KEYWORDS = [
    ("1", "[{'id': 9, 'name': 'sea'}]"),
    ("01", "[{'id': 8, 'name': 'ship'}]"),
    ("99", "[]"),
    ("x-y", "[]"),
]
_CREDITS = [
    ("1", "[{'cast_id': 1}, {'cast_id': 2}]"),
    ("1", "[]"),
    ("2", None),
    ("2", "[1]"),
    ("3", "{'cast_id': 1}"),
    ("5", "[{'a': None, 'b': True}]"),
    ("x-y", "[1]"),
]


def make_sample_catalogue(spark):
    def make_indexed_table(name, columns, rows):
        return make_table(
            spark,
            name,
            [{"row_id": i, **dict(zip(columns, row))} for i, row in enumerate(rows)],
        )

    return Catalogue(
        make_indexed_table(
            FILM_TABLE,
            [*_COLUMNS, "overview"],
            [(*film, text) for film, text in zip(_FILMS, _OVERVIEWS)],
        ),
        make_indexed_table("movie_keywords", ["id", "keywords"], _KEYWORDS),
        make_indexed_table("movie_credits", ["id", "cast_list"], _CREDITS),
    )


def make_request_log(spark, name, requests):
    """Build a request log with sequential IDs from 0 and a fixed timestamp, unless a request overrides them."""
    timestamp = datetime(2024, 3, 1, 12, tzinfo=UTC)
    return make_table(
        spark,
        name,
        [
            {"request_id": i, "requested_at": timestamp, **request}
            for i, request in enumerate(requests)
        ],
    )
