"""Tests for request parsing and routing. The bodies below, including the malformed ones, are synthetic."""

import json
import re

import pyarrow.parquet as pq

from filmlake.plans import intake
from filmlake.serving.requests import (
    BODY_FIELDS,
    MODEL_FIELDS,
    ingest_request_bodies,
    parse_bodies,
    route,
)
from filmlake.sources.tables import read_table, table_path
from tests.support import make_table, collect_sorted_tuples

COUNTS = [
    "4.8",
    "-4.8",
    "0",
    "1e2",
    "2147483647",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "1e999",
    "9" * 50,
    '"007"',
    '"-7"',
    '" 7"',
    '"7\\n"',
    '""',
    '"٣"',
    '"2147483648"',
    "null",
    "true",
    "[1]",
    "NaN",
    "01",
    "+1",
    '{"a": 1, "a": 2}',
]
BODIES = [
    None,
    "",
    "null",
    '"text"',
    "{}",
    ' \n{"movie_title": "a"}\r\n',
    '[{"movie_title": "a"}]',
    "{'movie_title': 'a'}",
    '{"movie_title": "a"',
    '{"movie_title": "a",}',
    '{"movie_title": "a"} x',
    '{"movie_title": "a"}{}',
    '{"movie_title": "a"},{}',
    '{"movie_title": "a"},"b"]',
    '{"movie_title": "a"} /* c */',
    '{"movie_title": "raw\ttab"}',
    '{"other": "\\q", "movie_title": "a"}',
    '{"other": "\\\'", "movie_title": "a"}',
    '{"other": [1, }, "movie_title": "a"}',
    '{"movie_title": "\\u00a0\\u0416 it\'s \\"x\\" \\ud83c\\udfac\\n"}',
    '{"movie_title": " \\t"}',
    '{"movie_title": null}',
    '{"movie_title": 1942}',
    '{"movie_title": {"a": 1, "a": 2}}',
    '{"movie_title": "first", "movie_title": "last"}',
    '{"Movie_Title": "a", "client": {"movie_title": "x"}}',
    '{"n_recommendations": "ten"}',
    '{"movie_title":"a","model":{"k":{"a":1,"a":2},"movie_title":"nested"}}',
    '{"model":{"k":{"a":1,"a":2},"model_type":"nested"},"movie_title":"a"}',
    '{"movie\\u005ftitle": "null", "model": "{}", "model_type": "7"}',
    '{"movie_title": "a"},"end"',
    '{"other": ' + "[" * 1001 + "]" * 1001 + ', "movie_title": "a"}',
    '{"other": ' + '{"a": [1, ' * 700 + '"]"' + "]}" * 700 + ', "movie_title": "[]"}',
    '{"other": ' + "[" * 1001 + "1,," + "]" * 1001 + ', "movie_title": "a"}',
    '{"movie_title": ' + "[" * 1001 + "]" * 1001 + "}",
    '{"other": '
    + "7" * 1001
    + ', "movie_title": "'
    + "7" * 1001
    + '", "n_recommendations": 3.'
    + "1" * 1001
    + "}",
    '{"movie_title": "a", "model_type": null, "model": 3, "ensemble_model": ""}',
    *(f'{{"movie_title": "a", "n_recommendations": {count}}}' for count in COUNTS),
]


def reference_outcome(route_name, body):
    def reject_constant(constant):
        raise ValueError(constant)

    null_fields = (None,) * len(BODY_FIELDS)
    try:
        payload = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return "malformed", *null_fields
    title = payload.get("movie_title", "")
    count = None
    if route_name == "recommendations":
        count = payload.get("n_recommendations", 10)
        if isinstance(count, str) and re.fullmatch("[0-9]+", count):
            count = int(count)
        if type(count) not in (int, float) or not -(2**31) - 1 < count < 2**31:
            return "bad_field", *null_fields
        count = int(count)
    if not isinstance(title, str):
        return "bad_field", *null_fields
    if not title.strip():
        return "blank", *null_fields
    models = [
        payload[name] if isinstance(payload.get(name), str) else None
        for name in MODEL_FIELDS
    ]
    return "ok", title.strip(), count, *models


def test_edge_case_bodies_match_reference_parser(spark):
    requests = [
        (route_name, body)
        for route_name in ("recommendations", "classify-movie")
        for body in BODIES
    ]
    records = [
        {"request_id": request_id, "route": route_name, "body": body}
        for request_id, (route_name, body) in enumerate(requests)
    ]
    parsed_df = parse_bodies(
        make_table(spark, "request_bodies", records).repartition(2)
    )
    for route_name, body, *outcome in parsed_df.select(
        "route", "body", "status", *BODY_FIELDS
    ).collect():
        assert tuple(outcome) == reference_outcome(route_name, body), body


def test_logged_bodies_match_reference_parser(spark, each_dir):
    log_rows = pq.read_table(table_path(each_dir, "request_bodies")).to_pylist()
    expected = {
        (row["request_id"], row["route"], *reference_outcome(row["route"], row["body"]))
        for row in log_rows
    }
    actual = collect_sorted_tuples(intake.parse_request_bodies(spark, each_dir))
    assert len(actual) == len(expected) and set(actual) == expected


def test_ingest_writes_accepted_requests_and_keeps_rejected_bodies(spark, tmp_path):
    valid = {
        "request_id": 1,
        "route": "recommendations",
        "body": '{"movie_title": " Alpha "}',
    }
    malformed = {"request_id": 2, "route": "recommendations", "body": "{oops"}
    _, rejected_df = ingest_request_bodies(
        make_table(spark, "request_bodies", [valid, valid, malformed]), str(tmp_path)
    )
    accepted_df = read_table(spark, str(tmp_path), "title_requests")
    assert collect_sorted_tuples(
        accepted_df, "request_id", "movie_title", "n_recommendations"
    ) == [(1, "Alpha", 10)]
    assert collect_sorted_tuples(rejected_df, "request_id", "status", "body") == [
        (2, "malformed", "{oops")
    ]


def test_routing_applies_defaults_and_rejects_invalid_requests(spark):
    cases = [
        ({"route": "recommendations"}, "tfidf", "accepted"),
        ({"route": "recommendations", "n_recommendations": 51}, "tfidf", "bad_count"),
        (
            {"route": "recommendations", "n_recommendations": 0, "movie_title": "\xa0"},
            "tfidf",
            "blank",
        ),
        (
            {"route": "predict-revenue", "n_recommendations": 0, "model_type": "Tree"},
            "revenue_boosting",
            "accepted",
        ),
        (
            {"route": "predict-revenue", "model_type": "tree", "movie_title": None},
            "revenue_tree",
            "blank",
        ),
        ({"route": "classify-movie", "model": "Logistic"}, "knn", "accepted"),
        (
            {"route": "classify-movie", "model_type": "svm", "model": "logistic"},
            "logistic",
            "accepted",
        ),
        (
            {"route": "classify-movie", "model_type": "tree", "model": "logistic"},
            "decision_tree",
            "accepted",
        ),
        (
            {"route": "classify-movie", "model_type": "ensemble"},
            "random_forest",
            "accepted",
        ),
        (
            {"route": "classify-movie", "model_type": "ensemble", "ensemble_model": ""},
            "gradient_boosting",
            "accepted",
        ),
        ({"route": "Recommendations", "movie_title": ""}, None, "unknown_route"),
    ]
    records = [
        {"request_id": request_id, "movie_title": "Alpha", **case[0]}
        for request_id, case in enumerate(cases)
    ]
    actual = collect_sorted_tuples(
        route(make_table(spark, "title_requests", records)),
        "request_id",
        "model_used",
        "status",
    )
    assert actual == [(request_id, *case[1:]) for request_id, case in enumerate(cases)]
