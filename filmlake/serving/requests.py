"""Title request validation and model routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.json_text import number_value, parse_object_fields, string_value
from filmlake.functions.text import is_blank, search_key, strip_space
from filmlake.models.recommender import MAX_RECOMMENDATIONS
from filmlake.sources.tables import table_path
from filmlake.storage import checkpoint

RECOMMEND_ROUTE = "recommendations"
REVENUE_ROUTE = "predict-revenue"
CLASSIFY_ROUTE = "classify-movie"

DEFAULT_RECOMMENDATIONS = 10

ACCEPTED_TABLE = "title_requests"
REJECTED_TABLE = "refused_requests"

MODEL_FIELDS = ("model_type", "model", "ensemble_model")
BODY_FIELDS = ("movie_title", "n_recommendations", *MODEL_FIELDS)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate a request log with at-least-once delivery.

    Duplicates are identical in all columns. Comparing whole rows lets Spark use hash aggregation,
    whereas keeping the first row per id would require a sort.
    """
    return requests.distinct()


def route(title_requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive each request's ``model_used``, ``status``, ``search_key`` and effective ``n_recommendations``.

    ``status`` is ``unknown_route``, ``blank``, ``bad_count`` or ``accepted``, whichever applies
    first. ``passthrough_cols`` are appended. This is a plain projection, so it also runs on a stream.
    """
    requested_count = F.coalesce("n_recommendations", F.lit(DEFAULT_RECOMMENDATIONS))
    routed = title_requests.withColumns(
        {
            "n_recommendations": F.when(
                F.col("route") == RECOMMEND_ROUTE, requested_count
            ),
            "model_used": _model_used(),
        }
    )
    status = (
        F.when(F.col("model_used").isNull(), "unknown_route")
        .when(is_blank(F.col("movie_title")), "blank")
        .when(~F.col("n_recommendations").between(1, MAX_RECOMMENDATIONS), "bad_count")
        .otherwise("accepted")
    )
    return routed.select(
        "request_id",
        "requested_at",
        "route",
        search_key(F.col("movie_title")).alias("search_key"),
        "n_recommendations",
        "model_used",
        status.alias("status"),
        *passthrough_cols,
    )


def _model_used() -> Column:
    """Select the model for a request. Model names must match exactly; unknown ones fall back to a default."""
    request_route = F.col("route")
    model_type = F.col("model_type")
    is_random_forest = (
        F.coalesce("ensemble_model", F.lit("random_forest")) == "random_forest"
    )
    classifier = (
        F.when(model_type == "tree", "decision_tree")
        .when(
            model_type == "ensemble",
            F.when(is_random_forest, "random_forest").otherwise("gradient_boosting"),
        )
        .when(F.col("model") == "logistic", "logistic")
        .otherwise("knn")
    )
    return (
        F.when(request_route == RECOMMEND_ROUTE, "tfidf")
        .when(
            request_route == REVENUE_ROUTE,
            F.when(model_type == "tree", "revenue_tree").otherwise("revenue_boosting"),
        )
        .when(request_route == CLASSIFY_ROUTE, classifier)
    )


def parse_bodies(request_bodies: DataFrame) -> DataFrame:
    """Add ``status`` and the five typed fields of the JSON ``body``, which are null unless the status is ``ok``.

    ``malformed`` means the body is not a single strict JSON object. ``bad_field`` means the title is not a
    string, or ``n_recommendations`` is not a number or digit string within the 32-bit integer range.
    ``blank`` means the title is missing or blank.
    """
    raw_fields = F.col("sent")
    is_recommendation = F.col("route") == RECOMMEND_ROUTE
    decoded = request_bodies.withColumn(
        "sent", parse_object_fields(F.col("body"), BODY_FIELDS)
    ).withColumns(
        {
            "movie_title": strip_space(string_value(raw_fields["movie_title"])),
            "n_recommendations": F.when(
                is_recommendation,
                _parse_n_recommendations(raw_fields["n_recommendations"]),
            ),
            **{name: string_value(raw_fields[name]) for name in MODEL_FIELDS},
        }
    )
    has_invalid_title_type = (
        F.col("movie_title").isNull() & raw_fields["movie_title"].isNotNull()
    )
    status = (
        F.when(raw_fields.isNull(), "malformed")
        .when(
            has_invalid_title_type
            | (is_recommendation & F.col("n_recommendations").isNull()),
            "bad_field",
        )
        .when(F.coalesce("movie_title", F.lit("")) == "", "blank")
        .otherwise("ok")
    )
    fields = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in BODY_FIELDS
    ]
    return decoded.withColumn("status", status).select(
        *request_bodies.columns, "status", *fields
    )


def _parse_n_recommendations(raw_value: Column) -> Column:
    """Return the value truncated to an integer, the default if it is missing, or null if it is invalid."""
    text = string_value(raw_value)
    number = F.coalesce(
        number_value(raw_value), F.when(text.rlike(r"\A[0-9]+\z"), text.cast("double"))
    )
    return F.when(raw_value.isNull(), DEFAULT_RECOMMENDATIONS).otherwise(
        number.try_cast("int")
    )


def ingest_request_bodies(
    request_bodies: DataFrame, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted requests to a typed table and quarantine the rest; return both tables.

    Rejected requests keep their status and raw body so they can be inspected and replayed.
    """
    parsed = checkpoint(parse_bodies(deduplicate_requests(request_bodies)))
    is_ok = F.col("status") == "ok"

    def write_and_reload(table_name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(table_path(data_dir, table_name))
        return df.sparkSession.read.schema(df.schema).parquet(
            table_path(data_dir, table_name)
        )

    return (
        write_and_reload(ACCEPTED_TABLE, parsed.filter(is_ok).drop("status", "body")),
        write_and_reload(REJECTED_TABLE, parsed.filter(~is_ok).drop(*BODY_FIELDS)),
    )
