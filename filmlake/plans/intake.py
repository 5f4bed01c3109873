"""Ingestion queries for CSV deliveries, raw request bodies and typed requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.serving.requests import (
    BODY_FIELDS,
    ingest_request_bodies,
    deduplicate_requests,
    route,
)
from filmlake.sources.deliveries import Delivery
from filmlake.sources.ingest import (
    MAX_PREVIEW_COLUMNS,
    CREDITS,
    FILMS,
    KEYWORDS,
    QUARANTINE_TABLE,
    SOURCES,
    Source,
    check_sources,
    ingest,
)
from filmlake.sources.tables import FILM_FIELDS, read_table, table_path
from filmlake.storage import path_exists, scratch_path


def check_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the three sources are present and summarise their contents before ingestion."""
    return check_sources(_read_delivery(spark, data_dir))


def ingest_film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the film CSV files into one table and return the raw records; ``row_id`` preserves input order."""
    return ingested_film_table(spark, data_dir).select(
        "file_id", "record_no", "row_id", *FILM_FIELDS
    )


def ingested_film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the film CSV files and return the full table, including the numeric ``film_id``."""
    return _ingest(spark, data_dir, FILMS)[FILMS.table]


def ingest_keywords_credits_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the optional keyword and credit CSV files into two ordered tables and return their union."""
    tables = _ingest(spark, data_dir, KEYWORDS, CREDITS)
    keywords, credits = (
        tables[source.table].select(
            F.lit(source.name).alias("source_name"),
            "file_id",
            "record_no",
            "row_id",
            "film_id",
            F.col(source.list_column).alias("list_text"),
            "entries",
        )
        for source in (KEYWORDS, CREDITS)
    )
    return keywords.unionByName(credits)


def list_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three sources and return the records quarantined for having too many fields."""
    return _ingest(spark, data_dir, *SOURCES)[QUARANTINE_TABLE]


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first column names, from the file schema, of each existing catalogue table."""
    profiles = []
    for source in SOURCES:
        path = table_path(data_dir, source.table)
        if source.required or path_exists(spark, path):
            table = spark.read.parquet(path)
            profiles.append(
                table.agg(
                    F.lit(source.table).alias("table_name"),
                    F.count("*").alias("n_rows"),
                    F.lit(",".join(table.columns[:MAX_PREVIEW_COLUMNS])).alias(
                        "first_columns"
                    ),
                )
            )
    return reduce(DataFrame.unionByName, profiles)


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON bodies into typed requests, quarantine invalid ones and return each request's outcome."""
    bodies = read_table(spark, data_dir, "request_bodies")
    accepted, rejected = ingest_request_bodies(bodies, scratch_path(spark, "requests"))
    outcomes = accepted.withColumn("status", F.lit("ok")).unionByName(
        rejected, allowMissingColumns=True
    )
    return outcomes.select("request_id", "route", "status", *BODY_FIELDS)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and route it to a model, applying the service defaults."""
    routed = route(read_table(spark, data_dir, "title_requests"))
    return deduplicate_requests(routed.select("request_id", "model_used", "status"))


def _read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_table(read_table(spark, data_dir, "csv_files"))


def _ingest(
    spark: SparkSession, data_dir: str, *sources: Source
) -> dict[str, DataFrame]:
    return ingest(
        _read_delivery(spark, data_dir), scratch_path(spark, "ingest"), sources
    )
