"""Validate a CSV delivery and load it into the film, keywords and credits tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.csv_text import count_fields, split_fields
from filmlake.functions.literals import list_length
from filmlake.functions.numbers import parse_film_id
from filmlake.operators.bounded import create_local_df
from filmlake.operators.ranking import with_row_index
from filmlake.session import map_concurrently
from filmlake.sources.deliveries import Delivery
from filmlake.sources.tables import FILM_FIELDS, FILM_TABLE, table_path
from filmlake.storage import checkpoint

QUARANTINE_TABLE = "quarantined_records"
MAX_PREVIEW_COLUMNS = 10


@dataclass(frozen=True)
class Source:
    """A CSV source and its target table.

    ``text_schema`` maps each table column to its CSV header name. All are read as strings
    with no schema inference, so a title such as ``NA`` or ``1984`` is preserved verbatim.
    """

    name: str
    table: str
    text_schema: Mapping[str, str]
    list_column: str | None = None
    required: bool = False


FILMS = Source(
    FILM_TABLE, FILM_TABLE, {field: field for field in FILM_FIELDS}, required=True
)
KEYWORDS = Source(
    "keywords",
    "movie_keywords",
    {"id": "id", "keywords": "keywords"},
    list_column="keywords",
)
CREDITS = Source(
    "credits",
    "movie_credits",
    {"id": "id", "cast_list": "cast"},
    list_column="cast_list",
)
SOURCES = (FILMS, KEYWORDS, CREDITS)


def check_sources(delivery: Delivery) -> DataFrame:
    """Return one row per source, present or not, with its file count, record count and first column names.

    ``wide_records`` and ``short_records`` count records with more and fewer fields than their file's header.
    """
    is_known_source = F.col("source_name").isin([source.name for source in SOURCES])
    is_header = F.col("record_no") == 0
    header_preview = F.array_join(F.slice("header", 1, MAX_PREVIEW_COLUMNS), ",")
    file_counts = (
        delivery.files.filter(is_known_source)
        .groupBy("source_name")
        .agg(F.count("*").alias("files"))
    )
    record_stats = (
        delivery.records.filter(is_known_source)
        .select(
            "source_name",
            (count_fields(F.col("record_text")) - F.size("header")).alias("surplus"),
            F.when(is_header, F.struct("file_id", header_preview.alias("names"))).alias(
                "heading"
            ),
        )
        .groupBy("source_name")
        .agg(
            F.count_if(F.col("heading").isNull()).alias("records"),
            F.count_if(F.col("surplus") > 0).alias("wide_records"),
            F.count_if(F.col("surplus") < 0).alias("short_records"),
            F.min("heading")["names"].alias("first_columns"),
        )
    )
    expected_sources = create_local_df(
        file_counts.sparkSession,
        [(source.name, source.required) for source in SOURCES],
        "source_name string, required boolean",
    )
    count_cols = ["files", "records", "wide_records", "short_records"]
    return (
        expected_sources.join(file_counts, "source_name", "left")
        .join(record_stats, "source_name", "left")
        .fillna(0, count_cols)
        .select(
            "source_name",
            (F.col("files") > 0).alias("present"),
            "required",
            *count_cols,
            "first_columns",
        )
    )


def ingest(
    delivery: Delivery, data_dir: str, sources: Sequence[Source] = SOURCES
) -> dict[str, DataFrame]:
    """Write one table per source and a quarantine table to ``data_dir``; return them keyed by table name.

    Columns are resolved by header name, and short records are padded with nulls. A record with more
    fields than its header cannot be aligned with it, so it is quarantined verbatim. ``row_id``
    numbers a source's valid records in delivery order, which defines "first" for all downstream
    jobs. Existing tables are never overwritten: the write fails instead.
    """
    spark = delivery.records.sparkSession
    records = checkpoint(_align_to_schema(delivery.records, sources))
    is_valid = F.col("found_fields") <= F.col("expected_fields")
    valid_records = records.filter(is_valid).select(
        "source_name", "file_id", "record_no", "values"
    )
    indexed = with_row_index(
        valid_records, ["file_id", "record_no"], "row_id", ["source_name"]
    )

    tables = {source.table: _build_source_table(indexed, source) for source in sources}
    tables[QUARANTINE_TABLE] = records.filter(~is_valid).drop("values")
    map_concurrently(
        spark,
        lambda name: tables[name].write.parquet(table_path(data_dir, name)),
        tables,
    )
    return {
        name: spark.read.schema(df.schema).parquet(table_path(data_dir, name))
        for name, df in tables.items()
    }


def _align_to_schema(records: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Arrange each record's ``values`` in source schema order; keep raw text only for records with extra fields."""
    values = [
        F.when(
            F.col("source_name") == source.name,
            F.array(*map(_get_field_by_header, source.text_schema.values())),
        )
        for source in sources
    ]
    return (
        records.filter(
            F.col("source_name").isin([source.name for source in sources])
            & (F.col("record_no") > 0)
        )
        .withColumn("fields", split_fields(F.col("record_text")))
        .select(
            "source_name",
            "file_id",
            "record_no",
            F.size("header").alias("expected_fields"),
            F.size("fields").alias("found_fields"),
            F.when(F.size("fields") > F.size("header"), F.col("record_text")).alias(
                "record_text"
            ),
            F.coalesce(*values).alias("values"),
        )
    )


def _build_source_table(records: DataFrame, source: Source) -> DataFrame:
    columns = [
        F.col("values")[index].alias(column)
        for index, column in enumerate(source.text_schema)
    ]
    df = (
        records.filter(F.col("source_name") == source.name)
        .select("row_id", "file_id", "record_no", *columns)
        .withColumn("film_id", parse_film_id(F.col("id")))
    )
    return (
        df.withColumn("entries", list_length(F.col(source.list_column)))
        if source.list_column
        else df
    )


def _get_field_by_header(header_name: str) -> Column:
    """Return the field in the first column named ``header_name``, or null if it is empty or missing."""
    index = F.array_position("header", header_name).cast("int") - 1
    return F.nullif(F.get("fields", index), F.lit(""))
