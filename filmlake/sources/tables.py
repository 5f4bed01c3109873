"""Read the Parquet tables in a data directory with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from filmlake.storage import path_exists

# Name shared by the film table, its CSV source, and the film list in a response.
FILM_TABLE = "movies"
FILM_FIELDS = (
    "id",
    "title",
    "genres",
    "overview",
    "release_date",
    "vote_average",
    "vote_count",
    "popularity",
    "runtime",
    "budget",
    "revenue",
    "original_language",
)

_FILM_SCHEMA = ", ".join(f"{field} string" for field in FILM_FIELDS)
_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp"

SCHEMAS = {
    FILM_TABLE: f"row_id bigint, {_FILM_SCHEMA}",
    "movie_keywords": "row_id bigint, id string, keywords string",
    "movie_credits": "row_id bigint, id string, cast_list string",
    "movie_updates": f"update_id bigint, updated_at timestamp, {_FILM_SCHEMA}",
    "csv_files": "file_id bigint, source_name string, csv_text string",
    "title_requests": (
        f"{_REQUEST_SCHEMA}, route string, movie_title string, n_recommendations int, "
        "model_type string, model string, ensemble_model string"
    ),
    "search_requests": f"{_REQUEST_SCHEMA}, q string",
    "cluster_requests": f"{_REQUEST_SCHEMA}, cluster_method string, n_clusters int, cluster_no int",
    "request_bodies": f"{_REQUEST_SCHEMA}, route string, body string",
    "stop_words": "word string",
}

# Parsing these tables costs far more than reading them.
_PARSE_HEAVY_TABLES = {FILM_TABLE, "movie_keywords", "movie_credits", "csv_files"}
_MICRO_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is expensive to parse and has fewer partitions than cores."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    if name in _PARSE_HEAVY_TABLES and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table, or return ``None`` if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if path_exists(spark, table_path(data_dir, name))
        else None
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = _MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream that picks up new files, about ``batch_bytes`` per micro-batch."""
    # The file source expects a directory; a glob lets it read single-file tables too.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def hash_file_metadata(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> int | None:
    """Hash the file paths, sizes and modification times of the tables that exist, without opening any file."""
    paths = [
        path
        for name in table_names
        if path_exists(spark, path := table_path(data_dir, name))
    ]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
