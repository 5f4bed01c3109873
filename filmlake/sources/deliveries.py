"""Read CSV deliveries from directories or from a table that holds one file per row.

Spark's CSV reader applies one column order to all files and does not expose a record's position or
field count. Ingestion needs all three, so files are read as text and split with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.csv_text import split_fields, split_records
from filmlake.operators.bounded import create_local_df
from filmlake.operators.joins import lookup_small_table
from filmlake.operators.ranking import with_row_index
from filmlake.sources.large_csv import assemble_chunks
from filmlake.storage import checkpoint, path_exists

WHOLE_FILE_BYTES = 32 * 2**20

_FILES_SCHEMA = "source_name string, file_id bigint"
_RECORDS_SCHEMA = "source_name string, file_id bigint, header array<string>, record_no bigint, record_text string"


@dataclass(frozen=True)
class Delivery:
    """The delivered ``files`` (source_name, file_id) and their ``records``.

    Each record includes its file's ``header`` names, its ``record_no`` and its ``record_text``.
    Record 0 is the header line itself, so a header-only file still reports its columns.
    """

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_table(cls, csv_files: DataFrame) -> Delivery:
        """Read ``(source_name, file_id, csv_text)`` rows, each holding a whole file."""
        return cls(
            csv_files.select("source_name", "file_id"), _parse_csv_records(csv_files)
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        source_paths: Mapping[str, str | None],
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> Delivery:
        """Read one directory or single file per source name, skipping missing paths.

        Directories are read recursively. File ids are assigned in path order, with empty files last.
        Files of up to ``whole_file_bytes`` are parsed in a single task; larger ones are first split into
        chunks in parallel, then parsed with the same patterns.
        """
        file_dfs = [create_local_df(spark, [], _FILES_SCHEMA)]
        record_dfs = [create_local_df(spark, [], _RECORDS_SCHEMA)]
        id_offset = 0
        for source_name, path in source_paths.items():
            file_count = (
                len(_read_folder(spark, path).inputFiles())
                if path and path_exists(spark, path)
                else 0
            )
            if file_count:
                source = F.lit(source_name).alias("source_name")
                file_paths = _read_folder(spark, path, "binaryFile").select(
                    "_metadata.file_path"
                )
                indexed = with_row_index(file_paths, ["file_path"], "place")
                manifest = indexed.select(
                    "file_path", source, (F.col("place") + id_offset).alias("file_id")
                )
                record_dfs.append(
                    _read_folder_records(path, checkpoint(manifest), whole_file_bytes)
                )
                file_dfs.append(
                    spark.range(id_offset, id_offset + file_count).select(
                        source, F.col("id").alias("file_id")
                    )
                )
                id_offset += file_count
        return cls(
            reduce(DataFrame.unionByName, file_dfs),
            reduce(DataFrame.unionByName, record_dfs),
        )


def _read_folder(
    spark: SparkSession, path: str, file_format: str = "text", **options
) -> DataFrame:
    return spark.read.load(path, file_format, recursiveFileLookup=True, **options)


def _parse_csv_records(csv_files: DataFrame) -> DataFrame:
    # The outer explode stops the optimiser from splitting each file again just to test for emptiness.
    return (
        csv_files.select(
            "source_name", "file_id", split_records(F.col("csv_text")).alias("records")
        )
        .withColumn("header", split_fields(F.get("records", 0)))
        .select(
            "source_name",
            "file_id",
            "header",
            F.posexplode_outer("records").alias("record_no", "record_text"),
        )
        .filter(F.col("record_no").isNotNull())
        .withColumn("record_no", F.col("record_no").cast("bigint"))
    )


def _read_folder_records(
    path: str, manifest: DataFrame, whole_file_bytes: int
) -> DataFrame:
    spark = manifest.sparkSession
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    small_files = (
        _read_folder(spark, path, wholetext=True)
        .filter(is_small)
        .selectExpr("_metadata.file_path", "value AS csv_text")
    )
    small_file_records = _parse_csv_records(
        lookup_small_table(
            small_files, manifest, on=["file_path"], spread_by=["file_path"]
        )
    )

    lines = _read_folder(spark, path, lineSep="\n").filter(~is_small)
    if lines.isEmpty():
        return small_file_records
    lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    explode_expr = F.posexplode(split_records(F.col("csv_text"))).alias(
        "place", "record_text"
    )
    records = assemble_chunks(lines).select("file_path", "chunk_no", explode_expr)
    records = with_row_index(
        records, ["chunk_no", "place"], "record_no", ["file_path"]
    ).drop("chunk_no", "place")
    headers = (
        records.filter(F.col("record_no") == 0)
        .select("file_path", split_fields(F.col("record_text")).alias("header"))
        .join(manifest, "file_path")
    )
    large_file_records = lookup_small_table(
        records, headers, on=["file_path"], spread_by=["record_no"]
    )
    return small_file_records.unionByName(large_file_records.drop("file_path"))
