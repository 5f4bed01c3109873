"""Validate CSV ingestion against Python's csv module. The malformed files are synthetic."""

import csv
import io
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from filmlake.functions.csv_text import split_fields
from filmlake.plans import intake
from filmlake.sources.deliveries import Delivery
from filmlake.sources.ingest import QUARANTINE_TABLE, check_sources, ingest
from filmlake.sources.tables import FILM_FIELDS, FILM_TABLE, read_table, table_path
from tests.support import make_table, collect_sorted_tuples
from tests.test_literals import reference_parse_list

KEYWORD_FILES = {
    "b second.csv": 'keywords,extra,id\r\n"[1, 2]",x,0042\r\n\r\n"[]"\r\n',
    "a.csv": '\N{BOM}"id",keywords\n\n1,"[{\'name\': ""it\'s""}]"\n2,a,b\n1,"line\n\nbreak"\nx-y,',
    "c.csv": "",
    "d.csv": "id,keywords\n",
}


def reference_records(csv_text):
    lines = io.StringIO((csv_text or "").removeprefix("\N{BOM}"), newline="")
    return [record for record in csv.reader(lines) if record]


def reference_rows(data_dir, source_name):
    """Yield ``(file_id, record_no, header, fields)`` for each data record of a source, in file and record order."""
    for file in (
        pq.read_table(table_path(data_dir, "csv_files")).sort_by("file_id").to_pylist()
    ):
        records = (
            reference_records(file["csv_text"])
            if file["source_name"] == source_name
            else []
        )
        for record_no, fields in enumerate(records[1:], start=1):
            yield file["file_id"], record_no, records[0], fields


def reference_table(data_dir, source_name):
    valid_rows = [
        row
        for row in reference_rows(data_dir, source_name)
        if len(row[3]) <= len(row[2])
    ]
    for row_id, (file_id, record_no, header, fields) in enumerate(valid_rows):
        values = {name: value for name, value in zip(header, fields) if value}
        has_valid_id = (
            re.fullmatch(r" *[+-]?[0-9]+ *", values.get("id", ""))
            and abs(int(values["id"])) < 2**63
        )
        yield file_id, record_no, row_id, (
            int(values["id"]) if has_valid_id else None
        ), values


def write_files(directory, files):
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_ingested_keywords_and_credits_match_reference(spark, each_dir):
    expected = {
        (
            source,
            *ids,
            values.get(column),
            len(reference_parse_list(values.get(column))),
        )
        for source, column in [("keywords", "keywords"), ("credits", "cast")]
        for *ids, values in reference_table(each_dir, source)
    }
    actual = collect_sorted_tuples(intake.ingest_keywords_credits_csv(spark, each_dir))
    assert len(actual) == len(expected) and set(actual) == expected


def test_ingested_films_match_reference(spark, each_dir, many_partitions):
    expected = {
        (*ids, *map(values.get, FILM_FIELDS))
        for *ids, values in reference_table(each_dir, FILM_TABLE)
    }
    films_df = intake.ingested_film_table(spark, each_dir)
    actual = collect_sorted_tuples(
        films_df, "file_id", "record_no", "row_id", "film_id", *FILM_FIELDS
    )
    assert len(actual) == len(expected) and set(actual) == expected
    assert set(collect_sorted_tuples(intake.ingest_film_table(spark, each_dir))) == {
        row[:3] + row[4:] for row in expected
    }


def test_source_check_and_quarantine_count_the_same_records(spark, each_dir):
    quarantined = collect_sorted_tuples(
        intake.list_quarantined_records(spark, each_dir),
        "source_name",
        "file_id",
        "record_no",
    )
    report = intake.check_source_files(spark, each_dir).collect()
    assert len(report) == 3
    for row in report:
        records = list(reference_rows(each_dir, row.source_name))
        wide_records = [
            (row.source_name, *record_key)
            for *record_key, header, fields in records
            if len(fields) > len(header)
        ]
        assert row.present and row.required == (row.source_name == FILM_TABLE)
        assert (row.records, row.wide_records) == (len(records), len(wide_records))
        assert row.short_records == sum(
            len(fields) < len(header) for _, _, header, fields in records
        )
        assert row.first_columns == ",".join(records[0][2][:10])
        assert [
            entry for entry in quarantined if entry[0] == row.source_name
        ] == wide_records


def test_source_check_reports_missing_and_unreadable_sources(spark):
    files = [
        {"file_id": 1, "source_name": "keywords", "csv_text": None},
        {"file_id": 2, "source_name": "keywords", "csv_text": "\n\nkeywords,id"},
        {
            "file_id": 3,
            "source_name": "keywords",
            "csv_text": "id,keywords\n1\n1,2,3\n",
        },
        {"file_id": 4, "source_name": "credits", "csv_text": ""},
        {"file_id": 5, "source_name": FILM_TABLE.title(), "csv_text": "id\n1"},
    ]
    assert set(
        collect_sorted_tuples(
            check_sources(Delivery.from_table(make_table(spark, "csv_files", files)))
        )
    ) == {
        (FILM_TABLE, False, True, 0, 0, 0, 0, None),
        ("keywords", True, False, 3, 2, 1, 1, "keywords,id"),
        ("credits", True, False, 1, 0, 0, 0, None),
    }


@pytest.mark.parametrize("whole_file_bytes", [10**6, 20])
def test_ingest_from_directories_handles_missing_sources(
    spark, tmp_path, whole_file_bytes
):
    source_dirs = {
        "keywords": write_files(tmp_path / "in", KEYWORD_FILES),
        "credits": str(tmp_path / "no"),
        FILM_TABLE: None,
    }
    delivery = Delivery.from_folders(spark, source_dirs, whole_file_bytes)
    tables = ingest(delivery, str(tmp_path / "out"))

    columns = ["row_id", "file_id", "record_no", "film_id", "keywords", "entries"]
    assert collect_sorted_tuples(tables["movie_keywords"], *columns) == [
        (0, 0, 1, 1, "[{'name': \"it's\"}]", 1),
        (1, 0, 3, 1, "line\n\nbreak", 0),
        (2, 0, 4, None, None, 0),
        (3, 1, 1, 42, "[1, 2]", 2),
        (4, 1, 2, None, "[]", 0),
    ]
    assert collect_sorted_tuples(tables[QUARANTINE_TABLE]) == [
        ("keywords", 0, 2, 2, 3, "2,a,b")
    ]
    assert read_table(spark, str(tmp_path / "out"), "movie_credits").count() == 0
    assert dict(
        collect_sorted_tuples(check_sources(delivery), "source_name", "files")
    ) == {FILM_TABLE: 0, "keywords": 4, "credits": 0}


def test_subdirectories_are_read_in_path_order(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": "id\n1"})
    write_files(tmp_path / "in" / "day=2", {"a.csv": "id\n2"})
    write_files(tmp_path / "in" / "late", {"a.csv": "id\n3"})
    delivery = Delivery.from_folders(spark, {"keywords": input_dir})
    assert collect_sorted_tuples(
        delivery.records.filter("record_no > 0"), "file_id", "record_text"
    ) == [(0, "1"), (1, "2"), (2, "3")]
    assert delivery.files.count() == 3


def test_existing_tables_are_not_overwritten(spark, tmp_path):
    delivery = Delivery.from_folders(spark, {})
    ingest(delivery, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest(delivery, str(tmp_path))


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_whole_file_and_block_reads_match_reference_on_random_quoting(
    spark, tmp_path, many_partitions, whole_file_bytes
):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '"',
        '""',
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\N{BOM}",
    ]
    suffixes = [
        "",
        "end",
        "\n",
        "\r",
        "\r\n",
        '\n1,"[cut',
        '\n1,"[cut\n',
        '\n1,"[cut\r',
    ]
    bodies = ["".join(rng.choices(tokens, k=size)) for size in (0, 40, 300)]
    csv_texts = [
        prefix + body + suffix
        for prefix in ("", "\N{BOM}" * 2)
        for body in bodies
        for suffix in suffixes
        if body or suffix
    ]
    input_dir = write_files(
        tmp_path / "in",
        {f"{file_id:02}.csv": text for file_id, text in enumerate(csv_texts)},
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        records_df = Delivery.from_folders(
            spark, {FILM_TABLE: input_dir}, whole_file_bytes
        ).records
        actual = collect_sorted_tuples(
            records_df, "file_id", "record_no", split_fields(F.col("record_text"))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        (file_id, record_no, fields)
        for file_id, text in enumerate(csv_texts)
        for record_no, fields in enumerate(reference_records(text))
    ]
