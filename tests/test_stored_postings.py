"""Tests for the storage layout of cosine index postings."""

import pyarrow.parquet as pq

from filmlake.operators import cosine


def test_postings_are_written_to_sorted_files_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cosine, "_MOST_TASK_POSTINGS", 4000, raising=False)
    term_ids_expr = "array(int(id % 50), 50 + int(id div 50)) AS term_ids"
    vectors = spark.range(8000).selectExpr(
        "id", term_ids_expr, "array(0.6d, 0.8d) AS weights"
    )
    index = cosine.CosineIndex.build(vectors, 1)
    index.write(str(tmp_path))
    file_tables = [
        pq.read_table(file, columns=["bucket", "id"])
        for file in (tmp_path / "postings").glob("*.parquet")
    ]
    assert (
        sum(map(len, file_tables)) == index.postings.count()
        and max(map(len, file_tables)) < 6000
    )
    assert all(
        table == table.sort_by([("bucket", "ascending"), ("id", "ascending")])
        for table in file_tables
    )
