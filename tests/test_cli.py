"""End-to-end CLI tests, from synthetic CSV files to query results."""

import json

import pytest

from filmlake.cli import main
from filmlake.sources.tables import FILM_TABLE, read_table, table_path
from tests.support import collect_sorted_tuples

FILMS_CSV = """id,title,genres,overview,vote_average,vote_count,popularity,runtime,budget,revenue
1,Harbour,"[{'id': 1, 'name': 'Drama'}]",A ship comes home.,7.5,90,3,100,10,40
2,Harbour II,[],"The ship, again.",5.5,20,2,90,20,10
3,Desert,[],Sand.,8.0,70,1,120,5,50
4,Too,[],many,1,1,1,1,1,1,fields
"""


@pytest.fixture
def filmlake(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_csv_to_recommendations_and_stored_clusters(filmlake, tmp_path):
    csv_path = tmp_path / "films.csv"
    dir_args = ["--data", tmp_path / "data", "--models", tmp_path / "models"]
    csv_path.write_text(FILMS_CSV)
    assert f"|{FILM_TABLE}|true|true|1|4|1|0|" in filmlake(
        "check", "--films", csv_path
    ).replace(" ", "")
    assert f"{FILM_TABLE}: 3 rows" in filmlake(
        "ingest", "--films", csv_path, "--output", tmp_path / "data"
    )
    assert "|tfidf|recommendation|NULL|true|" in filmlake(
        "train", *dir_args, "--only", "tfidf"
    ).replace(" ", "")

    response = json.loads(
        filmlake("ask", "recommendations", "harbour", "-n", 1, *dir_args)
    )
    assert [film["title"] for film in response["recommendations"]] == ["Harbour II"]
    assert json.loads(filmlake("ask", "search", "bour", *dir_args)) == {
        "suggestions": ["Harbour", "Harbour II"]
    }

    stdout = filmlake(
        "cluster",
        *dir_args,
        "--hierarchical",
        2,
        "--kmeans",
        1,
        2,
        "--eps",
        100,
        "--min-samples",
        2,
    )
    assert stdout == filmlake("report", "clusterings", *dir_args)
    for row_prefix in (
        "|hierarchical|3|2|0|",
        "|kmeans-1|3|1|0|",
        "|kmeans-2|3|2|0|",
        "|dbscan|3|1|0|",
    ):
        assert row_prefix in stdout.replace(" ", "")


def test_ingest_requires_film_files(filmlake, tmp_path):
    with pytest.raises(SystemExit, match="no film files"):
        filmlake(
            "ingest", "--films", tmp_path / "absent", "--output", tmp_path / "data"
        )
    assert not (tmp_path / "data").exists()


def test_checkpointed_stream_processes_each_request_once(
    filmlake, spark, small_dir, model_dir, tmp_path
):
    command = [
        "answer",
        "clusters",
        "--data",
        small_dir,
        "--models",
        model_dir,
        "--output",
    ]
    filmlake(*command, tmp_path / "batch")
    for _ in range(2):
        filmlake(*command, tmp_path / "stream", "--progress", tmp_path / "progress")
    batch_df, stream_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("batch", "stream")
    )
    assert (
        collect_sorted_tuples(stream_df, *batch_df.columns)
        == collect_sorted_tuples(batch_df)
        != []
    )


def test_update_and_admit_commands_write_tables(filmlake, spark, tiny_dir, tmp_path):
    filmlake("update", "--data", tiny_dir, "--output", tmp_path)
    assert (
        spark.read.parquet(table_path(str(tmp_path), FILM_TABLE))
        .filter("update_id IS NOT NULL")
        .count()
        > 0
    )
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "movie_credits")
    ) == collect_sorted_tuples(read_table(spark, tiny_dir, "movie_credits"))
    stdout = filmlake("admit", "--data", tiny_dir, "--output", tmp_path)
    assert (
        f"accepted: {spark.read.parquet(str(tmp_path / 'title_requests.parquet')).count()},"
        in stdout
    )


def test_score_and_rules_commands_use_stored_decision_tree(
    filmlake, spark, small_dir, model_dir, library, tmp_path
):
    dir_args = ["--data", small_dir, "--models", model_dir]
    filmlake(
        "score", *dir_args, "--output", tmp_path / "scores", "--only", "decision_tree"
    )
    assert (
        spark.read.parquet(str(tmp_path / "scores")).count()
        == library.catalogue.records.count()
    )
    assert "If (vote_average <= 6.45" in filmlake("rules", "decision_tree", *dir_args)
