"""End-to-end pipeline tests on a synthetic corpus that contains documents for every stage to remove."""

import random

import pytest

import corpus_pipeline
from filmlake.llm.queries import WORD_TOKENIZER
from filmlake.operators.bounded import create_local_df
from filmlake.sources.tables import table_path
from tests.llm.corpora import documents, prose, has_same_rows
from tests.llm.test_tokens import reference_token_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_input_tables(spark, data_dir, texts, labels=(), benchmark_items=()):
    rows = [
        (doc_id, text, "en" if doc_id != 7 else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": documents(spark, rows, SCHEMA),
        "labels": create_local_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return tables["documents"].dtypes


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean = {doc_id: prose(rng, 400) for doc_id in range(200)} | {
        200: prose(rng, 30_000),
        None: prose(rng, 40),
    }
    question = prose(rng, 20)
    unique_text = prose(rng, 150)
    low_quality = {300: None, 301: "", 302: "spam " * 99} | {
        310 + n: prose(rng, 50).replace(" ", " ### ") for n in range(9)
    }
    duplicates = {400: clean[0], 401: f"{clean[200]} edited"}
    texts = (
        clean
        | low_quality
        | duplicates
        | {
            500: f"{unique_text}[{clean[2][100:600]}]",
            501: clean[3][:300],
            600: f"{question}: answer",
        }
    )
    labels = [(doc_id, 1) for doc_id in range(200)] + [(310, 0), (311, 0), (1, None)]
    input_dtypes = write_input_tables(
        spark,
        tmp_path,
        [*texts.items(), (5, clean[5])],
        labels,
        [(1, question), (2, None)],
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    remaining_ids = [*texts, 5]
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [low_quality, [*duplicates, 5], [501], [600]]
    ):
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / "out" / name / "attempt-1"))
        assert stage_df.dtypes == input_dtypes and has_same_rows(
            stage_df.select("doc_id"), zip(remaining_ids)
        )
    expected_texts = clean | {500: f"{unique_text}[]"}
    assert has_same_rows(
        result_df.select("doc_id", "ids"),
        zip(
            expected_texts, reference_token_ids(WORD_TOKENIZER, expected_texts.values())
        ),
    )

    stub_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(expected_texts)


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    write_input_tables(spark, tmp_path, [(1, "one"), (2, "two")])
    paths = str(tmp_path), str(tmp_path / "out")
    stages = [
        ("first", lambda _, df, __: df.filter("doc_id = 2")),
        (
            "second",
            lambda _, df, __: df.selectExpr(
                "string(raise_error('interrupted')) as text"
            ),
        ),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, *paths)

    stages[:] = [
        ("first", lambda *_: pytest.fail("ran again")),
        ("second", lambda _, df, __: df.select("text")),
    ]
    assert has_same_rows(corpus_pipeline.run(spark, *paths), [("two",)])

    new_label_df = create_local_df(spark, [(2, 0)], "doc_id bigint, quality int")
    new_label_df.write.mode("append").parquet(table_path(str(tmp_path), "labels"))
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, *paths)


def test_handles_empty_tables_and_preserves_session_config(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    original_setting = spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == original_setting
