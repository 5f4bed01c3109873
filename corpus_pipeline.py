"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

    spark-submit --py-files filmlake.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's output. Rerunning with the output directory of an interrupted run
resumes after the last completed stage, provided the input files have not changed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from filmlake.llm.decontamination import drop_contaminated
from filmlake.llm.quality import filter_by_quality
from filmlake.llm.queries import read_corpus_table, encode_and_decode
from filmlake.llm.simhash import drop_near_duplicates
from filmlake.llm.suffix_dedup import strip_repeats
from filmlake.session import build_session, session_setting
from filmlake.sources.tables import hash_file_metadata
from filmlake.storage import list_child_names, create_marker, path_exists, scratch_path

INPUT_TABLES = ("documents", "labels", "benchmark")
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20

_INPUT_MARKER = "_INPUT-"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, with thresholds calibrated on the labels table."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and drop documents left empty."""
    return strip_repeats(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    _limit_arrow_batch_size(spark)
    return encode_and_decode(docs)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since executors retain much of their peak off-heap memory across stages."""
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the final stage's output.

    Tables are written to ``output_dir/<stage>/attempt-<n>``, by default under the shared checkpoint
    directory. Raises ``ValueError`` if ``output_dir`` was created from different input files.
    """
    output_dir = output_dir or scratch_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir)
    _check_input_digest(spark, sf_dir, output_dir)
    with session_setting(
        spark, ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING)
    ):
        for name, stage in STAGES:
            attempts = len(list_child_names(spark, f"{output_dir}/{name}"))
            path = f"{output_dir}/{name}/attempt-{attempts}"
            if not path_exists(spark, f"{path}/_SUCCESS"):
                path = f"{output_dir}/{name}/attempt-{attempts + 1}"
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


def _check_input_digest(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write or verify the input digest marker, so completed stages are never reused for different input."""
    marker = f"{_INPUT_MARKER}{(hash_file_metadata(spark, sf_dir, INPUT_TABLES) or 0) % 2**64:016x}"
    existing_markers = [
        name
        for name in list_child_names(spark, output_dir)
        if name.startswith(_INPUT_MARKER)
    ]
    if not existing_markers:
        create_marker(spark, f"{output_dir}/{marker}")
    elif existing_markers != [marker]:
        raise ValueError(
            f"{output_dir} was begun from other input files than those in {sf_dir}; name a new folder"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder for the tables of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
