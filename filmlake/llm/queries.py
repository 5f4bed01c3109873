"""Queries that run each corpus operator on a data directory with default settings and summarize its output per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.bpe import BpeCodec
from filmlake.llm.corpus import document_text
from filmlake.llm.decontamination import find_contamination
from filmlake.llm.html_extraction import extract_main_text
from filmlake.llm.lm_scoring import perplexity, score_documents
from filmlake.llm.passages import covered_length
from filmlake.llm.quality import evaluate_quality
from filmlake.llm.sharding import write_shards
from filmlake.llm.simhash import find_near_duplicate_groups
from filmlake.llm.substring_dedup import remove_repeated_words
from filmlake.llm.suffix_dedup import remove_repeated_bytes
from filmlake.llm.token_store import read_documents, write_token_store
from filmlake.llm.tokenizing import resolve_tokenizer_path
from filmlake.sources.tables import table_path
from filmlake.storage import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents. Return per-document counts and a hash of the retained text."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.octet_length(document_text()).cast("long").alias("n_bytes"),
        covered_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    results = evaluate_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the corpus and under a unigram model."""
    return score_documents(read_corpus_table(spark, data_dir)).withColumn(
        "perplexity", perplexity()
    )


def token_id_output(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to a compressed store, then read back each document's location and checksum."""
    path = scratch_path(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_documents(spark, path, with_ids=False)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words seen in earlier documents. Return per-document counts and a hash of the retained text."""
    return remove_repeated_words(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        covered_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts, then read back each document's shard and slot."""
    path = scratch_path(spark, "shards")
    write_shards(read_corpus_table(spark, data_dir), path)
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(document_text()).cast("long") + 1).alias("size"),
        F.crc32(document_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return hashes of each document's token ids and decoded text."""
    return encode_and_decode(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's word-level BPE ``ids``, with hashes of the ids and the decoded text."""
    encoded = BpeCodec.for_corpus(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).encode(docs, with_decoded=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
