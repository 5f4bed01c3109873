"""Each corpus operator as a command that reads a Parquet table and writes a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from filmlake.llm import sharding, simhash, substring_dedup, suffix_dedup
from filmlake.llm.bpe import BpeCodec
from filmlake.llm.decontamination import MatchConfig, drop_contaminated
from filmlake.llm.html_extraction import extract_main_text
from filmlake.llm.lm_scoring import LanguageModel, perplexity
from filmlake.llm.quality import QualityPolicy, filter_by_quality
from filmlake.llm.token_store import write_token_store
from filmlake.session import build_session
from filmlake.storage import path_exists


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, failing fast if the output path already exists."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if path_exists(spark, options.output):
        raise SystemExit(f"{options.output} exists; name a new folder")
    result_df = options.run(spark.read.parquet(options.input), options)
    if result_df is not None:
        result_df.write.parquet(options.output, compression="zstd")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[DataFrame, argparse.Namespace], DataFrame | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="the new folder to write")
        return subparser

    add_command("extract", _extract)

    quality_parser = add_command("filter-quality", _filter_quality)
    quality_parser.add_argument(
        "--labels",
        required=True,
        help="Parquet table of doc_id and quality, 1 for good and 0 for bad",
    )
    quality_parser.add_argument(
        "--stratum",
        default=QualityPolicy.stratum,
        help="the column whose values get their own cutoffs",
    )
    quality_parser.add_argument(
        "--max-false-rejection", type=float, default=QualityPolicy.max_false_rejection
    )
    quality_parser.add_argument(
        "--confidence", type=float, default=QualityPolicy.confidence
    )

    near_dedup_parser = add_command("drop-near-duplicates", _drop_near_duplicates)
    near_dedup_parser.add_argument(
        "--shingle-words", type=int, default=simhash.SHINGLE_WORDS
    )
    near_dedup_parser.add_argument(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="in differing bits",
    )

    add_command("strip-repeats", _strip_repeats).add_argument(
        "--min-bytes", type=int, default=suffix_dedup.MIN_BYTES
    )
    repeated_words_parser = add_command("find-repeated-words", _find_repeated_words)
    repeated_words_parser.add_argument(
        "--min-words", type=int, default=substring_dedup.MIN_WORDS
    )

    decontaminate_parser = add_command("decontaminate", _decontaminate)
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    decontaminate_parser.add_argument(
        "--window-words", type=int, default=MatchConfig.window_words
    )
    decontaminate_parser.add_argument(
        "--max-changed",
        type=int,
        default=MatchConfig.max_changed,
        help="words in which a quote may differ",
    )

    add_command("train-lm", _train_lm)
    add_command("score", _score).add_argument(
        "--model", required=True, help="the output of train-lm"
    )

    shard_parser = add_command("shard", _shard)
    shard_parser.add_argument("--shards", type=int, default=sharding.SHARDS)
    shard_parser.add_argument("--seed", type=int, default=sharding.SEED)

    add_command("encode", _encode).add_argument(
        "--tokenizer", required=True, help="JSON file of a BPE with word ends"
    )

    write_tokens_parser = add_command("write-tokens", _write_tokens)
    write_tokens_parser.add_argument(
        "--tokenizer", required=True, help="JSON file of any tokenizer"
    )
    write_tokens_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that closes each document"
    )
    return parser


def _extract(pages: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Turn pages (page_id, url, html) into documents (doc_id, url, text) that hold their main text."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _filter_quality(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass quality rules calibrated on labelled ones."""
    policy = QualityPolicy(
        options.max_false_rejection, options.confidence, options.stratum
    )
    return filter_by_quality(
        docs, docs.sparkSession.read.parquet(options.labels), policy
    )


def _drop_near_duplicates(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    )


def _strip_repeats(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Cut out of each text the passages that an earlier document has too."""
    return suffix_dedup.strip_repeats(docs, options.min_bytes)


def _find_repeated_words(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add to each document the spans of words that an earlier one has too, and the words that are kept."""
    return substring_dedup.remove_repeated_words(docs, options.min_words)


def _decontaminate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep the documents that quote no item of a benchmark."""
    config = MatchConfig(options.window_words, options.max_changed)
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(options.benchmark), config
    )


def _train_lm(docs: DataFrame, options: argparse.Namespace) -> None:
    """Learn a language model from all documents and store it."""
    LanguageModel.fit(docs).write(options.output)


def _score(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Give each document its log10 probability and perplexity under a stored language model."""
    return (
        LanguageModel.read(docs.sparkSession, options.model)
        .score(docs)
        .withColumn("perplexity", perplexity())
    )


def _shard(docs: DataFrame, options: argparse.Namespace) -> None:
    """Shuffle the documents reproducibly into shards of equal row counts."""
    sharding.write_shards(docs, options.output, options.shards, options.seed)


def _encode(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Give each document its BPE token ids."""
    return BpeCodec.for_corpus(docs, options.tokenizer).encode(docs)


def _write_tokens(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write the ids of all documents as one compressed stream that can be read from any position."""
    write_token_store(docs, options.output, options.tokenizer, options.end_id)
