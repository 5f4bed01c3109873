"""BPE encoding and decoding for tokenizers with an end-of-word suffix, backed by a compiled lexicon.

The most frequent words in the corpus are encoded once and compiled into a transducer (see ``transducer``),
which executors memory-map. Other words fall back to exact BPE merging (see ``merges``), so token ids
match the ``tokenizers`` library regardless of the lexicon's contents.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.batches import (
    flatten_lists,
    interleave,
    concat_lists,
    build_list_array,
    rebatch_by_bytes,
    split_words,
)
from filmlake.llm.corpus import document_id, document_text, get_most_frequent, stored
from filmlake.llm.merges import Merges, bytes_to_unicode
from filmlake.llm.tokenizing import read_tokenizer
from filmlake.llm.transducer import MAX_WORD_BYTES, Lexicon, compile_lexicon
from filmlake.llm.word_splitting import SPECIAL_TOKEN_MARKER, WordSplitter
from filmlake.storage import create_file, scratch_path

LEXICON_WORDS = 2**16

_SLICE_BYTES = 2**20
_DECODE_BATCH_SIZE = 256


class BpeCodec:
    """BPE encoder and decoder built from a tokenizer file and the lexicon ``write_lexicon`` compiled for it."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, lexicon_file: str):
        self._coder = _ExecutorCodec(json.loads(read_tokenizer(spark, tokenizer_file)))
        spark.sparkContext.addFile(lexicon_file)
        self._lexicon_name = lexicon_file.rpartition("/")[2]

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS
    ) -> BpeCodec:
        """Create a codec with a new lexicon of the frequent words in ``docs``, written to shared storage."""
        path = scratch_path(docs.sparkSession, "lexicon")
        write_lexicon(docs, tokenizer_file, path, lexicon_words)
        return cls(docs.sparkSession, tokenizer_file, path)

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``ids`` and ``ids_sha256`` (over little-endian uint32) per document.

        Special tokens are not added, but any that appear in the text are encoded. Null or blank text produces
        no ids. ``with_decoded`` adds the output of ``decode``, computed within the same task.
        """
        codec = self._coder
        lexicon_name = self._lexicon_name

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(SparkFiles.get(lexicon_name))
            for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
                ids = codec.encode(batch["text"], lexicon)
                values, offsets = flatten_lists(ids)
                packed = values.to_numpy().astype("<u4")
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                    "ids_sha256": [
                        hashlib.sha256(packed[start:stop]).hexdigest()
                        for start, stop in pairwise(offsets)
                    ],
                }
                yield pa.record_batch(
                    columns | ({"decoded": codec.decode(ids)} if with_decoded else {})
                )

        schema = "doc_id bigint, n_tokens bigint, ids array<int>, ids_sha256 string"
        return _sanitize_texts(docs).mapInArrow(
            encode_batches, schema + (", decoded string" if with_decoded else "")
        )

    def decode(self, encoded_df: DataFrame, readable: bool = False) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column, skipping null and unknown ids.

        Tokens are joined with spaces, matching the ``tokenizers`` library. With ``readable``, they are instead
        detokenized into lowercase words, with a space at each word boundary.
        """
        codec = self._coder

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            batches = (
                ids.slice(start, _DECODE_BATCH_SIZE)
                for start in range(0, len(ids), _DECODE_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [codec.decode(batch, readable) for batch in batches]
            )

        valid_ids = F.filter(
            F.coalesce("ids", F.array()),
            lambda token_id: token_id.between(0, codec.size - 1),
        )
        return encoded_df.withColumn("decoded", decode(valid_ids))


def write_lexicon(
    docs: DataFrame, tokenizer_file: str, path: str, lexicon_words: int = LEXICON_WORDS
) -> None:
    """Compile the most frequent words in ``docs`` and the special tokens into a new lexicon file."""
    config = json.loads(read_tokenizer(docs.sparkSession, tokenizer_file))
    splitter = WordSplitter(config)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 4 * _SLICE_BYTES):
            chunks, counts = split_words(batch["text"])[0].value_counts().flatten()
            words, offsets = flatten_lists(splitter.split(chunks))
            table = pa.table(
                {"word": words, "count": np.repeat(counts.to_numpy(), np.diff(offsets))}
            )
            batch_counts = table.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from batch_counts.rename_columns(["word", "count"]).to_batches()

    partial_counts = _sanitize_texts(docs).mapInArrow(
        count_words, "word binary, count bigint"
    )
    word_counts = (
        partial_counts.filter(F.length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    words = get_most_frequent(
        stored(word_counts.filter("count > 1"), "word-counts"), "word", lexicon_words
    )["word"]
    words = words.combine_chunks()
    entries = dict(
        zip(words.to_pylist(), Merges(config["model"]).apply(words).to_pylist())
    )
    special_entries = {
        SPECIAL_TOKEN_MARKER + token["content"].encode(): [token["id"]]
        for token in config["added_tokens"]
    }
    create_file(docs.sparkSession, path, compile_lexicon(entries | special_entries))


class _ExecutorCodec:
    """The part of the codec that is serialized and sent to executors."""

    def __init__(self, config: dict):
        if config["decoder"] is not None:
            raise ValueError(
                "expected a tokenizer without a decoder, whose tokens are joined by spaces"
            )
        self._splitter = WordSplitter(config)
        self._merges = Merges(config["model"])
        self._tokens, self._token_bytes = _build_token_tables(config)
        self.size = len(self._tokens)

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
        chunks, text_offsets = split_words(texts)
        chunks = chunks.dictionary_encode()
        words, chunk_offsets = flatten_lists(self._splitter.split(chunks.dictionary))
        words = words.dictionary_encode()
        is_known, known_ids = lexicon.lookup(words.dictionary)
        ids_by_word = interleave(
            is_known, known_ids, self._merges.apply(words.dictionary.filter(~is_known))
        )
        ids_by_chunk = concat_lists(ids_by_word.take(words.indices), chunk_offsets)
        return concat_lists(ids_by_chunk.take(chunks.indices), text_offsets)

    def decode(self, ids: pa.ListArray, readable: bool = False) -> pa.StringArray:
        values, offsets = flatten_lists(ids)
        if not readable:
            return pc.binary_join(
                build_list_array(self._tokens.take(values), offsets), " "
            )
        joined = pc.binary_join(
            build_list_array(self._token_bytes.take(values), offsets), b""
        )
        return pa.array(
            [
                text.decode(errors="replace").removesuffix(" ")
                for text in joined.to_pylist()
            ],
            pa.string(),
        )


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), F.make_valid_utf8(document_text()).alias("text"))


def _build_token_tables(config: dict) -> tuple[pa.StringArray, pa.BinaryArray]:
    """Build two arrays indexed by token id: vocabulary strings, and raw bytes with a space marking end of word."""
    token_to_id = config["model"]["vocab"] | {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    if sorted(token_to_id.values()) != list(range(len(token_to_id))):
        raise ValueError("expected token ids without gaps")
    tokens = sorted(token_to_id, key=token_to_id.get)
    end_of_word_suffix = config["model"]["end_of_word_suffix"]
    byte_decoder = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    token_bytes = [
        token.replace(end_of_word_suffix, " ").translate(byte_decoder).encode("latin-1")
        for token in tokens
    ]
    for token in config["added_tokens"]:
        token_bytes[token["id"]] = f"{token['content']} ".encode()
    return pa.array(tokens), pa.array(token_bytes)
