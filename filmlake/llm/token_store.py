"""Grammar-compressed storage for a corpus's token ids, with random access by document or token range.

The token ids of all documents, each terminated by an end-of-document id, form one stream in ascending
doc_id order. The stream is split at document boundaries into shards of about a million ids, and each
shard is compressed with Re-Pair (see ``grammar``). A store is a directory with two Parquet tables:

- ``shards`` has one row per shard, ordered within and across files. ``part`` and ``offset`` locate the
  shard in the stream; ``doc_ids`` and ``doc_lengths`` list its documents; ``rules``, ``lengths`` and
  ``sequence`` encode its grammar as little-endian integers (four bytes per length, ``symbol_bytes`` per symbol).
- ``parts`` holds each partition's stream offset, ``part_start``. It is written last and marks the store as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmlake.llm.batches import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from filmlake.llm.corpus import ROW_KEY, document_text, choose_partition_count, row_key
from filmlake.llm.grammar import Grammar
from filmlake.llm.tokenizing import CachedTokenizer, read_tokenizer

SHARD_BYTES = 5 * 2**19
PART_BYTES = 160 * 2**20

_SHARDS_PER_SLICE = 3
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "alphabet": pa.int64(),
        "symbol_bytes": pa.int32(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
# Rows are large, so keep row groups small: readers load one at a time and skip those they do not need.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize each text in full with the ``tokenizers`` library and write a new store at ``path``.

    A null or empty text is encoded as just ``end_id``. Rows with a null doc_id come first, and rows that
    share a doc_id are all written, ordered by a hash of their text. ``part_bytes`` and ``shard_bytes``
    set the target amount of text per partition and per shard.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_file))

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer(tokenizer_json.value)
        offset = 0
        for batch in rebatch_by_bytes(batches, "text", shard_bytes * _SHARDS_PER_SLICE):
            for documents in rebatch_by_bytes(
                [batch.append_column("ids", tokenizer.encode(batch["text"]))],
                "text",
                shard_bytes,
            ):
                shard = _build_shard_row(documents, offset, end_id)
                offset += shard["n_tokens"]
                yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    texts = docs.select(*row_key(), document_text())
    partitioned = texts.repartitionByRange(
        choose_partition_count(texts, F.octet_length("text"), part_bytes), *ROW_KEY
    )
    ordered = partitioned.sortWithinPartitions(*ROW_KEY).select(
        "doc_id",
        F.make_valid_utf8("text").alias("text"),
        F.spark_partition_id().alias("part"),
    )
    ordered.mapInArrow(
        compress_batches, from_arrow_schema(_SHARD_SCHEMA)
    ).write.options(**_FILE_OPTIONS).parquet(f"{path}/shards")

    part_sizes = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col(
        "size"
    )  # Small window: one row per task
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession,
    path: str,
    doc_ids: tuple[int, int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (stream offset), ``n_tokens``, ``ids_crc32`` and ``ids`` for each stored document.

    The checksum covers the decoded ids as little-endian 32-bit integers. Pass ``with_ids=False`` to omit
    ``ids`` when auditing a store. ``doc_ids`` is an inclusive range; only shards that overlap it are read.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            ids, offsets = _load_grammar(shard).expand().astype(
                "<i4"
            ), lengths_to_offsets(shard["doc_lengths"])
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": build_list_array(ids, offsets)} if with_ids else {})
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    shards = _read_shards(spark, path)
    if doc_ids is None:
        return shards.mapInArrow(decode_shards, schema)
    matching_shards = shards.where(
        (F.col("last_doc_id") >= doc_ids[0]) & (F.col("first_doc_id") <= doc_ids[1])
    )
    return matching_shards.mapInArrow(decode_shards, schema).where(
        F.col("doc_id").between(*doc_ids)
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return the token range ``[start, stop)`` as one ``(start, ids)`` row per shard, decompressing only that range."""

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            slice_start = max(start, shard["start"])
            ids = (
                _load_grammar(shard)
                .extract(slice_start - shard["start"], stop - shard["start"])
                .astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "start": [slice_start],
                    "ids": build_list_array(ids, np.array([0, len(ids)])),
                }
            )

    part_start = F.col("part_start")
    part_bounds = [
        F.max(F.when(part_start <= max(0, position), F.col("part")))
        for position in (start, stop)
    ]
    first_part, last_part = (
        spark.read.parquet(f"{path}/parts").agg(*part_bounds).first()
    )
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    matching_shards = _read_shards(spark, path).where(
        F.col("part").between(first_part, last_part) & overlaps
    )
    return matching_shards.mapInArrow(extract_range, "start bigint, ids array<int>")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    parts = F.broadcast(
        spark.read.parquet(f"{path}/parts")
    )  # Safe to broadcast: one row per writer task
    shards = spark.read.parquet(f"{path}/shards").join(parts, "part")
    return shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _build_shard_row(documents: pa.RecordBatch, offset: int, end_id: int) -> dict:
    ids, offsets = flatten_lists(documents["ids"])
    stream = np.insert(ids.to_numpy(), offsets[1:], end_id)
    grammar = Grammar.compress(stream, int(stream.max()) + 1)
    return {
        "part": documents["part"][0].as_py(),
        "offset": offset,
        "n_tokens": len(stream),
        "first_doc_id": pc.min(documents["doc_id"]).as_py(),
        "last_doc_id": pc.max(documents["doc_id"]).as_py(),
        "doc_ids": documents["doc_id"].to_pylist(),
        "doc_lengths": np.diff(offsets) + 1,
        "alphabet": grammar.alphabet,
        "symbol_bytes": grammar.sequence.itemsize,
        "rules": grammar.rules.tobytes(),
        "lengths": grammar.lengths.tobytes(),
        "sequence": grammar.sequence.tobytes(),
    }


def _load_grammar(shard: dict) -> Grammar:
    rules, sequence = (
        np.frombuffer(shard[name], f"<u{shard['symbol_bytes']}")
        for name in ("rules", "sequence")
    )
    return Grammar(
        shard["alphabet"],
        rules.reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        sequence,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()
