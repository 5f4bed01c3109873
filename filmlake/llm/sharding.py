"""Deterministically shuffle a corpus into shards of equal row counts.

Rows are numbered in id order, and a keyed permutation maps each row number to a shuffled position.
Positions are assigned to shards round-robin, so shard and slot depend only on the row number, the
row count and the seed, and the mapping can be inverted to recover the row number.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.corpus import document_text, choose_partition_count, row_key, stored
from filmlake.llm.hashing import GOLDEN_RATIO_64, mix64

SHARDS = 16
SEED = 0
FILE_BYTES = 64 * 2**20

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of ``range(size)`` (Black and Rogaway, 2002).

    A Feistel network permutes integers of an even bit width. Results of ``size`` or more are permuted
    again until they fall in range (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = SEED

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add zero-based, contiguous ``row_number``, ``shard`` and ``slot`` columns to ``docs``.

    Shard sizes differ by at most one row. The result is independent of the input partitioning: rows are
    numbered by doc_id (nulls first), then by a hash of the text. Rows that tie on both get consecutive
    row numbers, so every row has a unique shard and slot pair.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_docs = _with_row_number(docs.drop("row_number", "shard", "slot"))
    permutation = FeistelPermutation(docs.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    return numbered_docs.withColumn("shard", permute("row_number")).withColumns(
        {
            "shard": (F.col("shard") % shards).cast("int"),
            "slot": F.expr(f"shard div {shards:d}"),
        }
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    seed: int = SEED,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table.

    Each file holds a sorted, contiguous range of slots from one shard, with up to roughly ``file_bytes``
    of text. File names sort by shard and slot.
    """
    files_per_shard = math.ceil(
        choose_partition_count(docs, F.octet_length(document_text()), file_bytes)
        / shards
    )
    slots_per_file = max(1, math.ceil(docs.count() / (shards * files_per_shard)))
    file_number = F.expr(f"int(shard * {files_per_shard} + slot div {slots_per_file})")
    sharded_docs = assign_shards(docs, shards, seed).repartitionById(
        shards * files_per_shard, file_number
    )
    sharded_docs.sortWithinPartitions("slot").write.parquet(path, compression="zstd")


def read_shard(
    spark: SparkSession, path: str, shard: int, first_slot: int = 0
) -> DataFrame:
    """Read one shard in slot order, starting at ``first_slot``. Other files are skipped via Parquet footer statistics."""
    return (
        spark.read.parquet(path)
        .filter((F.col("shard") == shard) & (F.col("slot") >= first_slot))
        .orderBy("slot")
    )


def _with_row_number(docs: DataFrame) -> DataFrame:
    """Add a global ``row_number`` by numbering rows within range partitions and adding each partition's offset."""
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("document"))
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "row_hash"
    ).sortWithinPartitions("doc_id", "row_hash")
    position_cols = [
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("serial"),
    ]
    # Range boundaries are sampled, so materialize the result to keep them stable if an executor is lost.
    indexed_docs = stored(
        sorted_docs.select("document", *position_cols), "numbered-documents"
    )
    partition_stats = indexed_docs.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("serial").alias("first_serial")
    )
    offset = (
        F.sum("rows").over(Window.orderBy("part"))
        - F.col("rows")
        - F.col("first_serial")
    )
    offsets = F.broadcast(
        partition_stats.select("part", offset.alias("shift"))
    )  # one row per partition
    return indexed_docs.join(offsets, "part").select(
        "document.*", (F.col("serial") + F.col("shift")).alias("row_number")
    )
