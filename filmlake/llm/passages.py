"""Co-locate candidate duplicate passages so that an exact search can run independently on each shard.

Every text window has an *anchor*: the minimum hash over its substrings of half its length
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent
windows usually share one, so there are far fewer anchors than windows. Each anchor found in two or more
chunks of text gets a partition key (the ``home`` column), and a *passage* is a run of windows with the
same key. All occurrences of a window therefore fall in passages with one partition key, while text
with no shared anchors skips the search entirely.

To limit skew, an anchor's partition key depends on how much text it covers:

- by default, the key comes from the page where the anchor first occurs, so a duplicated paragraph stays whole;
- a common anchor is keyed by the anchor itself;
- the windows of a hot anchor are distributed by their own hashes.

Identical passages are deduplicated within each block of the corpus. Hash collisions add work but do
not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from filmlake.llm.batches import (
    pack_binary_array,
    find_sequence_indices,
    concat_ranges,
    runs,
    rebatch_by_bytes,
    unpack_binary_array,
)
from filmlake.llm.corpus import (
    ROW_KEY,
    join_annotations,
    document_text,
    hash_bucket,
    choose_partition_count,
    row_key,
    stored,
)
from filmlake.llm.hashing import PrefixHashes, mix64, sliding_minima

BLOCK_BYTES = 6 * 2**20
MATCH_SCHEMA = "passage_id bigint, match_start bigint, match_stop bigint"

_SLICE_BYTES = 2**17
_MAX_GROUPS_PER_TASK = 64
_PAGE_WINDOWS = 20
_COMMON_ANCHORS_PER_SHARD = 32
_UNSHARED, _BY_WINDOW = -1, -2

_ANCHOR_STATS_DTYPE = np.dtype([("anchor", "<u8"), ("page", "<u2"), ("load", "<f2")])
_ANCHOR_PARTITION_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<i4")])
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, row_hash bigint, start bigint, length bigint, home int, "
    "passage_id bigint, copied boolean, text binary"
)


class Units(Protocol):
    """A batch of texts represented as sequences of units, such as bytes or words."""

    offsets: np.ndarray

    def __init__(self, texts: pa.Array): ...

    def symbols(self) -> np.ndarray:
        """Return an unsigned integer per unit. Equal units map to the same value."""

    def extract(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return the text of each range of units."""

    @staticmethod
    def pieces(text: Column, window_length: int) -> Column:
        """Split a text into an array of short ``(start, text)`` chunks that together contain all of its windows."""


@dataclass(frozen=True)
class WindowConfig:
    """Search settings: a match is ``length`` consecutive equal ``units``; a search task takes ``shard_size`` units."""

    units: type[Units]
    length: int
    shard_size: int

    def __post_init__(self):
        if self.length < 2:
            raise ValueError("a repeat must be at least two units long")

    @property
    def anchor_length(self) -> int:
        return (self.length + 1) // 2

    @property
    def anchor_places(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.anchor_length + 1


def with_repeated_spans(
    docs: DataFrame,
    config: WindowConfig,
    search_fn: Callable[[DataFrame, int], DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``spans``: the maximal ``(start, stop)`` ranges covered by windows that also occur under a smaller doc_id.

    ``search_fn(passages, num_shards)`` receives rows of ``(shard, passage_id, doc_id, length, text)``. It must
    return ``MATCH_SCHEMA`` rows for the ranges of each passage that also occur in a passage with the same
    shard and a smaller doc_id.
    """
    occurrences = stored(_find_occurrences(docs, config, block_bytes), "passages")
    passages = occurrences.filter(F.col("text").isNotNull())
    num_shards = choose_partition_count(passages, "length", config.shard_size)
    matches = search_fn(
        passages.select(
            (F.col("home") % num_shards).alias("shard"),
            "passage_id",
            "doc_id",
            "length",
            "text",
        ),
        num_shards,
    )
    matched_spans = (
        occurrences.filter("not copied")
        .join(matches, "passage_id")
        .selectExpr(
            *ROW_KEY, "start + match_start as start", "start + match_stop as stop"
        )
    )
    copied_spans = occurrences.filter("copied").selectExpr(
        *ROW_KEY, "start", "start + length as stop"
    )
    return join_annotations(
        docs, _merge_spans(matched_spans.union(copied_spans))
    ).withColumn("spans", F.coalesce("spans", F.array()))


def covered_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def group_round_robin(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by a zero-based id column, assigning groups to partitions round-robin to avoid hash partitioning skew."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(num_groups, shuffle_partitions),
        math.ceil(num_groups / _MAX_GROUPS_PER_TASK),
    )
    return df.repartitionById(num_partitions, F.col(column)).groupBy(column)


def build_matches_table(
    passage_ids: np.ndarray,
    offsets: np.ndarray,
    match_mask: np.ndarray,
    window_length: int,
) -> pa.Table:
    """Build a ``MATCH_SCHEMA`` table from a mask of the flattened positions where a repeated window starts."""
    starts, counts = runs(match_mask)
    starts, counts = starts[match_mask[starts]], counts[match_mask[starts]]
    passage_idx = find_sequence_indices(offsets, starts)
    starts = starts - offsets[passage_idx]
    stops = starts + counts - 1 + window_length
    return pa.table(
        {
            "passage_id": passage_ids[passage_idx],
            "match_start": starts,
            "match_stop": stops,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per document."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _find_occurrences(
    docs: DataFrame, config: WindowConfig, block_bytes: int
) -> DataFrame:
    """Find the occurrences of each candidate passage.

    Within a block, only the first occurrence includes the text, and those in later documents are marked ``copied``.
    """
    texts = docs.select(*row_key(), document_text()).filter(F.col("doc_id").isNotNull())
    num_blocks = choose_partition_count(texts, F.octet_length("text"), block_bytes)
    chunks = texts.select(
        *ROW_KEY, F.inline(config.units.pieces(F.col("text"), config.length))
    )
    # Both passes over the blocks reuse the output of this shuffle.
    blocks = group_round_robin(
        chunks.withColumn("block", hash_bucket(num_blocks, *ROW_KEY, "start")),
        "block",
        num_blocks,
    )

    anchor_stats = blocks.applyInArrow(
        lambda block: _collect_anchor_stats(block, config, num_blocks),
        "bucket int, sender int, sightings binary",
    )
    assignments = group_round_robin(anchor_stats, "bucket", num_blocks).applyInArrow(
        lambda bucket: _assign_partition_keys(bucket, config),
        "receiver int, homes binary",
    )
    return blocks.cogroup(
        group_round_robin(assignments, "receiver", num_blocks)
    ).applyInArrow(
        lambda block, block_assignments: _extract_passages(
            block, block_assignments, config
        ),
        _OCCURRENCE_SCHEMA,
    )


class _AnchorRuns:
    """Runs of consecutive windows that share an anchor, for a batch of text chunks.

    ``piece`` (the chunk index), ``start``, ``count`` and ``anchor`` are parallel arrays with one entry per run.
    """

    def __init__(self, chunks: pa.RecordBatch, config: WindowConfig):
        self.pieces = chunks
        self.units = config.units(chunks["text"])
        self.hashes = PrefixHashes(self.units.symbols())
        anchors = sliding_minima(
            self.hashes.of_windows(config.anchor_length), config.anchor_places
        )

        offsets = self.units.offsets
        start_limits = np.maximum(offsets[1:] - config.length + 1, offsets[:-1])
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[np.concatenate([runs(anchors)[0], offsets, start_limits])] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_idx = find_sequence_indices(offsets, boundaries[:-1])
        in_bounds = boundaries[:-1] < start_limits[chunk_idx]
        self.piece = chunk_idx[in_bounds]
        self.start = boundaries[:-1][in_bounds]
        self.count = np.diff(boundaries)[in_bounds]
        self.anchor = anchors[self.start]


def _walk(block: pa.Table, config: WindowConfig) -> Iterator[_AnchorRuns]:
    """Iterate over a block's anchor runs in batches that fit the CPU cache, sorted so reruns see the same order."""
    sorted_block = block.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
    return (
        _AnchorRuns(chunks, config)
        for chunks in rebatch_by_bytes(sorted_block.to_batches(), "text", _SLICE_BYTES)
    )


def _collect_anchor_stats(
    block: pa.Table, config: WindowConfig, num_buckets: int
) -> pa.Table:
    """Compute the first page and the load of each distinct anchor in a block, packed into one row per bucket.

    The load is the amount of text an anchor covers, measured in window lengths. It is negated when
    the anchor occurs in multiple chunks within this block.
    """
    batches, batch_offset = [], 0
    for batch in _walk(block, config):
        batches.append(
            (
                batch.anchor,
                batch_offset + batch.start,
                batch_offset + batch.units.offsets[batch.piece],
                batch.count,
            )
        )
        batch_offset += batch.units.offsets[-1]
    anchor, start, chunk_offset, count = map(np.concatenate, zip(*batches))
    order = np.argsort(anchor)
    group_starts, _ = runs(anchor[order])
    in_multiple_chunks = np.minimum.reduceat(
        chunk_offset[order], group_starts
    ) < np.maximum.reduceat(chunk_offset[order], group_starts)
    load = np.add.reduceat((count[order] - 1) / config.length + 1, group_starts).clip(
        max=np.finfo(np.float16).max
    )

    stats = np.empty(len(group_starts), _ANCHOR_STATS_DTYPE)
    stats["anchor"] = anchor[order[group_starts]]
    stats["page"] = np.minimum.reduceat(start[order], group_starts) // (
        _PAGE_WINDOWS * config.length
    )
    stats["load"] = np.where(in_multiple_chunks, -1, 1) * np.rint(load)
    bucket, packed = _pack_by_destination(
        stats,
        (mix64(stats["anchor"]) % num_buckets).astype(np.min_scalar_type(num_buckets)),
    )
    return pa.table(
        {
            "bucket": bucket,
            "sender": pa.repeat(block["block"][0], len(bucket)),
            "sightings": packed,
        }
    )


def _assign_partition_keys(bucket: pa.Table, config: WindowConfig) -> pa.Table:
    """Assign partition keys to anchors found in two or more chunks of the corpus, packed into one row per block."""
    stats, offsets = unpack_binary_array(
        bucket["sightings"].combine_chunks(), _ANCHOR_STATS_DTYPE
    )
    order = np.argsort(stats["anchor"])
    anchor, page, load = (stats[field][order] for field in _ANCHOR_STATS_DTYPE.names)
    block_id = np.repeat(bucket["sender"].to_numpy(), np.diff(offsets))[order]
    group_starts, block_counts = runs(anchor)

    size = (
        np.add.reduceat(np.abs(load.astype(np.float64)), group_starts) * config.length
    )
    first_page = np.minimum.reduceat(
        block_id.astype(np.uint64) << 16 | page, group_starts
    )
    partition_key = _hash_to_partition_key(
        np.where(
            size * _COMMON_ANCHORS_PER_SHARD <= config.shard_size,
            first_page,
            anchor[group_starts],
        )
    )
    partition_key[size > config.shard_size] = _BY_WINDOW

    is_shared = np.repeat(block_counts > 1, block_counts) | (load < 0)
    assignments = np.empty(np.count_nonzero(is_shared), _ANCHOR_PARTITION_DTYPE)
    assignments["anchor"], assignments["home"] = (
        anchor[is_shared],
        np.repeat(partition_key, block_counts)[is_shared],
    )
    return pa.table(
        list(_pack_by_destination(assignments, block_id[is_shared])),
        names=["receiver", "homes"],
    )


def _extract_passages(
    block: pa.Table, packed_assignments: pa.Table, config: WindowConfig
) -> pa.Table:
    assignments, _ = unpack_binary_array(
        packed_assignments["homes"].combine_chunks(), _ANCHOR_PARTITION_DTYPE
    )
    assignments = assignments[np.argsort(assignments["anchor"])]
    anchors = np.ascontiguousarray(assignments["anchor"])
    anchor_partition_keys = np.append(assignments["home"], np.int32(_UNSHARED))
    base_id = block["block"][0].as_py() << 32
    seen: dict[bytes, tuple[int, int]] = {}
    tables = []
    for batch in _walk(block, config):
        anchor_idx = np.searchsorted(anchors, batch.anchor)
        anchor_idx[
            np.searchsorted(anchors, batch.anchor, side="right") == anchor_idx
        ] = len(anchors)
        chunk_idx, start, length, partition_key = _find_passage_bounds(
            batch, anchor_partition_keys[anchor_idx], config.length
        )
        doc_id, row_hash, chunk_start = (
            batch.pieces[name].to_numpy()[chunk_idx] for name in (*ROW_KEY, "start")
        )

        first_occurrences, new_texts = [], []
        for text, current_doc_id in zip(
            batch.units.extract(start, length).to_pylist(), doc_id.tolist()
        ):
            new_texts.append(None if text in seen else text)
            first_occurrences.append(
                seen.setdefault(text, (base_id + len(seen), current_doc_id))
            )
        passage_id, first_doc_id = (
            np.array(first_occurrences, np.int64).reshape(-1, 2).T
        )
        is_copy = doc_id > first_doc_id
        keep_indices, length = _merge_overlapping_copies(
            chunk_idx, start, length, is_copy
        )
        columns = {
            "doc_id": doc_id,
            "row_hash": row_hash,
            "start": chunk_start + start - batch.units.offsets[chunk_idx],
            "length": length,
            "home": partition_key,
            "passage_id": passage_id,
            "copied": is_copy,
            "text": pa.array(new_texts, pa.binary()),
        }
        tables.append(pa.table(columns).take(keep_indices))
    return pa.concat_tables(tables)


def _find_passage_bounds(
    batch: _AnchorRuns, partition_key: np.ndarray, window_length: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, start, length and partition key of each run of windows with the same key."""
    is_hot = partition_key == _BY_WINDOW
    split_counts = np.where(is_hot, batch.count, 1)
    start = concat_ranges(batch.start, split_counts)
    count = np.repeat(np.where(is_hot, 1, batch.count), split_counts)
    chunk_idx, partition_key, is_hot = (
        np.repeat(column, split_counts)
        for column in (batch.piece, partition_key, is_hot)
    )
    partition_key[is_hot] = _hash_to_partition_key(
        batch.hashes.of(start[is_hot], window_length)
    )

    group_starts, _ = runs(chunk_idx, partition_key)
    length = np.add.reduceat(count, group_starts) - 1 + window_length
    is_shared = partition_key[group_starts] != _UNSHARED
    group_starts = group_starts[is_shared]
    return (
        chunk_idx[group_starts],
        start[group_starts],
        length[is_shared],
        partition_key[group_starts],
    )


def _merge_overlapping_copies(
    chunk_idx: np.ndarray, start: np.ndarray, length: np.ndarray, is_copy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each run of overlapping copies into its first occurrence. Return the indices to keep and updated lengths."""
    stop = start + length
    overlaps_prev = np.zeros(len(start), bool)
    overlaps_prev[1:] = (
        is_copy[1:]
        & is_copy[:-1]
        & (chunk_idx[1:] == chunk_idx[:-1])
        & (start[1:] <= stop[:-1])
    )
    group_starts = np.flatnonzero(~overlaps_prev)
    merged_length = length.copy()
    merged_length[group_starts] = (
        np.maximum.reduceat(stop, group_starts) - start[group_starts]
    )
    return group_starts, merged_length


def _hash_to_partition_key(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys) >> 33).astype(np.int32)


def _pack_by_destination(
    records: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct destinations and one binary value of packed records for each.

    Packed values are far cheaper to shuffle than one row per record.
    """
    order = np.argsort(destinations, kind="stable")
    group_starts, _ = runs(destinations[order])
    return destinations[order[group_starts]].astype(np.int32), pack_binary_array(
        records.take(order), np.append(group_starts, len(order))
    )
