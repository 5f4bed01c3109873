"""Byte-level substring deduplication across documents using suffix arrays with hash-based comparisons.

Candidate passages are partitioned into shards (see ``passages``). Each shard builds two sorted arrays:
the suffixes that start at anchors (forward) and the reversed prefixes that end with them (backward).
A window consists of its anchor plus some bytes on either side, so two windows are equal if and only if
they share a longest common prefix (LCP) interval in both arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.binding import let
from filmlake.llm.batches import (
    pack_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    find_sequence_indices,
    concat_ranges,
    runs,
)
from filmlake.llm.corpus import document_text, window_starts
from filmlake.llm.hashing import PrefixHashes, sliding_minima
from filmlake.llm.passages import (
    BLOCK_BYTES,
    MATCH_SCHEMA,
    WindowConfig,
    group_round_robin,
    build_matches_table,
    with_repeated_spans,
)
from filmlake.llm.suffix_array import Suffixes

MIN_BYTES = 50
SHARD_BYTES = 2 * 2**20

_CHUNK_BYTES = 2**16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``docs`` with the removed ``spans`` (0-based ``start``/``stop`` UTF-8 byte offsets) and the ``kept`` bytes.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs in a document
    with a smaller doc_id. Matches are computed on the input text and never cross document boundaries.
    Rows that share a doc_id are not deduplicated against each other, and rows with a null doc_id are
    excluded from matching. A null text is treated as empty. ``shard_bytes`` and ``block_bytes`` only
    affect performance.
    """
    window_config = WindowConfig(ByteSequences, min_bytes, shard_bytes)

    def find_matches(passages: DataFrame, num_shards: int) -> DataFrame:
        return group_round_robin(passages, "shard", num_shards).applyInArrow(
            lambda rows: _search_shard(rows, window_config), MATCH_SCHEMA
        )

    deduplicated = let(
        document_text().cast("binary"),
        lambda data: _remove_byte_spans(data, F.col("spans")),
    )
    return with_repeated_spans(
        docs, window_config, find_matches, block_bytes
    ).withColumn("kept", deduplicated.cast("binary"))


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving the columns of ``docs``.

    A character is removed if any of its bytes is, so the text remains valid UTF-8. The ``n_chars``
    column is updated if present. Documents left with only whitespace after removal are dropped.
    Documents without duplicate substrings are unchanged, including those with null text.
    """
    with_spans = remove_repeated_bytes(
        docs.select("doc_id", "text", F.struct("*").alias("document")), min_bytes
    )
    deduplicated = let(
        F.col("text").cast("binary"),
        lambda data: _remove_byte_spans(
            data, _expand_to_char_boundaries(data, F.col("spans"))
        ),
    )

    def update_document(text: Column) -> Column:
        document = F.col("document").withField("text", text)
        if "n_chars" in docs.columns:
            document = document.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return F.when(text.rlike(r"\S"), F.array(document))

    return with_spans.select(
        F.inline(
            F.when(F.size("spans") > 0, let(deduplicated, update_document)).otherwise(
                F.array("document")
            )
        )
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans as a string, without UTF-8 validation."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span to UTF-8 character boundaries."""

    def is_continuation_byte(position: Column) -> Column:
        return F.substring(data, position + 1, 1).between(b"\x80", b"\xbf")

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * step for step in range(4)]
        return F.coalesce(
            *[
                F.when(~is_continuation_byte(candidate), candidate)
                for candidate in candidates
            ],
            position,
        )

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["stop"], 1).alias("stop"),
        ),
    )


class ByteSequences:
    """Texts as sequences of bytes; see ``passages.Units``."""

    def __init__(self, texts: pa.Array):
        self._data, self.offsets = flatten_bytes(texts)

    def symbols(self) -> np.ndarray:
        return self._data

    def extract(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        return pack_binary_array(
            self._data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    @staticmethod
    def pieces(text: Column, window: int) -> Column:
        def build_chunk(data: Column, start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.substring(data, start + 1, _CHUNK_BYTES + window - 1).alias("text"),
            )

        return let(
            text.cast("binary"),
            lambda data: F.transform(
                window_starts(F.length(data), window, _CHUNK_BYTES),
                lambda start: build_chunk(data, start),
            ),
        )


def _search_shard(passages: pa.Table, window_config: WindowConfig) -> pa.Table:
    """Return the spans of a shard's passages covered by windows that also occur in a document with a smaller doc_id."""
    data, offsets = flatten_bytes(passages["text"].combine_chunks())
    starts = _find_anchor_positions(data, offsets, window_config)
    stops = starts + window_config.anchor_length
    passage_index = find_sequence_indices(offsets, starts)
    forward_order, forward_lcp = Suffixes(
        data,
        starts,
        np.minimum(offsets[passage_index + 1] - starts, window_config.length),
    ).sort()
    backward_order, backward_lcp = Suffixes(
        data[::-1],
        len(data) - stops,
        np.minimum(stops - offsets[passage_index], window_config.length),
    ).sort()

    backward_rank = np.empty_like(backward_order)
    backward_rank[backward_order] = np.arange(len(backward_order))
    starts = starts[forward_order]
    doc_ids = passages["doc_id"].to_numpy()[passage_index[forward_order]]
    backward_rank = backward_rank[forward_order]
    is_match_start = np.zeros(len(data), bool)
    for anchor_offset in range(window_config.anchor_places):
        forward_interval = np.cumsum(forward_lcp < window_config.length - anchor_offset)
        backward_interval = np.cumsum(
            backward_lcp < window_config.anchor_length + anchor_offset
        )[backward_rank]
        is_match_start[
            starts[
                _find_later_duplicates(
                    forward_interval << 32 | backward_interval, doc_ids
                )
            ]
            - anchor_offset
        ] = True
    return build_matches_table(
        passages["passage_id"].to_numpy(), offsets, is_match_start, window_config.length
    )


def _find_anchor_positions(
    data: np.ndarray, offsets: np.ndarray, window_config: WindowConfig
) -> np.ndarray:
    """Return the start positions of the window minimizers (leftmost on ties); equal windows select the same anchor."""
    keys = PrefixHashes(data).of_windows(window_config.anchor_length) >> 32 << 32
    keys |= np.arange(len(keys), dtype=np.uint64)
    minimizers = sliding_minima(keys, window_config.anchor_places).astype(np.uint32)
    starts = minimizers[runs(minimizers)[0]].astype(np.int64)
    return starts[
        starts + window_config.anchor_length
        <= offsets[find_sequence_indices(offsets, starts) + 1]
    ]


def _find_later_duplicates(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of entries whose doc_id is greater than the minimum in their group."""
    order = np.argsort(groups, kind="stable")
    group_starts, group_sizes = runs(groups[order])
    doc_ids = doc_ids[order]
    return order[
        doc_ids > np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
    ]
