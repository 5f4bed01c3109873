"""Exact top-k cosine search for large batches, as a block nested-loop join of queries and documents.

Each vector is shuffled once, into its block. A task tracks the top matches of one query block while scanning
a few document blocks, raising each query's score threshold as it goes. Only those matches are shuffled again.

Blocks are compared term by term, from rare to common. Each vector's suffix from that term on is compressed into
a sketch of a few dense columns. Weights are non-negative, so the dot product of two sketches is an upper bound
on that of their vectors: one matrix product prunes nearly all pairs, but never one that reaches its threshold.
The remaining pairs are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.arrays import expand_ranges
from filmlake.operators.bounded import task_count
from filmlake.operators.packing import unpack_vectors
from filmlake.storage import checkpoint

MATCHES_SCHEMA = "id bigint, k int, match_id bigint, score double"
# Floating-point sums vary with summation order; rounding to this precision makes equal scores tie.
SCORE_DECIMALS = 9

_BLOCK_BYTES = 2**23
_BLOCKS_PER_TASK = 16
_MIN_QUERIES_PER_TASK = 2**14
_MAX_QUERIES_PER_TASK = 2**16
_ELEMENTS_PER_CHUNK = 2**19
_ENTRIES_PER_CHUNK = 2**15
_ELEMENTS_PER_ENTRY = 16
_PAIRS_PER_BATCH = 2**20
_PAIRS_PER_QUERY = 64
_CHAMPIONS_PER_MATCH = 8
_SKETCHED_ROWS = 2**13
_MAX_SKETCH_COLUMNS = 2**9
_NOISE_FRACTION = 1 / 8
# Half a unit in the last decimal place: anything lower rounds to 0, or to the next lower score.
_MIN_SCORE = 10.0**-SCORE_DECIMALS / 2
# Sketches are float32. This margin covers the rounding error in their products, even for a vector with every term.
_MARGIN = 0.99

# Candidate pairs, as parallel arrays of query row indices and document row indices.
type _Candidates = Iterator[tuple[np.ndarray, np.ndarray]]


def sweep(
    queries: DataFrame, documents: DataFrame, scales: np.ndarray, block_rows: int
) -> DataFrame:
    """Return ``MATCHES_SCHEMA`` rows that include the top ``k`` matches of each query.

    Both inputs must be materialized and packed with ``scales``.
    """
    spark = queries.sparkSession
    query_blocks, num_query_blocks = _build_blocks(
        queries, _MIN_QUERIES_PER_TASK, min(block_rows, _MAX_QUERIES_PER_TASK)
    )
    doc_blocks, num_doc_blocks = _build_blocks(documents, block_rows, block_rows)
    num_partitions = max(
        math.ceil(num_doc_blocks / _BLOCKS_PER_TASK),
        spark.sparkContext.defaultParallelism // num_query_blocks,
    )
    # With this hint each task reads one partition of each side in place, with no broadcast or shuffle.
    block_pairs = (
        doc_blocks.coalesce(num_partitions)
        .crossJoin(query_blocks.hint("shuffle_replicate_nl"))
        .toDF("documents", "queries")
    )
    return block_pairs.mapInArrow(
        partial(_search_blocks, scales=scales), MATCHES_SCHEMA
    )


def _build_blocks(
    vectors: DataFrame, min_rows: int, max_rows: int
) -> tuple[DataFrame, int]:
    """Serialize the vectors into one size-bounded row per partition; return the blocks and the partition count."""
    num_rows, num_bytes = vectors.agg(
        F.count("*"), F.sum(F.length("terms") + F.length("others"))
    ).first()
    num_blocks = max(
        task_count(vectors.sparkSession, num_rows, min_rows, max_rows),
        math.ceil((num_bytes or 0) / _BLOCK_BYTES),
    )
    return (
        checkpoint(
            vectors.repartition(num_blocks, "id").mapInArrow(
                _serialize_block, "block binary"
            )
        ),
        num_blocks,
    )


def _serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if non_empty := [batch for batch in batches if batch.num_rows]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, non_empty[0].schema) as writer:
            writer.write_table(pa.Table.from_batches(non_empty).combine_chunks())
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_block(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _search_blocks(
    batches: Iterator[pa.RecordBatch], scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each query block's top matches across the document blocks it is paired with in consecutive rows."""
    current_block = queries = None
    for batch in batches:
        for doc_block, query_block in zip(batch["documents"], batch["queries"]):
            if query_block.as_py() != current_block:
                if queries:
                    yield queries.matches()
                current_block = query_block.as_py()
                queries = _QueryBlock(_deserialize_block(current_block), scales)
            queries.search(_VectorBlock(_deserialize_block(doc_block.as_py()), scales))
    if queries:
        yield queries.matches()


class _VectorBlock:
    """An unpacked block of sparse vectors, with row offsets in ``starts`` and each entry's suffix norm in ``norms``."""

    def __init__(self, block: pa.Table, scales: np.ndarray):
        self.ids = block["id"].to_numpy()
        self.rows, self.terms, self.weights = unpack_vectors(block, scales)
        self.starts = np.searchsorted(self.rows, np.arange(len(self.ids) + 1))
        prefix_sums = np.concatenate([[0], np.cumsum(np.square(self.weights))])
        tolerance = np.spacing(prefix_sums[-1]) * (np.diff(self.starts) + 1)
        self.norms = np.sqrt(
            (prefix_sums[self.starts[1:]] + tolerance)[self.rows] - prefix_sums[:-1]
        ).astype(np.float32)
        # NumPy sorts 16-bit keys in linear time.
        by_weight = np.argsort(
            (self.weights.clip(max=1) * -(2**15)).astype(np.int16), kind="stable"
        )
        self.by_term = by_weight[
            np.argsort(self.terms.astype(np.uint16)[by_weight], kind="stable")
        ]
        self.frequency = np.bincount(self.terms, minlength=len(scales))
        self.term_starts = np.cumsum(self.frequency) - self.frequency

    def entries_of(self, term: int) -> np.ndarray:
        """Return the entry indices of a term, in descending order of weight."""
        return self.by_term[self.term_starts[term] :][: self.frequency[term]]

    def rests(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lengths, terms and weights of the vector suffixes starting at ``entries``."""
        indices, lengths = expand_ranges(entries, self.starts[self.rows[entries] + 1])
        return lengths, self.terms.take(indices), self.weights.take(indices)


class _QueryBlock(_VectorBlock):
    """A block of queries with their running top-k matches."""

    def __init__(self, block: pa.Table, scales: np.ndarray):
        super().__init__(block, scales)
        self._ks, self._floors = block["k"].to_numpy(), np.full(
            len(self.ids), _MIN_SCORE
        )
        self._last_skipped = np.maximum(self.ids, block["last_skipped"].to_numpy())
        self._best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def search(self, documents: _VectorBlock) -> None:
        """Update each query's top ``k`` matches with ``documents``, breaking ties by lowest id."""
        for candidates in (self._champions(documents), self._hopefuls(documents)):
            pairs, num_pairs = [], 0
            for query_rows, doc_rows in candidates:
                pairs.append(query_rows * len(documents.ids) + doc_rows)
                num_pairs += len(query_rows)
                if num_pairs > min(_PAIRS_PER_BATCH, _PAIRS_PER_QUERY * len(self.ids)):
                    self._keep_best(documents, np.concatenate(pairs))
                    pairs, num_pairs = [], 0
            if num_pairs:
                self._keep_best(documents, np.concatenate(pairs))

    def matches(self) -> pa.RecordBatch:
        query_rows, match_ids, scores = self._best
        ks = self._ks[query_rows].astype(np.int32)
        return pa.record_batch(
            {
                "id": self.ids[query_rows],
                "k": ks,
                "match_id": match_ids,
                "score": scores,
            }
        )

    def _champions(self, documents: _VectorBlock) -> _Candidates:
        """Seed queries that have no threshold yet with the highest-weighted documents for their top terms."""
        entries = np.flatnonzero(self._floors[self.rows] <= _MIN_SCORE)
        rows = self.rows[entries]
        terms = self.terms[entries]
        importance = self.weights[entries] ** 4 + _MIN_SCORE
        quotas = (
            _CHAMPIONS_PER_MATCH
            * (self._ks[rows].clip(min=0) + 3)
            * importance
            / np.bincount(rows, importance)[rows]
        )
        starts = documents.term_starts[terms]
        counts = np.minimum(quotas.astype(int), documents.frequency[terms])
        for chunk in _chunk_by_size(counts, _ELEMENTS_PER_CHUNK):
            postings, _ = expand_ranges(starts[chunk], starts[chunk] + counts[chunk])
            yield np.repeat(rows[chunk], counts[chunk]), documents.rows[
                documents.by_term[postings]
            ]

    def _hopefuls(self, documents: _VectorBlock) -> _Candidates:
        """Yield every pair that may reach its query's threshold, at its first shared term and possibly again later."""
        for term in np.flatnonzero(self.frequency * documents.frequency):
            query_entries = self.entries_of(term)
            doc_entries = documents.entries_of(term)
            is_shared_by_all = len(query_entries) == len(self.ids) and len(
                doc_entries
            ) == len(documents.ids)
            doc_entries = doc_entries[np.argsort(-documents.norms[doc_entries])]
            for doc_start in range(0, len(doc_entries), _SKETCHED_ROWS):
                doc_chunk = doc_entries[doc_start : doc_start + _SKETCHED_ROWS]
                min_norms = (
                    self._floors[self.rows[query_entries]]
                    * _MARGIN
                    / self.norms[query_entries]
                )
                doc_counts = np.searchsorted(
                    -documents.norms[doc_chunk], -min_norms, side="right"
                )
                order = np.argsort(-doc_counts)[: np.count_nonzero(doc_counts)]
                for query_start in range(0, len(order), _SKETCHED_ROWS):
                    query_chunk = order[query_start : query_start + _SKETCHED_ROWS]
                    yield from self._by_sketches(
                        documents,
                        query_entries[query_chunk],
                        doc_chunk[: doc_counts[query_chunk[0]]],
                        doc_counts[query_chunk],
                    )
            if is_shared_by_all:
                return

    def _by_sketches(
        self,
        documents: _VectorBlock,
        query_entries: np.ndarray,
        doc_entries: np.ndarray,
        doc_counts: np.ndarray,
    ) -> _Candidates:
        """Yield the pairs for one term whose sketch product may reach the query's threshold.

        ``doc_counts`` is in descending order and gives how many leading ``doc_entries`` each query must be compared with.
        """
        query_rows = self.rows[query_entries]
        doc_rows = documents.rows[doc_entries]
        query_suffixes = self.rests(query_entries)
        doc_suffixes = documents.rests(doc_entries)
        thresholds = self._floors[query_rows]
        # Terms that collide in a column add roughly the product of both weight sums, divided by the column count.
        noise = (
            query_suffixes[2].sum()
            / thresholds.sum()
            * doc_suffixes[2].sum()
            / len(doc_entries)
        )
        width = min(
            _MAX_SKETCH_COLUMNS,
            16 * math.ceil(noise / _NOISE_FRACTION / 16 + _MIN_SCORE),
        )
        term_counts = np.bincount(
            doc_suffixes[1], minlength=query_suffixes[1].max() + 1
        )
        term_columns = (
            (np.cumsum(term_counts) - term_counts / 2)
            * (width / (len(doc_suffixes[1]) + 1))
        ).astype(int)
        query_sketches = _build_sketch(
            query_suffixes[0],
            term_columns[query_suffixes[1]],
            query_suffixes[2] / np.repeat(thresholds, query_suffixes[0]),
            width,
        )
        doc_sketches = _build_sketch(
            doc_suffixes[0], term_columns[doc_suffixes[1]], doc_suffixes[2], width
        )
        start = 0
        while start < len(query_entries):
            end = start + max(1, _ELEMENTS_PER_CHUNK // doc_counts[start])
            flat_indices = np.flatnonzero(
                query_sketches[start:end] @ doc_sketches[: doc_counts[start]].T
                >= _MARGIN
            )
            row, column = np.divmod(flat_indices, doc_counts[start])
            yield query_rows[start + row], doc_rows[column]
            start = end

    def _keep_best(self, documents: _VectorBlock, pairs: np.ndarray) -> None:
        """Score the pairs exactly, merge them into the top-k matches, and raise the score thresholds."""
        pairs.sort()
        query_rows, doc_rows = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(documents.ids)
        )
        match_ids, scores = documents.ids[doc_rows], self._scores(
            documents, query_rows, doc_rows
        )
        is_valid = (scores >= self._floors[query_rows]) & (
            (match_ids < self.ids[query_rows])
            | (match_ids > self._last_skipped[query_rows])
        )
        needs_merge = (
            np.bincount(query_rows[is_valid], minlength=len(self.ids))[self._best[0]]
            > 0
        )
        merged = [
            np.append(old[needs_merge], new[is_valid])
            for old, new in zip(self._best, (query_rows, match_ids, scores))
        ]
        order = np.lexsort((merged[1], -merged[2], merged[0]))
        query_rows, match_ids = merged[0][order], merged[1][order]
        deduplicated = order[
            (np.diff(query_rows, prepend=-1) > 0) | (match_ids != np.roll(match_ids, 1))
        ]
        query_rows, scores = merged[0][deduplicated], merged[2][deduplicated]
        remaining_slots = (
            self._ks[query_rows]
            - 1
            - np.arange(len(query_rows))
            + np.searchsorted(query_rows, query_rows)
        )
        self._floors[query_rows[remaining_slots == 0]] = (
            scores[remaining_slots == 0] - _MIN_SCORE
        )
        self._best = tuple(
            np.append(old[~needs_merge], new[deduplicated[remaining_slots >= 0]])
            for old, new in zip(self._best, merged)
        )

    def _scores(
        self, documents: _VectorBlock, query_rows: np.ndarray, doc_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each pair. Pairs must be sorted by query row."""
        width = np.flatnonzero(self.frequency + documents.frequency)[-1] + 1
        scores = np.empty(len(query_rows))
        is_first = np.diff(query_rows, prepend=-1) > 0
        dense_queries = np.zeros(_ELEMENTS_PER_ENTRY * _ENTRIES_PER_CHUNK + 2 * width)
        query_indices = np.cumsum(is_first) - 1
        unique_rows = query_rows[is_first]
        starts = documents.starts[doc_rows]
        ends = documents.starts[doc_rows + 1]
        for chunk in _chunk_by_size(
            ends - starts + is_first * math.ceil(width / _ELEMENTS_PER_ENTRY),
            _ENTRIES_PER_CHUNK,
        ):
            local_indices = query_indices[chunk] - query_indices[chunk.start]
            sizes, terms, weights = self.rests(
                self.starts[
                    unique_rows[query_indices[chunk.start] :][: local_indices[-1] + 1]
                ]
            )
            flat_indices = np.repeat(np.arange(len(sizes)) * width, sizes) + terms
            dense_queries[flat_indices] = weights
            doc_entries, sizes = expand_ranges(starts[chunk], ends[chunk])
            query_weights = dense_queries.take(
                np.repeat(local_indices * width, sizes)
                + documents.terms.take(doc_entries)
            )
            scores[chunk] = np.add.reduceat(
                query_weights * documents.weights.take(doc_entries),
                np.cumsum(sizes) - sizes,
            )
            dense_queries[flat_indices] = 0
        return scores.round(SCORE_DECIMALS)


def _build_sketch(
    lengths: np.ndarray, columns: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Build a dense matrix with one row per vector, summing the weights mapped to each column."""
    sketch = np.zeros((len(lengths), width), np.float32)
    np.add.at(
        sketch.ravel(),
        np.repeat(np.arange(0, sketch.size, width), lengths) + columns,
        weights.astype(np.float32),
    )
    return sketch


def _chunk_by_size(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes``, excluding each slice's first, sum to less than ``chunk_size``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_size, prepend=-1))
    return map(slice, starts, [*starts[1:], len(sizes)])
