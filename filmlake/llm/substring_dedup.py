"""Word-level substring deduplication across documents using suffix automata.

Candidate passages are partitioned into reference shards (see ``passages``), and executors build one
automaton per shard. Each passage is streamed through its shard's automaton to compute matching
statistics, and every maximal match of at least the minimum length is removed.

Automata for the shards with the most passages are broadcast, so those passages are matched without a
shuffle. Total automaton size grows with the corpus, so the broadcast has a byte limit; passages in the
remaining shards are shuffled to the task that builds their automaton. Both paths give the same result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.binding import let
from filmlake.llm.batches import (
    flatten_bytes,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    split_words,
)
from filmlake.llm.corpus import document_text, window_starts, extract_words
from filmlake.llm.hashing import PrefixHashes, mix64
from filmlake.llm.passages import (
    BLOCK_BYTES,
    MATCH_SCHEMA,
    WindowConfig,
    group_round_robin,
    build_matches_table,
    with_repeated_spans,
)
from filmlake.llm.suffix_automaton import MAX_BYTES_PER_WORD, SuffixAutomaton
from filmlake.operators.bounded import collect_bounded

MIN_WORDS = 13
SHARD_WORDS = 150_000
BROADCAST_BYTES = 64 * 2**20

_MAX_BROADCAST_SHARDS = 1_000
_CHUNK_WORDS = 2**11
_MAX_UNSPLIT_BYTES = 2**15
_SLICE_BYTES = 2**20


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``docs`` with ``n_words``, the removed ``spans`` (0-based ``start``/``stop`` word offsets) and ``kept``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a
    sequence of ``min_words`` consecutive words that also occurs in the input text of a document with a
    smaller doc_id. ``kept`` holds the remaining words joined by single spaces. Rows that share a doc_id
    are not deduplicated against each other, and rows with a null doc_id are excluded from matching.
    A null text has no words. ``shard_words``, ``broadcast_bytes`` and ``block_bytes`` only affect performance.
    """

    def find_matches(passages: DataFrame, num_shards: int) -> DataFrame:
        broadcast_shards = _select_broadcast_shards(passages, broadcast_bytes)
        is_broadcast = F.col("shard").isin(broadcast_shards)
        broadcast_matches = _match_broadcast_shards(
            passages.filter(is_broadcast), broadcast_shards, min_words
        )
        if len(broadcast_shards) == num_shards:
            return broadcast_matches
        shuffled = group_round_robin(
            passages.filter(~is_broadcast), "shard", num_shards
        )
        return broadcast_matches.union(
            shuffled.applyInArrow(
                lambda rows: _match_passages(rows, _index(rows), min_words),
                MATCH_SCHEMA,
            )
        )

    with_spans = with_repeated_spans(
        docs,
        WindowConfig(WordSequences, min_words, shard_words),
        find_matches,
        block_bytes,
    )
    deduplicated = F.arrow_udf(_remove_word_spans, "n_words bigint, kept string")(
        document_text().cast("binary"), "spans"
    )
    return with_spans.withColumn("kept", deduplicated).withColumns(
        {"n_words": F.col("kept.n_words"), "kept": F.col("kept.kept")}
    )


class WordSequences:
    """Texts as sequences of words; see ``passages.Units``."""

    def __init__(self, texts: pa.Array):
        self._words, self.offsets = split_words(texts)

    def symbols(self) -> np.ndarray:
        data, offsets = flatten_bytes(self._words)
        return mix64(PrefixHashes(data).of(offsets[:-1], np.diff(offsets)))

    def extract(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        words = build_list_array(
            self._words.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )
        return pc.binary_join(words, " ").cast(pa.binary())

    @staticmethod
    def pieces(text: Column, window: int) -> Column:
        def build_chunk(start: Column, content: Column) -> Column:
            return F.struct(start.alias("start"), content.alias("text"))

        def split_into_chunks(words: Column) -> Column:
            return F.transform(
                window_starts(F.size(words), window, _CHUNK_WORDS),
                lambda start: build_chunk(
                    start,
                    F.array_join(
                        F.slice(words, start + 1, _CHUNK_WORDS + window - 1), " "
                    ),
                ),
            )

        single_chunk = F.array(build_chunk(F.lit(0), text))
        return F.when(
            F.octet_length(text) <= _MAX_UNSPLIT_BYTES, single_chunk
        ).otherwise(let(extract_words(text), split_into_chunks))


def _select_broadcast_shards(passages: DataFrame, max_bytes: int) -> list[int]:
    """Return the top shards by passage count whose combined automata are guaranteed to fit in ``max_bytes``."""
    size_bound = F.sum(F.col("length") * MAX_BYTES_PER_WORD + F.length("text")).alias(
        "size"
    )
    shard_stats = (
        passages.groupBy("shard")
        .agg(F.count("*").alias("passages"), size_bound)
        .orderBy(F.desc("passages"), "shard")
    )
    top_shards = collect_bounded(
        shard_stats.limit(_MAX_BROADCAST_SHARDS), _MAX_BROADCAST_SHARDS
    ).to_pydict()
    return [
        shard
        for shard, total_bytes in zip(
            top_shards["shard"], accumulate(top_shards["size"])
        )
        if total_bytes <= max_bytes
    ]


def _match_broadcast_shards(
    passages: DataFrame, shards: list[int], min_words: int
) -> DataFrame:
    def build_automaton(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "automaton": [pickle.dumps(vars(_index(rows)))],
            }
        )

    shard_index = (
        F.array_position(F.lit(shards).cast("array<int>"), F.col("shard")).cast("int")
        - 1
    )
    references = group_round_robin(
        passages.withColumn("place", shard_index), "place", max(1, len(shards))
    )
    automaton_rows = collect_bounded(
        references.applyInArrow(build_automaton, "shard int, automaton binary"),
        len(shards),
    ).to_pylist()
    automata = passages.sparkSession.sparkContext.broadcast(
        {row["shard"]: row["automaton"] for row in automaton_rows}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                rows = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
                automaton = SuffixAutomaton(**pickle.loads(automata.value[shard]))
                yield from _match_passages(rows, automaton, min_words).to_batches()

    return passages.mapInArrow(match_batches, MATCH_SCHEMA)


def _index(passages: pa.Table) -> SuffixAutomaton:
    references = (
        passages.group_by("text", use_threads=False)
        .aggregate([("doc_id", "min")])
        .sort_by("doc_id_min")
    )
    return SuffixAutomaton.build(
        *split_words(references["text"].combine_chunks()),
        references["doc_id_min"].to_numpy(),
    )


def _match_passages(
    passages: pa.Table, automaton: SuffixAutomaton, min_words: int
) -> pa.Table:
    words, offsets = split_words(passages["text"].combine_chunks())
    match_lengths = automaton.matching_statistics(
        words, offsets, passages["doc_id"].to_numpy()
    )
    return build_matches_table(
        passages["passage_id"].to_numpy(),
        offsets,
        match_lengths[min_words - 1 :] >= min_words,
        min_words,
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's original word count and the words that remain after removing its spans."""
    results = []
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts, "spans": spans})], "text", _SLICE_BYTES
    ):
        words, offsets = split_words(batch["text"])
        flat_spans, span_offsets = flatten_lists(batch["spans"])
        starts, stops = (field.to_numpy() for field in flat_spans.flatten())
        keep_mask = np.ones(len(words), bool)
        keep_mask[
            concat_ranges(
                np.repeat(offsets[:-1], np.diff(span_offsets)) + starts, stops - starts
            )
        ] = False
        deduplicated = pc.binary_join(
            build_list_array(
                words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
            ),
            " ",
        )
        results.append(
            pa.StructArray.from_arrays(
                [np.diff(offsets), deduplicated], ["n_words", "kept"]
            )
        )
    return pa.concat_arrays(results)
