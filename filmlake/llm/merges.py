"""Byte-pair encoding merges (Sennrich, Haddow and Birch, 2016), applied lowest rank first and left to right on ties."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from filmlake.llm.batches import flatten_bytes, build_list_array, lengths_to_offsets

_SHORT_WORD_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max


def bytes_to_unicode() -> list[str]:
    """Return the byte-level vocabulary character for each byte. Visible characters map to themselves."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class Merges:
    """Merge rules of a byte-level BPE model, built from the ``model`` object of its tokenizer file."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array(
            [vocab[char] for char in bytes_to_unicode()], np.int64
        )
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in bytes_to_unicode()], np.int64
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
            + [np.iinfo(np.int64).max]
        )
        self._results = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        symbols = self._inner_ids[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        merged = np.full(len(symbols), -1, np.int32)
        self._merge_short(symbols, offsets[:-1], lengths, merged)
        long_word_indices = np.flatnonzero(lengths > _SHORT_WORD_LENGTH)
        rank_by_pair = (
            dict(zip(self._pairs.tolist(), self._ranks.tolist()))
            if len(long_word_indices)
            else {}
        )
        for word_idx in long_word_indices:
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            merged[word_slice] = self._merge_long(symbols[word_slice], rank_by_pair)
        return build_list_array(
            merged[merged >= 0], lengths_to_offsets(merged >= 0)[offsets]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        """Apply vectorized merges to short words and write the token ids into ``merged``.

        Words of equal length are batched as rows of a matrix. After a merge, a word moves to the next shorter batch.
        """
        active_starts = np.empty(0, np.int64)
        max_width = min(_SHORT_WORD_LENGTH, lengths.max(initial=0))
        rows = ranks = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full_like(new_rows, _NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_rows[:, :-1], new_rows[:, 1:])
            active_starts, rows, ranks = map(
                np.concatenate,
                ((active_starts, new_starts), (rows, new_rows), (ranks, new_ranks)),
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == _NO_MERGE
            merged[active_starts[done, None] + np.arange(width)] = rows[done]
            keep_mask = ~done[:, None] & (np.arange(width) != merge_pos[:, None])
            active_starts, merge_pos, min_ranks = (
                active_starts[~done],
                merge_pos[~done],
                min_ranks[~done],
            )
            rows, ranks = (
                matrix[keep_mask].reshape(len(active_starts), width - 1)
                for matrix in (rows, ranks)
            )
            rows[np.arange(len(merge_pos)), merge_pos] = self._results[min_ranks]
            for column in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((column >= 0) & (column < width - 2))
                ranks[row, column[row]] = self._rank(
                    rows[row, column[row]], rows[row, column[row] + 1]
                )

    def _merge_long(self, word: np.ndarray, rank_by_pair: dict[int, int]) -> list[int]:
        """Apply merges to one word of any length using a heap. A symbol merged into its left neighbour becomes -1."""
        symbols, size = word.tolist(), len(word)
        ranks = [*self._rank(word[:-1], word[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = self._results.item(rank), -1
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = rank_by_pair.get(
                        symbols[left] << 32 | symbols[next_pos[left]], _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, ranks[left] * size + left)
        return symbols
