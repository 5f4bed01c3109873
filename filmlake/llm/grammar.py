"""Re-Pair compression of token ids (Larsson and Moffat, 2000), with random-access decoding.

Each round counts all adjacent pairs and replaces the most frequent with new symbols. Replacing many
pairs per round instead of one allows vectorizing with NumPy; on overlap, the more frequent pair takes priority.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from filmlake.llm.batches import lengths_to_offsets, concat_ranges, runs
from filmlake.llm.hashing import GOLDEN_RATIO_64

MAX_RULES = 15_000
ROUNDS = 5

# A rule is stored as two symbols and a length, so it needs this many occurrences to offset its cost.
_MIN_PAIR_COUNT = 4
_HASH_TABLE_BITS = 17


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into a ``sequence`` of symbols. Symbols below ``alphabet`` are literal token ids.

    Symbol ``alphabet + i`` expands to the pair ``rules[i]``, and recursively to ``lengths[i]`` token ids.
    """

    alphabet: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(
        cls,
        ids: np.ndarray,
        alphabet_size: int,
        max_rules: int = MAX_RULES,
        rounds: int = ROUNDS,
    ) -> Grammar:
        """Compress ``ids`` using 16-bit symbols if ``alphabet_size + max_rules`` fits, otherwise 32-bit."""
        sequence = ids.astype("<u2" if alphabet_size + max_rules <= 2**16 else "<u4")
        rules = np.empty((0, 2), sequence.dtype)
        lengths = np.ones(alphabet_size, "<u4")
        for rounds_left in range(rounds, 0, -1):
            sequence, new_rules = _replace_pairs(
                sequence, len(lengths), (max_rules - len(rules)) // rounds_left
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
            )
        return cls(alphabet_size, rules, lengths[alphabet_size:], sequence)

    def expand(self) -> np.ndarray:
        """Decompress all token ids. Each rule is expanded once and then copied to every occurrence."""
        lengths = self._symbol_lengths()
        expansions = self._spell(np.arange(len(lengths), dtype=self.sequence.dtype))
        return expansions.take(
            concat_ranges(
                lengths_to_offsets(lengths).take(self.sequence),
                lengths.take(self.sequence),
            )
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        offsets = lengths_to_offsets(self._symbol_lengths()[self.sequence])
        start_idx = np.searchsorted(offsets, start, side="right") - 1
        stop_idx = np.searchsorted(offsets, stop)
        return self._spell(self.sequence[start_idx:stop_idx])[
            start - offsets[start_idx] : stop - offsets[start_idx]
        ]

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.alphabet, np.int64), self.lengths])

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        while (is_rule := symbols >= self.alphabet).any():
            positions = np.flatnonzero(is_rule)
            pairs = self.rules[symbols[positions] - self.alphabet]
            positions += np.arange(len(positions))
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[positions], symbols[positions + 1] = pairs.T
        return symbols


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace up to ``max_pairs`` frequent pairs with symbols from ``first_symbol``; return the sequence and new rules."""
    # A double-width view with the same stride reads each symbol and its successor as one integer.
    pairs = np.ndarray(
        max(0, len(sequence) - 1),
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.strides,
    )
    pairs = pairs.copy()
    frequent_pairs = _find_frequent_pairs(pairs, max_pairs)
    positions, ranks = _drop_overlaps(*_find_occurrences(pairs, frequent_pairs))

    meets_min_count = (
        np.bincount(ranks, minlength=len(frequent_pairs)) >= _MIN_PAIR_COUNT
    )
    replace_mask = meets_min_count.take(ranks)
    positions = positions[replace_mask]
    ranks = ranks[replace_mask]
    sequence = sequence.copy()
    sequence[positions] = (
        (first_symbol + np.cumsum(meets_min_count) - 1)
        .astype(sequence.dtype)
        .take(ranks)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    return sequence.compress(keep_mask), frequent_pairs[meets_min_count].view(
        sequence.dtype
    ).reshape(-1, 2)


def _find_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return the top ``max_pairs`` pairs occurring at least ``_MIN_PAIR_COUNT`` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    sorted_pairs = sorted_pairs[_MIN_PAIR_COUNT - 1 :][
        sorted_pairs[_MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - _MIN_PAIR_COUNT]
    ]
    run_starts, counts = runs(sorted_pairs)
    return sorted_pairs[run_starts[np.argsort(-counts, kind="stable")[:max_pairs]]]


def _find_occurrences(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and ranks of the frequent pairs. A hash collision defers the rarer pair to a later round."""
    if not len(frequent_pairs):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(GOLDEN_RATIO_64 >> (64 - bits) | 1)
    slots, best_ranks = np.unique(
        frequent_pairs * multiplier >> (bits - _HASH_TABLE_BITS), return_index=True
    )
    pair_by_slot = np.full(2**_HASH_TABLE_BITS, frequent_pairs[0])
    rank_by_slot = np.zeros(2**_HASH_TABLE_BITS, np.int32)
    pair_by_slot[slots], rank_by_slot[slots] = frequent_pairs[best_ranks], best_ranks
    slots = (pairs * multiplier >> (bits - _HASH_TABLE_BITS)).astype(np.intp)
    positions = np.flatnonzero(pair_by_slot.take(slots) == pairs)
    return positions, rank_by_slot.take(slots.take(positions))


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop occurrences that overlap a better-ranked pair, and every second occurrence in a run of equal symbols."""
    overlaps = positions[1:] - positions[:-1] == 1
    drop_mask = np.zeros(len(positions), bool)
    drop_mask[1:] = overlaps & (ranks[1:] > ranks[:-1])
    drop_mask[:-1] |= overlaps & (ranks[:-1] > ranks[1:])

    run_indices = np.flatnonzero(overlaps & (ranks[1:] == ranks[:-1])) + 1
    run_starts, run_lengths = runs(run_indices - np.arange(len(run_indices)))
    drop_mask[
        run_indices[
            (run_indices - np.repeat(run_indices[run_starts], run_lengths)) % 2 == 0
        ]
    ] = True
    keep_indices = np.flatnonzero(~drop_mask)
    return positions.take(keep_indices), ranks.take(keep_indices)
