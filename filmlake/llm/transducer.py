"""A word-to-token-id lexicon stored as a minimal acyclic finite-state transducer (Mihov and Maurel, 2000).

Each arc consumes one byte of a word, and a final arc consumes the end-of-word symbol. Token ids are emitted
on the earliest arc that determines them. This makes many states equivalent, and deduplicating those states
lets words share suffixes as well as prefixes.

The file is memory-mapped and searched in place. It has a header of three 64-bit integers (arc count, id
count, start state) followed by three 32-bit arrays: the sorted arc keys, ``state * 257 + symbol``; the
target state, id offset and id count of each arc; and the token ids. All values are little-endian.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from filmlake.llm.batches import (
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)

MAX_WORD_BYTES = 64

_WORD_END = 256
_SYMBOLS = 257
_HEADER_BYTES = 24


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise the minimal transducer mapping words of up to ``MAX_WORD_BYTES`` to token ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        """Return the state id for ``words``, which share their first ``depth`` bytes and ``num_emitted`` ids."""
        arcs = []
        for symbol, group in groupby(
            words, lambda entry: entry[0][depth] if depth < len(entry[0]) else _WORD_END
        ):
            group = list(group)
            prefix_ids = _common_prefix([ids for _, ids in group])
            target = (
                0
                if symbol == _WORD_END
                else build_state(group, depth + 1, len(prefix_ids))
            )
            arcs.append((symbol, target, prefix_ids[num_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys, arcs, id_pool, pool_offsets = [], [], [], {}
    for state, state_arcs in enumerate(states):
        for symbol, target, ids in state_arcs:
            if ids not in pool_offsets:
                pool_offsets[ids] = len(id_pool)
                id_pool.extend(ids)
            keys.append(state * _SYMBOLS + symbol)
            arcs.append((target, pool_offsets[ids], len(ids)))
    # A sentinel arc that never matches and emits nothing keeps binary search results in bounds.
    keys.append(2**32 - 1)
    arcs.append((0, 0, 0))
    header = np.array([len(keys), len(id_pool), start_state], "<i8")
    return b"".join(
        part.tobytes()
        for part in (
            header,
            *(np.array(values, "<u4") for values in (keys, arcs, id_pool)),
        )
    )


class Lexicon:
    """A compiled lexicon. The file is memory-mapped, so all workers on a machine share one copy."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        num_arcs, _, self._start = buffer[:_HEADER_BYTES].view("<i8").tolist()
        self._keys, arc_table, self._ids = np.split(
            buffer[_HEADER_BYTES:].view("<u4"), [num_arcs, 4 * num_arcs]
        )
        self._targets, self._first_ids, self._id_counts = arc_table.reshape(
            num_arcs, 3
        ).T

    @property
    def states(self) -> int:
        return self._start + 1

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. Traversal is vectorised across all words."""
        data, offsets = flatten_bytes(words)
        symbols = np.insert(data.astype(np.uint32), offsets[1:], _WORD_END)
        offsets = offsets + np.arange(len(offsets))
        arc_path = np.full(len(symbols), -1)
        position = offsets[:-1]
        state = np.full(len(words), self._start, np.uint32)
        while len(position):
            search_keys = state * _SYMBOLS + symbols[position]
            arc = np.searchsorted(self._keys, search_keys)
            has_arc = self._keys[arc] == search_keys
            arc_path[position[has_arc]] = arc[has_arc]
            is_active = has_arc & (symbols[position] != _WORD_END)
            position = position[is_active] + 1
            state = self._targets[arc[is_active]]

        is_known = arc_path[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        matched_arcs = arc_path[np.repeat(is_known, lengths)]
        counts = self._id_counts[matched_arcs].astype(np.int64)
        ids = self._ids[concat_ranges(self._first_ids[matched_arcs], counts)].astype(
            np.int32
        )
        return is_known, build_list_array(
            ids, lengths_to_offsets(counts)[lengths_to_offsets(lengths[is_known])]
        )


def _common_prefix(sequences: list[tuple[int, ...]]) -> tuple[int, ...]:
    first, last = min(sequences), max(sequences)
    if first == last:
        return first
    return first[
        : next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
    ]
