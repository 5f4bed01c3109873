"""Generalized suffix automaton over word sequences (Blumer et al., 1987), with matching statistics."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# n words need at most 2n states (16 bytes each), 3n transitions (12 bytes) and n vocabulary offsets (4 bytes).
MAX_BYTES_PER_WORD = 72

_ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton that accepts all substrings of its reference sequences and records the first document containing each.

    A state represents the substrings that share a set of end positions. For each state, ``longest`` is
    the length of its longest substring, ``link`` is its suffix link, and ``first_doc`` is the smallest
    doc_id among its end positions. ``edges`` holds the sorted transition keys, ``state << 32 | word``.
    """

    vocabulary: pa.StringArray
    edges: np.ndarray
    targets: np.ndarray
    longest: np.ndarray
    link: np.ndarray
    first_doc: np.ndarray

    @classmethod
    def build(
        cls, words: pa.StringArray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> SuffixAutomaton:
        """Build an automaton from the sequences of ``words`` delimited by ``offsets``. ``doc_ids`` must be ascending."""
        encoded = words.dictionary_encode()
        symbols = encoded.indices.to_numpy().tolist()
        builder = _AutomatonBuilder()
        for (start, stop), doc_id in zip(pairwise(offsets.tolist()), doc_ids.tolist()):
            builder.insert(symbols[start:stop], doc_id)

        sources = np.repeat(
            np.arange(len(builder.moves)),
            np.fromiter(map(len, builder.moves), np.int64),
        )
        edges = sources << 32 | np.fromiter(
            chain.from_iterable(builder.moves), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        order = np.argsort(edges)
        return cls(
            encoded.dictionary,
            edges[order],
            targets[order],
            np.array(builder.longest, np.int32),
            np.array(builder.link, np.int32),
            np.array(builder.first_doc, np.int64),
        )

    def matching_statistics(
        self, words: pa.StringArray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest substring ending at each word that occurs in a document with a smaller doc_id.

        Matching is vectorized across sequences. On a mismatch, a sequence follows a suffix link instead of advancing.
        """
        symbols = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        statistics = np.zeros(len(symbols), np.int64)
        position, stop = offsets[:-1], offsets[1:]
        state, match_length = np.full_like(position, _ROOT), np.zeros_like(position)
        while (active := position < stop).any():
            position, stop, state, match_length, doc_ids = (
                x[active] for x in (position, stop, state, match_length, doc_ids)
            )
            edge_key = state.astype(np.int64) << 32 | symbols[position]
            edge_index = np.minimum(
                np.searchsorted(self.edges, edge_key), len(self.edges) - 1
            )
            target = self.targets[edge_index]
            can_extend = (self.edges[edge_index] == edge_key) & (
                self.first_doc[target] < doc_ids
            )
            consumed = can_extend | (state == _ROOT)
            state = np.where(can_extend, target, np.maximum(self.link[state], _ROOT))
            match_length = np.where(can_extend, match_length + 1, self.longest[state])
            statistics[position] = match_length
            position = position + consumed
        return statistics


class _AutomatonBuilder:
    """Incremental automaton builder. Documents are inserted in order, so ``first_doc`` is known when a state is created."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.longest = [0]
        self.link = [-1]
        self.first_doc = [0]

    def insert(self, symbols: list[int], doc_id: int) -> None:
        transitions, link = self.moves, self.link
        last = _ROOT
        for symbol in symbols:
            if symbol in transitions[last]:
                last = self._follow(last, symbol)
                continue
            state = last
            last = self._add({}, self.longest[last] + 1, _ROOT, doc_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state >= 0:
                link[last] = self._follow(state, symbol)

    def _follow(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.moves[target].copy(),
            self.longest[state] + 1,
            self.link[target],
            self.first_doc[target],
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state][symbol] == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], longest: int, link: int, first_doc: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(longest)
        self.link.append(link)
        self.first_doc.append(first_doc)
        return len(self.link) - 1
