"""Order-preserving alignment of sequences that are too long for ``difflib``."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import accumulate, pairwise

Pair = tuple[int, int]


def align_sequences(
    left: Sequence, right: Sequence, key_funcs: Sequence[Callable[..., Hashable]]
) -> list[Pair]:
    """Return the index pairs of aligned items, increasing on both sides.

    Items whose key is unique on both sides are matched first. Key functions are applied in order, each to the
    gaps between earlier matches. Remaining gaps are aligned by longest common subsequence on the last key.
    """
    pairs: list[Pair] = []
    for key_func, matcher in [
        *((key_func, _match_unique_items) for key_func in key_funcs),
        (key_funcs[-1], _find_lcs_pairs),
    ]:
        new_pairs = []
        for (a, c), (b, d) in pairwise([(-1, -1), *pairs, (len(left), len(right))]):
            if a + 1 < b and c + 1 < d:
                left_keys, right_keys = list(map(key_func, left[a + 1 : b])), list(
                    map(key_func, right[c + 1 : d])
                )
                new_pairs += [
                    (a + 1 + x, c + 1 + y) for x, y in matcher(left_keys, right_keys)
                ]
        pairs = sorted(pairs + new_pairs)
    return pairs


def _match_unique_items(left: list, right: list) -> Iterator[Pair]:
    """Yield index pairs for the longest chain of items unique on both sides (patience sorting), in reverse."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    right_indices = {
        item: i
        for i, item in enumerate(right)
        if left_counts[item] == right_counts[item] == 1
    }
    tails, chains = [], [None]
    for i, item in enumerate(left):
        if item in right_indices:
            length = bisect_left(tails, right_indices[item])
            tails[length : length + 1] = [right_indices[item]]
            chains[length + 1 : length + 2] = [
                ((i, right_indices[item]), chains[length])
            ]
    chain = chains[-1]
    while chain:
        pair, chain = chain
        yield pair


def _find_lcs_pairs(left: list, right: list) -> Iterator[Pair]:
    """Yield index pairs for a longest common subsequence that includes the common suffix (Hirschberg, 1975)."""
    i, j = len(left), len(right)
    while i and j and left[i - 1] == right[j - 1]:
        i, j = i - 1, j - 1
        yield i, j
    stack = [(left[:i], right[:j], 0, 0)]
    while stack:
        left_part, right_part, i, j = stack.pop()
        if left_part == right_part:
            yield from ((i + step, j + step) for step in range(len(left_part)))
        elif len(right_part) == 1 and right_part[0] in left_part:
            yield i + left_part.index(right_part[0]), j
        elif left_part and len(right_part) > 1:
            mid = len(right_part) // 2
            forward, backward = _compute_lcs_lengths(
                left_part, right_part[:mid]
            ), _compute_lcs_lengths(left_part[::-1], right_part[mid:][::-1])
            totals = [
                prefix_len + suffix_len
                for prefix_len, suffix_len in zip(forward, reversed(backward))
            ]
            split = totals.index(max(totals))
            stack += [
                (left_part[:split], right_part[:mid], i, j),
                (left_part[split:], right_part[mid:], i + split, j + mid),
            ]


def _compute_lcs_lengths(left: list, right: list) -> list[int]:
    """Return the LCS length of ``right`` and each prefix of ``left``, using a bit-parallel algorithm."""
    masks = dict.fromkeys(right, 0)
    for i, item in enumerate(left):
        if item in masks:
            masks[item] |= 1 << i
    row = all_ones = (1 << len(left)) - 1
    for item in right:
        matches = row & masks[item]
        row = ((row + matches) | (row - matches)) & all_ones
    return list(
        accumulate((bit == "0" for bit in reversed(f"{row:0{len(left)}b}")), initial=0)
    )
