"""Sparse suffix array construction using merge sort with hash-based comparisons.

Two suffixes are compared in logarithmic time: a binary search over prefix hashes finds their longest
common prefix (LCP), and the next byte determines their order. The final order is verified against the
raw bytes, so a hash collision can slow down the sort but cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from filmlake.llm.batches import concat_ranges, runs
from filmlake.llm.hashing import GOLDEN_RATIO_64, PrefixHashes

type Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]

_WORD_BYTES = 8


class Suffixes:
    """The substrings ``data[start:start + length]``, identified by index. All must be non-empty."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = GOLDEN_RATIO_64,
    ):
        self._starts, self._lengths = starts, lengths
        self._hashes = PrefixHashes(data, base)
        self._data = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
        self._words = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the LCP array (each entry's common prefix length with its predecessor)."""
        order = self._merge_sort(self._hashed_extension)
        lcp = self._exact_extension(order[:-1], order[1:])
        if self._precedes(order[1:], order[:-1], lcp).any():
            order = self._merge_sort(self._exact_extension)
            lcp = self._exact_extension(order[:-1], order[1:])
        return order, np.concatenate([[0], lcp])[: len(order)]

    def _merge_sort(self, compute_lcp: Comparison) -> np.ndarray:
        """Bucket suffixes by their leading bytes, then run a bottom-up merge sort on all buckets at once."""
        unused_bits = (8 * np.maximum(_WORD_BYTES - self._lengths, 0)).astype(np.uint64)
        prefixes = self._words[self._starts].byteswap() >> unused_bits << unused_bits
        order = np.argsort(prefixes, kind="stable")
        bucket_starts, sizes = runs(prefixes[order])
        width = 1
        while (unsorted := sizes > width).any():
            bucket_starts = bucket_starts[unsorted]
            sizes = sizes[unsorted]
            merge_counts = (sizes + width - 1) // (2 * width)
            midpoints = (
                np.repeat(bucket_starts, merge_counts)
                + (2 * concat_ranges(np.zeros_like(merge_counts), merge_counts) + 1)
                * width
            )
            ends = np.minimum(
                midpoints + width, np.repeat(bucket_starts + sizes, merge_counts)
            )
            _merge_sorted_runs(
                order,
                midpoints,
                ends,
                width,
                lambda a, b: self._precedes(a, b, compute_lcp(a, b)),
            )
            width *= 2
        return order

    def _precedes(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts strictly before ``b`` for each pair, given their LCP lengths."""
        smaller_byte = (
            self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        )
        return (lcp < self._lengths[b]) & ((lcp == self._lengths[a]) | smaller_byte)

    def _hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute LCP lengths by binary search on hashes. Duplicates are the common case, so try the full length first."""
        left, right = self._starts[a], self._starts[b]
        high = np.minimum(self._lengths[a], self._lengths[b])
        low = np.zeros_like(high)
        probe = high.copy()
        pending = np.arange(len(a))
        while len(pending):
            equal = self._hashes.of(left[pending], probe) == self._hashes.of(
                right[pending], probe
            )
            low[pending[equal]] = probe[equal]
            high[pending[~equal]] = probe[~equal] - 1
            pending = pending[low[pending] < high[pending]]
            probe = (low[pending] + high[pending] + 1) // 2
        return low

    def _exact_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute exact LCP lengths by comparing eight bytes at a time."""
        left, right = self._starts[a], self._starts[b]
        lcp = np.minimum(self._lengths[a], self._lengths[b])
        pending, offset = np.arange(len(a)), 0
        while len(pending):
            difference = (
                self._words[left[pending] + offset]
                ^ self._words[right[pending] + offset]
            )
            differs = difference != 0
            mismatched = pending[differs]
            difference = difference[differs]
            equal_bytes = (
                np.bitwise_count(~difference & (difference - 1)).astype(np.int64) // 8
            )
            lcp[mismatched] = np.minimum(lcp[mismatched], offset + equal_bytes)
            offset += _WORD_BYTES
            pending = pending[lcp[pending] > offset]
        return lcp


def _merge_sorted_runs(
    order: np.ndarray,
    midpoints: np.ndarray,
    ends: np.ndarray,
    width: int,
    precedes: Comparison,
) -> None:
    """Stably merge the sorted runs ``[midpoint - width, midpoint)`` and ``[midpoint, end)`` in place."""
    needs_merge = precedes(order[midpoints], order[midpoints - 1])
    midpoints, counts = midpoints[needs_merge], (ends - midpoints)[needs_merge]
    left = concat_ranges(midpoints - width, np.full_like(midpoints, width))
    right = concat_ranges(midpoints, counts)
    midpoint = np.repeat(midpoints, counts)

    low = midpoint - width
    high = midpoint.copy()
    pending = np.arange(len(right))
    while len(pending):
        probe = (low[pending] + high[pending]) // 2
        is_before = precedes(order[right[pending]], order[probe])
        high[pending[is_before]] = probe[is_before]
        low[pending[~is_before]] = probe[~is_before] + 1
        pending = pending[low[pending] < high[pending]]

    # A hash collision can make the insertion points non-monotonic; the result must still be a permutation.
    targets = np.maximum.accumulate(low) + right - midpoint
    is_free = np.zeros(len(order), bool)
    is_free[left] = is_free[right] = True
    is_free[targets] = False
    order[targets], order[is_free] = order[right], order[left]
