"""Polynomial substring hashes and sliding window minima. All arithmetic wraps at 64 bits."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator. All are odd.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class PrefixHashes:
    """Compute the hash ``sum(s[i] * base ** (i + 1))`` of any substring ``s`` in O(1). ``base`` must be odd."""

    def __init__(self, symbols: np.ndarray, base: int = GOLDEN_RATIO_64):
        size = len(symbols)
        powers = np.full(size + 1, base, np.uint64)
        np.cumprod(powers, out=powers)
        self._prefixes = np.zeros(size + 1, np.uint64)
        np.multiply(symbols, powers[:-1], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)
        powers *= np.uint64(pow(base, -(size + 1), 2**64))
        self._inverse_powers = powers[::-1]

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._inverse_powers[starts]

    def of_windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` symbols."""
        hashes = self._prefixes[width:] - self._prefixes[:-width]
        hashes *= self._inverse_powers[: len(hashes)]
        return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, computed by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
