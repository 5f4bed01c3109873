"""NumPy helpers for the kernels that run on one bounded tile of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ELEMENTS_PER_CHUNK = 2**15


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists, as one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values.ravel()
    )


def group_rows(keys: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with its rows, which keep their order."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return zip(distinct, np.split(rows[order], starts[1:]))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start up to its end, and how many each has."""
    lengths = ends - starts
    return (
        np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum()),
        lengths,
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, float]:
    """All squared distances by one matrix product, and a bound on their floating-point error."""
    left, right = left - left[0], right - left[0]
    left_norms = np.einsum("ij,ij->i", left, left)
    right_norms = np.einsum("ij,ij->i", right, right)
    squares = (
        np.column_stack([-2 * left, left_norms, np.ones(len(left))])
        @ np.column_stack([right, np.ones(len(right)), right_norms]).T
    )
    return squares, 1e-13 * (left_norms.max() + right_norms.max(initial=0))


def min_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each ``left`` row's least dot product with a ``right`` row, in steps that fit the processor's cache."""
    least = np.empty(len(left))
    step = max(1, _ELEMENTS_PER_CHUNK // len(right))
    for start in range(0, len(left), step):
        (right @ left[start : start + step].T).min(
            axis=0, out=least[start : start + step]
        )
    return least


def find_non_positive_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``left`` and ``right``, pairwise, whose dot product is at most 0; in steps that fit the cache."""
    step = max(1, _ELEMENTS_PER_CHUNK // len(right))
    columns = np.ascontiguousarray(right.T)
    starts = range(0, len(left), step)
    cells = [
        np.flatnonzero(left[start : start + step] @ columns <= 0) + start * len(right)
        for start in starts
    ]
    return np.divmod(np.concatenate(cells), len(right))


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The distance of each row to its counterpart; the same for a pair in whichever tile it meets."""
    return np.sqrt(np.square(left - right).sum(axis=1))


def within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Which pairs are at most ``radius`` apart. Pairs too close to call are measured directly."""
    squares, error = squared_distances(left, right)
    near = squares <= radius**2 + error
    doubtful = near & (squares >= radius**2 - error)
    if doubtful.any():
        rows, columns = np.nonzero(doubtful)
        near[rows, columns] = paired_distances(left[rows], right[columns]) <= radius
    return near


def cheapest_cells(
    costs: np.ndarray, limits: np.ndarray, k: int, error: float
) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the cells that are, give or take ``error``, in their row's limit and best ``k``."""
    chosen = costs <= (limits + error)[:, None]
    crowded = np.flatnonzero(np.count_nonzero(chosen, axis=1) > k)
    if len(crowded):
        contested = costs[crowded]
        chosen[crowded] &= (
            contested
            <= np.partition(contested, k - 1, axis=1)[:, k - 1 : k] + 2 * error
        )
    return np.divmod(np.flatnonzero(chosen), costs.shape[1])


def top_k_mask(
    groups: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int | np.ndarray
) -> np.ndarray:
    """A mask of the ``k`` entries of each group with the lowest cost, ties going to the lower id."""
    order = np.lexsort((ids, costs, groups))
    places = np.empty(len(order), dtype=np.int64)
    places[order] = np.arange(len(order)) - np.searchsorted(
        groups[order], groups[order]
    )
    return places < k


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the lowest node that the edges ``(left, right)`` connect it to."""
    roots = np.arange(size)
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
