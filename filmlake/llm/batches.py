"""NumPy and Arrow helpers for processing batches of text within a task.

Variable-length sequences are stored as one flat array plus ``offsets``: sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to each row's text size so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_sequence_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each flat position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sum_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence as a float array."""
    num_sequences = len(offsets) - 1
    return np.bincount(
        np.repeat(np.arange(num_sequences), np.diff(offsets)),
        values,
        minlength=num_sequences,
    ).astype(np.float64)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with about ``target_bytes`` of ``column`` each, regardless of input batching."""
    for _, group in groupby(
        _iter_numbered_slices(batches, column, target_bytes), itemgetter(0)
    ):
        slices = [batch_slice for _, batch_slice in group]
        yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
    # Workers are reused across tasks, so release Arrow's pooled memory for the executor's next stage.
    pa.default_memory_pool().release_unused()


def _iter_numbered_slices(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    bytes_seen = 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        batch_ids = offsets[:-1] // target_bytes
        bytes_seen = offsets[-1]
        for start, count in zip(*runs(batch_ids)):
            yield batch_ids[start], batch.slice(start, count)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each sequence into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the flat data and offsets passed to ``pack_binary_array``."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group defined by ``offsets``."""
    values, inner_offsets = flatten_lists(lists)
    return build_list_array(values, inner_offsets[offsets])


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Reassemble an array that was split by ``mask``, restoring its original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def as_strings(texts: pa.Array) -> pa.StringArray:
    """View a string or binary array as strings, without UTF-8 validation."""
    return texts.cast(pa.binary()).view(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(as_strings(texts)))
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]
