"""Compact sparse vector encoding for searches that shuffle each vector many times.

Entries take about two bytes instead of twelve. A TF-IDF weight is the product of a small count, a per-term scale
and a per-vector ``unit``, so ``terms`` encodes the count by repeating each 16-bit term id. Weights that do not
factor this way are stored explicitly in ``others``, so the encoding is lossless up to floating-point rounding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_COLUMNS = ("terms", "unit", "others")

_MAX_REPEATS = 6
_ROUNDING_TOLERANCE = 2.0**-50
_TERM_DTYPE = np.dtype("<u2")
_TERM_WEIGHT_DTYPE = np.dtype([("term", _TERM_DTYPE), ("weight", "<f8")])
_ENTRY_SCHEMA = "weight: double, term_id: int, previous_term: int, norm: double, terms_at: int, others_at: int"


def pack_vectors(vectors: DataFrame, scales: np.ndarray) -> DataFrame:
    """Replace ascending ``term_ids`` and their ``weights`` with ``PACKED_COLUMNS``, dropping empty vectors."""

    @F.arrow_udf("terms binary, unit double, others binary")
    def pack(term_ids: pa.Array, weight_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(term_ids).to_numpy()
        terms = pc.list_flatten(term_ids).to_numpy()
        weights = pc.list_flatten(weight_lists).to_numpy()
        starts = np.cumsum(lengths) - lengths
        units = np.minimum.reduceat(weights / scales[terms], starts)
        base_weights = np.repeat(units, lengths) * scales[terms]
        counts = np.rint(
            weights / np.where(base_weights > 0, base_weights, np.inf)
        ).clip(1, _MAX_REPEATS)
        is_explicit = (
            np.abs(counts * base_weights - weights) > _ROUNDING_TOLERANCE * weights
        )
        repeats = np.where(is_explicit, 1, counts).astype(int)
        explicit_entries = np.empty(is_explicit.sum(), _TERM_WEIGHT_DTYPE)
        explicit_entries["term"], explicit_entries["weight"] = (
            terms[is_explicit],
            weights[is_explicit],
        )
        term_bytes = _to_binary(
            np.repeat(terms.astype(_TERM_DTYPE), repeats),
            np.add.reduceat(repeats, starts),
        )
        explicit_bytes = _to_binary(
            explicit_entries, np.add.reduceat(is_explicit.astype(int), starts)
        )
        return pa.StructArray.from_arrays(
            [term_bytes, pa.array(units), explicit_bytes], PACKED_COLUMNS
        )

    passthrough_cols = [
        name for name in vectors.columns if name not in ("term_ids", "weights")
    ]
    non_empty_df = vectors.filter(F.size("term_ids") > 0)
    return non_empty_df.withColumn("packed", pack("term_ids", "weights")).select(
        *passthrough_cols, "packed.*"
    )


def unpack_vectors(
    vectors: pa.Table, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed vectors into coordinate (COO) arrays of row indices, term ids and weights."""
    rows, terms = _from_binary(vectors["terms"], _TERM_DTYPE)
    keys = rows << 16 | terms
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    rows = rows[run_starts]
    terms = terms[run_starts].astype(np.int32)
    counts = np.diff(run_starts, append=len(keys))
    weights = counts * (vectors["unit"].to_numpy()[rows] * scales[terms])
    explicit_rows, explicit = _from_binary(vectors["others"], _TERM_WEIGHT_DTYPE)
    weights[
        np.searchsorted(keys[run_starts], explicit_rows << 16 | explicit["term"])
    ] = explicit["weight"]
    return rows, terms, weights


def decode_entries(scales: np.ndarray) -> Column:
    """Decode a packed vector into an array of entries.

    Each entry's ``norm`` is a tight upper bound on the norm of the suffix starting at that entry.
    """

    @F.arrow_udf(f"array<struct<{_ENTRY_SCHEMA}>>")
    def decode(
        term_bytes: pa.Array, units: pa.Array, explicit_bytes: pa.Array
    ) -> pa.Array:
        vectors = pa.table([term_bytes, units, explicit_bytes], names=PACKED_COLUMNS)
        rows, terms, weights = unpack_vectors(vectors, scales)
        offsets = np.searchsorted(rows, np.arange(len(units) + 1))
        sq_cumsum = np.concatenate([[0], np.cumsum(np.square(weights))])
        error_bound = np.spacing(sq_cumsum[-1]) * (np.diff(offsets) + 1)
        suffix_norms = np.sqrt(
            (sq_cumsum[offsets[1:]] + error_bound)[rows] - sq_cumsum[:-1]
        )
        previous_terms = np.roll(terms, 1)
        previous_terms[offsets[:-1]] = -1

        def get_byte_offsets(
            item_rows: np.ndarray, item_terms: np.ndarray, item_size: int
        ) -> np.ndarray:
            starts = np.searchsorted(item_rows, np.arange(len(units)))
            positions = (
                np.searchsorted(item_rows << 16 | item_terms, rows << 16 | terms)
                - starts[rows]
            )
            return (positions * item_size).astype(np.int32)

        explicit_rows, explicit = _from_binary(vectors["others"], _TERM_WEIGHT_DTYPE)
        fields = {
            "weight": weights,
            "term_id": terms,
            "previous_term": previous_terms,
            "norm": suffix_norms,
            "terms_at": get_byte_offsets(
                *_from_binary(vectors["terms"], _TERM_DTYPE), _TERM_DTYPE.itemsize
            ),
            "others_at": get_byte_offsets(
                explicit_rows, explicit["term"], _TERM_WEIGHT_DTYPE.itemsize
            ),
        }
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
        )

    return decode(*PACKED_COLUMNS)


def packed_suffix_columns() -> list[Column | str]:
    """Return ``PACKED_COLUMNS`` for the vector suffix starting at an entry. The row must have that entry's fields."""
    terms, others = (
        F.substr(name, F.col(f"{name}_at") + 1).alias(name)
        for name in ("terms", "others")
    )
    return [terms, "unit", others]


def _to_binary(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths) * items.itemsize]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _from_binary(
    values: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into flat arrays of row indices and ``dtype`` items."""
    values = values.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return np.repeat(np.arange(len(values)), np.diff(offsets) // dtype.itemsize), items
