"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, then matched in a similarity join using vantage-point trees (see
``vantage``). Near-duplicate groups are the connected components of the resulting graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.batches import (
    as_strings,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    split_words,
)
from filmlake.llm.corpus import (
    ROW_KEY,
    document_text,
    deduplicate_by_row_key,
    row_key,
    stored,
    drop_rejected,
)
from filmlake.llm.vantage import PartitionConfig, find_spanning_edges
from filmlake.operators.components import connected_components
from filmlake.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SLICE_BYTES = 2**18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the row key and 64-bit SimHash ``fingerprint`` of each document.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` is treated as a single shingle; a null or blank text has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            yield batch.select(ROW_KEY).append_column(
                "fingerprint", _simhash(batch["text"], shingle_words)
            )

    texts = docs.select(*row_key(), document_text())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, row_hash bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each document's row key, ``fingerprint``, ``component_id`` and ``is_first`` (first in its group).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest doc_id in the connected component. Blank texts are matched like
    any others. Rows with a null doc_id are also grouped and sort last within their group; a group with
    only such rows has a null ``component_id``. Rows that share a doc_id are each grouped by their own text.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words), "fingerprints")
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *ROW_KEY)
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    components = connected_components(
        find_spanning_edges(distinct, max_distance, layout)
    ).toDF("fingerprint", "group")
    grouped = distinct.join(components, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    grouped = stored(grouped, "fingerprint-groups")
    first_per_group = grouped.groupBy("group").agg(F.min("first").alias("first"))
    representatives = lookup(
        grouped.drop("first"), first_per_group, on=["group"], spread_by=["fingerprint"]
    ).drop("group")
    return lookup(
        fingerprints, representatives, on=["fingerprint"], spread_by=ROW_KEY
    ).select(
        *ROW_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return a single, unchanged copy of the row with the smallest doc_id in each near-duplicate group."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = stored(
        groups.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("not is_first or count > 1"),
        "near-duplicates",
    )
    return drop_rejected(docs, duplicate_keys).unionByName(
        deduplicate_by_row_key(docs, duplicate_keys.filter("is_first"))
    )


def _simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(as_strings(texts)))
    joined_words = flatten_bytes(
        pc.binary_join(build_list_array(words, np.array([0, len(words)])), " ")
    )[0].tobytes()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    shingle_stops = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    shingles = [
        joined_words[a:b]
        for a, b in zip(
            word_starts[shingle_starts].tolist(),
            (word_starts[shingle_stops] - 1).tolist(),
        )
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )

    # Build a histogram per hash byte so that counting set bits takes eight passes instead of 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
