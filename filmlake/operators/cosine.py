"""Exact top-k cosine search over sparse unit vectors.

A naive join on term would pair all documents that share a common word. This search avoids
that with the prefix and norm bounds of Bayardo et al. (2007) and Anastasiu and Karypis (2014):

1. Each query is scored against the champion lists (highest-weighted documents) of its top terms. Its
   k-th best score there is a lower bound on the true k-th best, used as a pruning threshold (``floor``).
2. Terms are ordered from rare to common. The score of two vectors is at most the product of their
   suffix norms, starting at their first shared term. A query therefore probes a term only while its
   suffix norm can reach the threshold, and is compared only with documents whose suffix norm is
   large enough. Common terms come last, where suffix norms are small, and are rarely probed.
3. In a large index, rare terms are probed in a separate pass (``wave``). This is cheap and finds
   most of the top matches, so the other terms are probed with a threshold that is nearly final.
4. Terms that are frequent in a tile rarely have enough weight to reach the threshold alone, so most
   pairs in a tile are scored only if they also share a term that is rare in that tile.

Pruning only affects performance and never drops a true match. Each vector is shuffled for many of
its terms, so vectors are packed, and tiles are large enough that few are needed per term.

A batch of thousands of queries probes nearly every term and would shuffle each vector dozens of times. Such
batches use ``sweep`` instead, unless both sides are so large that comparing all pairs costs more than the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.arrays import (
    cheapest_cells,
    top_k_mask,
    group_rows,
    expand_ranges,
    to_list_array,
)
from filmlake.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    task_count,
)
from filmlake.operators.packing import (
    PACKED_COLUMNS,
    decode_entries,
    pack_vectors,
    packed_suffix_columns,
    unpack_vectors,
)
from filmlake.operators.ranking import limit_duplicates, top_k
from filmlake.operators.sweep import MATCHES_SCHEMA, SCORE_DECIMALS, sweep
from filmlake.operators.tfidf import MAX_VOCABULARY_SIZE
from filmlake.operators.tiles import TILE_ROWS, apply_in_tiles
from filmlake.session import run_concurrently
from filmlake.storage import checkpoint, path_exists

_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS

PACKED_TILE_ROWS = 4 * TILE_ROWS
SMALL_BATCH_QUERIES = 1_000

# Maximum number of pairs to sweep to avoid shuffling one vector's postings or the candidates for one match.
_PAIRS_WORTH_A_ROW = 2**22
_NUM_TOP_TERMS = 5
_CHAMPIONS_PER_TERM = 64
_POSTINGS_PER_BLOCK = 2048
_FINE_BANDS = 16
_MAX_BANDS = 2**14
_BANDS_PER_TILE = 2
_TWO_PASS_TILE_THRESHOLD = 8
_FIRST_PASS_FRACTION = 1 / 4
_DENSE_TERM_FRACTION = 1 / 32
_ELEMENTS_PER_CHUNK = 2**19
_POSTINGS_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.row.count.limit": 2**11,
}
_MAX_VECTORS_PER_TASK = 2**16
# Maximum number of postings a task can sort without spilling.
_MOST_TASK_POSTINGS = 2**20

_SETTINGS_SCHEMA = "max_k int, tile_rows int, waves int, scales array<double>"
_QUERY_PARAM_COLUMNS = ("last_skipped", "k")


@dataclass(frozen=True)
class CosineIndex:
    """A reusable inverted index for finding up to ``max_k`` matches per query.

    ``postings`` are bucketed by term block and norm band. Each posting stores its vector's suffix from that
    block onwards, so a search needs no join back to the vectors. Postings and the full ``documents`` are packed
    using the per-term ``scales``. Indexes written by older versions have no ``documents``.
    """

    max_k: int
    tile_rows: int
    waves: int
    scales: np.ndarray
    blocks: DataFrame
    champions: DataFrame
    postings: DataFrame
    posting_counts: DataFrame
    documents: DataFrame | None = None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_k: int,
        tile_rows: int = PACKED_TILE_ROWS,
        most_skipped: int = 1,
        idf: Mapping[int, float] | None = None,
    ) -> CosineIndex:
        """Index a materialised ``(id, term_ids, weights)`` table for queries that exclude up to ``most_skipped`` ids.

        Passing ``idf`` packs TF-IDF vectors into far fewer bytes without changing the results.
        """
        scales = np.array(
            [(idf or {}).get(term_id, 1.0) for term_id in range(MAX_VOCABULARY_SIZE)]
        )
        # Ties are broken by lowest id, so duplicates beyond this limit can never appear in a top-k result.
        retained = limit_duplicates(
            pack_vectors(vectors.select("id", "term_ids", "weights"), scales),
            PACKED_COLUMNS,
            max_k + most_skipped,
        )
        documents = _partition_vectors(retained, vectors.count())
        blocks, num_passes = _build_term_blocks(documents, scales, tile_rows)
        candidates = _explode_top_terms(documents, scales)
        num_champions = max(_CHAMPIONS_PER_TERM, max_k + 1)
        top_postings = top_k(
            candidates.select("term_id", "weight", "id"),
            ["term_id"],
            [F.desc("weight"), "id"],
            num_champions,
        )
        postings = _postings(documents, scales, blocks)
        champions, posting_counts = run_concurrently(
            vectors.sparkSession,
            lambda: checkpoint(
                _assign_vectors_to_blocks(
                    documents.join(broadcast_if_small(top_postings), "id"), blocks
                )
            ),
            lambda: checkpoint(postings.groupBy("bucket").count()),
        )
        return cls(
            max_k,
            tile_rows,
            num_passes,
            scales,
            blocks,
            champions,
            postings,
            posting_counts,
            documents,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the top ``k`` matches for each query as ``(id, match_id, score, rank)``.

        Queries have the columns ``(id, last_skipped, k, term_ids, weights)``. The query's own vectors (ids from
        ``id`` to ``last_skipped``) and vectors that share no term with it are excluded, so there may be fewer
        than ``k`` matches. Ties are broken by lowest id.
        """
        queries = checkpoint(
            pack_vectors(
                queries.select("id", *_QUERY_PARAM_COLUMNS, "term_ids", "weights"),
                self.scales,
            )
        )
        num_queries, total_k = queries.agg(F.count("*"), F.sum("k")).first()
        if num_queries > SMALL_BATCH_QUERIES and self.documents is not None:
            num_documents = self.documents.count()
            if num_queries * num_documents <= _PAIRS_WORTH_A_ROW * (
                total_k + num_documents
            ):
                return self._best(
                    sweep(queries, self.documents, self.scales, self.tile_rows)
                ).drop("k")

        probes = _assign_vectors_to_blocks(
            _explode_top_terms(queries, self.scales), self.blocks, *_QUERY_PARAM_COLUMNS
        )
        top_matches = self._best(
            self._meet(probes.withColumn("floor", F.lit(0.0)), self.champions)
        )
        for pass_index in range(self.waves):
            top_matches = checkpoint(top_matches)
            thresholds = top_matches.filter("rank = k").select(
                "id", F.col("score").alias("floor")
            )
            with_thresholds = queries.join(
                thresholds.hint("shuffle_hash"), "id", "left"
            ).fillna(0.0, "floor")
            new_matches = self._visit_terms(
                _partition_vectors(with_thresholds, num_queries), pass_index
            )
            top_matches = self._best(new_matches.unionByName(top_matches.drop("rank")))
        return top_matches.drop("k")

    def write(self, path: str) -> None:
        """Write the index to a new directory.

        Postings are ten times the size of their vectors, so the vectors are repartitioned first, and postings are
        generated and sorted by bucket within each partition. A search reads only the Parquet pages for its buckets.
        """
        settings = [(self.max_k, self.tile_rows, self.waves, self.scales.tolist())]
        create_local_df(
            self.blocks.sparkSession, settings, _SETTINGS_SCHEMA
        ).write.parquet(f"{path}/settings")
        for name in ("blocks", "champions", "posting_counts"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        if self.documents is not None:
            self.documents.write.parquet(f"{path}/documents", compression="zstd")
        num_postings = self.posting_counts.agg(F.sum("count")).first()[0] or 0
        num_partitions = task_count(
            self.blocks.sparkSession, num_postings, TILE_ROWS, _MOST_TASK_POSTINGS
        )
        if self.documents is None:
            postings = self.postings.repartition(num_partitions, "id")
        else:
            postings = _postings(
                self.documents.repartition(num_partitions, "id"),
                self.scales,
                self.blocks,
            )
        writer = postings.sortWithinPartitions("bucket", "id").write.options(
            **_POSTINGS_PARQUET_OPTIONS
        )
        writer.parquet(f"{path}/postings", compression="zstd")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CosineIndex | None:
        """Load an index saved by ``write``. Return ``None`` if its vectors are unpacked and it must be rebuilt."""
        settings = (
            spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first()
        )
        if settings["scales"] is None:
            return None
        table_names = ("blocks", "champions", "postings", "posting_counts")
        tables = (spark.read.parquet(f"{path}/{name}") for name in table_names)
        documents = (
            spark.read.parquet(f"{path}/documents")
            if path_exists(spark, f"{path}/documents")
            else None
        )
        return cls(*settings[:-1], np.array(settings["scales"]), *tables, documents)

    def _visit_terms(self, queries: DataFrame, pass_index: int) -> DataFrame:
        """Find matches that reach their query's ``floor`` threshold and whose first shared term is in this pass."""
        min_norm = F.col("least_norm")
        bands = F.col("bands")
        in_pass = F.col("wave") == pass_index
        probes = (
            _block_entries(queries, self.scales, self.blocks)
            .withColumn(
                "least_norm", (F.col("floor") - _SCORE_TOLERANCE) / F.col("norm")
            )
            .filter(in_pass & (min_norm <= 1))
            .withColumn(
                "band",
                F.explode(
                    F.sequence(F.greatest(F.ceil(min_norm * bands), F.lit(1)), bands)
                ),
            )
            .select(
                *_vector_suffix_columns(F.col("band")), *_QUERY_PARAM_COLUMNS, "floor"
            )
        )
        return self._meet(
            probes, self.postings.filter(in_pass).drop("wave"), self.posting_counts
        )

    def _meet(
        self,
        probes: DataFrame,
        residents: DataFrame,
        bucket_counts: DataFrame | None = None,
    ) -> DataFrame:
        search = partial(_search_tile, scales=self.scales)
        return apply_in_tiles(
            probes,
            residents,
            search,
            MATCHES_SCHEMA,
            self.tile_rows,
            resident_counts=bucket_counts,
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        # Keep the maximum: a pair's score is complete in the block of its first shared term and partial in later ones.
        deduplicated = (
            matches.repartition("id")
            .groupBy("id", "k", "match_id")
            .agg(F.max("score").alias("score"))
        )
        return top_k(
            deduplicated, ["id"], [F.desc("score"), "match_id"], self.max_k
        ).filter("rank <= k")


def _partition_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Checkpoint up to ``count`` vectors in partitions small enough to shuffle their postings without spilling."""
    num_partitions = math.ceil(count / _MAX_VECTORS_PER_TASK)
    needs_repartition = (
        num_partitions > vectors.sparkSession.sparkContext.defaultParallelism
    )
    return checkpoint(
        vectors.repartition(num_partitions, "id") if needs_repartition else vectors
    )


def _postings(documents: DataFrame, scales: np.ndarray, blocks: DataFrame) -> DataFrame:
    band = F.least(F.ceil(F.col("norm") * F.col("bands")), "bands")
    return _block_entries(documents, scales, blocks).select(
        *_vector_suffix_columns(band), "wave"
    )


def _block_entries(
    vectors: DataFrame, scales: np.ndarray, blocks: DataFrame
) -> DataFrame:
    """Return each vector's first entry in each block, with the suffix ``norm`` starting at that term."""
    entries = vectors.select("*", F.inline(decode_entries(scales)))
    return entries.join(F.broadcast(blocks), "term_id").filter("previous_term < block")


def _vector_suffix_columns(band: Column) -> list[Column | str]:
    """Return columns for an entry's ``bucket`` in the given band, its ``id`` and its packed vector suffix."""
    return [
        (F.col("block") * _MAX_BANDS + band - 1).cast("int").alias("bucket"),
        "id",
        *packed_suffix_columns(),
    ]


def _assign_vectors_to_blocks(
    term_entries: DataFrame, blocks: DataFrame, *extra_columns: str
) -> DataFrame:
    with_blocks = term_entries.join(F.broadcast(blocks), "term_id")
    return with_blocks.select(
        F.col("block").alias("bucket"), "id", *PACKED_COLUMNS, *extra_columns
    )


def _build_term_blocks(
    documents: DataFrame, scales: np.ndarray, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return ``(term_id, block, bands, wave)`` for a bounded vocabulary, and the number of search passes.

    Rare terms share a block, identified by its first term id. A common term is split into norm bands,
    at least one per tile, so that a query can prune whole tiles before the shuffle.
    """
    posting_counts = (
        documents.select(F.inline(decode_entries(scales))).groupBy("term_id").count()
    )
    counts = {
        row["term_id"]: row["count"]
        for row in collect_bounded(posting_counts, MAX_VOCABULARY_SIZE).to_pylist()
    }
    total = sum(counts.values())
    block_capacity = min(_POSTINGS_PER_BLOCK, tile_rows)
    first_pass_limit = (
        total * _FIRST_PASS_FRACTION
        if total > _TWO_PASS_TILE_THRESHOLD * tile_rows
        else total
    )
    rows = []
    block = 0
    pass_index = 0
    block_start = 0
    offset = 0
    for term_id, count in sorted(counts.items()):
        if offset + count - block_start > block_capacity:
            block = term_id
            block_start = offset
            pass_index = int(offset > first_pass_limit)
        offset += count
        num_bands = (
            min(_MAX_BANDS, 1 + count * _BANDS_PER_TILE // tile_rows)
            if count > block_capacity
            else 1
        )
        rows.append(
            (
                term_id,
                block,
                max(num_bands, min(_MAX_BANDS, count // tile_rows)),
                pass_index,
            )
        )
    return (
        create_local_df(
            documents.sparkSession, rows, "term_id int, block int, bands int, wave int"
        ),
        pass_index + 1,
    )


def _explode_top_terms(vectors: DataFrame, scales: np.ndarray) -> DataFrame:
    top_terms = F.slice(
        F.sort_array(decode_entries(scales), asc=False), 1, _NUM_TOP_TERMS
    )
    return vectors.select("*", F.inline(top_terms)).select(
        *vectors.columns, "weight", "term_id"
    )


def _search_tile(
    queries: pa.Table, documents: pa.Table, scales: np.ndarray
) -> pa.Table:
    """Return each query's top ``k`` documents in one tile that reach its score threshold."""
    queries = _unpack_with_norms(queries, scales)
    documents = _unpack_with_norms(documents, scales).sort_by([("norm", "descending")])
    min_norms = (queries["floor"].to_numpy() - _SCORE_TOLERANCE) / queries[
        "norm"
    ].to_numpy()
    queries = queries.take(np.argsort(min_norms))
    results = []
    for start in range(0, documents.num_rows, TILE_ROWS):
        if num_eligible := np.count_nonzero(
            min_norms <= documents["norm"][start].as_py()
        ):
            results.append(
                _search_unpacked(
                    queries[:num_eligible], documents[start : start + TILE_ROWS]
                )
            )
    if len(results) < 2:
        return results[0] if results else pa.table({})
    matches = pa.concat_tables(results)
    query_ids, ks, match_ids, scores = (column.to_numpy() for column in matches.columns)
    # Deduplicate: a query that probes several terms in the block finds the same matches for each.
    _, unique_rows = np.unique(
        np.column_stack([query_ids, match_ids]), axis=0, return_index=True
    )
    return matches.take(
        unique_rows[
            top_k_mask(
                query_ids[unique_rows],
                -scores[unique_rows],
                match_ids[unique_rows],
                ks[unique_rows],
            )
        ]
    )


def _unpack_with_norms(vectors: pa.Table, scales: np.ndarray) -> pa.Table:
    """Unpack vectors into ``term_ids`` and ``weights``, and add a tight upper bound on their ``norm``."""
    rows, terms, weights = unpack_vectors(vectors, scales)
    lengths = np.bincount(rows)
    norms = np.sqrt(np.bincount(rows, np.square(weights))) * (1 + _SCORE_TOLERANCE)
    passthrough_columns = {
        name: vectors[name]
        for name in vectors.column_names
        if name not in PACKED_COLUMNS
    }
    unpacked_columns = {
        "term_ids": to_list_array(terms, lengths),
        "weights": to_list_array(weights, lengths),
    }
    return pa.table({**passthrough_columns, **unpacked_columns, "norm": norms})


def _search_unpacked(queries: pa.Table, documents: pa.Table) -> pa.Table:
    """Return each query's top ``k`` documents that reach its score threshold, given unpacked vectors."""
    pairs = _CandidatePairs(queries, documents)
    query_ids, last_skipped, ks, thresholds = (
        pairs.queries[name].to_numpy()
        for name in ("id", *_QUERY_PARAM_COLUMNS, "floor")
    )
    document_ids = pairs.documents["id"].to_numpy()
    max_costs = -np.maximum(thresholds, 2 * _SCORE_TOLERANCE)
    results = []
    for rows in pairs.runs():
        costs = pairs.leading_costs(rows)
        for row in np.flatnonzero(last_skipped[rows] > query_ids[rows]):
            leading_ids = document_ids[: costs.shape[1]]
            costs[
                row,
                (leading_ids >= query_ids[rows[row]])
                & (leading_ids <= last_skipped[rows[row]]),
            ] = 0
        # Keep k + 1 candidates, since a query may match itself.
        cells = cheapest_cells(
            costs, max_costs[rows], ks[rows].max() + 1, _SCORE_TOLERANCE
        )
        trailing = pairs.trailing_costs(rows, max_costs[rows] + _SCORE_TOLERANCE)
        row, column, cost = map(np.concatenate, zip((*cells, costs[cells]), trailing))
        query_rows = rows[row]
        match_ids = document_ids[column]
        is_eligible = (match_ids < query_ids[query_rows]) | (
            match_ids > np.maximum(query_ids[query_rows], last_skipped[query_rows])
        )
        query_rows = query_rows[is_eligible]
        match_ids = match_ids[is_eligible]
        cost = cost[is_eligible].round(SCORE_DECIMALS)
        in_top_k = top_k_mask(query_rows, cost, match_ids, ks[query_rows])
        results.append((query_rows[in_top_k], match_ids[in_top_k], -cost[in_top_k]))
    query_rows, match_ids, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "id": query_ids[query_rows],
            "k": ks[query_rows].astype(np.int32),
            "match_id": match_ids,
            "score": scores,
        }
    )


class _CandidatePairs:
    """Computes costs (negated dot products) for the pairs in a tile that may reach their query's score threshold.

    Terms that are frequent in the tile are treated as dense, and ``documents`` are sorted by descending norm over
    those terms. Leading documents can reach the threshold on dense terms alone and are scored by matrix
    multiplication. Trailing documents must share a sparse term with the query and are found through that term's
    postings. ``queries`` are sorted by descending number of leading documents.
    """

    def __init__(self, queries: pa.Table, documents: pa.Table):
        self._size = num_documents = documents.num_rows
        document_frequency = np.bincount(
            _flatten_entries(documents)[1], minlength=MAX_VOCABULARY_SIZE
        )
        is_dense = document_frequency > max(1, num_documents * _DENSE_TERM_FRACTION)
        dense_column = np.cumsum(is_dense) - 1
        self._dense_terms = np.count_nonzero(is_dense)

        def split_dense_sparse(
            vectors: pa.Table,
        ) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
            rows, terms, weights = _flatten_entries(vectors)
            dense, sparse = is_dense[terms], ~is_dense[terms]
            columns = dense_column[terms[dense]]
            return (rows[dense], columns, weights[dense]), (
                rows[sparse],
                terms[sparse],
                weights[sparse],
            )

        def compute_dense_norms(vectors: pa.Table) -> np.ndarray:
            rows, terms, weights = _flatten_entries(vectors)
            return (
                np.sqrt(np.bincount(rows, np.square(weights) * is_dense[terms]))
                + _SCORE_TOLERANCE
            )

        query_norms = compute_dense_norms(queries)
        norms = compute_dense_norms(documents)
        min_norms = (queries["floor"].to_numpy() - _SCORE_TOLERANCE) / query_norms
        query_order = np.argsort(min_norms)
        document_order = np.argsort(-norms)
        self.queries = queries.take(query_order)
        self.documents = documents.take(document_order)
        norms = norms[document_order]
        self._query_norms = query_norms[query_order]
        self._widths = np.searchsorted(
            -norms, -min_norms[query_order], side="right"
        ).clip(min=1)

        self._dense_queries, self._sparse_queries = split_dense_sparse(self.queries)
        self._dense_documents, (rows, terms, weights) = split_dense_sparse(
            self.documents
        )
        self._dense_starts = np.searchsorted(
            self._dense_documents[0], np.arange(num_documents + 1)
        )
        self._leading = self._matrix(self._dense_documents, np.arange(self._widths[0]))
        key_order = np.argsort(keys := terms * num_documents + rows)
        self._keys = keys[key_order]
        self._rows = rows[key_order]
        self._weights = weights[key_order]
        self._norms = norms[self._rows]
        self._postings = np.where(is_dense, 0, document_frequency)
        self._ends = np.cumsum(self._postings)
        self._sums = np.zeros(_ELEMENTS_PER_CHUNK + num_documents)

    def runs(self) -> Iterator[np.ndarray]:
        """Yield batches of consecutive query rows whose cost matrix and matching postings fit in memory."""
        rows, terms, _ = self._sparse_queries
        hit_counts = np.bincount(rows, self._postings[terms], self.queries.num_rows)
        batch_ids = (
            np.cumsum(hit_counts + self._size + self._dense_terms)
            // _ELEMENTS_PER_CHUNK
        )
        return (run for _, run in group_rows(batch_ids, np.arange(len(batch_ids))))

    def leading_costs(self, run: np.ndarray) -> np.ndarray:
        """Return the cost matrix between a batch of queries and all of its leading documents."""
        num_leading, (rows, terms, weights) = self._widths[run[0]], _slice_entries(
            self._sparse_queries, run
        )
        costs = -self._matrix(self._dense_queries, run) @ self._leading[:num_leading].T
        ends = np.searchsorted(self._keys, terms * self._size + num_leading)
        postings, hit_counts = expand_ranges(
            self._ends[terms] - self._postings[terms], ends
        )
        flat_indices = np.repeat(rows * num_leading, hit_counts) + self._rows[postings]
        np.add.at(
            costs.ravel(),
            flat_indices,
            np.repeat(-weights, hit_counts) * self._weights[postings],
        )
        return costs

    def trailing_costs(
        self, run: np.ndarray, max_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(row, column, cost)`` for a batch's trailing-document pairs within each query's maximum cost."""
        num_leading, (rows, terms, weights) = self._widths[run[0]], _slice_entries(
            self._sparse_queries, run
        )
        postings, hit_counts = expand_ranges(
            np.searchsorted(self._keys, terms * self._size + num_leading),
            self._ends[terms],
        )
        flat_indices = np.repeat(rows * self._size, hit_counts) + self._rows[postings]
        np.add.at(
            self._sums,
            flat_indices,
            np.repeat(weights, hit_counts) * self._weights[postings],
        )
        upper_bounds = (
            np.repeat(self._query_norms[run[rows]], hit_counts) * self._norms[postings]
            + self._sums[flat_indices]
        )
        candidates = np.sort(
            flat_indices[upper_bounds >= np.repeat(-max_costs[rows], hit_counts)]
        )
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        (row, column), sparse_scores = (
            np.divmod(candidates, self._size),
            self._sums[candidates],
        )
        self._sums[flat_indices] = 0

        _, dense_columns, dense_weights = self._dense_documents
        entries, lengths = expand_ranges(
            self._dense_starts[column], self._dense_starts[column + 1]
        )
        pair = np.repeat(np.arange(len(row)), lengths)
        products = (
            self._matrix(self._dense_queries, run)[row[pair], dense_columns[entries]]
            * dense_weights[entries]
        )
        costs = -sparse_scores - np.bincount(pair, products, len(row))
        within_limit = costs <= max_costs[row]
        return row[within_limit], column[within_limit], costs[within_limit]

    def _matrix(
        self, dense_entries: tuple[np.ndarray, ...], run: np.ndarray
    ) -> np.ndarray:
        matrix, (rows, columns, weights) = np.zeros(
            (len(run), self._dense_terms)
        ), _slice_entries(dense_entries, run)
        matrix[rows, columns] = weights
        return matrix


def _slice_entries(
    entries: tuple[np.ndarray, ...], run: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries for a batch of consecutive rows, with row indices renumbered from 0."""
    rows, terms, weights = entries
    batch_slice = slice(*np.searchsorted(rows, [run[0], run[-1] + 1]))
    return rows[batch_slice] - run[0], terms[batch_slice], weights[batch_slice]


def _flatten_entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse vectors into parallel arrays of row indices, term ids and weights (COO format)."""
    rows = np.repeat(
        np.arange(vectors.num_rows),
        pc.list_value_length(vectors["term_ids"]).to_numpy(),
    )
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("term_ids", "weights")
    )
    return rows, terms.astype(np.int64), weights
