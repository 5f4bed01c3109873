"""Exact Ward clustering without a distance matrix.

A cluster's partner is its nearest neighbour by merge cost. Reciprocal nearest neighbours merge regardless
of other merges, so all such pairs can merge in parallel (Murtagh, 1983; Sumengen et al., 2021). Each iteration
runs a neighbour search for the clusters whose partner has changed, then merges the pairs. It removes an
eighth to a quarter of the clusters, so the total cost is that of a few searches of the full table.

Clusters are spatially partitioned into tiles and are not repartitioned until most have been merged. An
iteration runs four ``groupBy`` operations on the tile. A tile's own clusters are its ``residents``, and those
sent to it as neighbour queries are ``visitors``. All clusters sent from one tile to another are serialised
into a single row (a block), since shuffling them individually costs far more than searching them.

Collinear points with steadily shrinking gaps have only one reciprocal pair at a time. After an iteration with
little progress, each cell therefore merges locally for as long as no outside cluster could have a lower cost.
The final centroids are merged the same way, as a single cell: an iteration costs four shuffles however
few clusters remain, and most iterations would be spent on the last sixteenth of them.

All code paths use the same arithmetic and break ties by lowest id, so the dendrogram matches that of
sequentially merging the lowest-cost pair, regardless of data size and cell size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.arrays import (
    top_k_mask,
    group_rows,
    find_non_positive_pairs,
    squared_distances,
    to_list_array,
    to_matrix,
)
from filmlake.operators.bounded import collect_bounded, disable_broadcast, task_count
from filmlake.operators.cells import CELL_ROWS, SpatialPartitioner, KdTree
from filmlake.operators.components import connected_components
from filmlake.operators.ranking import top_k
from filmlake.operators.tiles import apply_in_slices, apply_in_tiles
from filmlake.storage import checkpoint, materialize

TOP_CLUSTERS = 2**9

_TOP_FRACTION = 1 / 16
_MIN_PROGRESS = 0.05
_REDUCTION_PER_REPARTITION = 8
# Every tile's bounding box is broadcast, so cap the number of cells and increase their size instead.
_MAX_CELLS = 2**16
_CELLS_PER_TASK = 8
_HEADROOM = 1.5
_ELEMENTS_PER_CHUNK = 2**19
_SEEKERS_WORTH_A_TREE = 2**8
_MAX_EXACT_PAIRS = 8
_MIN_ROWS_PER_TASK = 2000
# Round costs to this many mantissa bits so that mathematically equal costs tie despite floating-point error.
_COST_BITS = 40

_CANDIDATES_SCHEMA = "home bigint, id bigint, vector array<double>, weight bigint, partner bigint, cost double"
# Output of a merge step: remaining clusters have a vector, and merges have an absorbed id.
_MERGE_RESULTS_SCHEMA = "id bigint, vector array<double>, weight bigint, partner bigint, cost double, absorbed bigint"
_NO_PARTNER_EXPRS = ("id AS partner", "double('inf') AS cost")
# Serialised clusters keyed by destination tile. Only resident blocks carry a count, minimum weight and bounding box.
_BLOCKS_SCHEMA = "tile bigint, clusters binary, size bigint, lightest bigint, low array<double>, high array<double>"
# Sentinel tile that receives completed merges and holds no clusters.
_DENDROGRAM_TILE_ID = -1
_BUCKET_BITS = 48

# (resident clusters, outgoing clusters, destination tile of each outgoing cluster)
type _Moves = tuple[np.ndarray, np.ndarray, np.ndarray]


def ward(points: DataFrame, n_clusters: int = 5, **tree_settings) -> DataFrame:
    """Cluster distinct ``(id, vector, weight)`` points and return ``(id, cluster_id)``, numbered by lowest member id."""
    merges = build_dendrogram(points, **tree_settings)
    top_merges = merges.orderBy(F.desc("cost"), F.desc("id"), F.desc("absorbed")).limit(
        n_clusters - 1
    )
    cut_ids = collect_bounded(top_merges, n_clusters)["absorbed"].to_pylist()
    edges = (
        merges.filter(~F.col("absorbed").isin(cut_ids))
        .select("id", "absorbed")
        .toDF("source", "target")
    )
    root_ids = F.lit(sorted([points.agg(F.min("id")).first()[0], *cut_ids])).cast(
        "array<bigint>"
    )
    cluster_id = F.array_position(root_ids, F.coalesce("component", "id")) - 1
    components = disable_broadcast(connected_components(edges))
    return points.join(components, "id", "left").select(
        "id", cluster_id.alias("cluster_id")
    )


def build_dendrogram(
    points: DataFrame, top_clusters: int | None = None, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Build the full dendrogram, with one ``(id, absorbed, cost, weight)`` row per merge.

    Clusters are identified by their lowest member id. ``cost`` is the increase in within-cluster sum of squares,
    and ``weight`` is that of the merged cluster. The two size parameters only affect performance. ``top_clusters``
    defaults to a sixteenth of the points, capped at ``cell_rows`` but never below ``TOP_CLUSTERS``.
    """
    clusters = materialize(
        points.selectExpr("id", "vector", "weight", *_NO_PARTNER_EXPRS), "ward-clusters"
    )
    count = clusters.count()
    step_results = []
    stalled = False
    if top_clusters is None:
        top_clusters = max(TOP_CLUSTERS, min(cell_rows, int(count * _TOP_FRACTION)))
    while count > top_clusters:
        target_count = max(top_clusters, count // _REDUCTION_PER_REPARTITION)
        merge_fn = (
            _merge_within_cells
            if stalled
            else partial(_merge_mutual_partners, goal=target_count)
        )
        step_results.append(
            materialize(merge_fn(clusters, count, cell_rows), "ward-clusters")
        )
        clusters = step_results[-1].filter(F.col("absorbed").isNull())
        count = clusters.count()
        stalled = not stalled and count > target_count
    final_result = (
        clusters.selectExpr("id", "vector", "weight", *_NO_PARTNER_EXPRS)
        .groupBy()
        .applyInArrow(_merge_tile, _MERGE_RESULTS_SCHEMA)
    )
    merges = reduce(
        DataFrame.unionByName, step_results, checkpoint(final_result)
    ).filter(F.col("absorbed").isNotNull())
    return merges.select("id", "absorbed", "cost", "weight")


def _merge_mutual_partners(
    clusters: DataFrame, count: int, cell_rows: int, goal: int
) -> DataFrame:
    """Iteratively merge reciprocal nearest neighbours until at most ``goal`` clusters remain or progress stalls."""
    spark = clusters.sparkSession
    cell_rows = max(cell_rows, math.ceil(count / _MAX_CELLS))
    record = _cluster_dtype(clusters.select(F.size("vector")).first()[0])
    partitioned = SpatialPartitioner.fit(clusters, count, cell_rows).place(
        clusters.select("id", "vector", "weight")
    )
    states = [
        checkpoint(
            apply_in_slices(
                partitioned,
                partial(_pack_tile, record=record),
                _BLOCKS_SCHEMA,
                2 * cell_rows,
            )
        )
    ]
    previous_count = math.inf
    num_output_partitions = task_count(
        spark, count, _MIN_ROWS_PER_TASK, _CELLS_PER_TASK * CELL_ROWS
    )
    while True:
        tile_stats = collect_bounded(
            states[-1].filter("size > 0").drop("clusters"), 4 * _MAX_CELLS
        )
        count = int(tile_stats["size"].to_numpy().sum())
        if count <= goal or count > (1 - _MIN_PROGRESS) * previous_count:
            break
        boxes = spark.sparkContext.broadcast(_build_tile_tree(tile_stats))
        num_tasks = task_count(
            spark, count, _MIN_ROWS_PER_TASK, _CELLS_PER_TASK * CELL_ROWS
        )
        blocks = states[-1].filter(F.col("tile") != _DENDROGRAM_TILE_ID)
        previous_count = count
        for kernel in (
            partial(_find_local_partners, boxes=boxes),
            _find_remote_partners,
            _propose_merges,
            _merge_pairs,
        ):
            blocks = _apply_to_blocks(blocks, kernel, record, num_tasks)
        states.append(checkpoint(blocks))
        boxes.unpersist()
    merges = reduce(DataFrame.union, states).filter(
        F.col("tile") == _DENDROGRAM_TILE_ID
    )
    result_blocks = merges.union(states[-1].filter("size > 0")).coalesce(
        num_output_partitions
    )
    return result_blocks.mapInArrow(
        partial(_unpack_merge_results, record=record), _MERGE_RESULTS_SCHEMA
    )


def _apply_to_blocks(
    blocks: DataFrame,
    kernel: Callable[[np.ndarray, np.ndarray], _Moves],
    record: np.dtype,
    num_tasks: int,
) -> DataFrame:
    """Call ``kernel`` with each tile's resident clusters, sorted by id, and its incoming clusters."""

    def apply_kernel(tile_blocks: pa.Table) -> pa.Table:
        is_resident = tile_blocks["size"].to_numpy() > 0
        residents, incoming = (
            _unpack_blocks(tile_blocks["clusters"].filter(mask), record)
            for mask in (is_resident, ~is_resident)
        )
        return _pack_blocks(*kernel(residents, incoming))

    # Tile ids are few and nearly contiguous, so modulo partitioning balances the tasks better than hashing.
    partitioned = blocks.withColumn(
        "task", F.pmod("tile", F.lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", "tile").applyInArrow(
        lambda tile_blocks: apply_kernel(tile_blocks), _BLOCKS_SCHEMA
    )


def _find_local_partners(
    residents: np.ndarray, jilted: np.ndarray, boxes: Broadcast
) -> _Moves:
    """Recompute missing or stale partners within the tile, then query any tiles that may hold a lower-cost one.

    ``jilted`` holds the clusters whose partner merged with another cluster in the previous iteration.
    """
    rows = np.flatnonzero(
        (residents["partner"] == residents["id"])
        | np.isin(residents["id"], jilted["id"])
    )
    residents["partner"][rows], residents["cost"][rows] = residents["id"][rows], np.inf
    residents[rows] = queries = _update_best_partners(residents[rows], residents)

    tree_arrays, min_weights, tiles_by_leaf = boxes.value
    sqrt_costs = np.sqrt(queries["cost"])
    weights = queries["weight"].copy()
    leaf_matches = KdTree(**tree_arrays).leaves_within(
        queries["vector"],
        lambda rows, nodes: _search_radius(
            sqrt_costs[rows], weights[rows], min_weights[nodes]
        ),
    )
    routes = [
        (rows, np.full(len(rows), tile))
        for leaf, rows in group_rows(*leaf_matches)
        for tile in tiles_by_leaf[leaf]
    ]
    rows, destinations = np.hstack([np.empty((2, 0), np.int64), *routes])
    is_remote = destinations != residents["home"][0]
    return residents, queries[rows[is_remote]], destinations[is_remote]


def _find_remote_partners(residents: np.ndarray, visitors: np.ndarray) -> _Moves:
    """Route the ``visitors`` that find a lower-cost partner in this tile back to their source tiles."""
    updated = _update_best_partners(visitors, residents)
    improved = updated[updated["partner"] != visitors["partner"]]
    return residents, improved, improved["home"]


def _propose_merges(residents: np.ndarray, offers: np.ndarray) -> _Moves:
    """Apply each cluster's best remote match from ``offers``, then route clusters with a remote partner to its tile."""
    best_matches = offers[
        top_k_mask(offers["id"], offers["cost"], offers["partner"], 1)
    ]
    residents[np.searchsorted(residents["id"], best_matches["id"])] = best_matches
    proposals = residents[residents["partner_home"] != residents["home"]]
    return residents, proposals, proposals["partner_home"]


def _merge_pairs(residents: np.ndarray, suitors: np.ndarray) -> _Moves:
    """Merge reciprocal pairs in the lower id's tile, and route clusters left with a stale partner to their own tiles.

    ``suitors`` holds the clusters from other tiles whose partner is in this tile.
    """
    suitors = np.concatenate(
        [suitors, residents[residents["partner_home"] == residents["home"]]]
    )
    partner_rows = np.searchsorted(residents["id"], suitors["partner"])
    is_mutual = residents["partner"][partner_rows] == suitors["id"]
    has_higher_id = suitors["id"] > suitors["partner"]
    stale = suitors[~is_mutual & np.isin(partner_rows, partner_rows[is_mutual])]

    targets = partner_rows[is_mutual & has_higher_id]
    absorbed = suitors[is_mutual & has_higher_id]
    centroids = residents["vector"]
    weights = residents["weight"]
    weights[targets] += absorbed["weight"]
    centroids[targets] += (absorbed["vector"] - centroids[targets]) * (
        absorbed["weight"] / weights[targets]
    )[:, None]
    outgoing = np.concatenate([stale, residents[targets]])
    destinations = np.append(stale["home"], np.full(len(targets), _DENDROGRAM_TILE_ID))
    residents["partner"][targets] = residents["id"][targets]
    return (
        np.delete(residents, partner_rows[is_mutual & ~has_higher_id]),
        outgoing,
        destinations,
    )


def _update_best_partners(queries: np.ndarray, residents: np.ndarray) -> np.ndarray:
    """Return a copy of ``queries`` with partners updated wherever ``residents`` holds a better match."""
    state = _TileClusters(queries)
    updated = queries.copy()
    if len(queries):
        state.search(_TileClusters(residents))
    updated["partner"], updated["cost"] = state.partners, state.costs
    updated["partner_home"][state.partners != queries["partner"]] = residents["home"][0]
    return updated


def _build_tile_tree(tile_stats: pa.Table) -> tuple[dict, np.ndarray, dict]:
    """Build a k-d tree over tile bounding boxes; return its arrays, minimum weight per node and tile ids per leaf."""
    low = to_matrix(tile_stats["low"])
    high = to_matrix(tile_stats["high"])
    midpoints = (low + high) / 2
    tree = KdTree.fit(midpoints, leaf_rows=1)
    leaves = tree.leaf_of(midpoints)
    rows_by_leaf = tree.rows_by_leaf(midpoints)
    tile_ids = tile_stats["tile"].to_numpy()
    weights = tile_stats["lightest"].to_numpy()
    min_weights = tree.lowest_below(
        list(rows_by_leaf), [weights[rows].min() for rows in rows_by_leaf.values()]
    )
    return (
        vars(tree.around(leaves, low, high)),
        min_weights,
        {leaf: tile_ids[rows] for leaf, rows in rows_by_leaf.items()},
    )


def _cluster_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype of a serialised cluster; ``home`` is the id of the tile that owns it."""
    int_fields = [
        (name, "<i8") for name in ("id", "weight", "home", "partner", "partner_home")
    ]
    return np.dtype([*int_fields, ("cost", "<f8"), ("vector", "<f8", (dimensions,))])


def _pack_tile(tile: pa.Table, record: np.dtype) -> pa.Table:
    tile, packed = tile.sort_by("id"), np.zeros(tile.num_rows, record)
    packed["id"] = packed["partner"] = tile["id"].to_numpy()
    packed["vector"], packed["weight"] = (
        to_matrix(tile["vector"]),
        tile["weight"].to_numpy(),
    )
    packed["home"] = (
        tile["slice"][0].as_py() << _BUCKET_BITS | tile["bucket"][0].as_py()
    )
    return _pack_blocks(packed, packed[:0], packed["home"][:0])


def _pack_blocks(
    residents: np.ndarray, outgoing: np.ndarray, destinations: np.ndarray
) -> pa.Table:
    empty_bound = np.empty(0)
    rows = [
        (tile, clusters.tobytes(), 0, 0, empty_bound, empty_bound)
        for tile, clusters in group_rows(destinations, outgoing)
    ]
    if len(residents):
        bounding_box = residents["vector"].min(axis=0), residents["vector"].max(axis=0)
        rows.append(
            (
                residents["home"][0],
                residents.tobytes(),
                len(residents),
                residents["weight"].min(),
                *bounding_box,
            )
        )
    return pa.table(
        dict(
            zip(
                ("tile", "clusters", "size", "lightest", "low", "high"),
                map(list, zip(*rows)),
            )
        )
    )


def _unpack_blocks(blocks: pa.Array | pa.ChunkedArray, record: np.dtype) -> np.ndarray:
    return np.frombuffer(bytearray().join(blocks.to_pylist()), record)


def _unpack_merge_results(
    batches: Iterator[pa.RecordBatch], record: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_merge = batch["tile"].to_numpy() == _DENDROGRAM_TILE_ID
        remaining, merges = (
            _unpack_blocks(batch["clusters"].filter(mask), record)
            for mask in (~is_merge, is_merge)
        )
        combined = np.concatenate([remaining, merges])
        is_remaining = np.arange(len(combined)) < len(remaining)
        ids, weights, partners, costs = (
            combined[name].copy() for name in ("id", "weight", "partner", "cost")
        )
        vectors = to_list_array(
            remaining["vector"], is_remaining * record["vector"].shape[0]
        )
        columns = [
            ids,
            vectors,
            weights,
            partners,
            costs,
            pa.array(partners, mask=is_remaining),
        ]
        yield pa.record_batch(
            columns, names=["id", "vector", "weight", "partner", "cost", "absorbed"]
        )


def _merge_within_cells(clusters: DataFrame, count: int, cell_rows: int) -> DataFrame:
    """Compute a lower bound on each cluster's cross-tile merge cost, then merge within tiles below those bounds."""
    partitioner = SpatialPartitioner.fit(clusters, count, cell_rows)
    unmatched = clusters.selectExpr("id", "vector", "weight", *_NO_PARTNER_EXPRS)
    residents = partitioner.place(unmatched).withColumn("home", F.col("bucket"))

    def search_local_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, tile).append_column("slices", tile["slices"])

    local_matches = checkpoint(
        apply_in_slices(
            residents,
            search_local_tile,
            f"{_CANDIDATES_SCHEMA}, slices int",
            2 * cell_rows,
        )
    )
    initial_bounds = local_matches.withColumns(
        {"partner": F.col("id"), "cost": F.col("cost") * _HEADROOM}
    )
    bounded = checkpoint(
        _search_other_cells(
            initial_bounds,
            residents,
            partitioner,
            cell_rows,
            "bucket != home OR slices > 1",
        )
    )
    return apply_in_slices(
        bounded.withColumnRenamed("home", "bucket"),
        _merge_tile,
        _MERGE_RESULTS_SCHEMA,
        2 * cell_rows,
    )


def _search_other_cells(
    choices: DataFrame,
    residents: DataFrame,
    partitioner: SpatialPartitioner,
    cell_rows: int,
    where: str,
) -> DataFrame:
    visitors = partitioner.visit(
        choices.withColumn("radius", F.sqrt("cost")),
        "weight",
        _search_radius,
        residents,
    ).filter(where)
    improved = apply_in_tiles(
        visitors,
        residents,
        partial(_search_tile, only_changed=True),
        _CANDIDATES_SCHEMA,
        2 * cell_rows,
    )
    return _select_min_cost(improved.union(choices.select(improved.columns)))


def _select_min_cost(choices: DataFrame) -> DataFrame:
    return top_k(choices, ["id"], ["cost", "partner"], 1).drop("rank")


def _search_radius(
    root_cost: np.ndarray, weight: np.ndarray, lightest: np.ndarray
) -> np.ndarray:
    """Return the maximum distance at which a partner weighing at least ``lightest`` costs at most ``root_cost**2``."""
    return root_cost * np.sqrt(1 / weight + 1 / lightest) * (1 + 2.0**-_COST_BITS)


class _TileClusters:
    """Neighbour search state for one tile's clusters, tracking the best ``partners`` and ``costs`` found so far."""

    def __init__(self, tile: pa.Table | np.ndarray):
        self.centres = (
            to_matrix(tile["vector"]) if isinstance(tile, pa.Table) else tile["vector"]
        ).copy()
        self.ids, self.weights, self.partners, self.costs = (
            np.asarray(tile[name]).copy()
            for name in ("id", "weight", "partner", "cost")
        )

    def search(self, others: _TileClusters) -> None:
        """Update each cluster's partner if ``others`` holds a better match."""
        self.search_among(np.arange(len(self.ids)), others, np.arange(len(others.ids)))

    def search_among(
        self, rows: np.ndarray, others: _TileClusters, candidates: np.ndarray
    ) -> None:
        """Update partners like ``consider``, pruning distant candidates with a k-d tree. Faster for many rows."""
        query_centroids = self.centres[rows]
        candidate_centroids = others.centres[candidates]
        tree = KdTree.fit(candidate_centroids)
        candidates_by_leaf = dict(
            group_rows(tree.leaf_of(candidate_centroids), candidates)
        )
        query_leaves = tree.leaf_of(query_centroids)
        for leaf, query_rows in group_rows(query_leaves, rows):
            self.consider(query_rows, others, candidates_by_leaf[leaf])
        min_weights = tree.lowest_below(
            list(candidates_by_leaf),
            [others.weights[members].min() for members in candidates_by_leaf.values()],
        )

        def get_radius(indices: np.ndarray, node: int) -> np.ndarray:
            return _search_radius(
                np.sqrt(self.costs[rows[indices]]),
                self.weights[rows[indices]],
                min_weights[node],
            )

        for leaf, indices in tree.walk(query_centroids, get_radius):
            self.consider(
                rows[indices[query_leaves[indices] != leaf]],
                others,
                candidates_by_leaf[leaf],
            )

    def consider(
        self, rows: np.ndarray, others: _TileClusters, candidates: np.ndarray
    ) -> None:
        """Update the partner of each of ``rows`` if one of the ``candidates`` in ``others`` is a better match."""
        if not len(rows):
            return
        find_pairs = (
            self._nearly_cheapest if np.isinf(self.costs[rows]).any() else self._hopeful
        )
        left, right = find_pairs(rows, others, candidates)
        if not len(left):
            return
        sq_distances = np.square(
            self.centres.take(left, axis=0) - others.centres.take(right, axis=0)
        ).sum(1)
        mantissa, exponent = np.frexp(
            sq_distances / (1 / self.weights[left] + 1 / others.weights[right])
        )
        cost = np.ldexp(np.rint(np.ldexp(mantissa, _COST_BITS)), exponent - _COST_BITS)
        partner = others.ids[right]
        cost[partner == self.ids[left]] = np.inf
        improved = np.flatnonzero(
            (cost < self.costs[left])
            | ((cost == self.costs[left]) & (partner < self.partners[left]))
        )
        improved = improved[
            top_k_mask(left[improved], cost[improved], partner[improved], 1)
        ]
        self.partners[left[improved]], self.costs[left[improved]] = (
            partner[improved],
            cost[improved],
        )

    def _hopeful(
        self, rows: np.ndarray, others: _TileClusters, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs that may match or beat each row's current cost, using a single matrix product.

        If too many pairs qualify, return only those with near-minimal cost.
        """
        costs = self.costs[rows] * (1 + 2.0 ** (4 - _COST_BITS))
        origin = others.centres[candidates[0]]
        left = self.centres.take(rows, axis=0) - origin
        right = others.centres.take(candidates, axis=0) - origin
        left_sq_norms = np.einsum("ij,ij->i", left, left)
        right_sq_norms = np.einsum("ij,ij->i", right, right)
        thresholds = costs / self.weights[rows] + 1e-13 * (
            left_sq_norms + right_sq_norms.max()
        )
        row, column = find_non_positive_pairs(
            np.column_stack(
                [left, left_sq_norms - thresholds, np.ones(len(left)), costs]
            ),
            np.column_stack(
                [
                    -2 * right,
                    np.ones(len(right)),
                    right_sq_norms,
                    -1 / others.weights[candidates],
                ]
            ),
        )
        matched_rows = np.flatnonzero(np.bincount(row))
        if len(row) > _MAX_EXACT_PAIRS * len(matched_rows):
            return self._nearly_cheapest(rows[matched_rows], others, candidates)
        return rows[row], candidates[column]

    def _nearly_cheapest(
        self, rows: np.ndarray, others: _TileClusters, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each row's lowest-cost pairs that match or beat its current cost, within rounding tolerance."""
        sq_distances, error = squared_distances(
            self.centres[rows], others.centres[candidates]
        )
        divisors = np.add.outer(1 / self.weights[rows], 1 / others.weights[candidates])
        tolerance = (
            error + sq_distances.max() * 2.0 ** (2 - _COST_BITS)
        ) / divisors.min()
        costs = np.divide(sq_distances, divisors, out=sq_distances)
        costs[self.ids[rows, None] == others.ids[candidates]] = np.inf
        thresholds = (
            np.minimum(costs.min(axis=1) + tolerance, self.costs[rows]) + tolerance
        )
        row, column = np.divmod(
            np.flatnonzero(costs <= thresholds[:, None]), len(candidates)
        )
        return rows[row], candidates[column]


def _search_tile(
    visitors: pa.Table, residents: pa.Table, only_changed: bool = False
) -> pa.Table:
    """Return ``visitors`` with partners updated wherever ``residents`` holds a better match."""
    state = _TileClusters(visitors)
    state.search(_TileClusters(residents))
    projected = visitors.select(["home", "id", "vector", "weight"])
    updated = projected.append_column(
        "partner", pa.array(state.partners)
    ).append_column("cost", pa.array(state.costs))
    return (
        updated.filter(state.partners != visitors["partner"].to_numpy())
        if only_changed
        else updated
    )


def _merge_tile(tile: pa.Table) -> pa.Table:
    """Repeatedly merge reciprocal pairs within a tile while their cost is below both clusters' input ``cost`` bounds.

    A merged cluster's cost to any other is at least the minimum of its children's, so it inherits their smaller bound.
    """
    state = _TileClusters(tile.sort_by("id"))
    ids = state.ids
    centroids = state.centres
    weights = state.weights
    bounds = state.costs.copy()
    active = stale = np.arange(len(centroids))
    merges = []
    while len(active) > 1:
        state.costs[stale] = np.inf
        if len(stale) > _SEEKERS_WORTH_A_TREE:
            state.search_among(stale, state, active)
        else:
            for rows in np.array_split(
                stale,
                min(len(stale), 1 + len(stale) * len(active) // _ELEMENTS_PER_CHUNK),
            ):
                state.consider(rows, state, active)
        partner_rows = np.searchsorted(ids, state.partners)
        is_below_bound = state.costs < np.minimum(bounds, bounds[partner_rows])
        targets = active[
            (partner_rows[partner_rows[active]] == active)
            & (active < partner_rows[active])
            & is_below_bound[active]
        ]
        if not len(targets):
            break
        absorbed = partner_rows[targets]
        weights[targets] += weights[absorbed]
        centroids[targets] += (centroids[absorbed] - centroids[targets]) * (
            weights[absorbed] / weights[targets]
        )[:, None]
        bounds[targets] = np.minimum(bounds[targets], bounds[absorbed])
        merges.append(
            {
                "id": ids[targets],
                "weight": weights[targets],
                "cost": state.costs[targets],
                "absorbed": ids[absorbed],
            }
        )
        active = np.setdiff1d(active, absorbed, assume_unique=True)
        stale = active[np.isin(partner_rows[active], [targets, absorbed])]

    remaining = {
        "id": ids[active],
        "vector": to_list_array(
            centroids[active], np.full(len(active), centroids.shape[1])
        ),
        "weight": weights[active],
        "partner": ids[active],
        "cost": np.full(len(active), np.inf),
        "absorbed": pa.nulls(len(active), pa.int64()),
    }
    return pa.concat_tables(
        map(pa.table, [remaining, *merges]), promote_options="default"
    ).combine_chunks()
