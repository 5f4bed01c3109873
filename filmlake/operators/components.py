"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.arrays import label_components
from filmlake.operators.joins import lookup
from filmlake.storage import checkpoint, materialize

MAX_SINGLE_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, one_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return ``(id, component)`` for every node with a ``(source, target)`` edge to another node.

    Each component is labelled with its minimum node id. While the graph has more than ``one_task_edges``
    edges, each node is contracted into the node with the lowest hash among itself and its neighbours. This
    shrinks the graph by a constant fraction per iteration. The remaining graph is labelled in a single task.
    """
    return _compute_components(edges, one_task_edges, step=0)


def _compute_components(edges: DataFrame, one_task_edges: int, step: int) -> DataFrame:
    canonical = edges.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    edges = checkpoint(canonical.filter("source != target").distinct())
    if edges.count() <= one_task_edges:
        return edges.groupBy().applyInArrow(
            _label_small_graph, "id bigint, component bigint"
        )

    endpoints = F.array("source", "target")
    neighbours = edges.withColumn("id", F.explode(endpoints)).select(
        "id", F.explode(endpoints).alias("neighbour")
    )
    representative = F.min_by("neighbour", F.xxhash64(F.lit(step), "neighbour"))
    representatives = materialize(
        neighbours.groupBy("id").agg(representative.alias("hub")), "hubs"
    )

    source_mapped = lookup(
        edges,
        representatives.toDF("source", "source_hub"),
        on=["source"],
        spread_by=["target"],
        both_large=True,
    )
    source_mapped = materialize(source_mapped, "half-merged-edges")
    contracted = lookup(
        source_mapped,
        representatives.toDF("target", "target_hub"),
        ["target"],
        ["source"],
        both_large=True,
    )
    components = _compute_components(
        contracted.select("source_hub", "target_hub").toDF("source", "target"),
        one_task_edges,
        step + 1,
    )

    grouped = lookup(
        representatives,
        components.toDF("hub", "group"),
        on=["hub"],
        spread_by=["id"],
        both_large=True,
    )
    grouped = materialize(
        grouped.select("id", F.coalesce("group", "hub").alias("group")), "grouped-nodes"
    )
    min_ids = grouped.groupBy("group").agg(F.min("id").alias("component"))
    return lookup(
        grouped, min_ids, on=["group"], spread_by=["id"], both_large=True
    ).select("id", "component")


def _label_small_graph(edges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        [edges["source"].to_numpy(), edges["target"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "id": ids,
            "component": ids[label_components(len(ids), *endpoints.reshape(2, -1))],
        }
    )
