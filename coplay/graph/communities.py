"""Modularity-based community detection: the Louvain method (Blondel et al. 2008) with synchronous updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, lit, pmod, struct, when, xxhash64

from coplay.graph.neighbour_graph import NeighbourGraph, resolve_final_labels, relabel
from coplay.limits import until_converged
from coplay.operators.ranking import with_group_aggregates
from coplay.staging import MaterializedFrame, scratch_table, stage

# Weights are scaled to integers so that their sums, and hence the result, don't depend on row order.
_WEIGHT_SCALE = 1_000_000

# Each sweep skips one in this many nodes, so that pairs don't keep swapping communities.
_SKIP_ONE_IN = 5


def detect_communities(graph: NeighbourGraph, tolerance: float = 1e-3) -> DataFrame:
    """Assign each itemid a ``community``, identified by its smallest member id.

    Nodes are reassigned while modularity improves by at least ``tolerance``. Each community is then
    contracted into one node of the next level, until a whole level gains less than ``tolerance``.
    """
    weight = ceil(col("weight") * _WEIGHT_SCALE).alias("weight")
    edges = stage(
        graph.undirected().select("src", "dst", weight), total=F.sum("weight")
    )
    total_weight = edges.metrics["total"] or 1
    levels = []
    while True:
        labels, gain = _move_nodes(edges.frame, total_weight, tolerance)
        levels.append(labels)
        if gain < tolerance:
            return graph.name_groups(resolve_final_labels(levels)).select(
                "itemid", col("name").alias("community")
            )
        edges = stage(
            relabel(edges.frame, labels)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )


def _move_nodes(
    edges: DataFrame, total_weight: int, tolerance: float
) -> tuple[MaterializedFrame, float]:
    """Run the local moving phase from singleton communities; return the best labels and their modularity gain.

    Synchronous moves can cancel out, so stopping for lack of gain takes two consecutive sweeps rather than one.
    """
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    labels = _stage_labels(
        degrees.withColumns({"label": col("node"), "volume": col("degree")})
    )
    non_loop_edges = edges.filter(col("src") != col("dst"))
    best_labels, history = labels, []
    for iteration in until_converged(edges, "the communities"):
        updated = _run_sweep(non_loop_edges, labels, total_weight, iteration)
        # This is the modularity of the sweep's input labels. Self-loops are excluded, as they only add a constant.
        modularity = (updated.metrics["inside"] or 0) / total_weight - int(
            labels.metrics["squared_volumes"] or 0
        ) / total_weight**2
        if all(modularity > previous for previous in history):
            best_labels = labels
        history.append(modularity)
        if not updated.metrics["restless"] or (
            len(history) > 2 and max(history) - max(history[:-2]) < tolerance
        ):
            break
        labels = updated
    return best_labels, max(history) - history[0]


def _run_sweep(
    edges: DataFrame, labels: MaterializedFrame, total_weight: int, iteration: int
) -> MaterializedFrame:
    """Move each node not skipped in this sweep to the adjacent community with the highest modularity gain."""
    neighbour_labels = labels.lookup.select(col("node").alias("dst"), "label", "volume")
    current_labels = labels.lookup.select(
        "node", "degree", col("label").alias("current")
    )
    candidates = edges.join(neighbour_labels, "dst").select(
        col("src").alias("node"), "label", "volume", "weight"
    )
    is_current = col("label") == col("current")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - col("degree") * (volume_without_node / total_weight)
    is_skipped = pmod(xxhash64("node", lit(iteration)), lit(_SKIP_ONE_IN)) == 0
    assignments = (
        candidates.union(labels.frame.select("node", "label", "volume", lit(0)))
        .groupBy("node", "label", "volume")
        .agg(F.sum("weight").alias("weight"))
        .join(current_labels, "node")
        .groupBy("node", "degree", "current")
        .agg(
            F.max(struct(gain, is_current, "label"))["label"].alias("wish"),
            F.sum(when(is_current, col("weight"))).alias("inside"),
        )
        .withColumn("label", when(is_skipped, col("current")).otherwise(col("wish")))
    )
    updated = with_group_aggregates(
        assignments, "label", labels.rows, volume=F.sum("degree")
    )
    return _stage_labels(
        updated,
        inside=F.sum("inside"),
        restless=count_if(col("wish") != col("current")),
    )


def _stage_labels(labels: DataFrame, **metrics: Column) -> MaterializedFrame:
    squared_volumes = F.sum(col("degree").cast("decimal(19)") * col("volume"))
    return stage(labels, scratch_table, squared_volumes=squared_volumes, **metrics)
