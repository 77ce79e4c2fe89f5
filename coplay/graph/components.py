"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, xxhash64

from coplay.graph.neighbour_graph import NeighbourGraph, resolve_final_labels, relabel
from coplay.staging import scratch_table, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` identifying its connected component. Edges must be symmetric.

    Each iteration contracts every node into the node with the smallest hash among itself and its neighbours.
    The graph shrinks by a constant factor, so even a long chain takes only O(log n) iterations.
    """
    remaining = stage(edges.select("src", "dst"))
    levels = []
    while remaining.rows or not levels:
        adjacency = remaining.frame.select(
            col("src").alias("node"), explode(array("src", "dst")).alias("other")
        )
        representative = F.min(struct(xxhash64("other", lit(len(levels))), "other"))[
            "other"
        ]
        levels.append(
            stage(
                adjacency.groupBy("node").agg(representative.alias("label")),
                scratch_table,
            )
        )
        remaining = stage(
            relabel(remaining.frame, levels[-1])
            .filter(col("src") != col("dst"))
            .distinct()
        )
    return resolve_final_labels(levels)


def find_game_families(graph: NeighbourGraph) -> DataFrame:
    """Assign each itemid a ``family``: its connected component in the mutual-neighbour graph."""
    labels = connected_components(graph.undirected().filter("mutual"))
    return graph.name_groups(labels).toDF("itemid", "family", "family_size")
