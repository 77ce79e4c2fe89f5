"""K-core filtering of the bipartite user-game graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, when, zeroifnull

from coplay.graph.components import connected_components
from coplay.graph.neighbour_graph import symmetrize_edges
from coplay.staging import (
    FrameLike,
    MaterializedFrame,
    scratch_table,
    stage,
    ensure_materialized,
)

# Pruning that takes this many iterations is probably following a chain, so cascade the removals in one step.
_PASSES_PER_SHORTCUT = 12

_USER, _GAME = "u", "g"


def find_dense_core(ratings: FrameLike, per_user: int, per_game: int) -> DataFrame:
    """Return the largest subset with at least ``per_user`` ratings per user and ``per_game`` per game.

    Each row includes its ``user_degree`` and ``game_degree`` in that subset. Removing a user can push a game
    below its threshold and vice versa, so both are pruned iteratively. Degrees are counted once; each
    iteration shuffles only the ratings of the removed nodes and decrements the remaining degrees.
    """
    ratings = ensure_materialized(ratings).frame
    user_node = concat(lit(_USER), "userid")
    game_node = concat(lit(_GAME), "itemid")
    edges = symmetrize_edges(
        ratings.select(user_node.alias("src"), game_node.alias("dst"))
    )
    slack = col("degree") - when(col("src").startswith(_USER), per_user).otherwise(
        per_game
    )

    def stage_degrees(degrees: DataFrame) -> MaterializedFrame:
        return stage(degrees, scratch_table, thin=count_if(slack < 0))

    nodes = stage_degrees(edges.groupBy("src").agg(count("*").alias("degree")))
    iteration = 0
    while nodes.metrics["thin"]:
        iteration += 1
        low_degree = nodes.frame.filter(slack < 0).select("src")
        removed = stage(
            low_degree
            if iteration % _PASSES_PER_SHORTCUT
            else _cascade_removals(low_degree, nodes.frame, edges, slack)
        )
        decrements = stage(
            edges.join(removed.lookup, "src", "left_semi")
            .groupBy(col("dst").alias("src"))
            .count()
        )
        remaining = nodes.frame.join(removed.lookup, "src", "left_anti").join(
            decrements.lookup, "src", "left"
        )
        nodes = stage_degrees(
            remaining.select(
                "src", (col("degree") - zeroifnull("count")).alias("degree")
            )
        )

    core = ratings
    for node, name in ((user_node, "user_degree"), (game_node, "game_degree")):
        core = (
            core.withColumn("src", node)
            .join(nodes.lookup.withColumnRenamed("degree", name), "src")
            .drop("src")
        )
    return core


def _cascade_removals(
    thin: DataFrame, nodes: DataFrame, edges: DataFrame, slack: Column
) -> DataFrame:
    """Return the below-threshold nodes (``thin``) and the zero-slack nodes that their removal would cascade to."""
    at_risk = stage(nodes.filter(slack <= 0).select("src"))
    subgraph = edges.join(at_risk.lookup, "src", "left_semi").join(
        at_risk.lookup.toDF("dst"), "dst", "left_semi"
    )
    components = stage(connected_components(subgraph).toDF("src", "label")).frame
    labels_to_remove = stage(components.join(thin, "src").select("label").distinct())
    return thin.union(components.join(labels_to_remove.lookup, "label").select("src"))
