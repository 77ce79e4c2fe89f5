"""Graph traversals: exposure, PageRank, shortest paths and random-walk recommendations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when, zeroifnull

from coplay.graph.neighbour_graph import NeighbourGraph
from coplay.limits import TASK_ROWS
from coplay.operators.codes import GameCodes
from coplay.operators.ranking import rank_all, with_group_aggregates
from coplay.operators.recommend import LIST_LENGTH, recommend_top_unseen
from coplay.staging import FrameLike, stage, ensure_materialized, estimate_task_count

# Power iterations and BFS hops between materializations. Higher values save writes but deepen query plans.
_STEPS_PER_STAGE = 8
_HOPS_PER_STAGE = 4


def compute_exposure(graph: NeighbourGraph) -> DataFrame:
    """Return each itemid with its user count, in-degree (``referrers``) and the sum of its referrers' user counts."""
    referrals = graph.edges.frame.join(graph.games.lookup, col("src") == col("itemid"))
    return (
        referrals.select(
            col("dst").alias("itemid"), col("users").alias("referrer_users")
        )
        .unionByName(graph.games.frame, allowMissingColumns=True)
        .groupBy("itemid")
        .agg(
            F.max("users").alias("users"),
            count("referrer_users").alias("referrers"),
            zeroifnull(F.sum("referrer_users")).alias("referrer_users"),
        )
    )


def pagerank(
    graph: NeighbourGraph, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each itemid, normalized to sum to 1.

    Iterates until the largest relative change in a step is at most ``tolerance``. The mass of dangling
    nodes is redistributed like teleportation, which only rescales all scores, so it is ignored until
    the final normalization.
    """
    edges = graph.transitions()
    scores = graph.games.frame.select(
        col("itemid").alias("src"), lit(1.0).alias("score")
    )
    new_score = (1 - damping + damping * F.sum(col("score") * col("weight"))).alias(
        "score"
    )
    prev_score = F.max(when(col("src") == col("dst"), col("score"))).alias("previous")
    while True:
        for _ in range(_STEPS_PER_STAGE):
            scores = (
                scores.join(edges.lookup, "src")
                .groupBy(col("dst").alias("src"))
                .agg(new_score, prev_score)
            )
        staged = stage(
            scores,
            change=F.max(F.abs(1 - col("previous") / col("score"))),
            total=F.sum("score"),
        )
        scores = staged.frame
        if not staged.rows or staged.metrics["change"] <= tolerance:
            total = staged.metrics["total"] or 1.0
            return scores.select(
                col("src").alias("itemid"), (col("score") / total).alias("score")
            )


def compute_hops_from_popular(
    graph: NeighbourGraph, num_quantiles: int = 10
) -> DataFrame:
    """Run a multi-source BFS from the most played games, returning ``hops`` and ``nearest_start`` per itemid.

    The sources are the top ``1 / num_quantiles`` of games. Both columns are null for unreachable games.
    """
    ranked = rank_all(graph.games.frame, [desc("users"), "itemid"])
    sources = ranked.frame.filter(
        col("place") <= math.ceil(ranked.rows / num_quantiles)
    )
    visited = sources.select("itemid", lit(0), "itemid").toDF(
        "src", "hops", "nearest_start"
    )
    # Zero-length self-loops carry visited games into the next iteration.
    self_loops = graph.games.frame.select("itemid", "itemid", lit(0))
    edges = stage(
        graph.edges.frame.select("src", "dst", lit(1).alias("length")).union(self_loops)
    )
    shortest_path = F.min(
        struct((col("hops") + col("length")).alias("hops"), "nearest_start")
    ).alias("way")
    depth = max_hops = 0
    while max_hops == depth:
        for level in range(depth, depth + _HOPS_PER_STAGE):
            paths = visited.join(edges.lookup, "src").filter(
                (col("length") == 0) | (col("hops") == level)
            )
            visited = (
                paths.groupBy(col("dst").alias("src"))
                .agg(shortest_path)
                .select("src", "way.*")
            )
        staged = stage(visited, farthest=F.max("hops"))
        visited = staged.frame
        max_hops = staged.metrics["farthest"]
        depth = depth + _HOPS_PER_STAGE
    return graph.games.frame.select("itemid").join(
        staged.lookup.withColumnRenamed("src", "itemid"), "itemid", "left"
    )


def build_walk_links(graph: NeighbourGraph, step_weights: Sequence[float]) -> DataFrame:
    """Build game pairs whose similarity is the weighted sum of their n-step transition probabilities."""
    edges, games = graph.transitions(), graph.games
    estimated_paths = games.rows * (edges.rows / max(games.rows, 1)) ** len(
        step_weights
    )
    # Partition by origin so that no step needs a shuffle when the edges are broadcast.
    walks = (
        games.frame.select("itemid", "itemid", lit(1.0), lit(0.0))
        .toDF("itemid1", "src", "chance", "similarity")
        .repartition(
            estimate_task_count(
                games.frame, estimated_paths / TASK_ROWS.of(games.frame)
            ),
            "itemid1",
        )
    )
    probability = F.sum(col("chance") * col("weight"))
    prev_similarity = F.sum(
        when(col("src") == col("dst"), col("similarity")).otherwise(0.0)
    )
    for weight in step_weights:
        grouped = walks.join(edges.lookup, "src").groupBy(
            "itemid1", col("dst").alias("src")
        )
        walks = grouped.agg(
            probability.alias("chance"),
            (prev_similarity + weight * probability).alias("similarity"),
        )
    return walks.filter(col("itemid1") != col("src")).select(
        "itemid1", col("src").alias("itemid2"), "similarity"
    )


def recommend_by_walk(
    graph: NeighbourGraph,
    seeds: FrameLike,
    step_weights: Sequence[float] = (1, 0.5, 0.25),
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend each user's top unseen games by the probability mass of short random walks from their ``seeds``.

    Walks are aggregated once per game rather than per user, then scored like any other similarity links.
    """
    with_counts = with_group_aggregates(
        ensure_materialized(seeds).frame, "userid", graph.games.rows, games=count("*")
    )
    prefs = with_counts.select("userid", "itemid", (1 / col("games")).alias("pref"))
    codes = GameCodes.of(graph.games.frame)
    links = codes.encode(
        codes.encode(build_walk_links(graph, step_weights), "itemid1"), "itemid2"
    )
    return codes.decode(
        recommend_top_unseen(codes.encode(prefs), links, length, places=10)
    ).drop("place")
