"""Graph analytics on the game catalogue, using the nearest-neighbour graph built from all plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.functions.days import ALL_DAYS
from coplay.graph.communities import detect_communities
from coplay.graph.components import find_game_families
from coplay.graph.core import find_dense_core
from coplay.graph.neighbour_graph import NeighbourGraph
from coplay.graph.walks import (
    compute_exposure,
    pagerank,
    compute_hops_from_popular,
    recommend_by_walk,
)
from coplay.operators.preferences import Usage
from coplay.operators.similarity import DEFAULT_NEIGHBOUR_COUNT
from coplay.queries.inputs import Inputs
from coplay.sources.play_log import get_played_games, get_valid_plays


def _build_graph(
    spark: SparkSession, data_dir: str, neighbours: int = DEFAULT_NEIGHBOUR_COUNT
) -> NeighbourGraph:
    return NeighbourGraph.of(
        get_played_games(Inputs(spark, data_dir).log()), neighbours
    )


def game_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual 3-nearest-neighbour graph, such as the games of a series."""
    return find_game_families(_build_graph(spark, data_dir, neighbours=3))


def game_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected games, such as genres."""
    return detect_communities(_build_graph(spark, data_dir))


def game_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's PageRank in the neighbour graph."""
    return pagerank(_build_graph(spark, data_dir))


def game_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's in-degree and its referrers' total users; a game with in-degree 0 is never recommended."""
    return compute_exposure(_build_graph(spark, data_dir))


def neighbour_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's hop distance from the most played 10% of games, or null if it is unreachable."""
    return compute_hops_from_popular(_build_graph(spark, data_dir))


def random_walk_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight games per user by a random walk of up to three hops from their last ten days of plays."""
    inputs = Inputs(spark, data_dir)
    all_usage, recent_usage = Usage.for_each(
        get_valid_plays(inputs.log()),
        [ALL_DAYS.contains(), inputs.scoring_window.contains()],
    )
    return recommend_by_walk(NeighbourGraph.of(all_usage.sums), recent_usage.sums)


def ratings_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the ratings, in which every user has at least three ratings and every game five."""
    return find_dense_core(Inputs(spark, data_dir).ratings(), per_user=3, per_game=5)
