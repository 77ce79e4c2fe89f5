"""Approximate and pruned queries for results that are expensive to compute exhaustively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.approx.game_pairs import (
    recommend_unseen_from_neighbours,
    frequent_pairs,
    strong_cosine_pairs,
)
from coplay.approx.similar_users import find_similar_users
from coplay.approx.sketches import (
    AUDIENCE_SKETCHES,
    estimate_audience_sizes,
    build_audience_sketches,
    playtime_distribution,
)
from coplay.files import create_scratch_dir
from coplay.operators.pairs import InteractionMatrix
from coplay.queries.inputs import Inputs
from coplay.sinks.tables import SnapshotTable
from coplay.sources.play_log import get_played_games, get_valid_plays


def approx_game_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per game over the last 10, 30 and 60 days from stored daily sketches."""
    inputs = Inputs(spark, data_dir)
    table = SnapshotTable(
        spark, create_scratch_dir(spark, "sketches"), AUDIENCE_SKETCHES
    )
    sketches = table.replace(
        build_audience_sketches(get_valid_plays(inputs.log(), inputs.model_window))
    )
    return estimate_audience_sizes(sketches, inputs.run_day, lookbacks=[10, 30, 60])


def approx_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated game pairs with a cosine similarity of at least 0.1, without building the full matrix."""
    return strong_cosine_pairs(
        InteractionMatrix.of(Inputs(spark, data_dir).ratings()), threshold=0.1
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with ten or more games each and Jaccard similarity >= 0.7, such as one owner's devices."""
    return find_similar_users(
        get_played_games(Inputs(spark, data_dir).log()), threshold=0.7, least_games=10
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's approximate daily playtime quantiles and how many rows the playtime bounds filter out."""
    return playtime_distribution(Inputs(spark, data_dir).log())


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game pairs played by at least one in 200 users, pruning infrequent games first."""
    return frequent_pairs(
        InteractionMatrix.of(get_played_games(Inputs(spark, data_dir).log())),
        one_in=200,
    )


def approx_unseen_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top eight unrated games by co-occurrence, mostly from nearest neighbours alone."""
    return recommend_unseen_from_neighbours(Inputs(spark, data_dir).ratings()).drop(
        "pref"
    )
