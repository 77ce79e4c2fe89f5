"""Queries for similarity matrices, nearest neighbours and their underlying statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coplay.files import create_scratch_dir
from coplay.functions.measures import (
    COOCCURRENCE,
    COSINE,
    EUCLIDEAN,
    LOG_LIKELIHOOD,
    MEASURES,
)
from coplay.functions.numbers import round_half_even
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.preferences import Usage, get_most_played_games, preferences
from coplay.operators.profiles import get_heaviest_users, compute_rating_statistics
from coplay.operators.rules import mine_association_rules
from coplay.operators.sequels import find_next_games
from coplay.operators.similarity import (
    find_nearest_neighbours,
    find_neighbours_by_measure,
    find_significant_pairs,
    compute_similarity_matrix,
)
from coplay.plans.daily import DAILY_SETTINGS
from coplay.plans.rolling import RollingPairCounts
from coplay.queries.inputs import Inputs
from coplay.sources.play_log import arrived_before, get_played_games, get_valid_plays
from coplay.sources.purchases import get_purchased_parts


def _load_interaction_matrix(data: Inputs) -> InteractionMatrix:
    """Build the binary user-game interaction matrix from the last 60 days of preferences."""
    return InteractionMatrix.of(
        preferences(Usage.of(get_valid_plays(data.log(), data.model_window))).drop(
            "pref"
        )
    )


def similarity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full co-occurrence similarity matrix from the last 60 days of usage."""
    return compute_similarity_matrix(
        _load_interaction_matrix(Inputs(spark, data_dir)), COOCCURRENCE
    )


def similarity_loglikelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full log-likelihood similarity matrix from the last 60 days of usage, rounded to six decimals."""
    matrix = compute_similarity_matrix(
        _load_interaction_matrix(Inputs(spark, data_dir)), LOG_LIKELIHOOD
    )
    return matrix.withColumn("similarity", round_half_even(col("similarity"), 6))


def similarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full cosine similarity matrix from star ratings."""
    return compute_similarity_matrix(
        InteractionMatrix.of(Inputs(spark, data_dir).ratings()), COSINE
    )


def similarity_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full Euclidean similarity matrix from star ratings."""
    return compute_similarity_matrix(
        InteractionMatrix.of(Inputs(spark, data_dir).ratings()), EUCLIDEAN
    )


def neighbours_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated game's top eight neighbours per measure, including a misspelt name to exercise the fallback."""
    return find_neighbours_by_measure(
        InteractionMatrix.of(Inputs(spark, data_dir).ratings()), [*MEASURES, "Cosine"]
    )


def significant_game_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game pairs that co-occur more often than expected by chance, at the 0.001 significance level."""
    return find_significant_pairs(
        InteractionMatrix.of(get_played_games(Inputs(spark, data_dir).log()))
    )


def game_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-game rating statistics used to normalise the similarity measures."""
    return compute_rating_statistics(Inputs(spark, data_dir).ratings())


def similarity_capped_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbours using only each user's 50 most played games, to limit the influence of test devices."""
    inputs = Inputs(spark, data_dir)
    return find_nearest_neighbours(
        InteractionMatrix.of(
            get_most_played_games(
                get_valid_plays(inputs.log(), inputs.model_window), games=50
            )
        )
    )


def similarity_window_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored rolling window from yesterday to today and return the pairs whose counts changed."""
    inputs = Inputs(spark, data_dir)
    log = inputs.log()
    arrived_before_last_run = arrived_before(inputs.run_time - timedelta(1))
    pair_counts = RollingPairCounts(
        spark, create_scratch_dir(spark, "counts"), DAILY_SETTINGS.model_days
    )
    pair_counts.build(log.filter(arrived_before_last_run), inputs.days_ago(1))
    return pair_counts.advance(log.filter(~arrived_before_last_run), inputs.run_day)


def heavy_user_pair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 users who add the most pairs to the similarity matrix, usually test devices and shared IDs."""
    inputs = Inputs(spark, data_dir)
    return get_heaviest_users(
        get_played_games(inputs.log(), inputs.model_window), count=100
    )


def purchase_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's eight nearest neighbours by co-purchase similarity."""
    inputs = Inputs(spark, data_dir)
    purchases = get_purchased_parts(inputs.table("orders"), inputs.table("lineitem"))
    return find_nearest_neighbours(InteractionMatrix.of(purchases)).drop("common_users")


def game_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with minimum confidence 0.25 and minimum support of max(5, 0.2% of users)."""
    inputs = Inputs(spark, data_dir)
    interactions = InteractionMatrix.of(
        get_played_games(inputs.log(), inputs.model_window)
    )
    return mine_association_rules(
        interactions, support=max(5, interactions.population / 500), confidence=0.25
    )


def next_game_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's eight strongest transitions to games its players start within the next ten days."""
    return find_next_games(
        get_valid_plays(Inputs(spark, data_dir).log()), within_days=10
    )
