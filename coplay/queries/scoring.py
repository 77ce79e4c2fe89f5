"""Scoring and recommendation queries based on star ratings and the precomputed similarity matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.functions.days import midnight
from coplay.operators.diversity import rerank_for_diversity
from coplay.operators.lists import (
    get_top_users_per_game,
    predict_from_neighbours,
    recommend_with_popular_fallback,
    recommend_with_explanations,
)
from coplay.operators.profiles import get_first_and_last_games
from coplay.operators.recommend import (
    LIST_LENGTH,
    score_candidates,
    to_documents,
    round_scores,
    best_fraction,
    recommend_top_unseen,
)
from coplay.operators.similarity import get_top_links
from coplay.queries.inputs import Inputs
from coplay.sources.offers import get_latest_scores
from coplay.sources.play_log import get_valid_plays
from coplay.sources.ratings import split_ratings


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all candidates from ratings and item similarities, with no top-N limit, for a downstream ranker."""
    inputs = Inputs(spark, data_dir)
    return round_scores(
        score_candidates(inputs.ratings(), inputs.links())
    ).withColumnRenamed("seen", "already_rated")


def recommend_top_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top half of each user's candidates, scored using each game's eight nearest neighbours."""
    inputs = Inputs(spark, data_dir)
    return to_documents(
        best_fraction(inputs.ratings(), get_top_links(inputs.links())), inputs.run_time
    )


def recommend_unseen_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top eight unrated games, scored using the full similarity matrix."""
    inputs = Inputs(spark, data_dir)
    recommendations = round_scores(
        recommend_top_unseen(inputs.ratings(), inputs.links())
    )
    return to_documents(recommendations, midnight(inputs.run_day), separator="_")


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight games to every user with ratings or uploads, padding short lists with popular games."""
    inputs = Inputs(spark, data_dir)
    return recommend_with_popular_fallback(
        inputs.ratings(),
        inputs.links(),
        other_users=inputs.log().select("onlyid").toDF("userid"),
    )


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top eight unrated games, with the three rated games that contribute most to each score."""
    inputs = Inputs(spark, data_dir)
    return recommend_with_explanations(inputs.ratings(), inputs.links())


def diversified_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight unexpired stored recommendations per user, reranked for diversity so no game series dominates."""
    inputs = Inputs(spark, data_dir)
    return rerank_for_diversity(
        get_latest_scores(inputs.table("recomm_store"), inputs.cutoff), inputs.links()
    )


def audience_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users to target when promoting each game."""
    inputs = Inputs(spark, data_dir)
    return get_top_users_per_game(inputs.ratings(), inputs.links(), size=100)


def neighbour_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten days' ratings with predictions based on each user's earlier ratings of similar games."""
    inputs = Inputs(spark, data_dir)
    return predict_from_neighbours(
        *split_ratings(inputs.table("user_ratings"), inputs.split_day)
    )


def history_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first eight and last eight games, ordered by first play date."""
    return get_first_and_last_games(
        get_valid_plays(Inputs(spark, data_dir).log()), LIST_LENGTH
    )
