"""Jobs that train a model, save it to ``path``, apply the saved model and compare it with a baseline."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt

from coplay.functions.days import DayWindow
from coplay.learning import blend, uptake
from coplay.learning.biases import BIASES, fit_biases, predict_ratings
from coplay.learning.factor_lists import recommend_by_factors
from coplay.learning.factors import FACTORS, fit_factors
from coplay.learning.logistic import (
    WEIGHTS,
    area_under_roc,
    fit_logistic,
    predict_probability,
)
from coplay.learning.segments import CENTRES, UserProfiles, assign_segments, fit_centres
from coplay.learning.vectors import GAME_VECTORS, build_game_vectors
from coplay.operators.lists import recommend_popular_unseen
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.preferences import Usage
from coplay.operators.recommend import LIST_LENGTH, SCORE_PLACES, top_n_per_user
from coplay.operators.rules import filter_frequent_games
from coplay.plans.daily import DAILY_SETTINGS, RunSettings
from coplay.sinks.tables import SnapshotTable
from coplay.sources.offers import get_scored_offers
from coplay.sources.play_log import get_played_games, get_valid_plays
from coplay.sources.ratings import split_ratings
from coplay.staging import run_concurrently, stage

logger = logging.getLogger(__name__)

# Default number of clusters for segmenting users by preference.
DEFAULT_SEGMENT_COUNT = 12


@dataclass(frozen=True)
class TrainingResult:
    """A model's output, with the holdout metric for both the model and a simple baseline."""

    rows: DataFrame
    metric: str
    model: float | None
    baseline: float | None

    def __str__(self) -> str:
        return f"{self.metric}: model {self.model}, baseline {self.baseline}"


def _log_result(result: TrainingResult) -> TrainingResult:
    logger.info("%s", result)
    return result


def train_factor_recommender(
    play_log: DataFrame, path: str, split_day: date, length: int = LIST_LENGTH
) -> TrainingResult:
    """Fit latent factors on the plays before ``split_day`` and return each user's top unplayed games.

    Later plays are used only to count hits for the model and for a popularity baseline.
    """
    spark = play_log.sparkSession
    is_holdout = DayWindow(split_day).contains()
    train, holdout = Usage.for_each(
        get_valid_plays(play_log), [~is_holdout, is_holdout]
    )

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(
            holdout.played, ["userid", "itemid"], "left_semi"
        ).count()

    def fit_and_recommend() -> DataFrame:
        model = SnapshotTable(spark, path, FACTORS, partition_by=["kind"]).replace(
            fit_factors(train)
        )
        return recommend_by_factors(model, train.played, length)

    users = train.played.select("userid", lit(length).alias("wanted"))
    recommendations, baseline_hits = run_concurrently(
        spark,
        fit_and_recommend,
        lambda: count_hits(recommend_popular_unseen(users, train.played)),
    )
    return _log_result(
        TrainingResult(
            recommendations, "hits", count_hits(recommendations), baseline_hits
        )
    )


def train_rating_model(
    raw_ratings: DataFrame, path: str, split_day: date
) -> TrainingResult:
    """Fit a bias model on the ratings before ``split_day`` and return ``actual`` and ``predicted`` holdout ratings.

    The baseline always predicts the training mean.
    """
    train, holdout = split_ratings(raw_ratings, split_day)
    model = SnapshotTable(
        raw_ratings.sparkSession, path, BIASES, partition_by=["kind"]
    ).replace(fit_biases(train))
    rmse_exprs = {
        name: sqrt(avg(F.pow(col(name) - col("actual"), 2)))
        for name in ("predicted", "mean")
    }
    predictions = stage(
        predict_ratings(model, holdout.frame.withColumnRenamed("pref", "actual")),
        **rmse_exprs,
    )
    return _log_result(
        TrainingResult(
            predictions.frame.drop("mean"),
            "root mean squared error",
            *map(predictions.metrics.get, rmse_exprs),
        )
    )


def train_game_vectors(play_log: DataFrame, path: str, min_users: int = 5) -> DataFrame:
    """Save and return an embedding for every game with at least ``min_users`` users."""
    interactions = filter_frequent_games(
        InteractionMatrix.of(get_played_games(play_log)), min_users
    )
    return SnapshotTable(play_log.sparkSession, path, GAME_VECTORS).replace(
        build_game_vectors(interactions)
    )


def train_segments(
    play_log: DataFrame, path: str, num_segments: int = DEFAULT_SEGMENT_COUNT
) -> DataFrame:
    """Cluster users by preference and return each user's game count and segment."""
    profiles = UserProfiles.of(Usage.of(get_valid_plays(play_log)))
    centroids = SnapshotTable(play_log.sparkSession, path, CENTRES).replace(
        fit_centres(profiles, num_segments)
    )
    return assign_segments(profiles, centroids, num_segments)


def train_uptake_model(
    batches: DataFrame,
    play_log: DataFrame,
    path: str,
    training_runs: DayWindow,
    scored_runs: DayWindow,
) -> TrainingResult:
    """Train on the recommendations of ``training_runs`` and return those of ``scored_runs`` with a ``probability``.

    Leave more than three days between the two windows, or the training labels leak data from the scored runs.
    The baseline ranks the recommendations by ``pref``.
    """
    spark = play_log.sparkSession
    is_training = training_runs.contains("run_day")
    is_scored = scored_runs.contains("run_day")
    features = stage(
        uptake.build_offer_features(
            get_scored_offers(batches).filter(is_training | is_scored),
            get_valid_plays(play_log),
        )
    ).frame
    model = SnapshotTable(spark, path, WEIGHTS).replace(
        fit_logistic(features.filter(is_training), uptake.FEATURES, "taken")
    )
    scored = features.filter(is_scored).withColumn(
        "probability", predict_probability(model)
    )
    auc_scores = run_concurrently(
        spark,
        lambda: area_under_roc(scored, "probability", "taken"),
        lambda: area_under_roc(scored, "pref", "taken"),
    )
    predictions = scored.select("userid", "itemid", "run_day", "taken", "probability")
    return _log_result(
        TrainingResult(predictions, "area under the ROC curve", *auc_scores)
    )


def train_blend(
    play_log: DataFrame,
    path: str,
    run_day: date,
    settings: RunSettings = DAILY_SETTINGS,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Fit a blend of similarity measures and preference schemes, and return each user's top unplayed games.

    The weights are fitted on a backtest one scoring window earlier, whose candidates are labelled by
    subsequent plays. ``pref`` is the predicted probability that the user plays the game.
    """
    spark = play_log.sparkSession
    backtest_day = run_day - timedelta(settings.scoring_days)
    backtest_windows = [
        DayWindow.before(backtest_day, days)
        for days in (settings.model_days, settings.scoring_days)
    ]
    conditions = [
        window.contains() for window in (*backtest_windows, *settings.windows(run_day))
    ]
    backtest_model_usage, backtest_scoring_usage, model_usage, scoring_usage = (
        Usage.for_each(
            get_valid_plays(play_log, settings.span(backtest_day)), conditions
        )
    )

    def fit_weights() -> DataFrame:
        weights = fit_logistic(
            blend.build_blend_features(
                backtest_model_usage, backtest_scoring_usage, scoring_usage
            ),
            blend.FEATURES,
            "played",
        )
        return SnapshotTable(spark, path, WEIGHTS).replace(weights)

    weights, candidates = run_concurrently(
        spark,
        fit_weights,
        lambda: blend.build_blend_features(model_usage, scoring_usage),
    )
    return top_n_per_user(
        candidates.select(
            "userid", "itemid", predict_probability(weights).alias("pref")
        ),
        length,
        SCORE_PLACES,
    )
