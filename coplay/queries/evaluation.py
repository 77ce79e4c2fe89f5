"""Recommendation quality queries: offline experiments and reports on sent recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.functions.days import DayWindow
from coplay.operators.evaluation import (
    overlap_by_user,
    precision_recall,
    ranking_quality,
)
from coplay.operators.monitoring import (
    compute_list_churn,
    compute_coverage_by_run,
    compute_uptake_by_run,
)
from coplay.operators.pairs import InteractionMatrix
from coplay.plans import experiments
from coplay.queries.inputs import Inputs
from coplay.sources.offers import (
    get_scored_offers,
    get_max_scores_before,
    get_sent_recommendations,
)
from coplay.sources.play_log import get_played_games, get_valid_plays


def evaluation_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated games, recommended games and hit count."""
    inputs = Inputs(spark, data_dir)
    return overlap_by_user(inputs.table("recomm_batches"), inputs.table("user_ratings"))


def evaluation_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of all sent recommendations against all ratings."""
    inputs = Inputs(spark, data_dir)
    return precision_recall(
        inputs.table("recomm_batches"), inputs.table("user_ratings")
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily run as of ten days ago against subsequent plays."""
    inputs = Inputs(spark, data_dir)
    return experiments.evaluate_holdout(inputs.log(), inputs.split_day)


def holdout_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision and recall, with standard errors, by user activity level."""
    inputs = Inputs(spark, data_dir)
    return experiments.evaluate_holdout_by_activity(inputs.log(), inputs.split_day)


def measure_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each similarity measure against the last ten days of ratings."""
    inputs = Inputs(spark, data_dir)
    return experiments.compare_measures(inputs.table("user_ratings"), inputs.split_day)


def neighbour_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision and recall with 4, 8, 16 and 32 neighbours per game."""
    inputs = Inputs(spark, data_dir)
    return experiments.sweep_neighbour_counts(
        inputs.log(), inputs.split_day, counts=[4, 8, 16, 32]
    )


def window_scheme_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout hits for both preference schemes over scoring windows of 3, 10 and 30 days."""
    inputs = Inputs(spark, data_dir)
    metrics = experiments.sweep_windows_and_schemes(
        inputs.log(), inputs.split_day, scoring_days=[3, 10, 30]
    )
    return metrics.drop("recall_rate", "precision_rate")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics at k = 1, 4 and 8 for recommendations stored over two weeks ago against later plays."""
    inputs = Inputs(spark, data_dir)
    split_day = inputs.days_ago(14)
    ground_truth = get_played_games(inputs.log(), DayWindow(split_day))
    return ranking_quality(
        get_max_scores_before(inputs.table("recomm_store"), split_day),
        ground_truth,
        depths=[1, 4, 8],
    )


def coverage_and_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage, novelty and Gini coefficient of each run's recommendations over the played games."""
    inputs = Inputs(spark, data_dir)
    return compute_coverage_by_run(
        get_scored_offers(inputs.table("recomm_batches")),
        InteractionMatrix.of(get_played_games(inputs.log())),
    )


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn between consecutive recommendation lists sent to each user."""
    return compute_list_churn(
        get_sent_recommendations(Inputs(spark, data_dir).table("recomm_batches"))
    )


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's recommendations played within three days, split into previously played and new games."""
    inputs = Inputs(spark, data_dir)
    return compute_uptake_by_run(
        get_scored_offers(inputs.table("recomm_batches")), get_valid_plays(inputs.log())
    )


def neighbour_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between each game's neighbours in the last 30 days and in the previous 30."""
    inputs = Inputs(spark, data_dir)
    return experiments.compute_neighbour_drift(inputs.log(), inputs.run_day, days=30)
