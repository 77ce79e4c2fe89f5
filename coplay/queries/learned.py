"""Queries that train models and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.files import create_scratch_dir
from coplay.functions.days import DayWindow
from coplay.operators.monitoring import UPTAKE_WINDOW_DAYS
from coplay.plans import training
from coplay.queries.inputs import Inputs


def learned_implicit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight unseen games per user from a latent factor model trained with the last ten days held out."""
    inputs = Inputs(spark, data_dir)
    return training.train_factor_recommender(
        inputs.log(), create_scratch_dir(spark, "factors"), inputs.split_day
    ).rows


def learned_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted ratings for the last ten days, using a model trained on earlier ratings."""
    inputs = Inputs(spark, data_dir)
    return training.train_rating_model(
        inputs.table("user_ratings"),
        create_scratch_dir(spark, "biases"),
        inputs.split_day,
    ).rows


def learned_game_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 16-dimensional embedding of each game's row in the similarity matrix."""
    return training.train_game_vectors(
        Inputs(spark, data_dir).log(), create_scratch_dir(spark, "vectors")
    )


def learned_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into twelve segments by playtime profile."""
    return training.train_segments(
        Inputs(spark, data_dir).log(), create_scratch_dir(spark, "segments")
    )


def learned_uptake_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual offer uptake for the latest three runs with known outcomes."""
    inputs = Inputs(spark, data_dir)
    return training.train_uptake_model(
        inputs.table("recomm_batches"),
        inputs.log(),
        create_scratch_dir(spark, "uptake"),
        training_runs=DayWindow(last=inputs.split_day),
        scored_runs=DayWindow.before(inputs.days_ago(UPTAKE_WINDOW_DAYS), 3),
    ).rows


def learned_measure_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight unseen games per user with a learned blend of all similarity measures and preference schemes."""
    inputs = Inputs(spark, data_dir)
    return training.train_blend(
        inputs.log(), create_scratch_dir(spark, "blend"), inputs.run_day
    )
