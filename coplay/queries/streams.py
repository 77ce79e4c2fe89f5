"""Streaming jobs that run until all available files in the data directory have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.files import create_scratch_dir
from coplay.functions.days import midnight
from coplay.queries.inputs import Inputs
from coplay.sources.play_log import arrived_before
from coplay.streaming.charts import StreamingCharts
from coplay.streaming.cooccurrence import StreamingCooccurrence
from coplay.streaming.ingest import PlayLogIngest
from coplay.streaming.store_feed import RecommendationStoreSink
from coplay.streaming.uptake import StreamingUptake, union_offers_and_plays
from coplay.streaming.user_lists import (
    StreamingPreferences,
    StreamingRecommendations,
    StreamingSuggestions,
)


def stream_play_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the play log stream and return daily record counts, user counts and total playtime."""
    return PlayLogIngest(spark, create_scratch_dir(spark, "ingest")).catch_up(
        Inputs(spark, data_dir).stream("play_log")
    )


def stream_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute preferences for the last ten days from the play log stream."""
    inputs = Inputs(spark, data_dir)
    job = StreamingPreferences(
        spark, create_scratch_dir(spark, "preferences"), inputs.scoring_window
    )
    return job.catch_up(inputs.stream("play_log"))


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute pair counts and similarities for the last 60 days from the play log stream."""
    inputs = Inputs(spark, data_dir)
    job = StreamingCooccurrence(
        spark, create_scratch_dir(spark, "counts"), inputs.model_window
    )
    return job.catch_up(inputs.stream("play_log"))


def stream_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend games from the full play log stream, using neighbours built from data uploaded before yesterday."""
    inputs = Inputs(spark, data_dir)
    job = StreamingRecommendations(
        spark, create_scratch_dir(spark, "lists"), inputs.run_day
    )
    job.build_neighbours(
        inputs.log().filter(arrived_before(midnight(inputs.days_ago(1))))
    )
    return job.catch_up(inputs.stream("play_log"))


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed recommendation batches and return the store's contents, excluding stale and expired rows."""
    inputs = Inputs(spark, data_dir)
    sink = RecommendationStoreSink(
        spark, create_scratch_dir(spark, "feed"), cutoff=lambda: inputs.cutoff
    )
    sink.store.load(inputs.table("recomm_store"))
    return sink.catch_up(inputs.stream("recomm_batches"))


def stream_recommend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's top eight unrated games from the ratings stream."""
    inputs = Inputs(spark, data_dir)
    job = StreamingSuggestions(
        spark, create_scratch_dir(spark, "suggestions"), inputs.links()
    )
    return job.catch_up(inputs.stream("user_ratings"))


def stream_popular_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight games by player count for each ten-day sliding window in the last 90 days."""
    inputs = Inputs(spark, data_dir)
    job = StreamingCharts(
        spark,
        create_scratch_dir(spark, "charts"),
        first_end=inputs.days_ago(81),
        last_end=inputs.days_ago(1),
    )
    return job.catch_up(inputs.stream("play_log"))


def stream_uptake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays that occurred one to three days after the game was recommended to the user."""
    inputs = Inputs(spark, data_dir)
    job = StreamingUptake(spark, create_scratch_dir(spark, "uptake"))
    return job.catch_up(
        union_offers_and_plays(
            inputs.stream("recomm_batches"), inputs.stream("play_log")
        )
    )
