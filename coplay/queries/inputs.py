"""Input table readers, run dates and date windows for the built-in queries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coplay.functions.days import as_utc
from coplay.plans.daily import DAILY_SETTINGS
from coplay.sinks.store import retention_cutoff
from coplay.sources import schemas
from coplay.sources.links import clean_links
from coplay.sources.ratings import get_rating_preferences
from coplay.sources.tables import read_stream, read_table

# Spark config key for the run's start time. The system clock is never used, so results are reproducible.
RUN_TIME_SETTING = "spark.coplay.runTime"
DEFAULT_RUN_TIME = "2018-12-10T06:00"

# Experiments hold out this many days before the run day.
HELD_OUT_DAYS = 10

TABLE_SCHEMAS = {
    "play_log": schemas.PLAY_LOG,
    "user_ratings": schemas.USER_RATINGS,
    "rating_lines": schemas.RATING_LINES,
    "related_games": schemas.SIMILARITIES,
    "recomm_store": schemas.RECOMMENDATIONS,
    "recomm_batches": schemas.RECOMMENDATIONS,
    "orders": schemas.ORDERS,
    "lineitem": schemas.ORDER_LINES,
}


class Inputs:
    """Reader for a directory of ``<name>.parquet`` tables, with dates derived from the session's run time."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.run_time = as_utc(
            datetime.fromisoformat(spark.conf.get(RUN_TIME_SETTING, DEFAULT_RUN_TIME))
        )
        self.run_day = self.run_time.date()
        self.model_window, self.scoring_window = DAILY_SETTINGS.windows(self.run_day)
        self.cutoff = retention_cutoff(self.run_day)
        self.split_day = self.days_ago(HELD_OUT_DAYS)

    def days_ago(self, days: int) -> date:
        return self.run_day - timedelta(days)

    def table(self, name: str) -> DataFrame:
        return read_table(
            self.spark, f"{self.data_dir}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def stream(self, name: str) -> DataFrame:
        return read_stream(
            self.spark, f"{self.data_dir}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def personal_tables(self) -> dict[str, DataFrame]:
        """Return the structured tables that contain user data, keyed by name."""
        return {
            name: self.table(name)
            for name in ("play_log", "user_ratings", "recomm_store", "recomm_batches")
        }

    def log(self) -> DataFrame:
        return self.table("play_log")

    def ratings(self) -> DataFrame:
        """Return the latest valid rating for each user and game."""
        return get_rating_preferences(self.table("user_ratings"))

    def links(self) -> DataFrame:
        """Return the valid game pairs from the input similarity matrix."""
        return clean_links(self.table("related_games"))
