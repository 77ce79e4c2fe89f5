"""Preferences and recommendation lists, recomputed only for the users affected by each batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coplay.functions.days import DayWindow
from coplay.operators.preferences import (
    OPENS_SQUARED,
    Usage,
    as_triples,
    compute_preference_table,
    preferences,
)
from coplay.operators.recommend import LIST_LENGTH, round_scores, recommend_top_unseen
from coplay.plans.daily import (
    DAILY_SETTINGS,
    RunSettings,
    build_neighbours,
    build_recommendations,
)
from coplay.sinks.ledger import MergeRule, GroupLedger, KeyedLedger
from coplay.sinks.tables import SnapshotTable
from coplay.sources.play_log import get_valid_plays
from coplay.sources.ratings import rejection_reason
from coplay.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    PREFERENCES,
    SIMILARITIES,
    USER_GAME,
    UTC_TIME,
    build_schema,
)
from coplay.staging import FrameLike, MaterializedFrame, stage, ensure_materialized
from coplay.streaming.consumer import MicroBatchConsumer

USAGE = build_schema(USER_GAME, playtime=BIGINT, opens=BIGINT)
# Column order matters: ratings for the same user and game are compared by rated_at, then pref.
RATINGS = build_schema(USER_GAME, rated_at=UTC_TIME, pref=DOUBLE)


def _update_history(
    history: KeyedLedger, batch_df: DataFrame, batch_id: int
) -> tuple[MaterializedFrame, DataFrame]:
    """Append ``batch_df`` to ``history`` and return the affected users and their full history."""
    users = stage(
        history.append(batch_id, history.fold(batch_df.select(*history.schema.names)))
        .select("userid")
        .distinct()
    )
    return users, history.read(before=batch_id + 1, only=users)


class StreamingPreferences(MicroBatchConsumer):
    """Incrementally maintains preferences (userid, itemid, opens, pref) over a window of days."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: DayWindow,
        scheme: str = OPENS_SQUARED,
    ):
        super().__init__(spark, folder)
        self.window, self.scheme = window, scheme
        self.usage = KeyedLedger(
            spark, f"{folder}/usage", USAGE, MergeRule("sum", USER_GAME.names)
        )
        schema = build_schema(USER_GAME, opens=BIGINT, pref=DOUBLE)
        self.preferences = GroupLedger(spark, f"{folder}/preferences", schema, "userid")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        users, usage_df = _update_history(
            self.usage, get_valid_plays(batch_df, self.window), batch_id
        )
        prefs_df = compute_preference_table(Usage.of(usage_df), self.scheme)
        self.preferences.replace(
            batch_id,
            users.frame,
            as_triples(prefs_df, col("open_number").alias("opens")),
        )

    def read(self) -> DataFrame:
        return self.preferences.read()


class StreamingRecommendations(MicroBatchConsumer):
    """Updates the daily run's recommendation lists as uploads arrive, using precomputed neighbours."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_day: date,
        settings: RunSettings = DAILY_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.model_window, self.scoring_window = settings.windows(run_day)
        self.neighbours = SnapshotTable(spark, f"{folder}/neighbours", SIMILARITIES)
        self.usage = KeyedLedger(
            spark, f"{folder}/usage", USAGE, MergeRule("sum", USER_GAME.names)
        )
        self.lists = GroupLedger(spark, f"{folder}/lists", PREFERENCES, "userid")

    def build_neighbours(self, log_df: DataFrame) -> None:
        """Compute and store neighbours from ``log_df``. A running stream picks them up in its next batch."""
        prefs_df = preferences(
            Usage.of(get_valid_plays(log_df, self.model_window)), self.settings.scheme
        )
        self.neighbours.replace(build_neighbours(prefs_df, self.settings).frame)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.neighbours.exists():
            raise ValueError("build the neighbours before starting the stream")
        users, usage_df = _update_history(
            self.usage, get_valid_plays(batch_df, self.scoring_window), batch_id
        )
        prefs_df = preferences(Usage.of(usage_df), self.settings.scheme)
        self.lists.replace(
            batch_id,
            users.frame,
            build_recommendations(prefs_df, self.neighbours.read(), self.settings),
        )

    def read(self) -> DataFrame:
        return self.lists.read()


class StreamingSuggestions(MicroBatchConsumer):
    """Updates each user's top unrated games as ratings arrive or change, using the fixed similarities ``links``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        links: FrameLike,
        length: int = LIST_LENGTH,
    ):
        super().__init__(spark, folder)
        self.links = ensure_materialized(links)
        self.length = length
        self.ratings = KeyedLedger(
            spark, f"{folder}/ratings", RATINGS, MergeRule("greatest", USER_GAME.names)
        )
        self.lists = GroupLedger(
            spark, f"{folder}/lists", build_schema(PREFERENCES, place=INT), "userid"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        users, ratings_df = _update_history(
            self.ratings, batch_df.filter(rejection_reason().isNull()), batch_id
        )
        recommendations_df = recommend_top_unseen(
            ratings_df.select(*PREFERENCES.names), self.links, self.length
        )
        self.lists.replace(batch_id, users.frame, round_scores(recommendations_df))

    def read(self) -> DataFrame:
        return self.lists.read()
