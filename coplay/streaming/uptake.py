"""Streaming attribution of plays to sent recommendations (offers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from coplay.operators.monitoring import UPTAKE_WINDOW_DAYS
from coplay.sinks.ledger import DayLedger, Ledger
from coplay.sources.offers import get_sent_recommendations
from coplay.sources.play_log import get_valid_plays
from coplay.sources.schemas import BOOLEAN, DATE, USER_GAME, build_schema
from coplay.staging import run_concurrently, stage
from coplay.streaming.consumer import MicroBatchConsumer

EVENTS = build_schema(USER_GAME, is_offer=BOOLEAN, day=DATE)
MATCHES = build_schema(USER_GAME, run_day=DATE, play_day=DATE)


def union_offers_and_plays(
    recommendations_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Union offers and plays into the event stream that :class:`StreamingUptake` consumes."""
    offers_df = get_sent_recommendations(recommendations_df).select(
        "userid", "itemid", lit(True), "run_day"
    )
    return offers_df.union(
        get_valid_plays(log_df).select("userid", "itemid", lit(False), "day")
    ).toDF(*EVENTS.names)


class StreamingUptake(MicroBatchConsumer):
    """Appends a row to ``matches`` once, as soon as both an offer and its matching play have arrived.

    Either side can be arbitrarily late, so a stream-stream join could never evict state. Instead, events
    are stored in a table partitioned by day, and each batch reads only the days near its own events.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = DayLedger(spark, f"{folder}/events", EVENTS, "day")
        self.matches = Ledger(spark, f"{folder}/matches", MATCHES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = stage(
            self.events.merged_with(batch_df, batch_id, days_around=UPTAKE_WINDOW_DAYS)
        ).frame
        run_concurrently(
            self.spark,
            lambda: self.events.append_new(batch_id, events_df),
            lambda: self.matches.append(batch_id, _find_new_matches(events_df)),
        )

    def read(self) -> DataFrame:
        """Return the distinct matches as userid, itemid, run_day and play_day."""
        return self.matches.read()


def _find_new_matches(events_df: DataFrame) -> DataFrame:
    join_keys = ["userid", "itemid", "play_day"]
    candidate_day = explode(
        sequence(date_add("day", 1), date_add("day", UPTAKE_WINDOW_DAYS))
    )
    offers_df = events_df.filter("is_offer").select(
        "userid", "itemid", candidate_day, "day", "is_new"
    )
    plays_df = events_df.filter(~col("is_offer")).select(
        "userid", "itemid", "day", "is_new"
    )
    matches_df = offers_df.toDF(*join_keys, "run_day", "new_offer").join(
        plays_df.toDF(*join_keys, "new_play").hint("merge"), join_keys
    )
    return matches_df.filter(col("new_offer") | col("new_play"))
