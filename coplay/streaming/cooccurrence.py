"""Incremental co-occurrence counts over streaming uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coplay.functions.days import DayWindow
from coplay.operators.incremental import (
    GAME_COUNTS,
    PAIR_COUNTS,
    compute_game_count_deltas,
    compute_pair_count_deltas,
    with_cooccurrence,
)
from coplay.sinks.ledger import MergeRule, KeyedLedger
from coplay.sources.play_log import get_played_games
from coplay.sources.schemas import USER_GAME
from coplay.staging import run_concurrently, stage
from coplay.streaming.consumer import MicroBatchConsumer


class StreamingCooccurrence(MicroBatchConsumer):
    """Counts each user once per game pair, as soon as their plays of both games have arrived."""

    def __init__(self, spark: SparkSession, folder: str, window: DayWindow):
        super().__init__(spark, folder)
        self.window = window
        self.members = KeyedLedger(
            spark, f"{folder}/members", USER_GAME, MergeRule("all", ["userid"])
        )
        self.games = KeyedLedger(
            spark, f"{folder}/games", GAME_COUNTS, MergeRule("sum", ["itemid"])
        )
        self.pairs = KeyedLedger(
            spark,
            f"{folder}/pairs",
            PAIR_COUNTS,
            MergeRule("sum", ["itemid1", "itemid2"]),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = stage(get_played_games(batch_df, self.window)).frame
        existing_df = self.members.read(
            before=batch_id, only=stage(incoming_df.select("userid").distinct())
        )
        changes = stage(
            incoming_df.withColumn("change", lit(1))
            .union(existing_df.withColumn("change", lit(0)))
            .groupBy("userid", "itemid")
            .agg(F.min("change").alias("change"))
        )
        run_concurrently(
            self.spark,
            lambda: self.pairs.append(batch_id, compute_pair_count_deltas(changes)),
            lambda: self.games.append(
                batch_id, compute_game_count_deltas(changes.frame)
            ),
            lambda: self.members.append(
                batch_id, changes.frame.filter(col("change") == 1)
            ),
        )

    def read(self) -> DataFrame:
        """The pairs itemid1 < itemid2 with their common_users and similarity."""
        return with_cooccurrence(self.pairs.read(), self.games.read())
