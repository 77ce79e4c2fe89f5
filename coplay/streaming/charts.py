"""Rankings of the most played games over sliding windows, updated as late data arrives."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from coplay.functions.days import DayWindow, day_literal
from coplay.operators.ranking import top_k
from coplay.operators.recommend import LIST_LENGTH
from coplay.sinks.ledger import MergeRule, GroupLedger, KeyedLedger
from coplay.sources.play_log import get_valid_plays
from coplay.sources.schemas import BIGINT, DATE, INT, STRING, USER_GAME, build_schema
from coplay.staging import stage
from coplay.streaming.consumer import MicroBatchConsumer

WINDOW_FLAGS = build_schema(USER_GAME, block=INT, windows=BIGINT)
PLAYER_COUNTS = build_schema(window_end=DATE, itemid=STRING, players=BIGINT)

# Number of consecutive windows packed into one bitmask.
_WINDOWS_PER_BLOCK = 32


class StreamingCharts(MicroBatchConsumer):
    """Ranks games by distinct players for each window that ends from ``first_end`` through ``last_end``.

    A bitmask per user and game tracks the windows in which the pair is already counted. This avoids
    exploding each play into one row per window, and only newly set bits increment the player counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        first_end: date,
        last_end: date,
        window_days: int = 10,
        length: int = LIST_LENGTH,
    ):
        super().__init__(spark, folder)
        self.first_end = first_end
        self.last_end = last_end
        self.window_days = window_days
        self.length = length
        self.counted = KeyedLedger(
            spark,
            f"{folder}/counted",
            WINDOW_FLAGS,
            MergeRule("bit_or", ["userid", "itemid", "block"]),
        )
        self.players = KeyedLedger(
            spark,
            f"{folder}/players",
            PLAYER_COUNTS,
            MergeRule("sum", ["window_end", "itemid"]),
        )
        self.charts = GroupLedger(
            spark,
            f"{folder}/charts",
            build_schema(PLAYER_COUNTS, place=INT),
            "window_end",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = stage(
            self.counted.fold(self._flags(batch_df).select(*WINDOW_FLAGS.names))
        )
        join_keys = list(self.counted.fold.keys)
        existing_df = self.counted.read(
            before=batch_id, only=incoming.narrowed(lambda df: df.select(*join_keys))
        )
        new_flags_df = (
            incoming.frame.join(
                existing_df.withColumnRenamed("windows", "known"), join_keys, "left"
            )
            .withColumn("windows", expr("windows & ~coalesce(known, 0)"))
            .filter(col("windows") != 0)
        )
        deltas_df = self.players.append(
            batch_id, self._players(self.counted.append(batch_id, new_flags_df))
        )
        affected_windows = stage(deltas_df.select("window_end").distinct())
        player_counts_df = self.players.read(before=batch_id + 1, only=affected_windows)
        charts_df = top_k(
            player_counts_df, ["window_end"], [desc("players"), "itemid"], self.length
        )
        self.charts.replace(batch_id, affected_windows.frame, charts_df)

    def read(self) -> DataFrame:
        """Return the top games per window_end with their player count (players) and rank (place)."""
        return self.charts.read()

    def _flags(self, log_df: DataFrame) -> DataFrame:
        """Encode the windows containing each play as a ``windows`` bitmask, with one row per block spanned."""
        date_range = DayWindow(
            DayWindow.lookback(self.first_end, self.window_days - 1).first,
            self.last_end,
        )
        offset = datediff("day", day_literal(self.first_end))
        first_window = greatest(offset, lit(0))
        last_window = least(
            offset + (self.window_days - 1), lit((self.last_end - self.first_end).days)
        )
        block = explode(
            sequence(
                (first_window / _WINDOWS_PER_BLOCK).cast("int"),
                (last_window / _WINDOWS_PER_BLOCK).cast("int"),
            )
        )
        start_bit = greatest(first_window - col("block") * _WINDOWS_PER_BLOCK, lit(0))
        end_bit = least(
            last_window + 1 - col("block") * _WINDOWS_PER_BLOCK, lit(_WINDOWS_PER_BLOCK)
        )
        return (
            get_valid_plays(log_df, date_range)
            .withColumn("block", block)
            .withColumns({"low": start_bit, "high": end_bit})
            .withColumn("windows", expr("shiftleft(1L, high) - shiftleft(1L, low)"))
        )

    def _players(self, flags_df: DataFrame) -> DataFrame:
        counts = array(
            *(expr(f"sum(getbit(windows, {bit}))") for bit in range(_WINDOWS_PER_BLOCK))
        )
        window_end = date_add(
            day_literal(self.first_end), col("block") * _WINDOWS_PER_BLOCK + col("bit")
        )
        return (
            flags_df.groupBy("itemid", "block")
            .agg(counts.alias("counts"))
            .select("itemid", "block", posexplode("counts").alias("bit", "players"))
            .filter(col("players") > 0)
            .select(window_end.alias("window_end"), "itemid", "players")
        )
