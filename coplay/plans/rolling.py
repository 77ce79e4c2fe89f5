"""Incrementally maintain game pair counts over a daily sliding window, reading only newly arrived rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from coplay.functions.days import DayWindow
from coplay.operators.incremental import (
    GAME_COUNTS,
    PAIR_COUNTS,
    sum_counts,
    compute_game_count_deltas,
    compute_pair_count_deltas,
    with_cooccurrence,
)
from coplay.operators.pairs import InteractionMatrix, count_common_users
from coplay.plans.daily import RUN_START
from coplay.sinks.tables import PartitionedTable
from coplay.sources.play_log import arrived_before, get_valid_plays
from coplay.sources.schemas import BIGINT, DATE, DOUBLE, STRING, USER_GAME, build_schema
from coplay.staging import run_concurrently, stage

MEMBERS_SCHEMA = build_schema(USER_GAME, day=DATE)
CHANGED_PAIRS_SCHEMA = build_schema(
    itemid1=STRING,
    itemid2=STRING,
    old_users=BIGINT,
    new_users=BIGINT,
    similarity=DOUBLE,
)


class RollingPairCounts:
    """Last play date per user and game, plus user counts per game and per pair, partitioned by run day.

    The ``pairs`` partition is written last, so its presence marks a run day as complete.
    """

    def __init__(self, spark: SparkSession, base_dir: str, window_days: int):
        self.spark, self.window_days = spark, window_days
        self.members = PartitionedTable(spark, f"{base_dir}/members", MEMBERS_SCHEMA)
        self.games = PartitionedTable(spark, f"{base_dir}/games", GAME_COUNTS)
        self.changes = PartitionedTable(
            spark, f"{base_dir}/changes", CHANGED_PAIRS_SCHEMA
        )
        self.pairs = PartitionedTable(spark, f"{base_dir}/pairs", PAIR_COUNTS)

    def build(self, play_log: DataFrame, run_day: date) -> None:
        """Compute the counts for the window of ``run_day`` from scratch."""
        partition = _partition_name(run_day)
        last_played = (
            get_valid_plays(play_log, self._window(run_day))
            .groupBy("userid", "itemid")
            .agg(F.max("day").alias("day"))
        )
        interactions = InteractionMatrix.of(
            stage(last_played, self.members.part(partition).replace)
        )
        self.games.part(partition).replace(interactions.games.frame)
        self.pairs.part(partition).replace(count_common_users(interactions))

    def advance(self, new_rows: DataFrame, run_day: date) -> DataFrame:
        """Update the counts to ``run_day`` using the log rows that arrived since the previous completed run.

        Returns the pairs whose count changed, with the old and new counts and the new similarity.
        A run day that is already complete is not recomputed.
        """
        partition = _partition_name(run_day)
        if partition not in self.pairs.parts():
            previous_day = self._latest_before(run_day)
            if previous_day is None:
                raise ValueError(
                    f"no counts before {run_day} to move on from; build them first"
                )
            self._move(
                new_rows,
                self._window(run_day),
                _partition_name(previous_day),
                partition,
            )
        return self.changes.part(partition).read()

    def catch_up(self, play_log: DataFrame, run_day: date) -> None:
        """Build or advance to ``run_day``, assuming each run processed all rows that arrived before it started."""
        previous_day = self._latest_before(run_day)
        available_rows = play_log.filter(
            arrived_before(datetime.combine(run_day, RUN_START))
        )
        if previous_day is None:
            self.build(available_rows, run_day)
        else:
            self.advance(
                available_rows.filter(
                    ~arrived_before(datetime.combine(previous_day, RUN_START))
                ),
                run_day,
            )

    def _latest_before(self, run_day: date) -> date | None:
        completed_days = (
            date.fromisoformat(name.partition("=")[2]) for name in self.pairs.parts()
        )
        return max((day for day in completed_days if day < run_day), default=None)

    def _move(
        self,
        new_rows: DataFrame,
        window: DayWindow,
        previous_partition: str,
        partition: str,
    ) -> None:
        previous_members = self.members.read([previous_partition]).withColumn(
            "before", lit(1)
        )
        members = stage(
            previous_members.union(
                get_valid_plays(new_rows, window).select(
                    "userid", "itemid", "day", lit(0)
                )
            )
            .groupBy("userid", "itemid")
            .agg(F.max("day").alias("day"), F.max("before").alias("before"))
            .withColumn("change", window.contains().cast("int") - col("before"))
        ).frame
        affected_users = stage(
            members.filter(col("change") != 0).select("userid").distinct()
        )
        member_deltas = stage(
            members.join(affected_users.lookup, "userid", "left_semi").select(
                "userid", "itemid", "change"
            )
        )
        pair_deltas, game_counts, _ = run_concurrently(
            self.spark,
            lambda: stage(
                compute_pair_count_deltas(member_deltas).withColumnRenamed(
                    "common_users", "difference"
                )
            ),
            lambda: self.games.part(partition).replace(
                sum_counts(
                    self.games.read([previous_partition]).union(
                        compute_game_count_deltas(member_deltas.frame)
                    )
                )
            ),
            lambda: self.members.part(partition).replace(
                members.filter(window.contains())
            ),
        )

        join_keys = ["itemid1", "itemid2"]
        previous_pairs = self.pairs.read([previous_partition])
        old_users = zeroifnull(F.sum("common_users"))
        changed_pairs = (
            previous_pairs.join(pair_deltas.lookup, join_keys, "left_semi")
            .unionByName(pair_deltas.frame, allowMissingColumns=True)
            .groupBy(*join_keys)
            .agg(
                old_users.alias("old_users"),
                (old_users + F.sum("difference")).alias("new_users"),
            )
        )
        changed_pairs = self.changes.part(partition).replace(
            with_cooccurrence(changed_pairs, game_counts, "new_users")
        )
        upserts = changed_pairs.filter(col("new_users") > 0).select(
            *join_keys, "new_users"
        )
        self.pairs.part(partition).replace(
            previous_pairs.join(pair_deltas.lookup, join_keys, "left_anti").union(
                upserts
            )
        )

    def _window(self, run_day: date) -> DayWindow:
        return DayWindow.lookback(run_day, self.window_days)


def _partition_name(run_day: date) -> str:
    return f"as_of={run_day.isoformat()}"
