"""Implicit preferences derived from each game's share of a user's playtime and opens."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, desc, lit, when

from coplay.functions.numbers import round_half_even, safe_ratio
from coplay.operators.ranking import top_k, with_group_aggregates
from coplay.staging import MaterializedFrame, by_size, stage

OPENS_SQUARED = "opens_squared"
PLAYTIME_OPENS = "playtime_opens"

# Each scheme computes a preference from a game's shares of the user's playtime and opens.
SCHEMES: dict[str, Callable[[Column, Column], Column]] = {
    OPENS_SQUARED: lambda playtime_share, opens_share: opens_share * opens_share,
    PLAYTIME_OPENS: lambda playtime_share, opens_share: round_half_even(
        playtime_share * opens_share
    ),
}


@dataclass(frozen=True)
class Usage:
    """Materialized sums of ``playtime`` and ``opens``, one row per userid and itemid."""

    sums: MaterializedFrame
    # Approximate distinct game count, used as an estimate of the maximum rows per user.
    games: int

    @classmethod
    def of(cls, plays: DataFrame) -> Usage:
        return cls.for_each(plays, [lit(True)])[0]

    @classmethod
    def for_each(cls, plays: DataFrame, conditions: Sequence[Column]) -> list[Usage]:
        """Aggregate usage for each filter condition in a single pass over ``plays``."""
        aggregates = (
            F.sum(when(condition, col(name))).alias(f"{name}_{index}")
            for index, condition in enumerate(conditions)
            for name in ("playtime", "opens")
        )
        totals = plays.groupBy("userid", "itemid").agg(*aggregates)
        materialized = stage(
            totals, by_size, games=approx_count_distinct("itemid", 0.1)
        )

        def select_usage(index: int) -> MaterializedFrame:
            columns = [
                "userid",
                "itemid",
                *(col(f"{name}_{index}").alias(name) for name in ("playtime", "opens")),
            ]
            return materialized.narrowed(
                lambda df: df.select(*columns).filter(col("playtime").isNotNull())
            )

        return [
            cls(select_usage(index), materialized.metrics["games"])
            for index in range(len(conditions))
        ]

    @property
    def frame(self) -> DataFrame:
        return self.sums.frame

    @property
    def played(self) -> DataFrame:
        return self.frame.select("userid", "itemid")


def compute_preference_table(usage: Usage, scheme: str = OPENS_SQUARED) -> DataFrame:
    """Return usage sums, user totals, usage shares and the preference ``ugld`` for each user and game.

    The preference is null when the game's opens are null or the user's opens sum to 0.
    Column names match the schema expected by downstream consumers of the stored table.
    """
    if scheme not in SCHEMES:
        raise ValueError(f"unknown scheme {scheme!r}; choose from {', '.join(SCHEMES)}")
    usage_with_totals = with_group_aggregates(
        usage.frame,
        "userid",
        usage.games,
        playtime_sum_total=F.sum("playtime"),
        open_number_total=F.sum("opens"),
    )
    return usage_with_totals.select(
        col("userid").alias("onlyid"),
        col("itemid").alias("packagename"),
        col("playtime").alias("playtime_sum"),
        col("opens").alias("open_number"),
        "playtime_sum_total",
        "open_number_total",
        safe_ratio("playtime", "playtime_sum_total").alias("playtime_ratio"),
        safe_ratio("opens", "open_number_total").alias("open_ration"),
    ).withColumn("ugld", SCHEMES[scheme](col("playtime_ratio"), col("open_ration")))


def as_triples(table: DataFrame, *more: Column) -> DataFrame:
    """Select userid, itemid, any extra columns in ``more`` and pref from rows that have a preference."""
    return table.filter(
        col("open_number").isNotNull() & (col("open_number_total") != 0)
    ).select(
        col("onlyid").alias("userid"),
        col("packagename").alias("itemid"),
        *more,
        col("ugld").alias("pref"),
    )


def preferences(usage: Usage, scheme: str = OPENS_SQUARED) -> DataFrame:
    """Return (userid, itemid, pref) for every user-game pair that has a preference."""
    return as_triples(compute_preference_table(usage, scheme))


def compute_preferences_by_scheme(usage: Usage) -> DataFrame:
    """Compute preferences per userid and itemid, with one column named after each scheme."""
    shares = col("playtime_ratio"), col("open_ration")
    scheme_cols = (formula(*shares).alias(name) for name, formula in SCHEMES.items())
    return as_triples(compute_preference_table(usage), *scheme_cols).drop("pref")


def get_most_played_games(plays: DataFrame, games: int) -> DataFrame:
    """Return (userid, itemid) for each user's top games by total playtime, up to ``games`` per user."""
    playtime = plays.groupBy("userid", "itemid").agg(
        F.sum("playtime").alias("playtime")
    )
    return top_k(playtime, ["userid"], [desc("playtime"), "itemid"], games).select(
        "userid", "itemid"
    )
