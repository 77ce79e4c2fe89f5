"""Point-in-time features for predicting whether an offered game will be played."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    date_add,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    sequence,
    signum,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from coplay.operators.monitoring import with_play_days
from coplay.staging import stage

FEATURES = (
    "score",
    "played_before",
    "days_played",
    "last_days",
    "last_weeks",
    "game_plays",
)

# Lookback window for a game's popularity: its play count over this many days before the run.
_POPULARITY_DAYS = 7


def build_offer_features(offers: DataFrame, plays: DataFrame) -> DataFrame:
    """Add the ``taken`` label and ``FEATURES`` to each offer. Features use only plays before its run_day."""
    future_run_day = explode(
        sequence(date_add("day", 1), date_add("day", _POPULARITY_DAYS))
    )
    popularity = stage(
        plays.groupBy("itemid", "day")
        .count()
        .withColumn("run_day", future_run_day)
        .groupBy("itemid", "run_day")
        .agg(F.sum("count").alias("plays"))
    )

    def log_decayed_count(decay_days: float) -> Column:
        return log1p(
            aggregate("ages", lit(0.0), lambda acc, age: acc + exp(-age / decay_days))
        )

    ages = F.filter(
        transform("days", lambda day: datediff("run_day", day)), lambda age: age > 0
    )
    return (
        with_play_days(offers, plays)
        .join(popularity.lookup, ["itemid", "run_day"], "left")
        .withColumn("ages", sort_array(ages))
        .select(
            *offers.columns,
            "taken",
            (signum("pref") * log1p(F.abs("pref"))).alias("score"),
            (size("ages") > 0).cast("double").alias("played_before"),
            log1p(size("ages")).alias("days_played"),
            log_decayed_count(3).alias("last_days"),
            log_decayed_count(14).alias("last_weeks"),
            log1p(zeroifnull("plays")).alias("game_plays"),
        )
    )
