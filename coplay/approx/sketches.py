"""Bounded-size sketches per game, built independently by each task and merged by Spark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from coplay.functions.days import day_literal
from coplay.sources.play_log import PLAYTIME_UPPER_BOUND, PLAYTIME_LOWER_BOUND
from coplay.sources.schemas import DATE, STRING, build_schema

AUDIENCE_SKETCHES = build_schema(itemid=STRING, day=DATE, sketch=BinaryType())

# 2^14 HyperLogLog registers give a standard error of 0.8%; estimates are nearly exact at low cardinality.
_REGISTER_BITS = 14

# The relative rank error of each game's approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_audience_sketches(plays: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users for each itemid and day."""
    # Hash userid first: the sketch ignores empty strings, but an empty string is a valid user ID.
    return plays.groupBy("itemid", "day").agg(
        hll_sketch_agg(xxhash64("userid"), _REGISTER_BITS).alias("sketch")
    )


def estimate_audience_sizes(
    sketches: DataFrame, run_day: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Merge daily sketches to estimate each game's distinct ``users`` since ``run_day`` minus ``window_days``."""
    return (
        sketches.withColumn("window_days", explode(lit(list(lookbacks))))
        .filter(col("day") >= date_sub(day_literal(run_day), "window_days"))
        .groupBy("window_days", "itemid")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )


def playtime_distribution(log: DataFrame) -> DataFrame:
    """Return exact counts of log rows outside the playtime bounds and approximate playtime quantiles per game."""
    playtime = col("playtime_sum")
    quantiles = percentile_approx(
        playtime, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        log.dropna(subset=["packagename", "playtime_sum"])
        .groupBy(col("packagename").alias("itemid"))
        .agg(
            count("*").alias("row_count"),
            count_if(playtime <= PLAYTIME_LOWER_BOUND).alias("too_short"),
            count_if(playtime >= PLAYTIME_UPPER_BOUND).alias("too_long"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
