"""Per-game and per-user summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    desc,
    lit,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from coplay.functions.arrays import take_head_or_tail
from coplay.operators.ranking import top_k
from coplay.staging import FrameLike, stage, ensure_materialized


def compute_rating_statistics(ratings: FrameLike) -> DataFrame:
    """Compute each game's rater count, mean pref, rating vector L2 norm and share of all raters."""
    ratings = ensure_materialized(ratings).frame
    num_users = ratings.select("userid").distinct().count()
    return ratings.groupBy("itemid").agg(
        F.count("*").alias("raters"),
        avg("pref").alias("mean_pref"),
        sqrt(F.sum(col("pref") * col("pref"))).alias("norm"),
        try_divide(F.count("*"), lit(num_users)).alias("user_share"),
    )


def get_heaviest_users(interactions: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` users by number of games, with their share of all game pairs."""
    num_games = F.count("*")
    user_stats = stage(
        interactions.groupBy("userid").agg(
            num_games.alias("games"),
            shiftright(num_games * (num_games - 1), 1).alias("pairs"),
        ),
        pairs=F.sum("pairs"),
    )
    total_pairs = lit(user_stats.metrics["pairs"] or 0)
    order = [desc("games"), "userid"]
    # This unpartitioned window runs after the limit, so it processes at most ``count`` rows.
    cumulative_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        user_stats.frame.orderBy(*order)
        .limit(count)
        .select(
            "userid",
            row_number().over(cumulative_window).alias("place"),
            "games",
            "pairs",
            try_divide("pairs", total_pairs).alias("pair_share"),
            try_divide(F.sum("pairs").over(cumulative_window), total_pairs).alias(
                "running_share"
            ),
        )
    )


def get_first_and_last_games(plays: DataFrame, n: int) -> DataFrame:
    """Return each user's game count and their first and last ``n`` games, ordered by first play date.

    Only the head and tail of each history are collected, regardless of its length.
    """
    first_plays = stage(
        plays.groupBy("userid", "itemid").agg(F.min("day").alias("day"))
    ).frame
    entry = struct("day", "itemid").alias("entry")
    head = top_k(first_plays, ["userid"], ["day", "itemid"], n).select("userid", entry)
    tail = top_k(first_plays, ["userid"], [desc("day"), desc("itemid")], n).select(
        "userid", entry
    )
    return (
        head.union(tail)
        .unionByName(first_plays.groupBy("userid").count(), allowMissingColumns=True)
        .groupBy("userid")
        .agg(
            F.max("count").cast("int").alias("games"),
            sort_array(collect_set("entry"))["itemid"].alias("ends"),
        )
        .select(
            "userid",
            "games",
            take_head_or_tail(col("ends"), n).alias("first_games"),
            take_head_or_tail(col("ends"), -n).alias("last_games"),
        )
    )
