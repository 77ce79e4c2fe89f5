"""Monitoring metrics for delivered recommendations and model stability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    lag,
    lit,
    log2,
    max_by,
    when,
)

from coplay.operators.pairs import InteractionMatrix

# Attribution window: a recommendation converts if its game is played within this many days after the run.
UPTAKE_WINDOW_DAYS = 3


def _in_uptake_window(day: Column) -> Column:
    """Check whether ``day`` falls within the attribution window after ``run_day``."""
    return datediff(day, "run_day").between(1, UPTAKE_WINDOW_DAYS)


def with_play_days(recommendations: DataFrame, plays: DataFrame) -> DataFrame:
    """Add ``days`` (distinct days the user played the game) and the conversion flag ``taken`` to each recommendation."""
    play_days = plays.groupBy("userid", "itemid").agg(collect_set("day").alias("days"))
    return (
        recommendations.join(play_days.hint("merge"), ["userid", "itemid"], "left")
        .withColumn("days", coalesce("days", array()))
        .withColumn("taken", exists("days", _in_uptake_window))
    )


def compute_uptake_by_run(recommendations: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute the conversion rate per run_day, split by whether the user had already played the game."""
    played_before = exists("days", lambda day: day <= col("run_day"))
    return (
        with_play_days(recommendations, plays)
        .groupBy("run_day", played_before.alias("played_before"))
        .agg(count("*").alias("offers"), count_if("taken").alias("taken"))
        .withColumn("uptake", col("taken") / col("offers"))
    )


def compute_coverage_by_run(
    recommendations: DataFrame, interactions: InteractionMatrix
) -> DataFrame:
    """Compute coverage (the share of played games that are recommended), novelty and Gini index per run_day."""
    game_counts = (
        recommendations.groupBy("run_day", "itemid")
        .agg(count("*").alias("times"))
        .join(interactions.games.lookup, "itemid")
    )
    # Bucket games by recommendation frequency, so n recommendations leave at most sqrt(2n) rows to sort.
    frequency_buckets = game_counts.groupBy("run_day", "times").agg(
        count("*").alias("games"),
        F.sum(log2(interactions.population / col("users"))).alias("bits"),
    )
    frequency = col("times")
    num_games = col("games")
    mean_rank = (
        F.sum(num_games).over(Window.partitionBy("run_day").orderBy(frequency))
        - (num_games - 1) / 2
    )
    return (
        frequency_buckets.withColumn("mean_rank", mean_rank)
        .groupBy("run_day")
        .agg(
            F.sum(frequency * num_games).alias("offers"),
            F.sum(num_games).alias("games"),
            F.sum(frequency * col("bits")).alias("bits"),
            F.sum(frequency * num_games * col("mean_rank")).alias("ranks"),
        )
        .select(
            "run_day",
            "offers",
            "games",
            (num_games / interactions.games.rows).alias("coverage"),
            (col("bits") / col("offers")).alias("novelty"),
            (
                (2 * col("ranks") - (num_games + 1.0) * col("offers"))
                / num_games
                / col("offers")
            ).alias("gini"),
        )
    )


def compute_list_churn(recommendations: DataFrame) -> DataFrame:
    """Count the games retained, added and dropped in each list relative to the user's previous list.

    Each window partition holds the run days of one user or one user-game pair, never entire lists.
    """
    last_listed = lag("run_day").over(
        Window.partitionBy("userid", "itemid").orderBy("run_day")
    )
    list_stats = (
        recommendations.select("userid", "itemid", "run_day")
        .distinct()
        .withColumn("last_listed", last_listed)
        .groupBy("userid", "run_day", "last_listed")
        .count()
        .repartition("userid")
        .groupBy("userid", "run_day")
        .agg(
            F.sum("count").alias("size"),
            F.max("last_listed").alias("last_listed"),
            max_by("count", "last_listed").alias("returning"),
        )
    )
    user_window = Window.partitionBy("userid").orderBy("run_day")
    previous_day = lag("run_day").over(user_window)
    num_retained = when(col("last_listed") == previous_day, col("returning")).otherwise(
        0
    )
    num_changed = col("added") + col("dropped")
    return (
        list_stats.select(
            "userid",
            "run_day",
            previous_day.alias("previous_day"),
            num_retained.alias("kept"),
            (col("size") - num_retained).alias("added"),
            (lag("size").over(user_window) - num_retained).alias("dropped"),
        )
        .filter(col("previous_day").isNotNull())
        .withColumn("churn", num_changed / (col("kept") + num_changed))
    )


def compute_neighbour_overlap(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each game's old and new neighbour sets by size, intersection size and Jaccard index (``overlap``)."""
    join_keys = ["itemid1", "itemid2"]
    old = old.select(*join_keys, lit(True).alias("old"))
    new = new.select(*join_keys, lit(True).alias("new"))
    joined = old.join(new, join_keys, "full")
    num_retained = count_if(col("old") & col("new"))
    return joined.groupBy(col("itemid1").alias("itemid")).agg(
        count("old").cast("int").alias("old_neighbours"),
        count("new").cast("int").alias("new_neighbours"),
        num_retained.cast("int").alias("kept"),
        (num_retained / count("*")).alias("overlap"),
    )
