"""Diversity re-ranking of recommendations using maximal marginal relevance (Carbonell and Goldstein 1998)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from coplay.limits import TASK_ROWS
from coplay.operators.ranking import top_k, with_group_aggregates
from coplay.operators.recommend import LIST_LENGTH, stage_inputs
from coplay.staging import FrameLike, MaterializedFrame, stage, estimate_task_count

_EDGE_DIRECTIONS = (("itemid1", "itemid2"), ("itemid2", "itemid1"))

# Ranks assigned between materializations. Higher values mean fewer writes but deeper query plans.
_RANKS_PER_STAGE = 8


def rerank_for_diversity(
    scores: FrameLike, similarities: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Re-rank each user's games by greedily selecting the highest ``gain``, breaking ties by ascending id.

    The gain is a game's pref, divided by the user's maximum absolute pref, minus its ``redundancy``:
    its maximum positive similarity, in either direction, to an already selected game. Each rank costs one lookup
    per candidate regardless of neighbour count, and needs no shuffle if the similarities can be broadcast.
    """
    directions = inline(
        array(
            *(
                struct(col(a).alias("itemid"), col(b).alias("other"))
                for a, b in _EDGE_DIRECTIONS
            )
        )
    )
    neighbours = similarities.filter(col("similarity") > 0).select(
        directions, "similarity"
    )
    scores, neighbours = stage_inputs(
        scores,
        neighbours.groupBy("itemid", "other").agg(
            F.max("similarity").alias("closeness")
        ),
    )

    # A selected game penalises only its neighbours, so at least one of a user's top `depth` candidates is
    # still unpenalised at the last rank. It outranks all later candidates, which can safely be pruned.
    (max_degree,) = (
        neighbours.frame.groupBy("itemid")
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()
    )
    depth = (length - 1) * (max_degree + 1) + 1
    relevance = zeroifnull(try_divide("pref", "greatest")).alias("relevance")
    scaled = with_group_aggregates(
        scores.frame, "userid", scores.rows, greatest=F.max(F.abs("pref"))
    )
    scaled = scaled.select("userid", "itemid", "pref", relevance)
    num_partitions = estimate_task_count(scaled, scores.rows / TASK_ROWS.of(scaled))
    candidates = top_k(
        scaled, ["userid"], [desc("relevance"), "itemid"], depth
    ).repartition(num_partitions, "userid")

    ranked = candidates.withColumns(
        {"place": lit(None).cast("int"), "redundancy": lit(0.0)}
    )
    gain = col("relevance") - col("redundancy")
    sort_key = when(col("place").isNull(), struct((-gain).alias("loss"), "itemid"))
    for rank in range(1, length + 1):
        ranked = ranked.withColumn(
            "other", F.min(sort_key).over(Window.partitionBy("userid"))["itemid"]
        )
        ranked = ranked.withColumn(
            "place", when(col("itemid") == col("other"), rank).otherwise(col("place"))
        )
        if rank < length:
            ranked = _update_redundancy(
                ranked if rank % _RANKS_PER_STAGE else stage(ranked).frame, neighbours
            )
    return ranked.filter(col("place").isNotNull()).select(
        "userid", "itemid", "place", "pref", "redundancy", gain.alias("gain")
    )


def _update_redundancy(
    candidates: DataFrame, neighbours: MaterializedFrame
) -> DataFrame:
    """Raise each unranked candidate's redundancy to at least its similarity to the last selected game (``other``)."""
    redundancy = greatest("redundancy", when(col("place").isNull(), col("closeness")))
    return (
        candidates.join(neighbours.lookup, ["itemid", "other"], "left")
        .withColumn("redundancy", redundancy)
        .drop("closeness")
    )
