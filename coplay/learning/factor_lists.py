"""Top-k unseen games per user from a factor model, using distributed block matrix multiplication."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
)

from coplay.learning.factors import as_matrix
from coplay.limits import TASK_ROWS
from coplay.operators.ranking import rank_all, top_k
from coplay.operators.recommend import LIST_LENGTH
from coplay.staging import MaterializedFrame, stage, estimate_task_count

# Number of scores a task holds in memory at a time.
_BLOCK_SCORES = 1 << 20

# Approximate size of one user's vector and game list, measured in plain rows.
_USER_ROWS = 32

# Scores are rounded so that games with equal vectors are ordered by id rather than by floating-point noise.
_DECIMAL_PLACES = 10


def recommend_by_factors(
    model: DataFrame,
    seen: DataFrame,
    length: int = LIST_LENGTH,
    games_per_block: int = 32_768,
) -> DataFrame:
    """Return each user's top ``length`` unseen games by dot-product ``score``, with their rank in ``place``.

    Games are split into blocks by descending norm. Every user is scored against the first block, then only
    against blocks whose maximum norm could still improve their top k (Teflioudi, Gemulla and Mykytiuk 2015).
    The result is exact even though the long tail is pruned for most users. Ties go to the smaller game id.
    """
    norm = sqrt(aggregate("factors", lit(0.0), lambda acc, x: acc + x * x)).alias(
        "norm"
    )
    users, games = (
        model.filter(col("kind") == kind).select("id", "factors", norm)
        for kind in ("user", "game")
    )
    users = users.withColumnRenamed("id", "userid")
    ranked = rank_all(games.withColumnRenamed("id", "itemid"), [desc("norm"), "itemid"])
    ranked = ranked.narrowed(
        lambda df: df.withColumn(
            "block", ((col("place") - 1) / games_per_block).cast("int")
        )
    )
    excluded = seen.join(ranked.lookup.select("itemid", "block"), "itemid")
    excluded = excluded.groupBy("userid", "block").agg(
        collect_list("itemid").alias("skips")
    )

    def keep_top(scores: DataFrame) -> DataFrame:
        return top_k(scores, ["userid"], [desc("score"), "itemid"], length)

    recs = stage(
        keep_top(
            _score_blocks(
                stage(users.withColumn("block", lit(0))), ranked.frame, excluded, length
            )
        )
    ).frame
    if ranked.rows <= games_per_block:
        return recs
    max_norms = [
        value
        for _, value in sorted(
            ranked.frame.groupBy("block").agg(F.max("norm")).collect()
        )
    ]
    cutoffs = recs.filter(col("place") == length).select("userid", "score")
    can_improve = col("score").isNull() | (
        col("score") <= col("norm") * col("longest") + 10.0**-_DECIMAL_PLACES
    )
    user_blocks = users.join(cutoffs, "userid", "left").select(
        "*", posexplode(lit(max_norms)).alias("block", "longest")
    )
    user_blocks = stage(user_blocks.filter((col("block") > 0) & can_improve))
    return stage(
        keep_top(
            recs.drop("place").union(
                _score_blocks(user_blocks, ranked.frame, excluded, length)
            )
        )
    ).frame


def _score_blocks(
    user_blocks: MaterializedFrame, games: DataFrame, excluded: DataFrame, length: int
) -> DataFrame:
    """Return the top scores per (user, block) pair. Blocks are salted and replicated in proportion to their users."""
    num_tasks = estimate_task_count(
        games, user_blocks.rows * _USER_ROWS / TASK_ROWS.of(games)
    )
    num_groups = (
        ceil(count("*") / max(math.ceil(user_blocks.rows / num_tasks), 1))
        .cast("int")
        .alias("groups")
    )
    group_counts = stage(user_blocks.frame.groupBy("block").agg(num_groups))
    keys = ["block", "group"]
    users = user_blocks.frame.join(excluded, ["userid", "block"], "left").join(
        group_counts.lookup, "block"
    )
    user_salt = pmod(F.hash("userid"), "groups")
    all_salts = explode(sequence(lit(0), col("groups") - 1))
    users = users.select("block", user_salt, "userid", "factors", "skips")
    replicas = games.join(group_counts.lookup, "block").select(
        "block", all_salts, "itemid", "factors"
    )
    users, replicas = (
        df.toDF(*keys, *df.columns[2:]).repartition(num_tasks, *keys).groupBy(*keys)
        for df in (users, replicas)
    )
    schema = "userid string, itemid string, score double"
    return users.cogroup(replicas).applyInArrow(
        lambda left, right: _top_k_in_tile(length, left, right), schema
    )


def _top_k_in_tile(length: int, users: pa.Table, games: pa.Table) -> pa.Table:
    games = games.sort_by("itemid")
    game_factors = as_matrix(games["factors"]).T
    game_ids = games["itemid"].combine_chunks()
    seen = users["skips"].combine_chunks()
    seen_rows = pc.list_parent_indices(seen).to_numpy()
    seen_cols = pc.index_in(seen.flatten(), game_ids).to_numpy()
    top_indices = np.zeros((len(users), length), np.int64)
    top_scores = np.empty((len(users), length))
    batch_size = max(1, _BLOCK_SCORES // len(games))
    for start in range(0, len(users), batch_size):
        scores = (
            as_matrix(users["factors"][start : start + batch_size]) @ game_factors
        ).round(_DECIMAL_PLACES)
        seen_slice = slice(*seen_rows.searchsorted([start, start + batch_size]))
        rows = np.arange(len(scores))
        scores[seen_rows[seen_slice] - start, seen_cols[seen_slice]] = -np.inf
        for rank in range(length):
            top_indices[start + rows, rank] = best_cols = scores.argmax(axis=1)
            top_scores[start + rows, rank], scores[rows, best_cols] = (
                scores[rows, best_cols],
                -np.inf,
            )
    is_valid = np.isfinite(top_scores)
    columns = [
        users["userid"].take(is_valid.nonzero()[0]),
        game_ids.take(top_indices[is_valid]),
        top_scores[is_valid],
    ]
    return pa.table(columns, ["userid", "itemid", "score"])
