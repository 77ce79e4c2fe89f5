"""Compute significant game pairs and top recommendations without building the full similarity matrix."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from coplay.functions.measures import COLUMN_OPS, COSINE, cosine
from coplay.functions.numbers import is_finite
from coplay.operators.blocks import Arrays
from coplay.operators.pairs import InteractionMatrix, count_common_users
from coplay.operators.recommend import LIST_LENGTH, recommend_top_unseen
from coplay.operators.rules import filter_frequent_games
from coplay.operators.similarity import (
    find_nearest_neighbours,
    compute_similarity_matrix,
)
from coplay.staging import (
    FrameLike,
    MaterializedFrame,
    run_concurrently,
    stage,
    ensure_materialized,
)

# Multiplier applied to the neighbour count when the loss bound exceeds the error budget.
_DEPTH_GROWTH_FACTOR = 4

# Probability that an audit accepts recommendations that fall below the required share of the optimal score.
_AUDIT_FAILURE_PROBABILITY = 1e-3


def strong_cosine_pairs(interactions: InteractionMatrix, threshold: float) -> DataFrame:
    """The pairs itemid1 < itemid2 whose cosine ``similarity`` reaches ``threshold``.

    Every rating counts, so the values are exact: a few raters can carry all of a large game's cosine,
    and a sample would miss them. The threshold is applied inside the tasks, and weak pairs never become rows.
    """

    def pair_filter(pair: Arrays) -> np.ndarray:
        return (pair["code1"] < pair["code2"]) & (cosine(np, pair) >= threshold)

    pairs = interactions.pair_sums(COSINE.needs, pair_filter)
    scored = pairs.select(
        "itemid1", "itemid2", cosine(COLUMN_OPS, pairs).alias("similarity")
    )
    return scored.filter(is_finite("similarity") & (col("similarity") >= threshold))


def frequent_pairs(interactions: InteractionMatrix, one_in: int) -> DataFrame:
    """The pairs itemid1 < itemid2 that at least one in ``one_in`` users has, with their ``common_users``.

    Only games that are as frequent themselves are paired. There are at most ``one_in`` times the mean
    games per user of them, whatever the size of the catalogue, and the counts stay exact.
    """
    min_support = interactions.population / one_in
    return count_common_users(
        filter_frequent_games(interactions, min_support), min_support
    )


def recommend_unseen_from_neighbours(
    prefs: FrameLike,
    depth: int = 64,
    length: int = LIST_LENGTH,
    share: float = 0.95,
    sample_size: int = 1000,
) -> DataFrame:
    """Recommend top unseen games per user, with a true total score of at least ``share`` of the optimum.

    Scoring uses each game's ``depth`` nearest neighbours, so a preference costs ``depth`` terms instead
    of a full matrix row. A pruned neighbour is no more similar than the last one retained, which bounds
    each user's score loss. That bound is loose for most users, so about ``sample_size`` users are sampled
    in proportion to their bounds and scored exactly. Their actual losses bound the total loss with
    99.9% confidence. The depth is increased until the total is within the error budget.

    Sampled users get exact recommendations, as does any user whose list may be incomplete.
    """
    prefs = ensure_materialized(prefs)
    interactions = InteractionMatrix.of(prefs.narrowed(lambda df: df.drop("pref")))
    while True:
        links = stage(
            find_nearest_neighbours(interactions, k=depth).drop("common_users")
        )
        recs = stage(recommend_top_unseen(prefs, links, length)).frame
        bounds = _compute_loss_bounds(
            prefs.frame,
            links.narrowed(lambda df: df.filter(col("place") == depth)),
            recs,
            length,
        )
        totals = {name: value or 0 for name, value in bounds.metrics.items()}
        error_budget = max(totals["assured"], 0) * (1 - share) / share
        if totals["stake"] <= error_budget and not totals["short"]:
            return recs

        loss_unit = totals["stake"] / sample_size or 1.0
        sample_prob = when(col("short"), 1.0).otherwise(
            least(col("stake") / loss_unit, lit(1.0))
        )
        uniform_hash = pmod(xxhash64("userid", lit(depth)), lit(1 << 40)) / (1 << 40)
        sampled_users = stage(
            bounds.frame.filter(uniform_hash < sample_prob).select(
                "userid", sample_prob.alias("chance")
            )
        )
        exact_recs, estimated_loss = _audit_sampled_users(
            prefs.frame, interactions, recs, sampled_users, length
        )
        # Chernoff bound. It holds for any loss distribution because each sampled user contributes at most loss_unit.
        margin = loss_unit * math.log(1 / _AUDIT_FAILURE_PROBABILITY) / 2
        if (
            min(
                (math.sqrt(estimated_loss + margin) + math.sqrt(margin)) ** 2,
                totals["stake"],
            )
            <= error_budget
        ):
            return recs.join(sampled_users.lookup, "userid", "left_anti").unionByName(
                exact_recs
            )
        depth *= _DEPTH_GROWTH_FACTOR


def _compute_loss_bounds(
    prefs: DataFrame, cutoff_links: MaterializedFrame, recs: DataFrame, length: int
) -> MaterializedFrame:
    """Compute each user's maximum score loss (``stake``) and flag lists that are too ``short`` to bound."""
    cutoffs = cutoff_links.lookup.select("itemid1", "similarity").toDF("itemid", "cut")
    pruned_scores = prefs.join(cutoffs, "itemid").select(
        "userid", (col("pref") * col("cut")).alias("missed")
    )
    # A game with no retained link implicitly scores zero, so only recommendations with a non-negative score bound it.
    is_short = (count("missed") > 0) & (count_if(col("pref") >= 0) < length)
    min_score = zeroifnull(F.sum("pref")) + length * F.sum(least("missed", lit(0.0)))
    max_loss = length * zeroifnull(F.sum(F.abs("missed")))
    per_user = recs.unionByName(pruned_scores, allowMissingColumns=True).groupBy(
        "userid"
    )
    per_user = per_user.agg(
        is_short.alias("short"), min_score.alias("assured"), max_loss.alias("stake")
    )
    return stage(
        per_user,
        short=count_if("short"),
        assured=F.sum("assured"),
        stake=F.sum("stake"),
    )


def _audit_sampled_users(
    prefs: DataFrame,
    interactions: InteractionMatrix,
    recs: DataFrame,
    sampled_users: MaterializedFrame,
    length: int,
) -> tuple[DataFrame, float]:
    """Return exact recommendations for ``sampled_users`` and an unbiased estimate of the total score loss.

    The estimate covers all users with a sampling probability below 1. Only the similarity matrix rows
    for the sampled users' games are computed.
    """
    sampled_prefs = stage(prefs.join(sampled_users.lookup, "userid", "left_semi"))
    matrix = stage(
        compute_similarity_matrix(
            interactions.asked_by(
                stage(sampled_prefs.frame.select("itemid").distinct())
            )
        )
    )
    random_sample = sampled_users.lookup.filter(col("chance") < 1)

    def estimate_total(scores: DataFrame) -> float:
        return (
            scores.join(random_sample, "userid")
            .agg(zeroifnull(F.sum(col("pref") / col("chance"))))
            .first()[0]
        )

    def estimate_achieved_total() -> float:
        sampled_recs = recs.join(random_sample, "userid", "left_semi").select(
            "userid", col("itemid").alias("itemid2")
        )
        item_pairs = stage(
            sampled_prefs.frame.withColumnRenamed("itemid", "itemid1").join(
                sampled_recs, "userid"
            )
        )
        terms = matrix.frame.join(item_pairs.lookup, ["itemid1", "itemid2"])
        return estimate_total(
            terms.select("userid", (col("pref") * col("similarity")).alias("pref"))
        )

    exact_recs, achieved_total = run_concurrently(
        prefs.sparkSession,
        lambda: stage(recommend_top_unseen(sampled_prefs, matrix, length)),
        estimate_achieved_total,
    )
    return exact_recs.frame, max(estimate_total(exact_recs.frame) - achieved_total, 0.0)
