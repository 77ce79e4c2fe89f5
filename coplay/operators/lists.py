"""Operators built on recommendation scores: fallbacks, explanations, top users per game and rating predictions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnan,
    least,
    lit,
    sequence,
)

from coplay.functions.arrays import collect_in_order
from coplay.functions.measures import COLUMN_OPS, COSINE, cosine
from coplay.functions.numbers import round_half_even
from coplay.operators.blocks import SparseProductSpec, screen_top_k
from coplay.operators.codes import GameCodes
from coplay.operators.joins import tiled_join
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.ranking import rank_all, top_k
from coplay.operators.recommend import (
    LIST_LENGTH,
    SCORE_PLACES,
    round_scores,
    recommend_top_unseen,
    prepare_scoring_join,
    stage_inputs,
)
from coplay.operators.similarity import DEFAULT_NEIGHBOUR_COUNT
from coplay.operators.sparse import multiply
from coplay.staging import FrameLike, run_concurrently, stage, ensure_materialized


def recommend_popular_unseen(
    users: DataFrame, seen: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Return each user's ``wanted`` most popular unseen games, with their rank in ``place``.

    Popularity is a game's row count in ``seen``. User-game pairs in ``taken`` are also excluded. For a user
    with s exclusions, the top ``wanted + s`` games contain enough candidates, so only those are looked up.
    """
    popularity = rank_all(seen.groupBy("itemid").count(), [desc("count"), "itemid"])
    excluded = seen.select("userid", "itemid")
    if taken is not None:
        excluded = excluded.union(taken.select("userid", "itemid"))
    user_counts = stage(
        users.select("userid", "wanted")
        .unionByName(excluded.select("userid"), allowMissingColumns=True)
        .groupBy("userid")
        .agg(
            F.max("wanted").alias("wanted"),
            count_if(col("wanted").isNull()).alias("skips"),
        )
        .filter(col("wanted") > 0),
        most_wanted=F.max("wanted"),
    )
    max_rank = least(col("wanted") + col("skips"), lit(max(popularity.rows, 1)))
    candidates = (
        user_counts.frame.select(
            "userid", "wanted", explode(sequence(lit(1), max_rank)).alias("place")
        )
        .join(popularity.lookup, "place")
        .withColumnRenamed("place", "chart_place")
        .join(excluded.hint("merge"), ["userid", "itemid"], "left_anti")
    )
    ranked = top_k(
        candidates, ["userid"], ["chart_place"], user_counts.metrics["most_wanted"] or 0
    )
    return ranked.filter(col("place") <= col("wanted")).select(
        "userid", "itemid", "wanted", "place"
    )


def recommend_with_popular_fallback(
    ratings: FrameLike,
    similarities: FrameLike,
    other_users: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend unrated games for every user in ``ratings`` or ``other_users``.

    Scored games come first (origin 'similar'), and short lists are backfilled with the most rated games ('popular').
    """
    ratings, similarities = stage_inputs(ratings, similarities)
    similar = stage(
        round_scores(recommend_top_unseen(ratings, similarities, length))
    ).frame
    all_users = (
        ratings.frame.select("userid")
        .union(other_users.select("userid"))
        .filter(col("userid").isNotNull())
    )
    fallback_counts = (
        similar.select("userid", "place")
        .unionByName(all_users, allowMissingColumns=True)
        .groupBy("userid")
        .agg((length - count("place")).cast("int").alias("wanted"))
    )
    popular = recommend_popular_unseen(
        fallback_counts, ratings.frame, taken=similar
    ).select(
        "userid",
        "itemid",
        (length - col("wanted") + col("place")).alias("place"),
        lit("popular").alias("origin"),
    )
    scored = similar.select(
        "userid", "itemid", "place", lit("similar").alias("origin"), "pref"
    )
    return scored.unionByName(popular, allowMissingColumns=True)


def recommend_with_explanations(
    ratings: FrameLike,
    similarities: FrameLike,
    length: int = LIST_LENGTH,
    max_reasons: int = 3,
) -> DataFrame:
    """Recommend each user's top unrated games, with the rated games that contribute most to each (``because_of``)."""
    ratings, similarities = stage_inputs(ratings, similarities)
    recommendations = round_scores(recommend_top_unseen(ratings, similarities, length))
    targets = stage(
        recommendations.select(
            "userid", col("itemid").alias("itemid2"), col("pref").alias("score")
        )
    )
    contributions = (
        ratings.frame.withColumnRenamed("itemid", "itemid1")
        .join(targets.lookup, "userid")
        .join(similarities.lookup, ["itemid1", "itemid2"])
        .withColumn(
            "term", round_half_even(col("pref") * col("similarity"), SCORE_PLACES)
        )
    )
    return (
        top_k(
            contributions, ["userid", "itemid2"], [desc("term"), "itemid1"], max_reasons
        )
        .groupBy("userid", col("itemid2").alias("itemid"))
        .agg(
            F.max("score").alias("pref"),
            collect_in_order("itemid1", "place").alias("because_of"),
            F.max("term").alias("top_term"),
        )
    )


def get_top_users_per_game(
    ratings: FrameLike, similarities: FrameLike, size: int
) -> DataFrame:
    """Return each game's ``size`` highest-scoring users who haven't rated it, and its total ``candidates`` count.

    Games are the rows of the matrix product, so each task returns only its top users per game and a candidate count.
    """
    user_ratings, game_similarities, join_stats = prepare_scoring_join(
        ratings, similarities
    )
    product = SparseProductSpec(
        ["itemid2"],
        ["userid"],
        {"pref": lambda entries: entries["pref"] * entries["similarity"]},
        screen=lambda cells: screen_top_k(cells["pref"], cells, size, SCORE_PLACES),
        counted=lambda cells: ~np.isnan(cells["pref"]),
    )
    cells = round_scores(
        multiply(game_similarities, user_ratings, join_stats.mirrored(), product)
    )
    scores = stage(
        cells.select(col("itemid2").alias("itemid"), "userid", "pref", "tally")
    ).frame
    candidate_counts = stage(
        scores.groupBy("itemid").agg(F.sum("tally").alias("candidates"))
    )
    return top_k(scores.drop("tally"), ["itemid"], [desc("pref"), "userid"], size).join(
        candidate_counts.lookup, "itemid"
    )


def predict_from_neighbours(
    train: FrameLike, test: FrameLike, k: int = DEFAULT_NEIGHBOUR_COUNT
) -> DataFrame:
    """Predict each test rating as the cosine-weighted mean rating of the user's ``k`` most similar training games.

    Only games with positive similarity are used; the prediction is null if there are none. Only the
    similarity matrix cells needed by the test set are produced.
    """
    train, test = ensure_materialized(train).frame, ensure_materialized(test).frame
    # Each test row joins with all of its user's ratings, so compact those first: encode game ids as integers
    # and cluster rows by user, which enables map-side counting and lets user ids compress in the shuffle.
    codes = GameCodes.of(train)
    train = stage(
        codes.encode(train)
        .hint("rebalance", "userid")
        .sortWithinPartitions("userid", "itemid")
    )
    queries = codes.encode(test).select("userid", col("itemid").alias("itemid1"))
    known_ratings = train.frame.withColumnRenamed("itemid", "itemid2")
    matrix, candidates = run_concurrently(
        test.sparkSession,
        lambda: InteractionMatrix.of(train),
        lambda: tiled_join(queries, known_ratings, ["userid"]),
    )
    similarity = col("similarity")
    pairs = matrix.positive_dots(candidates)
    similarities = pairs.select(
        "itemid1", "itemid2", cosine(COLUMN_OPS, pairs).alias("similarity")
    ).filter(~isnan(similarity))
    neighbours = candidates.join(similarities.hint("merge"), ["itemid1", "itemid2"])
    predictions = (
        top_k(
            neighbours,
            ["userid", "itemid1"],
            [round_half_even(similarity, COSINE.places).desc(), "itemid2"],
            k,
        )
        .groupBy("userid", col("itemid1").alias("itemid"))
        .agg(
            count("*").alias("used"),
            (F.sum(similarity * col("pref")) / F.sum(similarity)).alias("predicted"),
        )
    )
    return test.join(
        codes.decode(predictions).hint("merge"), ["userid", "itemid"], "left"
    ).select(
        "userid",
        "itemid",
        col("pref").alias("actual"),
        coalesce("used", lit(0)).cast("int").alias("neighbours"),
        "predicted",
    )
