"""Find users with near-identical game sets using MinHash LSH (Broder 1997) and exact verification.

Users with identical game sets are deduplicated into one *profile* before the search, so a farm of
cloned devices adds no cost until its pairs are written out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from coplay.limits import TASK_ROWS
from coplay.operators.joins import tiled_join
from coplay.operators.pairs import InteractionMatrix, count_common_users
from coplay.staging import MaterializedFrame, stage, estimate_task_count

# Approximate Jaccard similarity of unrelated users who share only the most popular games.
_BACKGROUND_SIMILARITY = 0.1


def choose_lsh_bands(num_users: int, threshold: float, miss: float) -> tuple[int, int]:
    """Return the band count and hashes per band for a false negative rate of at most ``miss`` at ``threshold``.

    Band width grows logarithmically with ``num_users`` to keep random collisions per user and band constant.
    """
    band_width = max(
        4,
        math.ceil(math.log(max(num_users, 1)) / -math.log(_BACKGROUND_SIMILARITY)) + 1,
    )
    return math.ceil(-math.log(miss) / threshold**band_width), band_width


def find_similar_users(
    user_games: DataFrame, threshold: float, least_games: int, miss: float = 0.01
) -> DataFrame:
    """Return pairs (userid1 < userid2) with a ``jaccard`` of at least ``threshold``, and their exact ``common_games``.

    Users with fewer than ``least_games`` games are excluded. Candidates must match on a full LSH band;
    users are never paired by a self-join on game.
    """
    user_games = stage(user_games).frame
    users = stage(_build_user_profiles(user_games).filter(col("games") >= least_games))
    profile_games = stage(
        user_games.join(users.lookup, "userid")
        .select("profile", "itemid", "games")
        .distinct()
    )
    candidates = stage(
        _find_lsh_candidates(
            profile_games, *choose_lsh_bands(users.rows, threshold, miss)
        )
    )
    duplicates = (
        users.frame.groupBy("profile", "games").count().filter(col("count") > 1)
    )
    similar_pairs = _compute_overlaps(profile_games.frame, candidates).filter(
        col("jaccard") >= threshold
    )
    return _expand_to_user_pairs(
        similar_pairs.union(duplicates.select("profile", "profile", "games", lit(1.0))),
        users.frame,
    )


def _build_user_profiles(user_games: DataFrame) -> DataFrame:
    """Return each userid with its number of ``games`` and a 128-bit fingerprint of its game set (``profile``)."""
    hash_parts = (F.hex(bit_xor(xxhash64(lit(seed), "itemid"))) for seed in range(2))
    return user_games.groupBy("userid").agg(
        count("*").alias("games"), concat_ws("-", *hash_parts).alias("profile")
    )


def _find_lsh_candidates(
    profile_games: MaterializedFrame, num_bands: int, band_width: int
) -> DataFrame:
    game_hashes = profile_games.frame.select(
        "profile", xxhash64("itemid").alias("game")
    )
    # Range partitioning by profile keeps most signatures within one task; the game hash splits the largest profiles.
    num_partitions = estimate_task_count(
        game_hashes, profile_games.rows * num_bands / TASK_ROWS.of(game_hashes)
    )
    game_hashes = game_hashes.repartitionByRange(num_partitions, "profile", "game")
    min_hashes = (
        F.min(xxhash64("game", "band", lit(seed))) for seed in range(band_width)
    )
    buckets = stage(
        game_hashes.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("profile", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    ).frame
    shared_buckets = stage(
        buckets.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    # Reuse the game co-occurrence operator by treating buckets as users and profiles as games.
    bucket_profiles = (
        buckets.join(shared_buckets.lookup, "bucket")
        .select("bucket", "profile")
        .toDF("userid", "itemid")
    )
    return (
        count_common_users(InteractionMatrix.of(bucket_profiles))
        .drop("common_users")
        .toDF("profile1", "profile2")
    )


def _compute_overlaps(
    profile_games: DataFrame, candidates: MaterializedFrame
) -> DataFrame:
    left, right = (
        profile_games.toDF(f"profile{side}", "itemid", f"games{side}") for side in "12"
    )
    intersection_size = count("*")
    union_size = F.max(col("games1") + col("games2")) - intersection_size
    return (
        left.join(candidates.lookup, "profile1")
        .join(right.hint("merge"), ["profile2", "itemid"])
        .groupBy("profile1", "profile2")
        .agg(
            intersection_size.alias("common_games"),
            (intersection_size / union_size).alias("jaccard"),
        )
    )


def _expand_to_user_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Expand profile pairs into unique user pairs, excluding self-pairs."""
    for side in "12":
        profile_users = users.select(
            col("profile").alias(f"profile{side}"), col("userid").alias(f"owner{side}")
        )
        pairs = tiled_join(stage(pairs).frame, profile_users, [f"profile{side}"])
    return pairs.filter(
        (col("profile1") != col("profile2")) | (col("owner1") < col("owner2"))
    ).select(
        least("owner1", "owner2").alias("userid1"),
        greatest("owner1", "owner2").alias("userid2"),
        "common_games",
        "jaccard",
    )
