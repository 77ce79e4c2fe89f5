"""Incremental updates to pair and game counts, avoiding a full recomputation.

``changes`` has one row per userid and itemid, where ``change`` is 1 if the game was added for the user,
-1 if it was removed and 0 if it is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from coplay.functions.measures import COLUMN_OPS, cooccurrence
from coplay.operators.blocks import SparseProductSpec
from coplay.operators.joins import compute_join_stats
from coplay.operators.sparse import multiply
from coplay.sources.schemas import BIGINT, STRING, build_schema
from coplay.staging import MaterializedFrame, stage

GAME_COUNTS = build_schema(itemid=STRING, users=BIGINT)
PAIR_COUNTS = build_schema(itemid1=STRING, itemid2=STRING, common_users=BIGINT)


def compute_game_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in ``users`` for each game."""
    return sum_counts(changes.select("itemid", col("change").alias("users")))


def compute_pair_count_deltas(changes: MaterializedFrame) -> DataFrame:
    """By how many ``common_users`` each pair itemid1 < itemid2 changes.

    ``changes`` must hold all games, changed or not, of the users that it names. Only a changed game
    is paired with the user's others, so the work follows the changes and not the whole history.
    """
    changes_df = changes.frame
    is_changed = col("change") != 0
    left = changes_df.filter(is_changed).select("userid", "itemid", "change")
    # A changed partner has weight 0.5 because the pair is generated in both directions. An added game
    # and a removed game correctly cancel out, since the user never had both at once.
    right = changes_df.select(
        "userid", "itemid", when(is_changed, 0.5).otherwise(1.0)
    ).toDF("userid", "partner", "weight")
    product = SparseProductSpec(
        ["itemid"],
        ["partner"],
        {"users": lambda entries: entries["change"] * entries["weight"]},
    )
    cells = multiply(left, right, compute_join_stats(left, right, ["userid"]), product)
    partial_deltas = cells.filter(col("itemid") != col("partner")).select(
        least("itemid", "partner").alias("itemid1"),
        greatest("itemid", "partner").alias("itemid2"),
        col("users").alias("common_users"),
    )
    return sum_counts(partial_deltas)


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum the last column grouped by all other columns, dropping groups that sum to 0."""
    *keys, count_col = counts.columns
    return (
        counts.groupBy(*keys)
        .agg(F.sum(count_col).cast("long").alias(count_col))
        .filter(col(count_col) != 0)
    )


def with_cooccurrence(
    pairs: DataFrame, game_counts: DataFrame, common_col: str = "common_users"
) -> DataFrame:
    """Add a co-occurrence ``similarity`` column computed from the counts; null for pairs with no common users."""
    game_counts = stage(game_counts)
    enriched = pairs.withColumn("common", col(common_col))
    for side in "12":
        enriched = enriched.join(
            game_counts.lookup.toDF(f"itemid{side}", f"users{side}"),
            f"itemid{side}",
            "left",
        )
    similarity = when(col("common") > 0, cooccurrence(COLUMN_OPS, enriched))
    return enriched.select(*pairs.columns, similarity.alias("similarity"))
