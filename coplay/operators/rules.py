"""Frequent itemsets of two and three games, and the association rules derived from them.

Uses Apriori pruning: candidates of each size come only from the frequent itemsets of the previous
size (Agrawal and Srikant 1994).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, col, explode, sort_array, struct

from coplay.operators.pairs import InteractionMatrix, count_common_users
from coplay.staging import MaterializedFrame, stage


def filter_frequent_games(
    interactions: InteractionMatrix, support: float
) -> InteractionMatrix:
    """Filter to games with at least ``support`` users; no other game can be in a frequent itemset."""
    frequent_games = interactions.games.narrowed(
        lambda df: df.filter(col("users") >= support)
    )
    return interactions.among(frequent_games)


def mine_association_rules(
    interactions: InteractionMatrix, support: float, confidence: float
) -> DataFrame:
    """Mine rules with an ``antecedent`` of one or two games, returning their support, confidence and lift."""
    frequent_interactions = filter_frequent_games(interactions, support)
    pair_counts = frequent_interactions.pair_sums(
        screen=lambda pair: pair["common"] >= support
    ).filter(col("common") >= support)
    frequent_pairs = stage(
        pair_counts.select("itemid1", "itemid2", "common", "users1", "users2")
    )
    pair_rules = frequent_pairs.frame.select(
        array("itemid1").alias("antecedent"),
        col("itemid2").alias("itemid"),
        col("common").alias("support"),
        col("users1").alias("base"),
    )
    triple_rules = (
        _find_frequent_triples(frequent_interactions.members, frequent_pairs, support)
        .withColumn("itemid", explode("games"))
        .select(
            array_remove("games", col("itemid")).alias("antecedent"),
            "itemid",
            "support",
        )
        .withColumns({"itemid1": col("antecedent")[0], "itemid2": col("antecedent")[1]})
        .join(frequent_pairs.lookup, ["itemid1", "itemid2"])
        .select("antecedent", "itemid", "support", col("common").alias("base"))
    )
    return (
        pair_rules.union(triple_rules)
        .withColumn("confidence", col("support") / col("base"))
        .filter(col("confidence") >= confidence)
        .join(frequent_interactions.games.lookup, "itemid")
        .select(
            "antecedent",
            col("itemid").alias("consequent"),
            "support",
            "confidence",
            (col("confidence") * interactions.population / col("users")).alias("lift"),
        )
    )


def _find_frequent_triples(
    interactions: DataFrame, frequent_pairs: MaterializedFrame, support: float
) -> DataFrame:
    """Return frequent 3-itemsets as sorted ``games`` arrays with their ``support``.

    Each triple is counted once, using its least frequent game as the prefix and pairing that prefix's
    frequent extensions. A game has few extensions more popular than itself, which limits per-user fan-out.
    """
    is_rarer_first = struct("users1", "itemid1") < struct("users2", "itemid2")
    extensions = frequent_pairs.narrowed(
        lambda df: df.filter(is_rarer_first).select(
            "itemid1", col("itemid2").alias("itemid")
        )
    )
    conditional_interactions = (
        interactions.select("userid", col("itemid").alias("itemid1"))
        .join(extensions.lookup, "itemid1")
        .join(interactions.hint("merge"), ["userid", "itemid"], "left_semi")
        .select(
            struct("itemid1", "userid").alias("userid"),
            struct("itemid1", "itemid").alias("itemid"),
        )
    )
    return count_common_users(
        InteractionMatrix.of(conditional_interactions), support
    ).select(
        sort_array(array("itemid1.itemid1", "itemid1.itemid", "itemid2.itemid")).alias(
            "games"
        ),
        col("common_users").alias("support"),
    )
