"""Game-to-game similarity: full matrices, nearest neighbours and significant pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, isnan, lit, map_from_arrays

from coplay.functions.measures import (
    COLUMN_OPS,
    COOCCURRENCE,
    SimilarityMeasure,
    g_statistic,
    get_measure,
    get_required_fields,
    excess_cooccurrence,
)
from coplay.functions.numbers import round_half_even
from coplay.operators.baskets import basket_candidates, is_large_sparse_matrix
from coplay.operators.blocks import Arrays, screen_top_k
from coplay.operators.giants import find_heavy_users, find_neighbour_candidates
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.ranking import top_k

# Default number of neighbours kept per game.
DEFAULT_NEIGHBOUR_COUNT = 8

# Chi-squared critical value for p = 0.001 with one degree of freedom.
G_TEST_THRESHOLD = 10.83


def compute_similarity_matrix(
    interactions: InteractionMatrix, measure: SimilarityMeasure = COOCCURRENCE
) -> DataFrame:
    """Return (itemid1, itemid2, similarity) for all pairs of distinct games with a common user, in both directions.

    Pairs for which the measure is undefined are dropped.
    """
    pairs = interactions.pair_sums(measure.needs)
    matrix = pairs.select(
        "itemid1", "itemid2", measure.similarity(COLUMN_OPS, pairs).alias("similarity")
    )
    return matrix.filter(~isnan("similarity")) if "squares" in measure.needs else matrix


def find_nearest_neighbours(
    interactions: InteractionMatrix,
    measure: SimilarityMeasure = COOCCURRENCE,
    k: int = DEFAULT_NEIGHBOUR_COUNT,
) -> DataFrame:
    """Return each game's ``k`` nearest neighbours as itemid1, itemid2, similarity, common_users and place.

    The result is the exact top k, computed without building the full similarity matrix. Ties are
    broken by ascending ID.
    """
    pairs = _candidate_pair_sums(interactions, [measure], k)
    scored = pairs.withColumn("strength", measure.strength(COLUMN_OPS, pairs)).filter(
        ~isnan("strength")
    )
    order = [round_half_even(col("strength"), measure.places).desc(), "itemid2"]
    return top_k(scored, ["itemid1"], order, k).select(
        "itemid1",
        "itemid2",
        measure.as_similarity(col("strength")).alias("similarity"),
        col("common").alias("common_users"),
        "place",
    )


def find_neighbours_by_measure(
    interactions: InteractionMatrix,
    measure_names: Sequence[str],
    k: int = DEFAULT_NEIGHBOUR_COUNT,
    places: int = 8,
) -> DataFrame:
    """Find nearest neighbours for several measures in one pass, returning measure, itemid1, itemid2, similarity and place.

    To make the measures comparable, all are reported and ranked by similarity rounded to ``places`` decimals.
    """
    measures = {name: get_measure(name).by_similarity(places) for name in measure_names}
    pairs = _candidate_pair_sums(
        interactions,
        list({measure.name: measure for measure in measures.values()}.values()),
        k,
    )
    score_cols = (measure.strength(COLUMN_OPS, pairs) for measure in measures.values())
    scores_by_measure = map_from_arrays(lit(list(measures)), array(*score_cols))
    scored = (
        pairs.select(
            "itemid1",
            "itemid2",
            explode(scores_by_measure).alias("measure", "similarity"),
        )
        .filter(~isnan("similarity"))
        .select(
            "measure",
            "itemid1",
            "itemid2",
            round_half_even(col("similarity"), places).alias("similarity"),
        )
    )
    return top_k(scored, ["itemid1", "measure"], [desc("similarity"), "itemid2"], k)


def get_top_links(matrix: DataFrame, k: int = DEFAULT_NEIGHBOUR_COUNT) -> DataFrame:
    """Return each game's top ``k`` outgoing links in ``matrix`` by similarity, with their rank in ``place``."""
    return top_k(matrix, ["itemid1"], [desc("similarity"), "itemid2"], k)


def find_significant_pairs(
    interactions: InteractionMatrix, min_llr: float = G_TEST_THRESHOLD
) -> DataFrame:
    """The pairs itemid1 < itemid2 that meet more often than chance, with their 2x2 table and its ``llr``.

    k11 counts the users of both games, k12 those of only the second, k21 of only the first, k22 of neither.
    """

    def prefilter(pair: Arrays) -> np.ndarray:
        return (excess_cooccurrence(pair) > 0) & (
            g_statistic(np, pair) >= min_llr - 1e-6
        )

    pairs = interactions.pair_sums({"users"}, prefilter)
    common_users = col("common")
    users1 = col("users1")
    users2 = col("users2")
    return (
        pairs.filter(
            (col("itemid1") < col("itemid2")) & (excess_cooccurrence(pairs) > 0)
        )
        .select(
            "itemid1",
            "itemid2",
            common_users.alias("k11"),
            (users2 - common_users).alias("k12"),
            (users1 - common_users).alias("k21"),
            (col("population") - users1 - users2 + common_users).alias("k22"),
            g_statistic(COLUMN_OPS, pairs).alias("llr"),
        )
        .filter(col("llr") >= min_llr)
    )


def _candidate_pair_sums(
    interactions: InteractionMatrix, measures: Sequence[SimilarityMeasure], k: int
) -> DataFrame:
    """Compute aggregates for candidate pairs that could rank in a game's top ``k`` under any of the measures."""

    def prefilter(pair: Arrays) -> np.ndarray:
        strengths = (
            (
                np.where(pair["is_self"], np.nan, measure.strength(np, pair)),
                measure.places,
            )
            for measure in measures
        )
        return np.logical_or.reduce(
            [screen_top_k(strength, pair, k, places) for strength, places in strengths]
        )

    if heavy_users := find_heavy_users(interactions, k, measures):
        return find_neighbour_candidates(
            interactions, heavy_users, k, measures, prefilter
        )
    if list(measures) == [COOCCURRENCE] and is_large_sparse_matrix(interactions):
        return basket_candidates(interactions, k, prefilter)
    return interactions.pair_sums(get_required_fields(measures), prefilter)
