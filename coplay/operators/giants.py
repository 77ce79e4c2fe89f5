"""Exact nearest neighbours under user skew, without generating every game pair for heavy users.

A placeholder id shared by many devices can cover most of the catalogue and produce more pairs than
all other users combined. However, the heavy users' contribution to a pair can be computed from
per-game features: which heavy users have each game, and with what preference. Heavy users are only
needed in the join to generate the pairs that no regular user has.

To limit those pairs, games are grouped into classes whose internal ranking is known in advance.
A game outside the top candidates of its class can only become a neighbour through a regular user,
so heavy users are joined with the top candidates only.

- For co-occurrence, a class is defined by its set of heavy users, and games rank by ascending user
  count. Regular users can only increase a similarity, so k + 1 candidates are enough.
- For other measures, games in a class also have equal totals and preferences, so they tie and rank
  by id. A regular user can lower a similarity and displace a top candidate. Each class therefore
  keeps extra candidates, and a game with more regular-user partners than there are extras is paired
  with all of its heavy users' games.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    desc,
    getbit,
    lit,
    when,
    zeroifnull,
)

from coplay.functions.measures import (
    COOCCURRENCE,
    SimilarityMeasure,
    get_required_fields,
)
from coplay.limits import TILE_SIDE
from coplay.operators.blocks import Arrays, Formula, SparseProductSpec
from coplay.operators.joins import compute_join_stats
from coplay.operators.pairs import PAIR_TERMS, InteractionMatrix, add_side_suffix
from coplay.operators.ranking import top_k
from coplay.operators.sparse import multiply
from coplay.staging import MaterializedFrame, stage

# Each additional heavy user can double the number of classes, so exceeding this is never worthwhile.
_MAX_HEAVY_USERS = 24


def find_heavy_users(
    matrix: InteractionMatrix,
    k: int,
    measures: Sequence[SimilarityMeasure] = (COOCCURRENCE,),
) -> list:
    """Return the heavy user ids that minimise the estimated work, or an empty list unless it is at least halved."""
    hot_keys = matrix.load.hot_keys
    if not hot_keys.rows:
        return []
    top_users = hot_keys.frame.orderBy(desc("right_rows"), "userid").take(
        _MAX_HEAVY_USERS
    )

    def estimate_terms_saved(count: int) -> float:
        num_candidates = 2 ** (count - 1) * (
            k + 1 + _count_extra_candidates(matrix, measures)
        )
        return sum(
            user.left_rows * max(user.right_rows - num_candidates, 0)
            for user in top_users[:count]
        )

    count = max(range(len(top_users) + 1), key=estimate_terms_saved)
    return (
        [user.userid for user in top_users[:count]]
        if 2 * estimate_terms_saved(count) >= matrix.load.terms
        else []
    )


def find_neighbour_candidates(
    matrix: InteractionMatrix,
    heavy_users: list,
    k: int,
    measures: Sequence[SimilarityMeasure],
    prefilter: Formula,
) -> DataFrame:
    """Compute ``matrix.pair_sums`` with ``prefilter`` on a subset of pairs that includes each game's ``k`` nearest."""
    required_fields = get_required_fields(measures)
    num_extra = _count_extra_candidates(matrix, measures)
    sum_cols = [name for name in PAIR_TERMS if name in required_fields]
    pref_cols = [
        f"giant{index}_" for index in range(len(heavy_users) if sum_cols else 0)
    ]
    feature_cols = [
        "giants",
        *pref_cols,
        *(name for name in ("users", "squares") if name in required_fields),
    ]
    games = _build_game_features(matrix, heavy_users, pref_cols, num_extra)
    group_cols, order_cols = (
        (feature_cols, ["code"]) if num_extra else (["giants"], ["users", "code"])
    )
    top_candidates = stage(
        top_k(games.frame, group_cols, order_cols, k + 1 + num_extra).select("itemid")
    )

    # Each heavy user has two join keys: one matches the top candidates, the other (`everything`) all their games.
    encoded = matrix.members.join(games.lookup, "itemid")
    is_heavy = col("userid").isin(heavy_users)
    queries = matrix.asking(encoded).withColumn(
        "everything", is_heavy & (col("partners") > num_extra)
    )
    candidates = encoded.filter(~is_heavy).union(
        encoded.filter(is_heavy).join(top_candidates.lookup, "itemid", "left_semi")
    )
    candidates = candidates.withColumn("everything", lit(False))
    if num_extra:
        candidates = candidates.union(
            encoded.filter(is_heavy).withColumn("everything", lit(True))
        )
    join_keys = ["userid", "everything"]
    game_cols = ["code", *feature_cols]
    value_cols = [*game_cols, "pref"] if sum_cols else game_cols
    left = queries.select(*join_keys, *value_cols, (~is_heavy).cast("double")).toDF(
        *join_keys, *add_side_suffix(value_cols, "1"), "ordinary"
    )
    right = candidates.select(*join_keys, *value_cols).toDF(
        *join_keys, *add_side_suffix(value_cols, "2")
    )

    def add_heavy_user_terms(cells, shared_flags: Sequence, shared_count) -> dict:
        """Add heavy users' terms to the regular sums, in NumPy or Spark. A flag is 1 if that user has both games."""
        totals = {"common": cells["common"] + shared_count}
        for name in sum_cols:
            terms = (
                PAIR_TERMS[name](
                    {f"pref{side}": cells[pref_col + side] for side in "12"}
                )
                for pref_col in pref_cols
            )
            totals[name] = cells[name] + sum(
                has_both * term for has_both, term in zip(shared_flags, terms)
            )
        return totals

    def prefilter_cells(
        cells: Arrays, population: int = matrix.population
    ) -> np.ndarray:
        shared_mask = cells["giants1"] & cells["giants2"]
        totals = add_heavy_user_terms(
            cells,
            [shared_mask >> index & 1 for index in range(len(pref_cols))],
            np.bitwise_count(shared_mask),
        )
        return prefilter(
            cells
            | totals
            | {"population": population, "is_self": cells["code1"] == cells["code2"]}
        )

    terms = {
        name: lambda entries, name=name: entries["ordinary"] * PAIR_TERMS[name](entries)
        for name in sum_cols
    }
    terms["common"] = lambda entries: entries["ordinary"]
    product = SparseProductSpec(
        add_side_suffix(game_cols, "1"),
        add_side_suffix(game_cols, "2"),
        terms,
        prefilter_cells,
    )
    cells = multiply(
        left,
        right,
        compute_join_stats(left, right, join_keys),
        product,
        small_blocks=True,
    )
    shared_mask = col("giants1").bitwiseAND(col("giants2"))
    totals = add_heavy_user_terms(
        cells,
        [getbit(shared_mask, lit(index)) for index in range(len(pref_cols))],
        bit_count(shared_mask),
    )
    return matrix.describe(
        cells.withColumns(totals).select(
            "code1", "code2", col("common").cast("long"), *sum_cols
        )
    )


def _count_extra_candidates(
    matrix: InteractionMatrix, measures: Sequence[SimilarityMeasure]
) -> int:
    """Return the number of extra candidates to keep per class in case regular users displace the top ones."""
    return (
        0
        if list(measures) == [COOCCURRENCE]
        else max(TILE_SIDE.of(matrix.members) // 16, 1)
    )


def _build_game_features(
    matrix: InteractionMatrix,
    heavy_users: list,
    pref_cols: Sequence[str],
    num_extra: int,
) -> MaterializedFrame:
    """Build each game's heavy-user bitmask and prefs and, if needed, an upper bound on its regular-user ``partners``."""
    interactions = matrix.members
    user = col("userid")
    user_bit = coalesce(
        *(
            when(user == user_id, 1 << index)
            for index, user_id in enumerate(heavy_users)
        ),
        lit(0),
    )
    pref_aggs = (
        zeroifnull(F.max(when(user == user_id, col("pref")))).alias(pref_col)
        for user_id, pref_col in zip(heavy_users, pref_cols)
    )
    partner_count = lit(0)
    if num_extra:
        games_per_user = stage(
            interactions.filter(~user.isin(heavy_users)).groupBy("userid").count()
        )
        interactions = interactions.join(games_per_user.lookup, "userid", "left")
        partner_count = zeroifnull(col("count") - 1)
    features = interactions.groupBy("itemid").agg(
        F.sum(user_bit).alias("giants"),
        F.sum(partner_count).alias("partners"),
        *pref_aggs,
    )
    return stage(features.join(matrix.games.lookup, "itemid"))
