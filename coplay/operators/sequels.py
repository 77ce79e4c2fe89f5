"""Directed game-to-game transitions, based on which games users start playing next."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, floor, unix_date

from coplay.functions.measures import COLUMN_OPS, cooccurrence
from coplay.operators.blocks import Arrays, SparseProductSpec, screen_top_k
from coplay.operators.codes import GameCodes
from coplay.operators.joins import compute_join_stats
from coplay.operators.pairs import add_side_suffix
from coplay.operators.ranking import top_k
from coplay.operators.similarity import DEFAULT_NEIGHBOUR_COUNT
from coplay.operators.sparse import multiply
from coplay.staging import stage


def find_next_games(
    plays: DataFrame, within_days: int, k: int = DEFAULT_NEIGHBOUR_COUNT
) -> DataFrame:
    """For each itemid1, find the top ``k`` games (itemid2) that users first played 1 to ``within_days`` days after it.

    Games are ranked by ``strength``: the number of such users (``followers``) divided by the geometric mean
    of both games' user counts. Ties are broken by ascending ID. First plays are bucketed into periods of
    ``within_days`` days and joined only to the same or next period, in a sparse product that emits only
    top-k candidates.
    """
    first_plays = stage(
        plays.groupBy("userid", "itemid").agg(unix_date(F.min("day")).alias("day"))
    ).frame
    game_stats = stage(first_plays.groupBy("itemid").agg(count("*").alias("users")))
    codes = GameCodes.of(game_stats.frame)
    encoded = codes.encode(first_plays.join(game_stats.lookup, "itemid"))
    join_keys = ["userid", "period"]
    input_cols = ["itemid", "users", "day"]
    period = floor(col("day") / within_days)
    left = encoded.select(
        "userid", explode(array(period, period + 1)), *input_cols
    ).toDF(*join_keys, *add_side_suffix(input_cols, "1"))
    right = encoded.select("userid", period, *input_cols).toDF(
        *join_keys, *add_side_suffix(input_cols, "2")
    )

    def compute_gap_days(entries: Arrays) -> np.ndarray:
        days = entries["day2"] - entries["day1"]
        return np.where((days > 0) & (days <= within_days), days, 0.0)

    def prefilter(cells: Arrays) -> np.ndarray:
        return screen_top_k(
            np.where(cells["common"] > 0, cooccurrence(np, cells), np.nan),
            cells,
            k,
            None,
        )

    terms = {
        "common": lambda entries: np.sign(compute_gap_days(entries)),
        "gaps": compute_gap_days,
    }
    spec = SparseProductSpec(
        ["itemid1", "users1"], ["itemid2", "users2"], terms, prefilter
    )
    cells = multiply(left, right, compute_join_stats(left, right, join_keys), spec)
    transitions = cells.select(
        "itemid1",
        "itemid2",
        col("common").cast("long").alias("followers"),
        cooccurrence(COLUMN_OPS, cells).alias("strength"),
        (col("gaps") / col("common")).alias("mean_gap_days"),
    )
    top_transitions = top_k(transitions, ["itemid1"], [desc("strength"), "itemid2"], k)
    return codes.decode(codes.decode(top_transitions, "itemid1"), "itemid2")
