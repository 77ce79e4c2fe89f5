"""Score games for each user as the sum of preference times similarity, and select the top recommendations.

``prefs`` has one row per userid and itemid, with a finite pref. ``links`` has one row per pair of
distinct games (itemid1, itemid2), with a finite similarity. To evaluate several variants in one job,
pass their identifying columns in ``by``; each variant is scored and ranked independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    isnan,
    lit,
    max_by,
    pmod,
    xxhash64,
    zeroifnull,
)

from coplay.functions.days import epoch_seconds
from coplay.functions.numbers import round_half_even
from coplay.limits import TASK_ROWS
from coplay.operators.blocks import Arrays, Formula, SparseProductSpec, screen_top_k
from coplay.operators.joins import JoinStats, compute_join_stats
from coplay.operators.ranking import top_fraction, top_k
from coplay.operators.sparse import multiply
from coplay.staging import (
    FrameLike,
    MaterializedFrame,
    run_concurrently,
    ensure_materialized,
    estimate_task_count,
)

# Default number of recommendations per user.
LIST_LENGTH = 8

# Fraction of each user's candidates kept by the daily run.
KEPT_FRACTION = 0.5

# Default number of decimal places used to compare the scores of unseen games.
SCORE_PLACES = 8

# Links per game and per list position used to build the approximate list for pruning.
_DRAFT_LINKS_PER_GAME = 2

_SCORE_TERMS = {"pref": lambda entries: entries["pref"] * entries["similarity"]}


def stage_inputs(prefs: FrameLike, links: FrameLike) -> list[MaterializedFrame]:
    """Materialize both inputs, concurrently if neither is materialized yet."""
    if isinstance(prefs, MaterializedFrame) or isinstance(links, MaterializedFrame):
        return [ensure_materialized(prefs), ensure_materialized(links)]
    return run_concurrently(
        prefs.sparkSession,
        lambda: ensure_materialized(prefs),
        lambda: ensure_materialized(links),
    )


def join_neighbours(
    prefs: MaterializedFrame,
    neighbours: MaterializedFrame,
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Join each preference to the short neighbour list of its game (itemid1), with bounded partition sizes."""
    source_prefs = prefs.frame.withColumnRenamed("itemid", "itemid1")
    join_keys = _join_columns(prefs.frame, neighbours.frame, by)
    max_task_rows = TASK_ROWS.of(source_prefs)
    if tasks is None:
        (max_fanout,) = (
            neighbours.frame.groupBy(*join_keys)
            .count()
            .agg(zeroifnull(F.max("count")))
            .first()
        )
        tasks = estimate_task_count(
            source_prefs, prefs.rows * max_fanout / max_task_rows
        )
    # A user has at most one joined row per link. If the links fit in one task, partitioning the preferences
    # by user serves all later per-user steps and avoids shuffling the much larger join output.
    if neighbours.is_small and neighbours.rows <= max_task_rows:
        return source_prefs.repartition(tasks, "userid").join(
            neighbours.lookup, join_keys
        )
    partition_keys = (
        ["userid"] if neighbours.rows <= max_task_rows else ["userid", "itemid2"]
    )
    return source_prefs.join(neighbours.lookup, join_keys).repartition(
        tasks, *partition_keys
    )


def best_fraction(
    prefs: FrameLike,
    neighbours: FrameLike,
    fraction: float = KEPT_FRACTION,
    exclude_seen: bool = False,
    by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return the top ``fraction`` of each user's candidates as userid, itemid and pref.

    Candidates are the neighbours of the user's games, including already seen games unless
    ``exclude_seen`` is set. Each term and the sum are rounded to four decimals. List length is
    rounded down, so half of one candidate gives an empty list. Ties are broken by ascending game ID.

    Set ``tasks`` to control the partition count when downstream steps reuse the same partitioning.
    """
    prefs, neighbours = stage_inputs(prefs, neighbours)
    seen = prefs.frame
    scores = (
        join_neighbours(prefs, neighbours, by, tasks)
        .groupBy("userid", *by, col("itemid2").alias("itemid"))
        .agg(
            round_half_even(
                F.sum(round_half_even(col("pref") * col("similarity")))
            ).alias("pref")
        )
    )
    if exclude_seen:
        scores = scores.join(
            seen,
            ["userid", "itemid", *(name for name in by if name in seen.columns)],
            "left_anti",
        )
    # The link count bounds the candidates per user; the number of distinct target games is a tighter bound.
    max_candidates = neighbours.rows
    if max_candidates > TASK_ROWS.of(seen):
        max_candidates = neighbours.frame.select("itemid2").distinct().count()
    return top_fraction(
        scores, ["userid", *by], [desc("pref"), "itemid"], fraction, max_candidates
    ).drop("place")


def score_candidates(prefs: FrameLike, links: FrameLike) -> DataFrame:
    """Score every game linked from a user's games, returning userid, itemid, pref, sources and seen.

    ``sources`` counts the user's games that contribute to the score; ``seen`` flags games the user already has.
    """
    terms = {
        "pref": lambda entries: np.where(
            np.isnan(entries["similarity"]),
            0.0,
            entries["pref"] * entries["similarity"],
        ),
        "own": lambda entries: np.isnan(entries["similarity"]),
    }
    num_sources = col("matches") - col("own").cast("long")
    return (
        compute_score_matrix(prefs, links, terms)
        .filter(num_sources > 0)
        .select(
            "userid",
            "itemid",
            "pref",
            num_sources.alias("sources"),
            (col("own") > 0).alias("seen"),
        )
    )


def recommend_top_unseen(
    prefs: FrameLike,
    links: FrameLike,
    length: int = LIST_LENGTH,
    places: int = SCORE_PLACES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each user's top ``length`` unseen games as userid, itemid, pref and place.

    All links contribute to the scores, which are compared at ``places`` decimals and returned
    unrounded. Ties are broken by ascending game ID.
    """
    prefs, links = stage_inputs(prefs, links)
    # A large link table is scored in many blocks; without pruning, each would emit a top-N list for every user.
    if (
        links.rows > TASK_ROWS.of(links.frame)
        and links.frame.filter(col("similarity") < 0).isEmpty()
    ):
        return _top_unseen_pruned(prefs, links, length, places, by)
    return _top_unseen_exhaustive(prefs, links, length, places, by)


def _top_unseen_exhaustive(
    prefs: FrameLike, links: FrameLike, length: int, places: int, by: Sequence[str]
) -> DataFrame:
    cells = compute_score_matrix(
        prefs,
        links,
        _SCORE_TERMS,
        lambda cells: screen_top_k(cells["pref"], cells, length, places),
        by,
    )
    return top_n_per_user(
        cells.filter(~isnan("pref")).select("userid", *by, "itemid", "pref"),
        length,
        places,
        by,
    )


def _top_unseen_pruned(
    prefs: MaterializedFrame,
    links: MaterializedFrame,
    length: int,
    places: int,
    by: Sequence[str],
) -> DataFrame:
    """Compute the exact top unseen games, pruning low scores within each task. Requires non-negative similarities.

    An approximate list is built from a few strong links per game. The remaining links can only raise its
    scores, so its lowest score is a lower bound for the final list. Users with an incomplete approximate
    list or a negative pref have no lower bound.
    """
    user_keys = ["userid", *by]
    bucket = pmod(
        xxhash64("itemid2"), lit(_DRAFT_LINKS_PER_GAME * max(length, 1))
    ).alias("lot")
    top_links = links.frame.groupBy(
        *_join_columns(prefs.frame, links.frame, by), bucket
    ).agg(
        max_by("itemid2", "similarity").alias("itemid2"),
        F.max("similarity").alias("similarity"),
    )
    cutoff_scores = _top_unseen_exhaustive(
        prefs, top_links.drop("lot"), length, places, by
    ).filter(col("place") == length)
    # The tolerance allows for ties after rounding and floating-point error from summation order.
    lower_bounds = cutoff_scores.select(
        *user_keys, (col("pref") * (1 - 1e-9) - 4 * 10.0**-places).alias("floor")
    )
    lower_bounds = lower_bounds.join(
        prefs.frame.filter(col("pref") < 0), user_keys, "left_anti"
    )
    prefs_with_bounds = prefs.frame.join(lower_bounds, user_keys, "left").fillna(
        float("-inf"), "floor"
    )

    def meets_lower_bound(cells: Arrays) -> np.ndarray:
        return cells["pref"] >= cells["floor"]

    def prefilter(cells: Arrays) -> np.ndarray:
        return screen_top_k(
            np.where(meets_lower_bound(cells), cells["pref"], np.nan),
            cells,
            length,
            places,
        )

    spec = SparseProductSpec(
        [*user_keys, "floor"],
        ["itemid2"],
        _SCORE_TERMS,
        prefilter,
        promising=meets_lower_bound,
    )
    cells = multiply(
        *prepare_scoring_join(prefs_with_bounds, links, [*by, "floor"]), spec
    )
    return top_n_per_user(
        cells.select(*user_keys, col("itemid2").alias("itemid"), "pref"),
        length,
        places,
        by,
    )


def top_n_per_user(
    scores: DataFrame, length: int, places: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each user's top ``length`` scores, compared at ``places`` decimals, with their rank in ``place``."""
    return top_k(
        scores,
        ["userid", *by],
        [round_half_even(col("pref"), places).desc(), "itemid"],
        length,
    )


def round_scores(scores: DataFrame) -> DataFrame:
    """Round pref to ``SCORE_PLACES`` decimals to remove floating-point summation noise."""
    return scores.withColumn("pref", round_half_even(col("pref"), SCORE_PLACES))


def to_documents(
    recommendations: DataFrame, timestamp: datetime, separator: str = ""
) -> DataFrame:
    """Format rows for storage, adding ``recommid`` (userid and itemid joined by ``separator``) and ``ts`` (epoch seconds)."""
    return recommendations.select(
        concat_ws(separator, "userid", "itemid").alias("recommid"),
        "userid",
        "itemid",
        "pref",
        lit(epoch_seconds(timestamp)).cast("long").alias("ts"),
    )


def compute_score_matrix(
    prefs: FrameLike,
    links: FrameLike,
    terms: Mapping[str, Formula],
    prefilter: Formula | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Multiply the preference and similarity matrices, summing ``terms`` per userid, ``by`` and itemid."""
    left, right, join_stats = prepare_scoring_join(prefs, links, by)
    cells = multiply(
        left,
        right,
        join_stats,
        SparseProductSpec(["userid", *by], ["itemid2"], terms, prefilter),
    )
    return cells.withColumnRenamed("itemid2", "itemid")


def prepare_scoring_join(
    prefs: FrameLike, links: FrameLike, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, JoinStats]:
    """Return preferences and links as the operands of a sparse product on itemid1, with their join statistics.

    Each target game also gets a self-link with NaN similarity. This flags already seen games during
    aggregation and avoids an anti-join over all candidates. ``prefs`` must contain every column in ``by``.
    """
    prefs, links = (materialized.frame for materialized in stage_inputs(prefs, links))
    join_keys = _join_columns(prefs, links, by)
    left = prefs.select("userid", *by, col("itemid").alias("itemid1"), "pref")
    neighbour_links = links.select(*join_keys, "itemid2", "similarity")
    self_links = neighbour_links.withColumns(
        {"itemid1": col("itemid2"), "similarity": lit(float("nan"))}
    ).distinct()
    return (
        left,
        neighbour_links.union(self_links),
        compute_join_stats(left, links, join_keys),
    )


def _join_columns(prefs: DataFrame, links: DataFrame, by: Sequence[str]) -> list[str]:
    return [
        "itemid1",
        *(name for name in by if name in prefs.columns and name in links.columns),
    ]
