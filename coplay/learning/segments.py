"""User segmentation with k-means over sparse playtime profiles.

Profiles are stored as one row per user and game, and centroids as one row per game, which avoids
building dense vectors the size of the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    rint,
    sqrt,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType

from coplay.limits import until_converged
from coplay.operators.preferences import Usage
from coplay.operators.ranking import with_group_aggregates
from coplay.sources.schemas import DOUBLE, STRING, build_schema
from coplay.staging import MaterializedFrame, stage

CENTRES = build_schema(itemid=STRING, centres=ArrayType(DOUBLE))


@dataclass(frozen=True)
class UserProfiles:
    """Playtime per user and game as a ``weight``, L2-normalized for each user."""

    frame: DataFrame
    games: int

    @classmethod
    def of(cls, usage: Usage) -> UserProfiles:
        df = with_group_aggregates(
            usage.frame, "userid", usage.games, squares=F.sum(F.pow("playtime", 2))
        )
        weight = col("playtime") / sqrt("squares")
        return cls(
            stage(df.select("userid", "itemid", weight.alias("weight"))).frame,
            usage.games,
        )


def fit_centres(profiles: UserProfiles, k: int, tolerance: float = 0.01) -> DataFrame:
    """Fit k-means and return each itemid with its weight in each of the ``k`` centroids, as ``centres``.

    Most users spend most of their time on one game, so the games with the largest sum of squared weights
    each seed a centroid, and a zero centroid covers the remaining users. Stops when the relative gain in
    the explained sum of squares is at most ``tolerance``.
    """
    weight = col("weight")
    games = profiles.frame.groupBy("itemid").agg(F.sum(weight * weight).alias("mass"))
    seeds = [
        row.itemid
        for row in games.orderBy(F.round("mass", 6).desc(), "itemid").take(k - 1)
    ]
    initial = [when(col("itemid") == seed, 0.7).otherwise(0.0) for seed in seeds] + [
        lit(0.0)
    ] * (k - len(seeds))
    centroids, sq_norms = _stage_centres(
        games.select("itemid", array(*initial).alias("centres")), k
    )
    explained_ss = 0.0
    for _ in until_converged(profiles.frame, "the segments"):
        sums = stage(
            _with_nearest_segment(profiles, centroids, sq_norms)
            .groupBy("itemid")
            .agg(
                _sum_by_segment("weight", k).alias("sums"),
                _sum_by_segment("weight * weight", k).alias("masses"),
            ),
            sizes=_sum_over_games("masses[{0}]", k),
            squares=_sum_over_games("sums[{0}] * sums[{0}]", k),
        )
        sizes = [max(round(size), 1) for size in sums.metrics["sizes"]]
        means = zip_with("sums", lit(sizes), lambda total, size: total / size).alias(
            "centres"
        )
        centroids = sums.narrowed(lambda df, means=means: df.select("itemid", means))
        sq_norms = [
            sum_squares / size**2
            for sum_squares, size in zip(sums.metrics["squares"], sizes)
        ]
        previous_ss = explained_ss
        explained_ss = sum(sq_norm * size for sq_norm, size in zip(sq_norms, sizes))
        if explained_ss - previous_ss <= tolerance * explained_ss:
            break
    return centroids.frame


def assign_segments(profiles: UserProfiles, centroids: DataFrame, k: int) -> DataFrame:
    """Return each userid with its number of ``games`` and the ``segment`` of its nearest centroid."""
    return (
        _with_nearest_segment(profiles, *_stage_centres(centroids, k))
        .groupBy("userid")
        .agg(count("*").alias("games"), F.max("segment").alias("segment"))
    )


def _sum_by_segment(expr: str, k: int):
    return array(
        *(F.expr(f"sum(if(segment = {segment}, {expr}, 0))") for segment in range(k))
    )


def _sum_over_games(expr_template: str, k: int):
    return array(
        *(
            F.expr(f"coalesce(sum({expr_template.format(segment)}), 0)")
            for segment in range(k)
        )
    )


def _stage_centres(
    centroids: DataFrame, k: int
) -> tuple[MaterializedFrame, list[float]]:
    """Materialize the centroids and return them with their squared L2 norms."""
    centroids = stage(
        centroids, lengths=_sum_over_games("centres[{0}] * centres[{0}]", k)
    )
    return centroids, list(centroids.metrics["lengths"])


def _with_nearest_segment(
    profiles: UserProfiles, centroids: MaterializedFrame, sq_norms: Sequence[float]
) -> DataFrame:
    """Add the user's nearest segment to each profile row."""
    dots = {
        f"dot{segment}": F.expr(f"sum(weight * centres[{segment}])")
        for segment in range(len(sq_norms))
    }
    df = with_group_aggregates(
        profiles.frame.join(centroids.lookup, "itemid", "left"),
        "userid",
        profiles.games,
        **dots,
    )
    # Omit the profile's norm, which is constant across centroids. Round to nine decimals to mask summation-order error.
    distances = array(
        *(
            rint((sq_norm - 2 * zeroifnull(dot)) * 1e9)
            for dot, sq_norm in zip(dots, sq_norms)
        )
    )
    segment = (array_position(distances, array_min(distances)) - 1).cast("int")
    return df.select("userid", "itemid", "weight", segment.alias("segment"))
