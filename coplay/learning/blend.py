"""Ranking features: each candidate's score under every similarity measure and preference scheme."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log1p

from coplay.functions.measures import MEASURES
from coplay.operators.codes import GameCodes
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.preferences import (
    SCHEMES,
    Usage,
    preferences,
    compute_preferences_by_scheme,
)
from coplay.operators.recommend import join_neighbours, stage_inputs
from coplay.operators.similarity import find_neighbours_by_measure

FEATURES = tuple(
    f"{measure}_{scheme}" for measure, scheme in product(MEASURES, SCHEMES)
)


def build_blend_features(
    model_usage: Usage, scoring_usage: Usage, label_usage: Usage | None = None
) -> DataFrame:
    """Compute ``FEATURES`` for each userid and unplayed itemid that neighbours their games under any measure.

    If ``label_usage`` is given, ``played`` indicates whether it contains the pair. Candidates far outnumber
    plays, so the two are never joined. Instead each play enters the aggregation as a marker row: a negated
    game code that links only to its own game.
    """
    codes = GameCodes.of(model_usage.frame)
    links = (
        find_neighbours_by_measure(
            InteractionMatrix.of(codes.encode(preferences(model_usage))), list(MEASURES)
        )
        .groupBy("itemid1", "itemid2")
        .pivot("measure", list(MEASURES))
        .sum("similarity")
        .fillna(0.0)
    )
    marker_links = codes.games.frame.select(-col("game_code"), "game_code").toDF(
        "itemid1", "itemid2"
    )
    links = links.unionByName(marker_links, allowMissingColumns=True)
    sources = codes.encode(compute_preferences_by_scheme(scoring_usage))
    usage_by_flag = {"seen": scoring_usage} | (
        {} if label_usage is None else {"played": label_usage}
    )
    for flag, usage in usage_by_flag.items():
        markers = codes.encode(usage.played).withColumns(
            {"itemid": -col("itemid"), flag: lit(True)}
        )
        sources = sources.unionByName(markers, allowMissingColumns=True)
    # Log-transform so that the unbounded Euclidean measure is on a scale comparable to the others.
    scores = (
        log1p(greatest(F.sum(col(measure) * col(scheme)), lit(0.0))).alias(
            f"{measure}_{scheme}"
        )
        for measure, scheme in product(MEASURES, SCHEMES)
    )
    return (
        join_neighbours(*stage_inputs(sources, links))
        .groupBy("userid", col("itemid2").alias("itemid"))
        .agg(
            *scores,
            F.max("itemid1").alias("source"),
            *((count(flag) > 0).alias(flag) for flag in usage_by_flag),
        )
        .filter((col("source") > 0) & ~col("seen"))
        .drop("source", "seen")
        .transform(codes.decode)
    )
