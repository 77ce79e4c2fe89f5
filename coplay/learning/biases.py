"""Baseline rating prediction from the global mean plus user and game biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from coplay.functions.arrays import for_each
from coplay.limits import until_converged
from coplay.sources.schemas import DOUBLE, STRING, build_schema
from coplay.staging import (
    FrameLike,
    MaterializedFrame,
    run_concurrently,
    stage,
    ensure_materialized,
)

BIASES = build_schema(id=STRING, value=DOUBLE, kind=STRING)


def fit_biases(
    ratings: FrameLike, damping: float = 3.0, tolerance: float = 1e-4
) -> DataFrame:
    """Fit a bias ``value`` per id of ``kind`` 'userid' or 'itemid', plus 'scale' rows for mean, least and greatest.

    Game and user biases are fitted alternately to each other's residuals. ``damping`` acts like that many
    extra ratings at the mean, shrinking the bias of ids with few ratings. Fitting stops when the relative
    improvement in regularized squared error is at most ``tolerance``.
    """
    ratings = ensure_materialized(ratings).frame
    global_stats = ratings.agg(avg("pref"), F.min("pref"), F.max("pref")).first()
    scale = {
        name: value or 0.0
        for name, value in zip(("mean", "least", "greatest"), global_stats)
    }
    biases: dict[str, MaterializedFrame] = {}
    loss = float("inf")
    for step in until_converged(ratings, "the rating biases"):
        key, fixed_key = ("userid", "itemid") if step % 2 else ("itemid", "userid")
        joined = (
            ratings.join(biases[fixed_key].lookup, fixed_key)
            if biases
            else ratings.withColumn("value", lit(0))
        )
        residual = col("pref") - scale["mean"] - col("value")
        bias_value = F.sum(residual) / (count("*") + damping)
        group_loss = F.sum(residual * residual) - bias_value * F.sum(residual)
        fitted = joined.groupBy(key).agg(
            bias_value.alias("value"), group_loss.alias("loss")
        )
        biases[key] = stage(
            fitted, loss=F.sum("loss"), penalty=damping * F.sum(F.pow("value", 2))
        )
        if not biases[key].rows:
            break
        prev_loss = loss
        loss = biases[key].metrics["loss"] + (
            biases[fixed_key].metrics["penalty"] if step else 0
        )
        if prev_loss - loss <= tolerance * abs(loss):
            break
    model = ratings.sparkSession.range(1, numPartitions=1).select(
        for_each(
            [
                {"id": name, "value": value, "kind": "scale"}
                for name, value in scale.items()
            ]
        )
    )
    for key, bias in biases.items():
        model = model.union(bias.frame.select(key, "value", lit(key)))
    return model


def predict_ratings(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the ``predicted`` rating and global ``mean`` to each (userid, itemid) pair. Unknown ids get zero bias."""

    def select_kind(kind: str) -> DataFrame:
        return model.filter(col("kind") == kind).select(
            col("id").alias(kind), col("value").alias(f"{kind}_bias")
        )

    scale, user_biases, game_biases = run_concurrently(
        model.sparkSession,
        lambda: dict(select_kind("scale").collect()),
        lambda: stage(select_kind("userid")),
        lambda: stage(select_kind("itemid")),
    )
    unclipped = scale["mean"] + zeroifnull("userid_bias") + zeroifnull("itemid_bias")
    predicted = least(greatest(unclipped, lit(scale["least"])), lit(scale["greatest"]))
    joined = pairs.join(user_biases.lookup, "userid", "left").join(
        game_biases.lookup, "itemid", "left"
    )
    return joined.select(
        *pairs.columns, predicted.alias("predicted"), lit(scale["mean"]).alias("mean")
    )
