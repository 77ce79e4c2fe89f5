"""Low-dimensional game embeddings from a random projection propagated over the neighbour graph (Chen et al. 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    col,
    expr,
    lit,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from coplay.operators.pairs import InteractionMatrix
from coplay.operators.similarity import find_nearest_neighbours
from coplay.sources.schemas import BIGINT, DOUBLE, STRING, build_schema
from coplay.staging import stage

GAME_VECTORS = build_schema(itemid=STRING, users=BIGINT, embedding=ArrayType(DOUBLE))

# Self-loop weight: a game's own vector is weighted like a neighbour with this similarity.
_SELF_WEIGHT = 0.25


def build_game_vectors(
    interactions: InteractionMatrix, num_dims: int = 16, iterations: int = 3
) -> DataFrame:
    """Return each itemid with its user count and a unit-norm ``embedding``; similar games have large dot products.

    Each vector is initialized from hashes of the itemid. Every iteration replaces it with the weighted mean
    of itself and its neighbours. The vectors are then mean-centred to remove the component all games share.
    """
    games = interactions.games
    edges = find_nearest_neighbours(interactions).select(
        "itemid1", col("itemid2").alias("itemid"), "similarity"
    )
    edges = stage(
        edges.union(games.frame.select("itemid", "itemid", lit(_SELF_WEIGHT)))
    )
    dims = [f"x{index}" for index in range(num_dims)]
    vectors = games.frame.selectExpr(
        "itemid", *(f"xxhash64(itemid, '{dim}') / pow(2, 63) AS {dim}" for dim in dims)
    )
    means = [
        expr(f"sum(similarity * {dim}) / sum(similarity) AS {dim}") for dim in dims
    ]
    for _ in range(iterations):
        vectors = (
            vectors.join(edges.lookup, "itemid")
            .groupBy(col("itemid1").alias("itemid"))
            .agg(*means)
        )
    vectors = stage(vectors, **{dim: avg(dim) for dim in dims})

    centred = array(*(col(dim) - (vectors.metrics[dim] or 0.0) for dim in dims))
    norm = sqrt(aggregate("point", lit(0.0), lambda acc, value: acc + value * value))
    embedding = when(
        col("norm") > 0, transform("point", lambda value: value / col("norm"))
    )
    return (
        vectors.frame.select("itemid", centred.alias("point"))
        .withColumn("norm", norm)
        .join(games.lookup, "itemid")
        .select(
            "itemid",
            "users",
            embedding.otherwise(array_repeat(lit(num_dims**-0.5), num_dims)).alias(
                "embedding"
            ),
        )
    )
