"""The nearest-neighbour graph of games, materialized once for reuse by iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from coplay.operators.pairs import InteractionMatrix
from coplay.operators.ranking import with_group_aggregates
from coplay.operators.similarity import DEFAULT_NEIGHBOUR_COUNT, find_nearest_neighbours
from coplay.staging import FrameLike, MaterializedFrame, stage


@dataclass(frozen=True)
class NeighbourGraph:
    # One row per itemid, with its user count.
    games: MaterializedFrame
    # Directed edges (src, dst, weight) from each game to its k nearest neighbours by co-occurrence.
    edges: MaterializedFrame

    @classmethod
    def of(
        cls, interactions: FrameLike, k: int = DEFAULT_NEIGHBOUR_COUNT
    ) -> NeighbourGraph:
        matrix = InteractionMatrix.of(interactions)
        edges = find_nearest_neighbours(matrix, k=k).select(
            "itemid1", "itemid2", "similarity"
        )
        games = matrix.games.narrowed(lambda df: df.select("itemid", "users"))
        return cls(games, stage(edges.toDF("src", "dst", "weight")))

    def transitions(self) -> MaterializedFrame:
        """Return transition probabilities: the edges with each game's outgoing weights normalized to sum to 1.

        Every game also gets a zero-weight self-loop, which carries per-node state between iterations.
        """
        probability = col("weight") / F.sum("weight").over(Window.partitionBy("src"))
        self_loops = self.games.frame.select("itemid", "itemid", lit(0.0))
        return stage(
            self.edges.frame.withColumn("weight", probability).union(self_loops)
        )

    def undirected(self) -> DataFrame:
        """Return every edge in both directions, with ``mutual`` set if both games point to each other."""
        return (
            symmetrize_edges(self.edges.frame)
            .groupBy("src", "dst")
            .agg(F.max("weight").alias("weight"), (count("*") > 1).alias("mutual"))
        )

    def name_groups(self, labels: DataFrame) -> DataFrame:
        """Return each itemid with its group's smallest id (``name``) and ``size``.

        ``labels`` maps nodes to labels; an unlabelled game forms a singleton group.
        """
        games = self.games.frame.select(col("itemid").alias("node"))
        labelled = games.join(labels.hint("merge"), "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
        members = stage(labelled)
        groups = with_group_aggregates(
            members.frame, "label", members.rows, name=F.min("node"), size=count("*")
        )
        return groups.select(col("node").alias("itemid"), "name", "size")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge and its reverse in a single scan."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    attribute_cols = (name for name in edges.columns if name not in ("src", "dst"))
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)), *attribute_cols
    )


def relabel(edges: DataFrame, labels: MaterializedFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    columns = edges.columns
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.lookup.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges.select(*columns)


def resolve_final_labels(levels: list[MaterializedFrame]) -> DataFrame:
    """Map each first-level node to its final label. Each level's labels are the next level's nodes."""
    labels = levels[0].frame.select("node", "label")
    for level in levels[1:]:
        next_labels = level.lookup.select(
            col("node").alias("label"), col("label").alias("onward")
        )
        labels = labels.join(next_labels, "label", "left").select(
            "node", coalesce("onward", "label").alias("label")
        )
    return labels
