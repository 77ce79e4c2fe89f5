"""Connected components for graphs in which one component may be dense and cover much of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, struct

from coplay.batches import Columns, map_batches
from coplay.limits import TASK_ROWS
from coplay.llm.sampling import seeded_hash
from coplay.staging import MaterializedFrame, scratch_table, stage

LINK_COLUMNS = "src long, dst long"


class UnionFind:
    """Vectorized union-find over node IDs in ``range(size)`` that merges edges in batches."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._waiting, self._backlog = [], 0

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Buffer edges and merge them once they outnumber the nodes, which bounds both memory and time per edge."""
        roots_differ = self._roots[src] != self._roots[dst]
        self._waiting.append(np.stack((src[roots_differ], dst[roots_differ])))
        self._backlog += np.count_nonzero(roots_differ)
        if self._backlog > len(self._roots):
            self.roots()

    def roots(self) -> np.ndarray:
        """Merge any buffered edges and return the smallest node ID in each node's component."""
        endpoints = self._roots[
            np.concatenate([np.empty((2, 0), np.int64), *self._waiting], axis=1)
        ]
        self._waiting, self._backlog = [], 0
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(self._roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            endpoints = self._roots[endpoints]
        return self._roots


def label_components(edges: DataFrame) -> MaterializedFrame:
    """Return a connected component ``label`` for each ``node`` in ``edges``, which has the schema ``LINK_COLUMNS``.

    Each iteration contracts every node into the one with the lowest hash among itself and its neighbours, shrinking
    the graph by a constant factor. Once the remaining edges fit in a fraction of a task, a single task labels them.
    """
    remaining_edges, levels = stage(edges), []
    while remaining_edges.rows > TASK_ROWS.of(edges) // 8:
        incident_edges = remaining_edges.frame.select(
            explode(array("src", "dst")).alias("node"), "src", "dst"
        )
        priorities = (
            struct(
                seeded_hash(len(levels), endpoint).alias("lot"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("src", "dst")
        )
        levels.append(
            stage(
                incident_edges.groupBy("node").agg(
                    F.min(least(*priorities))["node"].alias("label")
                ),
                scratch_table,
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges.frame, "src", levels[-1]), "dst", levels[-1]
        ).filter("src != dst")
        canonical_edges = contracted.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        remaining_edges = stage(canonical_edges.distinct(), scratch_table)
    labels = stage(
        map_batches(
            remaining_edges.frame.coalesce(1),
            "node long, label long",
            _label_components_locally,
        )
    )
    for level in reversed(levels):
        labels = stage(_relabel_nodes(level.frame, "label", labels), scratch_table)
    return labels


def _relabel_nodes(df: DataFrame, column: str, labels: MaterializedFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    label_lookup = labels.narrowed(lambda frame: frame.toDF(column, "renamed")).lookup
    return (
        df.join(label_lookup, column, "left")
        .withColumn(column, coalesce("renamed", column))
        .select(*df.columns)
    )


def _label_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edges := [np.stack((batch["src"], batch["dst"])) for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.link(*endpoints.reshape(2, -1))
        yield [nodes, nodes[union_find.roots()]]
