"""Exact top-k search by inner product, as a Voronoi k-nearest-neighbour join (Lu, Shen, Chen and Ooi 2012).

An extra dimension maps all data vectors onto a sphere. For a unit-length query, a higher inner
product then means a shorter distance (Bachrach et al. 2014), so the triangle inequality applies.
Distances are used only for partitioning and pruning; ranking uses exact integer scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from coplay.batches import Columns, map_batches, with_computed_columns
from coplay.limits import TASK_ROWS
from coplay.llm.sampling import bounded_sample
from coplay.llm.texts import lengths_to_offsets
from coplay.operators.ranking import top_k
from coplay.staging import MaterializedFrame, scratch_table, stage, estimate_task_count

# Widens every bound by far more than the rounding error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
# Number of rows that a task compares with all pivots, or with a shard, at a time.
_BLOCK_ROWS = 256
# Target maximum number of (query, data vector) pairs per task.
_TASK_PAIRS = 1 << 30
# Replicating a data vector to one more group costs about as much as scoring it against this many queries.
_PAIRS_PER_COPY = 1000
_INT64_MAX = np.iinfo(np.int64).max
_EXCLUDED = np.iinfo(np.int64).min


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the join. They affect performance, never the result."""

    # The summaries collected to the driver hold k + 1 vectors per pivot, and a bound per pivot and group.
    max_pivots: int = 2048
    max_groups: int = 256
    least_group_queries: int = 256
    # Target sizes for splitting a large group into query blocks, and its candidate vectors into shards.
    block_queries: int = 16_384
    shard_vectors: int = 16_384


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); null if the vector or a component is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    limit = lit(2.0**62)
    return when(
        is_finite,
        transform(doubles, lambda x: floor(greatest(least(x * scale, limit), -limit))),
    )


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, layout: JoinLayout = JoinLayout()
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as query_id, rank (1-based), vec_id and score.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Data and queries are each
    partitioned into the Voronoi cells of sampled pivots. Cell summaries bound the distance to each
    query's k-th neighbour, which limits a query group's candidates to one ring per cell; only those
    rings are replicated to the group. Groups with largely overlapping candidates are merged first.
    On unclustered data this leaves a few large groups, each of which scans nearly all the data.

    A query never matches its own vec_id, and ties go to the smaller vec_id. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded, and scores that overflow are clamped to the
    64-bit range. Duplicate data rows are separate candidates. Queries are deduplicated, and different
    vectors with the same id each get their own results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    staged_data = stage(
        _filter_valid_vectors(data),
        scratch_table,
        width=F.max(size("vector")),
        radius=F.max(norm),
    )
    staged_queries = stage(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", monotonically_increasing_id()),
        scratch_table,
    )
    data = staged_data.frame
    num_rows = staged_data.rows
    width = staged_data.metrics["width"]
    if not num_rows or not staged_queries.rows:
        return data.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    sphere = _SphereProjection(width, staged_data.metrics["radius"] or 1.0)
    sampled = bounded_sample(
        data, min(layout.max_pivots, math.isqrt(num_rows)), "vec_id"
    ).toArrow()
    pivots = sphere.data_points(sampled["vector"])
    centres = pivots[
        : min(
            layout.max_groups,
            math.ceil(staged_queries.rows / layout.least_group_queries),
        )
    ]
    cells = stage(
        _with_nearest_pivot(data, "cell", pivots, sphere.data_points), scratch_table
    )
    groups = stage(
        _with_nearest_pivot(
            staged_queries.frame, "group", centres, sphere.query_points
        ).drop("distance"),
        scratch_table,
    )

    landmarks = top_k(cells.frame, ["cell"], ["distance", "vec_id"], k + 1).toArrow()
    ring_bounds = _compute_ring_bounds(
        groups.frame, sphere, pivots, len(centres), landmarks, k
    )
    plan = _JoinPlan(
        *ring_bounds,
        _count_by_key(groups, "group", len(centres)),
        _count_by_key(cells, "cell", len(pivots)),
        layout,
    )
    top_matches = top_k(
        _score_tiles(groups.frame, cells.frame, plan, width, k),
        ["query"],
        [desc("score"), "vec_id"],
        k,
    )
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


class _JoinPlan:
    """Merged query groups: each original group's ``leader``, and per leader its rings and query and vector counts."""

    def __init__(
        self,
        inner: np.ndarray,
        outer: np.ndarray,
        query_counts: np.ndarray,
        cell_sizes: np.ndarray,
        layout: JoinLayout,
    ):
        def estimate_cost(cell_mask: np.ndarray, num_queries: np.ndarray) -> np.ndarray:
            return (
                cell_mask @ cell_sizes.astype(float) * (_PAIRS_PER_COPY + num_queries)
            )

        self.leader = np.arange(len(query_counts))
        for group in range(1, len(query_counts)):
            cell_mask, merged_counts = (
                inner <= outer,
                query_counts[:group] + query_counts[group],
            )
            unmerged_cost = estimate_cost(
                cell_mask[:group], query_counts[:group]
            ) + estimate_cost(cell_mask[group], query_counts[group])
            savings = (
                unmerged_cost
                - estimate_cost(cell_mask[:group] | cell_mask[group], merged_counts)
            ) * (merged_counts <= layout.block_queries)
            if savings[best := savings.argmax()] > 0:
                inner[best], outer[best] = np.minimum(
                    inner[best], inner[group]
                ), np.maximum(outer[best], outer[group])
                inner[group], outer[group] = np.inf, -np.inf
                self.leader[group], query_counts[best], query_counts[group] = (
                    best,
                    merged_counts[best],
                    0,
                )
        self.inner = inner
        self.outer = outer
        self.layout = layout
        self.queries = query_counts
        self.vectors = (inner <= outer) @ cell_sizes


def _score_tiles(
    queries: DataFrame, cells: DataFrame, plan: _JoinPlan, width: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches per tile. A tile pairs one query block with one data shard of a group."""
    num_blocks = _num_partitions_by_group(plan.queries, plan.layout.block_queries)
    num_shards = _num_partitions_by_group(plan.vectors, plan.layout.shard_vectors)

    def explode_partition_ids(num_partitions: Column) -> Column:
        return explode(sequence(lit(0), num_partitions - 1))

    def hash_partition_id(num_partitions: Column) -> Column:
        return pmod(F.hash("vec_id"), num_partitions)

    query_side = queries.withColumn("group", lit(plan.leader.tolist())[col("group")])
    query_side = query_side.withColumn(
        "block", hash_partition_id(num_blocks)
    ).withColumn("shard", explode_partition_ids(num_shards))
    data_side = _replicated(cells, plan.inner, plan.outer)
    data_side = data_side.withColumn(
        "block", explode_partition_ids(num_blocks)
    ).withColumn("shard", hash_partition_id(num_shards))

    tile_keys = ["group", "block", "shard"]
    num_pairs = plan.queries.astype(float) @ plan.vectors
    num_tasks = estimate_task_count(
        cells, max(num_pairs / _TASK_PAIRS, plan.vectors.sum() / TASK_ROWS.of(cells))
    )
    query_side, data_side = (
        side.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        for side in (query_side, data_side)
    )
    return query_side.cogroup(data_side).applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, width, k),
        "query long, query_id long, vec_id long, score long",
    )


@dataclass(frozen=True)
class _SphereProjection:
    """Maps vectors of up to ``width`` components onto the unit sphere; ``radius`` bounds the data vectors' norms."""

    width: int
    radius: float

    def data_points(self, vectors) -> np.ndarray:
        scaled = _to_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0)))
        )

    def query_points(self, vectors) -> np.ndarray:
        """Project queries onto the sphere. A zero vector stays at the origin, equidistant from all data points."""
        padded = np.pad(_to_matrix(vectors, self.width).astype(float), ((0, 0), (0, 1)))
        return padded / np.maximum(np.linalg.norm(padded, axis=1, keepdims=True), 1)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _to_matrix(vectors, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _iter_blocks(rows) -> Iterator:
    return (
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _with_nearest_pivot(
    rows: DataFrame, name: str, pivots: np.ndarray, to_points
) -> DataFrame:
    def find_nearest(vectors: pa.Array) -> Iterator[Columns]:
        for block in _iter_blocks(vectors):
            distances = _pairwise_distances(to_points(block), pivots)
            yield [distances.argmin(axis=1), distances.min(axis=1)]

    return with_computed_columns(
        rows, col("vector"), f"`{name}` int, distance double", find_nearest
    )


def _count_by_key(rows: MaterializedFrame, key: str, num_keys: int) -> np.ndarray:
    counts = dict(rows.frame.groupBy(key).count().collect())
    return np.array([counts.get(key_value, 0) for key_value in range(num_keys)])


def _num_partitions_by_group(
    rows_by_group: np.ndarray, rows_per_partition: int
) -> Column:
    return lit(
        [
            max(1, math.ceil(num_rows / rows_per_partition))
            for num_rows in rows_by_group.tolist()
        ]
    )[col("group")]


def _compute_ring_bounds(
    queries: DataFrame,
    sphere: _SphereProjection,
    pivots: np.ndarray,
    num_groups: int,
    landmarks: pa.Table,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distance from the pivot at which a result can lie, per group and cell."""
    landmark_ids = landmarks["vec_id"].to_numpy()
    landmark_points = sphere.data_points(landmarks["vector"])

    def compute_partial_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        inner = np.full((num_groups, len(pivots)), np.inf)
        outer = np.full((num_groups, len(pivots)), -np.inf)
        for block in (block for batch in batches for block in _iter_blocks(batch)):
            points = sphere.query_points(block["vector"])
            # The k-th neighbour is no farther than the k-th nearest landmark, excluding the query itself.
            is_self_match = block["vec_id"].to_numpy()[:, None] == landmark_ids
            landmark_dists = np.where(
                is_self_match, np.inf, _pairwise_distances(points, landmark_points)
            )
            landmark_dists = np.pad(
                landmark_dists, ((0, 0), (0, k)), constant_values=2.0
            )
            search_radius = (
                np.partition(landmark_dists, k - 1, axis=1)[:, [k - 1]]
                + _DISTANCE_TOLERANCE
            )
            # Hyperplane pruning: a cell lies entirely beyond the bisector of its pivot and the query's nearest pivot.
            pivot_dists = _pairwise_distances(points, pivots)
            inter_pivot_dists = _pairwise_distances(
                pivots[pivot_dists.argmin(axis=1)], pivots
            )
            in_range = (
                pivot_dists**2 - pivot_dists.min(axis=1, keepdims=True) ** 2
                <= 2 * search_radius * inter_pivot_dists + _DISTANCE_TOLERANCE
            )
            np.minimum.at(
                inner,
                block["group"].to_numpy(),
                np.where(in_range, pivot_dists - search_radius, np.inf),
            )
            np.maximum.at(
                outer,
                block["group"].to_numpy(),
                np.where(in_range, pivot_dists + search_radius, -np.inf),
            )
        cell_mask = inner <= outer
        yield [*cell_mask.nonzero(), inner[cell_mask], outer[cell_mask]]

    partial_bounds = map_batches(
        queries,
        "`group` int, cell int, near double, far double",
        compute_partial_bounds,
    )
    bounds = (
        partial_bounds.groupBy("group", "cell")
        .agg(F.min("near"), F.max("far"))
        .toArrow()
    )
    group, cell, min_distance, max_distance = (
        column.to_numpy() for column in bounds.columns
    )
    inner = np.full((num_groups, len(pivots)), np.inf)
    outer = np.full((num_groups, len(pivots)), -np.inf)
    inner[group, cell], outer[group, cell] = min_distance, max_distance
    return inner, outer


def _replicated(cells: DataFrame, inner: np.ndarray, outer: np.ndarray) -> DataFrame:
    """Replicate each data vector to every group whose ring contains it."""

    def find_target_groups(assignments: pa.StructArray) -> Iterator[Columns]:
        cell, distance = (field.to_numpy() for field in assignments.flatten())
        in_ring = ((inner[:, cell] <= distance) & (distance <= outer[:, cell])).T
        yield [
            pa.ListArray.from_arrays(
                lengths_to_offsets(in_ring.sum(axis=1)),
                in_ring.nonzero()[1].astype(np.int32),
            )
        ]

    with_groups = with_computed_columns(
        cells, struct("cell", "distance"), "`groups` array<int>", find_target_groups
    )
    return with_groups.select("vec_id", "vector", explode("groups").alias("group"))


def _top_k_in_tile(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    data = data.sort_by("vec_id")
    data_ids = data["vec_id"].to_numpy()
    vectors = _to_matrix(data["vector"], width)
    matches = [np.empty((4, 0), np.int64)]
    for block in _iter_blocks(queries):
        query_keys = block["query"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        row_indices = np.arange(len(block))
        scores = _inner_products(_to_matrix(block["vector"], width), vectors)
        scores[query_ids[:, None] == data_ids] = _EXCLUDED
        for _ in range(min(k, len(data_ids))):
            best = scores.argmax(axis=1)
            matches.append(
                np.stack(
                    (query_keys, query_ids, data_ids[best], scores[row_indices, best])
                )
            )
            scores[row_indices, best] = _EXCLUDED
    matches = np.concatenate(matches, axis=1)
    return pa.table(
        list(matches[:, matches[-1] != _EXCLUDED]),
        ["query", "query_id", "vec_id", "score"],
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products in doubles, falling back to Python integers where precision could be lost."""
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    scores = left_doubles @ right_doubles.T
    left_norms = np.linalg.norm(left_doubles, axis=1)
    right_norms = np.linalg.norm(right_doubles, axis=1)
    if left_norms.max(initial=0) * right_norms.max(initial=0) < 2.0**52:
        return scores.astype(np.int64)
    needs_fallback = np.outer(left_norms, right_norms) >= 2.0**52
    scores = np.where(needs_fallback, 0, scores).astype(np.int64)
    for row in np.flatnonzero(needs_fallback.any(axis=1)):
        exact_scores = right[needs_fallback[row]].astype(object) @ left[row].astype(
            object
        )
        scores[row, needs_fallback[row]] = np.clip(
            exact_scores, -_INT64_MAX, _INT64_MAX
        )
    return scores
