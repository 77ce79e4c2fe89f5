"""Near-duplicate detection with SimHash (Charikar 2002), using a range join on per-segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints, and a range join on the points finds every matching pair.

In a single grid over all axes, each cell would have far too many neighbours. The axes are therefore split
across a few grids, with radii chosen so that points out of range on every grid are out of range overall.
Fewer grids with larger radii replicate each point to more cells but produce far fewer candidate pairs,
which pays off for a large corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from coplay.batches import Columns, map_batches
from coplay.limits import TASK_ROWS, TASK_TERMS
from coplay.llm.linking import LINK_COLUMNS, UnionFind, label_components
from coplay.llm.texts import (
    TextBatch,
    dictionary_encode,
    lengths_to_offsets,
    with_measures,
)
from coplay.operators.joins import compute_join_stats, salt_hot_keys
from coplay.operators.ranking import top_k
from coplay.staging import FrameLike, stage, ensure_materialized, estimate_task_count

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Approximate number of rows a task compares at a time. Tiles are never split across chunks.
_CHUNK_ROWS = 1 << 17

# Measured cost of replicating a point to one more cell, in pairwise comparisons.
_PAIRS_PER_COPY = 500

# The bit offsets of the segments that form a grid's axes, and the grid's Manhattan search radius.
Grid = tuple[range, int]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for computing fingerprints and matching near-duplicates."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    # These affect performance only, never the result. Narrower segments give a tighter lower bound. If
    # grid_radius is unset, the maximum grid radius is chosen based on the number of fingerprints.
    segment_bits: int = 2
    grid_radius: int | None = None

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segment_bits not in (2, 4, 8, 16)
        ):
            raise ValueError(
                "shingle_words must be positive, max_distance not negative, segment_bits 2, 4, 8 or 16"
            )

    def grids(self, num_fingerprints: int) -> list[Grid]:
        """Return the grid layout with the lowest estimated search cost for ``num_fingerprints`` random fingerprints."""
        layouts = map(
            self._grids, (1, 2, 3) if self.grid_radius is None else [self.grid_radius]
        )
        return min(
            layouts,
            key=lambda grids: sum(self._work(grid, num_fingerprints) for grid in grids),
        )

    def _grids(self, max_radius: int) -> list[Grid]:
        num_grids = math.ceil((self.max_distance + 1) / (max_radius + 1))
        radii = [
            (self.max_distance - grid_id) // num_grids for grid_id in range(num_grids)
        ]
        # A grid with a larger radius needs more axes to be equally selective.
        cum_weights = lengths_to_offsets([2 + radius for radius in radii])
        bounds = (
            cum_weights
            * (64 // self.segment_bits)
            // cum_weights[-1]
            * self.segment_bits
        ).tolist()
        return [
            (range(start, end, self.segment_bits), radius)
            for start, end, radius in zip(bounds, bounds[1:], radii)
        ]

    def _work(self, grid: Grid, num_fingerprints: int) -> float:
        """Estimate the comparison and replication cost per fingerprint on ``grid``."""
        (axes, radius), bits = grid, self.segment_bits
        # Unnormalized distribution of the gap between two random popcounts; its n-th power sums the gaps of n axes.
        gaps = np.polynomial.Polynomial(
            [
                math.comb(2 * bits, bits + gap) * (1 + (gap > 0))
                for gap in range(bits + 1)
            ]
        )
        selectivity = ((gaps / 4**bits) ** len(axes)).coef[: radius + 1].sum()
        replication_factor = sum(
            math.comb(len(axes), steps) * 1.5**steps for steps in range(radius + 1)
        )
        return (
            num_fingerprints * selectivity + _PAIRS_PER_COPY * replication_factor
        ) / 2


def with_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig(), text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of each full text to ``docs``, replacing any existing column of that name.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text shorter than a shingle counts as one shingle. Texts
    with no words, including nulls, get a fingerprint of zero.
    """
    return with_measures(
        docs,
        text_col,
        "fingerprint long",
        lambda texts: [_compute_fingerprints(texts, config)],
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig(), text_col: str = "text"
) -> DataFrame:
    """Return each row's doc_id, fingerprint and ``component_id``, the minimum doc_id in its connected component.

    The search is exact. Fingerprints are deduplicated first, skewed cells are salted into tiles, and tasks
    emit only a spanning forest of their edges, so duplicates never expand into all of their pairs.

    Texts with no words form one group. Duplicate rows are preserved. Null doc_ids are ignored in the
    minimum, so component_id is null only if every doc_id in the group is null.
    """
    return _label_duplicate_groups(docs, config, text_col).drop("label")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig(), text_col: str = "text"
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the minimum doc_id in each :func:`near_duplicate_groups` group.

    Rows that share a doc_id, including null, are distinguished by fingerprint. Ties within a group are
    broken deterministically by row content.
    """
    members = _label_duplicate_groups(docs, config, text_col)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = members.groupBy("doc_id").agg(
        F.max(is_canonical).alias("leads"), F.count("*").alias("rows")
    )
    duplicate_ids = stage(
        id_stats.filter("rows > 1 OR NOT leads"), repeated=count_if("leads")
    )

    def join_duplicate_ids(df: DataFrame, condition: Column, how: str) -> DataFrame:
        lookup_df = duplicate_ids.narrowed(
            lambda ids: ids.filter(condition).select(col("doc_id").alias("listed"))
        ).lookup
        return df.join(lookup_df, df["doc_id"].eqNullSafe(lookup_df["listed"]), how)

    unique_df = join_duplicate_ids(docs, lit(True), "left_anti")
    if not duplicate_ids.metrics["repeated"]:
        return unique_df
    canonical = join_duplicate_ids(
        members.filter(is_canonical), col("leads"), "left_semi"
    ).groupBy("label", "doc_id")
    canonical = stage(canonical.agg(F.min("fingerprint").alias("chosen")))
    candidates = join_duplicate_ids(docs, col("leads"), "left_semi").select(
        struct("*").alias("row"), col(text_col).alias("text")
    )
    matches_canonical = (col("fingerprint") == col("chosen")) & col(
        "row.doc_id"
    ).eqNullSafe(col("doc_id"))
    tied_df = with_fingerprints(candidates, config).join(
        canonical.lookup, matches_canonical, "left_semi"
    )
    return unique_df.union(
        top_k(
            tied_df, ["fingerprint"], [xxhash64(col("row").cast("string"))], 1
        ).select("row.*")
    )


def fingerprint_links(fingerprints: FrameLike, config: SimHashConfig) -> DataFrame:
    """Return (src, dst) edges between fingerprints that give the same connected components as all matching pairs."""
    fingerprints, bits = ensure_materialized(fingerprints), config.segment_bits
    points = fingerprints.frame.select(
        "fingerprint", _embed_fingerprint(col("fingerprint"), bits).alias("point")
    )

    def assign_cells(is_probe: bool) -> DataFrame:
        grid_dfs = (
            _replicate_to_cells(points, axes, bits, radius * is_probe).withColumn(
                "grid", lit(grid_id)
            )
            for grid_id, (axes, radius) in enumerate(config.grids(fingerprints.rows))
        )
        return reduce(DataFrame.union, grid_dfs).withColumn("visiting", lit(is_probe))

    build_df = assign_cells(is_probe=False)
    probe_df = assign_cells(is_probe=True)
    stats = compute_join_stats(build_df, probe_df, ["grid", "cell"])
    build_df, probe_df, salted_keys = salt_hot_keys(build_df, probe_df, stats)
    num_rows = stats.left_rows + stats.right_rows
    num_tasks = estimate_task_count(
        points,
        max(stats.terms / TASK_TERMS.of(points), num_rows / TASK_ROWS.of(points)),
    )
    # Tiles with colliding hashes are merged, which only adds candidate pairs.
    tiled_df = build_df.unionByName(probe_df).select(
        xxhash64(*salted_keys).alias("tile"), "visiting", "fingerprint", "point"
    )
    return map_batches(
        tiled_df.repartition(num_tasks, "tile").sortWithinPartitions(
            "tile", "visiting"
        ),
        LINK_COLUMNS,
        lambda batches: (
            _find_spanning_links(chunk, config.max_distance)
            for chunk in _rebatch_by_tile(batches)
        ),
    )


def _label_duplicate_groups(
    docs: DataFrame, config: SimHashConfig, text_col: str
) -> DataFrame:
    """Return :func:`near_duplicate_groups` rows with a ``label`` identifying each group, even if its doc_ids are null."""
    hashed_df = stage(
        with_fingerprints(
            docs.select("doc_id", col(text_col).alias("text")), config
        ).drop("text")
    ).frame
    by_fingerprint = hashed_df.groupBy("fingerprint")
    fingerprints = stage(
        by_fingerprint.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    )
    labels = label_components(fingerprint_links(fingerprints, config))
    labels = labels.narrowed(lambda df: df.toDF("fingerprint", "label"))

    # Most documents have no duplicates and can be left out of the lookup table that is joined back.
    duplicates = fingerprints.frame.join(labels.lookup, "fingerprint", "left").filter(
        "label IS NOT NULL OR copies > 1"
    )
    duplicates = stage(
        duplicates.select(
            "fingerprint", "first", coalesce("label", "fingerprint").alias("label")
        )
    )
    min_ids = stage(
        duplicates.frame.groupBy("label").agg(F.min("first").alias("least"))
    )
    groups = duplicates.narrowed(
        lambda df: df.join(min_ids.lookup, "label").select(
            "fingerprint", "label", "least"
        )
    )
    joined_df = hashed_df.join(groups.lookup, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    return joined_df.select(
        "doc_id",
        "fingerprint",
        coalesce("least", "doc_id").alias("component_id"),
        "label",
    )


def _compute_fingerprints(texts: TextBatch, config: SimHashConfig) -> np.ndarray:
    words = texts.words()
    normalized = b" ".join(texts.joined.lower().split())
    starts = lengths_to_offsets(words.ends - words.starts + 1)
    word_idx = np.arange(len(words))
    text_end = words.bounds[words.owner + 1]
    is_shingle_start = (word_idx + config.shingle_words <= text_end) | (
        word_idx == words.bounds[words.owner]
    )
    ends = (
        starts[np.minimum(word_idx + config.shingle_words, text_end)[is_shingle_start]]
        - 1
    )

    digest, seed = xxhash.xxh64_intdigest, config.seed
    shingles = zip(memoryview(starts[:-1][is_shingle_start]), memoryview(ends))
    hashes = np.fromiter(
        (digest(normalized[start:end], seed) for start, end in shingles),
        "<u8",
        len(ends),
    )
    text_idx = words.owner[is_shingle_start]
    byte_histograms = (
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts))
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in byte_histograms]
    )
    majority = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    unary = lit([(1 << count) - 1 for count in range(segment_bits + 1)]).cast(
        "array<long>"
    )
    counts = {
        offset: bit_count(fingerprint.bitwiseAND(_bit_mask(offset, segment_bits)))
        for offset in range(0, 64, segment_bits)
    }
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (shiftleft(unary[count], offset) for offset, count in counts.items()),
    )


def _bit_mask(offset: int, bits: int) -> Column:
    mask = ((1 << bits) - 1) << offset
    return lit(mask - (mask >> 63 << 64)).cast("long")


def _replicate_to_cells(
    points: DataFrame, axes: range, bits: int, radius: int
) -> DataFrame:
    """Replicate each point to its own ``cell`` and half of those within ``radius``, so one of each pair probes the other.

    Paths to neighbouring cells traverse the axes in order and start with an increment. ``move`` encodes the
    last step: an increment and a decrement for each axis, followed by a no-op.
    """
    cell, move = col("cell"), col("move")
    origin_cell = col("point").bitwiseAND(_bit_mask(axes.start, axes.stop - axes.start))
    cells_df = points.withColumns({"cell": origin_cell, "move": lit(-1)})
    for step in range(radius):
        neighbours = []
        for offset in axes:
            coord = cell.bitwiseAND(_bit_mask(offset, bits))
            for next_coord in (
                shiftleft(coord, 1).bitwiseOR(_bit_mask(offset, 1)),
                shiftrightunsigned(coord, 1),
            ):
                move_id = len(neighbours)
                flipped_bit = next_coord.bitwiseAND(_bit_mask(offset, bits)).bitwiseXOR(
                    coord
                )
                in_order = (
                    (move == move_id) | (move < move_id - move_id % 2)
                    if step
                    else lit(move_id % 2 == 0)
                )
                neighbours.append(
                    when(in_order & (flipped_bit != 0), cell.bitwiseXOR(flipped_bit))
                )
        cells_df = cells_df.select(
            *points.columns, posexplode(array(*neighbours, cell)).alias("move", "cell")
        ).dropna()
    return cells_df.drop("move")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _CHUNK_ROWS:
            chunk = pa.concat_batches(buffered)
            tiles = chunk["tile"].to_numpy()
            if last_tile_start := int(tiles.searchsorted(tiles[-1])):
                yield chunk[:last_tile_start]
            buffered = [chunk[last_tile_start:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _find_spanning_links(chunk: pa.RecordBatch, max_distance: int) -> Columns:
    """Match each tile's probe rows to its build rows, by point and then by fingerprint, and return a spanning forest."""
    tiles, is_probe, fingerprints, points = (
        column.to_numpy(zero_copy_only=False) for column in chunk.columns
    )
    tile_idx = np.cumsum(np.append(False, tiles[1:] != tiles[:-1]))
    build_counts = np.bincount(tile_idx[~is_probe], minlength=tile_idx[-1] + 1)[
        tile_idx
    ]
    # Sort by descending build count so the probe rows whose tile has an n-th build row form a prefix.
    probe_rows = np.flatnonzero(is_probe & (build_counts > 0))
    probe_rows = probe_rows[np.argsort(-build_counts[probe_rows], kind="stable")]
    active_probe_counts = (
        len(probe_rows) - np.cumsum(np.bincount(build_counts[probe_rows]))[:-1]
    )
    build_starts = lengths_to_offsets(np.bincount(tile_idx))[tile_idx[probe_rows]]
    probe_points = points[probe_rows]

    node_ids, nodes = dictionary_encode(fingerprints)
    union_find = UnionFind(len(nodes))
    for offset, num_active in enumerate(active_probe_counts):
        build_rows = build_starts[:num_active] + offset
        candidates = np.flatnonzero(
            _hamming_distance(probe_points[:num_active], points[build_rows])
            <= max_distance
        )
        matches = candidates[
            _hamming_distance(
                fingerprints[probe_rows[candidates]],
                fingerprints[build_rows[candidates]],
            )
            <= max_distance
        ]
        union_find.link(node_ids[probe_rows[matches]], node_ids[build_rows[matches]])
    roots = union_find.roots()
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [nodes.take(non_roots), nodes.take(roots[non_roots])]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
