"""Sparse matrix multiplication, used for both similarity (games x users x games) and scoring.

A join followed by a sum would produce one row per term. Instead, Spark partitions both matrices into
blocks of bounded size, and each task pre-aggregates a block's terms before emitting them. There
are two partitioning strategies, chosen from the join statistics:

by output
    A block holds all entries for a subset of output rows and columns. Entries are replicated across
    blocks, but every cell is complete after one shuffle. This suits joins with few keys, such as scoring.
    If both sides are large, replication would grow with the product of their sizes. In that case each
    row or column group is materialized once, and each task of a cross join reads the two it needs.
by join key
    A block holds all entries for a subset of join keys, with hot keys salted into tiles. Nothing else is
    replicated, but merging the partial sums takes a second shuffle. They are packed as arrays per output
    row (the stripes of Lin and Dyer 2010), and long rows are split into shards that are merged one at a
    time. This suits similarity, which joins on a large number of users.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from coplay.limits import BLOCK_ROWS, TASK_ROWS, TASK_TERMS
from coplay.operators.blocks import (
    SparseProductSpec,
    finished_cells,
    merged_stripes,
    partial_stripes,
)
from coplay.operators.joins import JoinStats, salt_hot_keys
from coplay.sources.schemas import BIGINT, BOOLEAN, DOUBLE, build_schema
from coplay.staging import checkpoint, stage, estimate_task_count

# Measured: replicating one entry to another block costs about as much as a second shuffle of this many terms.
_TERMS_PER_COPY = 8

# Maximum shuffled copies per entry. Applies only once the copies exceed the capacity of one task per core.
_MAX_COPIES = 2

# An output row whose term count exceeds this fraction of a block is merged separately from other rows.
_LONG_ROW_THRESHOLD = 1 / 4


def multiply(
    left: DataFrame,
    right: DataFrame,
    load: JoinStats,
    spec: SparseProductSpec,
    small_blocks: bool = False,
) -> DataFrame:
    """Join both sides and sum per cell. Returns the spec's row and column keys, ``matches`` and its terms.

    Apart from the row, column and join keys, the inputs must contain only the numeric columns used by the terms,
    named differently on each side. Each row or column has at most one entry per join key, and nulls are not allowed.

    When partitioning by output, a block may be as large as a task to reduce replication. With ``small_blocks`` it is
    capped at ``BLOCK_ROWS``, falling back to partitioning by join key if that would replicate too many rows.
    """
    task_rows = TASK_ROWS.of(left)
    tasks = estimate_task_count(
        left,
        max(
            load.terms / TASK_TERMS.of(left),
            (load.left_rows + load.right_rows) / task_rows,
        ),
    )
    max_side_rows = max((_max_block_rows(left) if small_blocks else task_rows) // 2, 1)
    row_groups, column_groups = _choose_block_grid(load, tasks, max_side_rows)
    replicated_rows = _count_replicated_rows(load, row_groups, column_groups)
    # Partitioning by output colocates a row's entries, whose count is bounded only by the number of join keys.
    if (
        load.keys <= max_side_rows
        and replicated_rows <= task_rows // 2 + load.terms / _TERMS_PER_COPY
    ):
        # Smaller row groups save memory, and are cheap as long as they are larger than the column group replicated to each.
        group_rows = max(BLOCK_ROWS.of(left) / 2, load.right_rows / column_groups)
        row_groups = max(row_groups, math.ceil(load.left_rows / group_rows))
        return _by_result(left, right, load, spec, row_groups, column_groups)
    return _by_key(left, right, load, spec, tasks)


def _max_block_rows(frame: DataFrame) -> int:
    return min(BLOCK_ROWS.of(frame), TASK_ROWS.of(frame))


def _choose_block_grid(
    load: JoinStats, tasks: int, max_side_rows: int
) -> tuple[int, int]:
    """Return row and column group counts that fill ``tasks`` with minimal replication, within ``max_side_rows`` per group."""
    min_row_groups, min_column_groups = (
        max(math.ceil(rows / max_side_rows), 1)
        for rows in (load.left_rows, load.right_rows)
    )
    # A column group costs double: it replicates the left side and also passes its own top cells through the pre-filter.
    optimal_column_groups = math.isqrt(
        tasks * load.right_rows // max(2 * load.left_rows, 1)
    )
    column_groups = max(
        min_column_groups, min(optimal_column_groups, tasks // min_row_groups)
    )
    return max(min_row_groups, tasks // column_groups), column_groups


def _count_replicated_rows(load: JoinStats, row_groups: int, column_groups: int) -> int:
    return load.left_rows * (column_groups - 1) + load.right_rows * (row_groups - 1)


def _by_result(
    left: DataFrame,
    right: DataFrame,
    load: JoinStats,
    spec: SparseProductSpec,
    row_groups: int,
    column_groups: int,
) -> DataFrame:
    work = partial(finished_cells, spec, load.on)
    cell_schema = _cell_schema(left, right, spec)
    rows_per_wave = left.sparkSession.sparkContext.defaultParallelism * TASK_ROWS.of(
        left
    )
    if _count_replicated_rows(load, row_groups, column_groups) > max(
        _MAX_COPIES * (load.left_rows + load.right_rows), rows_per_wave
    ):
        packed_sides = _pack_blocks(left, spec.row, row_groups), _pack_blocks(
            right, spec.column, column_groups
        )
        return _apply_to_block_pairs(*packed_sides, work, cell_schema)
    num_blocks = row_groups * column_groups
    row_start_block = _bucket(spec.row, row_groups) * column_groups
    left_block_ids = sequence(row_start_block, row_start_block + (column_groups - 1))
    right_block_ids = sequence(
        _bucket(spec.column, column_groups), lit(num_blocks - 1), lit(column_groups)
    )
    return _apply_to_cogroups(
        left.withColumn("block", explode(left_block_ids)),
        right.withColumn("block", explode(right_block_ids)),
        work,
        cell_schema,
        num_blocks,
    )


def _by_key(
    left: DataFrame,
    right: DataFrame,
    load: JoinStats,
    spec: SparseProductSpec,
    tasks: int,
) -> DataFrame:
    row_keys = list(spec.row)
    cell_schema = _cell_schema(left, right, spec)
    block_rows = _max_block_rows(left)

    def estimate_block_count(num_entries: float, tasks: int) -> int:
        return tasks * max(math.ceil(num_entries / block_rows / tasks), 1)

    right_key_counts = stage(right.groupBy(*load.on).agg(count("*").alias("width")))
    row_lengths = (
        left.join(right_key_counts.lookup, list(load.on))
        .groupBy(*row_keys)
        .agg(F.sum("width").alias("length"))
    )
    long_rows = stage(
        row_lengths.where(col("length") > _LONG_ROW_THRESHOLD * block_rows),
        terms=zeroifnull(F.sum("length")),
    )
    shard_columns = {
        "shards": coalesce(ceil(col("length") / block_rows), lit(1)),
        "is_long": isnotnull("length"),
    }

    left, right, salted_keys = salt_hot_keys(left, right, load)
    block_id = _bucket(
        salted_keys, estimate_block_count(load.left_rows + load.right_rows, tasks)
    )
    stripe_fields = {
        field.name: (
            field.dataType if field.name in row_keys else ArrayType(field.dataType)
        )
        for field in cell_schema
    }
    stripe_fields.pop("tally", None)
    stripes = _apply_to_cogroups(
        left.join(long_rows.lookup, row_keys, "left")
        .withColumns(shard_columns | {"block": block_id})
        .drop("length"),
        right.withColumns({"column_hash": xxhash64(*spec.column), "block": block_id}),
        partial(
            partial_stripes, replace(spec, row=[*row_keys, "is_long"]), salted_keys
        ),
        build_schema(**stripe_fields, shard=BIGINT, is_long=BOOLEAN),
        tasks,
    )
    # Each task sorts its stripes by block, so account for their width as well to avoid spilling.
    num_values = load.terms * (len(spec.column) + len(spec.sums))
    tasks = max(tasks, math.ceil(2 * num_values / TASK_TERMS.of(left)))
    # Short rows share blocks. A few long-row shards would overflow one, so hash them across the remaining block IDs.
    num_shared_blocks = estimate_block_count(
        load.terms - long_rows.metrics["terms"], tasks
    )
    shard_block_id = num_shared_blocks + _bucket(
        [*row_keys, "shard"], (1 << 31) - num_shared_blocks
    )
    stripes = stripes.withColumn(
        "block",
        when(col("is_long"), shard_block_id).otherwise(
            _bucket(row_keys, num_shared_blocks)
        ),
    )
    return _apply_to_blocks(
        stripes.drop("is_long"), partial(merged_stripes, spec), cell_schema, tasks
    )


def _bucket(columns: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*columns), lit(buckets)).cast("int")


def _cell_schema(
    left: DataFrame, right: DataFrame, spec: SparseProductSpec
) -> StructType:
    return build_schema(
        **{name: left.schema[name].dataType for name in spec.row},
        **{name: right.schema[name].dataType for name in spec.column},
        matches=BIGINT,
        **dict.fromkeys(spec.terms, DOUBLE),
        **({} if spec.counted is None else {"tally": BIGINT}),
    )


def _pack_blocks(side: DataFrame, by: Sequence[str], num_groups: int) -> DataFrame:
    """Hash ``side`` into groups and checkpoint each as a single-row partition holding a serialized Arrow stream."""

    def serialize_block(block: pa.Table) -> Iterator[pa.Table]:
        entries = block.drop_columns("block")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, entries.schema) as writer:
            writer.write_table(entries)
        yield pa.table({"entries": [sink.getvalue().to_pybytes()]})

    bucketed_df = side.withColumn("block", _bucket(by, num_groups))
    return checkpoint(
        _apply_to_blocks(
            bucketed_df, serialize_block, build_schema(entries=BinaryType()), num_groups
        )
    )


def _apply_to_block_pairs(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Apply ``work`` to every pair of serialized left and right groups, with one pair per task."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in zip(*batch.columns)):
            for chunk in work(
                *(
                    pa.ipc.open_stream(payload.as_buffer()).read_all()
                    for payload in pair
                )
            ):
                yield from chunk.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    pairs = (
        left.toDF("left").hint("shuffle_replicate_nl").crossJoin(right.toDF("right"))
    )
    return pairs.mapInArrow(process_batches, schema)


def _apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    schema: StructType,
    tasks: int,
) -> DataFrame:
    """Cogroup by ``block`` and apply ``work``. Unlike Spark's cogroup, this can stream a block's result in chunks."""
    left_columns, right_columns = (
        [name for name in side.columns if name != "block"] for side in (left, right)
    )

    def process_block(block: pa.Table) -> Iterator[pa.Table]:
        is_left = pc.is_valid(block["is_left"])
        return work(
            block.select(left_columns).filter(is_left),
            block.select(right_columns).filter(pc.invert(is_left)),
        )

    combined_df = left.withColumn("is_left", lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    return _apply_to_blocks(combined_df, process_block, schema, tasks)


def _apply_to_blocks(
    rows: DataFrame,
    work: Callable[[pa.Table], Iterator[pa.Table]],
    schema: StructType,
    tasks: int,
) -> DataFrame:
    """Apply ``work`` to each ``block``. Blocks are assigned to partitions round-robin to avoid hash collisions."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in work(pa.Table.from_batches(batches)):
            yield from chunk.select(arrow_schema.names).cast(arrow_schema).to_batches()

    return (
        rows.repartitionById(tasks, "block")
        .groupBy("block")
        .applyInArrow(process_batches, schema)
    )
