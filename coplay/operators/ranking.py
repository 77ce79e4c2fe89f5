"""Skew-aware ranking, row numbering and aggregation that avoid sending an oversized group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from coplay.limits import TASK_ROWS
from coplay.staging import MaterializedFrame, stage

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def top_k(frame: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle (up to its windowGroupLimitThreshold,
    1000 by default), so even a hot key shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", rank).filter(col("place") <= k)


def rank_all(frame: DataFrame, order: Order) -> MaterializedFrame:
    """Add a global row number, ``place``, using a range-partitioned sort."""
    ordered = stage(
        frame.orderBy(*order).withColumn("place", monotonically_increasing_id())
    )
    partition_id = shiftright("place", _ROW_BITS)
    row_index = col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    # Only one count per partition is collected to the driver.
    partition_counts = dict(ordered.frame.groupBy(partition_id).count().collect())
    partition_sizes = (
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    )
    offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in accumulate(partition_sizes, initial=1))})"
    )
    return ordered.narrowed(
        lambda df: df.withColumn("place", offsets[partition_id] + row_index)
    )


def top_fraction(
    frame: DataFrame,
    keys: Sequence[str],
    order: Order,
    fraction: float,
    largest_group: int,
) -> DataFrame:
    """Return the top ``floor(n * fraction)`` of each group's ``n`` rows, with their 1-based rank in ``place``.

    ``largest_group`` is an upper bound on ``n``. Groups that may exceed the per-task row limit are
    ranked with a range-partitioned sort instead of a window.
    """
    if largest_group <= TASK_ROWS.of(frame):
        rank_window = Window.partitionBy(*keys).orderBy(*order)
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = frame.withColumns(
            {
                "place": row_number().over(rank_window),
                "members": count("*").over(unbounded_window),
            }
        )
    else:
        ordered = rank_all(frame, [*keys, *order]).frame
        group_stats = stage(
            ordered.groupBy(*keys).agg(
                F.min("place").alias("start"), count("*").alias("members")
            )
        )
        ranked = ordered.join(group_stats.lookup, list(keys)).withColumn(
            "place", col("place") - col("start") + 1
        )
    return ranked.filter(col("place") <= floor(col("members") * fraction)).select(
        *frame.columns, "place"
    )


def with_group_aggregates(
    frame: DataFrame, key: str, largest_group: int, **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates to each row; ``largest_group`` is an upper bound on group size.

    Groups that may exceed the per-task row limit are aggregated and joined back, which reads ``frame`` twice.
    """
    if largest_group <= TASK_ROWS.of(frame):
        return frame.withColumns(
            {
                name: expr.over(Window.partitionBy(key))
                for name, expr in aggregates.items()
            }
        )
    group_stats = stage(
        frame.groupBy(key).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return frame.join(group_stats.lookup, key).select(*frame.columns, *aggregates)
