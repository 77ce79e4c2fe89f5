"""Many-to-many joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from coplay.limits import TASK_ROWS, TILE_SIDE
from coplay.staging import MaterializedFrame, checkpoint, stage, estimate_task_count


@dataclass(frozen=True)
class JoinStats:
    """Cardinality and skew statistics for a join on the ``on`` columns."""

    on: Sequence[str]
    keys: int
    left_rows: int
    right_rows: int
    # Output row count of the plain inner join.
    terms: float
    # Join keys too large for one tile, with their left_rows and right_rows.
    hot_keys: MaterializedFrame

    def mirrored(self) -> JoinStats:
        """Return the statistics with the left and right sides swapped."""
        swapped = {"left_rows": col("right_rows"), "right_rows": col("left_rows")}
        hot_keys = self.hot_keys.narrowed(lambda keys: keys.withColumns(swapped))
        return replace(
            self,
            left_rows=self.right_rows,
            right_rows=self.left_rows,
            hot_keys=hot_keys,
        )


def compute_join_stats(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> JoinStats:
    """Count rows per join key on both sides. Only the hot keys are materialized."""
    if left is right:
        combined = left.select(
            *on, lit(1).alias("left_rows"), lit(1).alias("right_rows")
        )
    else:
        combined = left.select(
            *on, lit(1).alias("left_rows"), lit(0).alias("right_rows")
        )
        combined = combined.union(right.select(*on, lit(0), lit(1)))
    key_counts = combined.groupBy(*on).agg(
        F.sum("left_rows").alias("left_rows"), F.sum("right_rows").alias("right_rows")
    )
    is_hot = greatest("left_rows", "right_rows") > TILE_SIDE.of(left)
    key_bytes = sum(octet_length(col(name).cast("string")) + 32 for name in on)
    staged = stage(
        key_counts,
        lambda keys: checkpoint(keys.filter(is_hot)),
        left_rows=F.sum("left_rows"),
        right_rows=F.sum("right_rows"),
        terms=F.sum(col("left_rows").cast("double") * col("right_rows")),
        hot_rows=count_if(is_hot),
        hot_size=F.sum(when(is_hot, key_bytes)),
    )
    totals = {name: value or 0 for name, value in staged.metrics.items()}
    hot_keys = MaterializedFrame(
        staged.frame, totals.pop("hot_rows"), totals.pop("hot_size"), {}
    )
    return JoinStats(tuple(on), staged.rows, hot_keys=hot_keys, **totals)


def salt_hot_keys(
    left: DataFrame, right: DataFrame, stats: JoinStats
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys and return both sides along with the new join keys.

    On each side, a hot key's rows are hashed into salt buckets and replicated for every bucket of the other
    side, so each pair of matching rows is joined in exactly one tile (a pair of left and right buckets).
    """
    on = list(stats.on)
    if not stats.hot_keys.rows:
        return left, right, on

    def count_buckets(side: str) -> Column:
        return greatest(ceil(col(f"{side}_rows") / TILE_SIDE.of(left)), lit(1))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(stats.hot_keys.lookup, on, "left").select(
            *df.columns,
            pmod(xxhash64(lit(side), *df.columns), count_buckets(side)).alias(
                f"{side}_part"
            ),
            explode(sequence(lit(0), count_buckets(other_side) - 1)).alias(
                f"{other_side}_part"
            ),
        )

    return (
        add_salt(left, "left", "right"),
        add_salt(right, "right", "left"),
        [*on, "left_part", "right_part"],
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with salting to spread the output evenly across tasks despite key skew. Reads both sides twice."""
    stats = compute_join_stats(left, right, on)
    num_partitions = estimate_task_count(
        left, (stats.terms + stats.left_rows + stats.right_rows) / TASK_ROWS.of(left)
    )
    left, right, join_keys = salt_hot_keys(left, right, stats)
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("shuffle_hash"), join_keys
    )
    return joined.drop("left_part", "right_part")
