"""Materialization of intermediate results on shared storage, with statistics collected in the same pass.

A materialized result survives executor loss, can be read many times, and records its size, so that
broadcasts and task counts are based on observed statistics instead of optimizer estimates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from coplay import files
from coplay.limits import BROADCAST_BYTES

# Work is spread over all cores as long as each task gets at least this fraction of its capacity.
_MIN_TASK_LOAD = 1 / 128


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count, size in bytes and any additional requested metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES.of(self.frame)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small, else sort-merge so Spark can split skewed keys."""
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def narrowed(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> MaterializedFrame:
        """Apply a filter or projection, keeping the existing statistics as upper bounds."""
        return replace(self, frame=transform(self.frame))


FrameLike = DataFrame | MaterializedFrame


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint in the shared directory."""
    files.get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory.

    A checkpoint inherits the size estimate of its plan, which compounds across iterative self-joins
    until query planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    path = f"{files.create_scratch_dir(spark, 'step')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def by_size(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet if its inputs are large, otherwise as a checkpoint.

    Parquet uses far less storage and supports column pruning, but costs more to write and open.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return (
        scratch_table(frame)
        if input_bytes > BROADCAST_BYTES.of(frame)
        else checkpoint(frame)
    )


def stage(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> MaterializedFrame:
    """Eagerly materialize ``frame`` using ``keep`` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    row_bytes = sum(
        _estimate_bytes(frame[field.name], field.dataType) for field in frame.schema
    )
    materialized_df = keep(
        frame.observe(
            observation,
            count(lit(1)).alias("_rows"),
            F.sum(row_bytes).alias("_size"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = dict(observation.get)
    return MaterializedFrame(
        materialized_df, observed.pop("_rows"), observed.pop("_size") or 0, observed
    )


def ensure_materialized(
    data: FrameLike, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> MaterializedFrame:
    """Return ``data`` as a MaterializedFrame, materializing it only if needed."""
    return data if isinstance(data, MaterializedFrame) else stage(data, keep)


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(column[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            column,
            lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(element_bytes, lit(0)) + 16
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(column), lit(0)) + 12
    return lit(8)


def estimate_task_count(frame: DataFrame, workload: float) -> int:
    """Estimate the task count for ``workload``, given as a multiple of one task's capacity.

    Adaptive query execution sizes tasks by input bytes, which underestimates the work when the
    next step has a large fan-out.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return max(
        1, math.ceil(workload), min(parallelism, math.ceil(workload / _MIN_TASK_LOAD))
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
