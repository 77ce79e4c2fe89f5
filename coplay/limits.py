"""Size thresholds at which operators switch execution plans. They affect speed and memory, never an exact result."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark session setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``."""
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of a broadcast table.
BROADCAST_BYTES = Limit("spark.coplay.broadcastBytes", 64 << 20)

# Target maximum rows per task. Groups that may exceed it are split across tasks.
TASK_ROWS = Limit("spark.coplay.taskRows", 2_000_000)

# Target maximum entries in a Python worker's memory at once. Each task processes its blocks sequentially.
BLOCK_ROWS = Limit("spark.coplay.blockRows", 250_000)

# Target maximum terms of a sparse matrix product per task.
TASK_TERMS = Limit("spark.coplay.taskTerms", 64_000_000)

# Maximum rows per join key that each side of a many-to-many join contributes to one tile.
TILE_SIDE = Limit("spark.coplay.tileSide", 2048)

# Minimum rows that justify a separate file. Smaller groups are combined by a shuffle before writing.
FILE_ROWS = Limit("spark.coplay.fileRows", 20_000)

# Maximum input file bytes per micro-batch, so that a backlog is processed in restartable increments.
BATCH_BYTES = Limit("spark.coplay.batchBytes", 1 << 40)

# Number of recent entries in a streaming job's ledger that triggers compaction into one, bounding the read cost.
COMPACTION_INTERVAL = Limit("spark.coplay.foldEvery", 16)

# Number of key bucket directories in a new ledger. A batch reads only the buckets that contain its keys.
STATE_BUCKETS = Limit("spark.coplay.stateBuckets", 16)

# Maximum iterations before a fit that hasn't converged raises an error.
MAX_ITERATIONS = Limit("spark.coplay.mostSteps", 500)


class ConvergenceError(RuntimeError):
    """Raised when an algorithm reaches ``MAX_ITERATIONS`` without converging."""

    def __init__(self, description: str):
        super().__init__(
            f"{description} did not converge; raise {MAX_ITERATIONS.key} or the tolerance"
        )


def until_converged(df: DataFrame, description: str) -> Iterator[int]:
    """Yield iteration numbers until the caller breaks. Raise ``ConvergenceError`` after ``MAX_ITERATIONS``."""
    yield from range(MAX_ITERATIONS.of(df))
    raise ConvergenceError(description)
