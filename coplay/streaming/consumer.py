"""Base class for foreachBatch streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class MicroBatchConsumer(ABC):
    """A job that applies each micro-batch to the tables under ``folder``.

    On restart, Spark replays the uncommitted batch with the same batch ID, so ``apply`` must be
    idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for the batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if it is None, running until caught up."""
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(availableNow=True)
            if interval is None
            else writer.trigger(processingTime=interval)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
