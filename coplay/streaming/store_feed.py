"""Streaming sink that upserts recommendation batches into the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coplay.sinks.store import RecommendationStore
from coplay.streaming.consumer import MicroBatchConsumer


class RecommendationStoreSink(MicroBatchConsumer):
    """Upserts each batch into ``store`` and expires rows older than ``cutoff()``, evaluated per batch.

    The latest row per key is kept regardless of duplicates or arrival order, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, cutoff: Callable[[], int]):
        super().__init__(spark, folder)
        self.store = RecommendationStore(spark, f"{folder}/store")
        self.cutoff = cutoff

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add(batch_df, self.cutoff())

    def read(self) -> DataFrame:
        return self.store.read()
