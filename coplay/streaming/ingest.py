"""Streaming ingestion of play log uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from coplay.plans.loads import REJECTED_LOG_SCHEMA
from coplay.sinks.ledger import DayLedger, Ledger
from coplay.sources.play_log import ACCEPTED, with_verdict
from coplay.sources.schemas import DAILY_USAGE, DATE, build_schema
from coplay.staging import run_concurrently
from coplay.streaming.consumer import MicroBatchConsumer

RECORDS = build_schema(DAILY_USAGE, play_day=DATE)

# Plays that match on these columns are duplicates, regardless of upload time or raw date format.
_DEDUP_KEYS = ("onlyid", "packagename", "playtime_sum", "open_number", "play_day")


class PlayLogIngest(MicroBatchConsumer):
    """Appends deduplicated plays to ``records``, partitioned by day, and invalid rows to ``quarantine``.

    A device may resend a row at any time. To avoid copying the full history into Spark's state store,
    each batch is deduplicated against the table itself, reading only the days present in the batch. The
    daily run can use the table as its input log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = DayLedger(spark, f"{folder}/records", RECORDS, "play_day", "ymd")
        self.quarantine = Ledger(spark, f"{folder}/quarantine", REJECTED_LOG_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_verdict(batch_df)
        is_accepted = col("verdict") == ACCEPTED

        def append_records() -> None:
            merged_df = self.records.merged_with(
                validated_df.filter(is_accepted).select(*_DEDUP_KEYS), batch_id
            )
            self.records.append_new(
                batch_id, merged_df.withColumn("ymd", col("play_day").cast("string"))
            )

        run_concurrently(
            self.spark,
            append_records,
            lambda: self.quarantine.append(batch_id, validated_df.filter(~is_accepted)),
        )

    def read(self) -> DataFrame:
        """Return the record count, distinct user count and total playtime per play_day."""
        return (
            self.records.read()
            .groupBy("play_day")
            .agg(
                count("*").alias("records"),
                count_distinct("onlyid").alias("users"),
                F.sum("playtime_sum").alias("playtime_total"),
            )
        )
