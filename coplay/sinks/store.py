"""The keyed store that serves recommendations: one row per ``recommid``."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from coplay import files
from coplay.functions.days import epoch_seconds, midnight
from coplay.operators.ranking import top_k
from coplay.sinks.ledger import Ledger
from coplay.sinks.tables import SnapshotTable
from coplay.sources.schemas import (
    BOOLEAN,
    RECOMMENDATIONS,
    conform_to_schema,
    build_schema,
)
from coplay.staging import FrameLike, MaterializedFrame

logger = logging.getLogger(__name__)

RETENTION_DAYS = 30

# `sent` distinguishes rows written by a run from the initial load, so tie-breaking is independent of batch order.
STORED_ROWS_SCHEMA = build_schema(RECOMMENDATIONS, sent=BOOLEAN)


def retention_cutoff(run_day: date, days: int = RETENTION_DAYS) -> int:
    """Return the earliest ``ts`` retained on ``run_day``."""
    return epoch_seconds(midnight(run_day - timedelta(days)))


class RecommendationStore:
    """A base snapshot plus the small delta batches appended since it was written.

    Writes are idempotent and create the store if needed. All except :meth:`add` write a
    new snapshot atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = SnapshotTable(spark, path, STORED_ROWS_SCHEMA)

    def read(self) -> DataFrame:
        return self._rows().drop("sent")

    def load(self, snapshot: DataFrame) -> None:
        """Initialize the store from a snapshot with unique keys. Does nothing if the store already exists."""
        if not self.table.exists():
            self.table.replace(
                conform_to_schema(snapshot, RECOMMENDATIONS).withColumn(
                    "sent", lit(False)
                )
            )

    def upsert(self, rows: FrameLike, cutoff: int | None = None) -> None:
        """Upsert a run's rows, overwriting any with the same key, and drop rows older than ``cutoff``."""
        self._combine(rows, cutoff, overrule=True)

    def merge(self, rows: FrameLike, cutoff: int | None = None) -> None:
        """Keep the latest row for each key, ignoring stale updates, and drop rows older than ``cutoff``."""
        self._combine(rows, cutoff, overrule=False)

    def add(self, rows: DataFrame, cutoff: int) -> None:
        """Append ``rows`` as a delta without reading the snapshot. Readers see the same result as with :meth:`merge`.

        Once the deltas reach half the size of the snapshot, they are compacted into a new snapshot.
        """
        self.load(rows.limit(0))
        deltas = self._added()
        batch_id = deltas.next_batch()
        deltas.compact(batch_id, _get_latest_records)
        deltas.append(
            batch_id, _get_latest_records(_mark_sent(rows).filter(col("ts") >= cutoff))
        )
        if all(cutoff > previous_cutoff for previous_cutoff in self._cutoffs(deltas)):
            files.create_file(self.spark, f"{deltas.table.path}/_CUTOFF_{cutoff}")
        snapshot_size = files.size(self.spark, self.table.versions()[-1]) - files.size(
            self.spark, deltas.table.path
        )
        if 2 * deltas.size() >= snapshot_size:
            self.table.replace(self._rows())

    def expire(self, cutoff: int) -> int:
        """Drop rows older than ``cutoff`` and return the number dropped."""
        stored = self._rows()
        expired_count = stored.filter(col("ts") < cutoff).count()
        if expired_count:
            self.table.replace(stored.filter(col("ts") >= cutoff))
        logger.info("expired %d rows of %s", expired_count, self.table.path)
        return expired_count

    def _added(self) -> Ledger:
        # Deltas are stored inside the snapshot's folder, so the next snapshot supersedes both at once.
        return Ledger(
            self.spark, f"{self.table.versions()[-1]}/_added", STORED_ROWS_SCHEMA
        )

    def _cutoffs(self, deltas: Ledger) -> list[int]:
        return [
            int(path.rpartition("_")[2])
            for path in files.glob(self.spark, f"{deltas.table.path}/_CUTOFF_*")
        ]

    def _rows(self) -> DataFrame:
        rows = self.table.read()
        if self.table.exists() and (cutoffs := self._cutoffs(deltas := self._added())):
            return _get_latest_records(
                rows.union(deltas.read()).filter(col("ts") >= max(cutoffs))
            )
        return rows

    def _combine(self, rows: FrameLike, cutoff: int | None, overrule: bool) -> None:
        is_retained = lit(True) if cutoff is None else col("ts") >= cutoff
        merge_candidates = (
            self._rows().filter(is_retained).withColumn("overrules", lit(False))
        )
        unchanged = merge_candidates.limit(0)
        # If the batch is known to be small, merge only the matching keys and copy the rest without a shuffle.
        if isinstance(rows, MaterializedFrame) and rows.is_small:
            keys = rows.lookup.select("recommid")
            merge_candidates, unchanged = (
                merge_candidates.join(keys, "recommid", how)
                for how in ("left_semi", "left_anti")
            )
        incoming = _mark_sent(
            rows.frame if isinstance(rows, MaterializedFrame) else rows
        ).withColumn("overrules", lit(overrule))
        self.table.replace(
            _get_latest_records(
                merge_candidates.unionByName(incoming), desc("overrules")
            )
            .filter(is_retained)
            .union(unchanged)
        )


def _mark_sent(rows: DataFrame) -> DataFrame:
    return conform_to_schema(rows, RECOMMENDATIONS).withColumn("sent", lit(True))


def _get_latest_records(rows: DataFrame, *first: Column) -> DataFrame:
    order_by = [*first, desc("ts"), desc("sent"), desc("pref"), "userid", "itemid"]
    return top_k(rows, ["recommid"], order_by, 1).drop("place")
