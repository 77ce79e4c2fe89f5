"""Merge-on-read tables to which each streaming micro-batch appends only its changes.

A ledger's entries are deltas that must be merged to get its current state. The merge rule is stored
in the table metadata, so every reader sees the same result as the job that writes it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    lit,
    month,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from coplay import files
from coplay.limits import COMPACTION_INTERVAL, STATE_BUCKETS
from coplay.sinks.tables import COMPACTED_SUFFIX, PartitionedTable
from coplay.sources.schemas import BIGINT, INT, build_schema
from coplay.staging import MaterializedFrame, stage

_METADATA_FILE = "_LEDGER"

# Maximum number of keys to push down to the Parquet reader, which skips pages that contain none of them.
_MAX_PUSHDOWN_KEYS = 256


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same ``keys`` are merged. Every rule can be reapplied to its own output.

    ``sum`` and ``bit_or`` aggregate each non-key column, ``greatest`` keeps the maximum row ordered by
    the non-key columns, ``last_batch`` keeps the rows of the highest ``batch``, and ``all`` keeps every row.
    """

    rule: str
    keys: Sequence[str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy(*self.keys)
        value_columns = [name for name in rows.columns if name not in self.keys]
        if self.rule == "all":
            return rows
        if self.rule == "greatest":
            merged = grouped.agg(F.max(struct(*value_columns)).alias("row")).select(
                *self.keys, "row.*"
            )
        elif self.rule == "last_batch":
            # Use a join rather than a window so that Spark can split skewed keys.
            latest_batches = grouped.agg(F.max("batch").alias("batch"))
            merged = rows.join(
                latest_batches.hint("merge"), latest_batches.columns, "left_semi"
            )
        else:
            agg_fn = {"sum": F.sum, "bit_or": bit_or}[self.rule]
            merged = grouped.agg(*(agg_fn(name).alias(name) for name in value_columns))
        return merged.select(*rows.columns)


class Ledger:
    """An append-only table with one entry per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.table = PartitionedTable(spark, path, schema, partition_by=partition_by)

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the entry for ``batch_id``, replacing any earlier attempt, and return the stored rows."""
        return self.table.part(_entry_name(batch_id) + "-added").replace(rows)

    def read(
        self, before: int | None = None, only: MaterializedFrame | None = None
    ) -> DataFrame:
        """Read the ledger, optionally as it was ``before`` the running batch and filtered to the keys in ``only``."""
        rows = self.table.read(self._entries(before))
        return (
            rows
            if only is None
            else rows.join(only.lookup, only.frame.columns, "left_semi").select(
                *rows.columns
            )
        )

    def next_batch(self) -> int:
        return max(
            (_parse_batch_id(name) + 1 for name in self.table.parts()), default=0
        )

    def size(self) -> int:
        """Return the total size of the current entries in bytes."""
        return sum(
            files.size(self.table.spark, folder)
            for folder in self.table.parts().values()
        )

    def compact(self, before: int, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Compact recent entries with ``fold`` once enough entries precede batch ``before``.

        Compaction is size-tiered: leading entries larger than all later ones combined are skipped. A row
        is therefore rewritten only when its entry doubles, and small batches never rewrite a large history.
        """
        spark = self.table.spark
        entries = self._entries(before)
        names = list(entries)
        if (
            len(names) < max(COMPACTION_INTERVAL.in_session(spark), 2)
            or COMPACTED_SUFFIX in names[-1]
        ):
            return
        sizes = [files.size(spark, folder) for folder in entries.values()]
        start = 0
        while start < len(names) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        start_suffix = f"-{_parse_batch_id(names[start - 1]) + 1:012d}" if start else ""
        self.table.part(
            _entry_name(before - 1) + COMPACTED_SUFFIX + start_suffix
        ).replace(fold(self.table.read(names[start:])))

    def _entries(self, before: int | None) -> dict[str, str]:
        return {
            name: folder
            for name, folder in self.table.parts().items()
            if before is None or name < _entry_name(before)
        }


class DayLedger(Ledger):
    """A deduplicated ledger, partitioned by the ``day`` column so that a batch reads only the days it needs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        *extra_partition_columns: str,
    ):
        super().__init__(spark, path, schema, [day, *extra_partition_columns])
        self.day = day

    def merged_with(
        self, incoming: DataFrame, batch_id: int, days_around: int = 0
    ) -> DataFrame:
        """Union and deduplicate ``incoming`` with stored rows within ``days_around`` days, adding ``is_new``."""
        nearby_day = explode(
            sequence(date_sub(self.day, days_around), date_add(self.day, days_around))
        )
        days = stage(
            incoming.select(self.day).distinct().select(nearby_day.alias(self.day))
        )
        # This filter is always true, but dynamic partition pruning requires a filter on this side of the join.
        days = days.narrowed(lambda rows: rows.filter(month(self.day) > 0))
        existing = self.read(before=batch_id, only=days).select(*incoming.columns)
        # Unlike an anti-join, the aggregation collapses duplicates before the shuffle and treats nulls as equal.
        return (
            incoming.withColumn("is_new", lit(True))
            .union(existing.withColumn("is_new", lit(False)))
            .groupBy(*incoming.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )

    def append_new(self, batch_id: int, merged: DataFrame) -> None:
        """Write the new rows as the entry for ``batch_id``, with one file per small day and many per large day."""
        self.append(batch_id, merged.filter("is_new").hint("rebalance", self.day))


class KeyedLedger(Ledger):
    """A ledger whose entries are merged on read using the ``fold`` rule.

    Rows are partitioned into hash buckets by the rule's first key and sorted by that key, so a batch
    reads only the buckets and Parquet pages that contain its keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, fold: MergeRule
    ):
        super().__init__(spark, path, build_schema(schema, bucket=INT), ["bucket"])
        self.schema = schema
        self.fold = fold
        self.key = fold.keys[0]
        self.buckets = (_read_metadata(spark, path) or {}).get(
            "buckets", STATE_BUCKETS.in_session(spark)
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> KeyedLedger | None:
        """Open the ledger at ``path`` from its metadata, or return None if it doesn't exist."""
        metadata = _read_metadata(spark, path)
        return metadata and cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            MergeRule(**metadata["fold"]),
        )

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        spark, path = self.table.spark, self.table.path
        if not self.table.parts():
            metadata = {
                "schema": self.schema.jsonValue(),
                "fold": asdict(self.fold),
                "buckets": self.buckets,
            }
            files.create_file(
                spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata), replace=True
            )
        self.compact(
            batch_id, lambda entries: self._arranged(self.fold(entries.drop("bucket")))
        )
        return super().append(batch_id, self._arranged(rows)).drop("bucket")

    def read(
        self, before: int | None = None, only: MaterializedFrame | None = None
    ) -> DataFrame:
        rows = super().read(before, only)
        merged = self.fold(
            (rows if only is None else rows.filter(self._may_hold(only))).drop("bucket")
        )
        return (
            merged.filter(col("itemid").isNotNull()).drop("batch")
            if self.fold.rule == "last_batch"
            else merged
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.buckets)).cast("int")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        bucketed = rows.select(*self.schema.names, self._bucket().alias("bucket"))
        return bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self.key
        )

    def _may_hold(self, keys: MaterializedFrame) -> Column:
        if keys.rows > _MAX_PUSHDOWN_KEYS:
            return col("bucket").isin(
                keys.frame.agg(collect_set(self._bucket())).first()[0]
            )
        bucket_by_key = dict(keys.frame.select(self.key, self._bucket()).collect())
        return col("bucket").isin(*set(bucket_by_key.values())) & col(self.key).isin(
            *bucket_by_key
        )


class GroupLedger(KeyedLedger):
    """A ledger in which a batch replaces or deletes all rows for a key, such as a user's list."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        super().__init__(
            spark,
            path,
            build_schema(schema, batch=BIGINT),
            MergeRule("last_batch", [key]),
        )

    def replace(self, batch_id: int, keys: DataFrame, rows: DataFrame) -> None:
        """Replace the groups for ``keys`` with ``rows``, which must have a non-null itemid."""
        # A key-only row acts as a tombstone, superseding the old group even if there are no replacement rows.
        entry = rows.unionByName(keys, allowMissingColumns=True)
        self.append(batch_id, entry.withColumn("batch", lit(batch_id).cast("long")))


def _read_metadata(spark: SparkSession, path: str) -> dict | None:
    return json.loads(files.read_file(spark, f"{path}/{_METADATA_FILE}") or "null")


def _entry_name(batch_id: int) -> str:
    return f"entry={batch_id:012d}"


def _parse_batch_id(entry_name: str) -> int:
    return int(entry_name.partition("=")[2].partition("-")[0])
