"""Versioned output tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes a table before it writes the new one. Here every write goes to a new
``version=N`` folder and ends by creating a commit marker; readers use the highest committed
version. Nothing is deleted, so readers of older versions are unaffected. Concurrent writers to the
same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from coplay import files

# Tables consist mostly of long ids, which zstd compresses much better than Spark's default codec.
PARQUET_CODEC = "zstd"

_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_FILE = "_SCHEMA"

# A compacted partition key=LAST-folded-FIRST supersedes partitions FIRST to LAST, or all up to LAST without FIRST.
COMPACTED_SUFFIX = "-folded"
_COMPACTED_NAME_PATTERN = re.compile(rf"(\w+=)\d+{COMPACTED_SUFFIX}-?(\d*)")


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"
    # Partition columns that aren't in the schema only affect the folder layout and aren't read back.
    partition_by: Sequence[str] = ()

    def _load(self, versions: Sequence[str]) -> DataFrame:
        if not versions:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        return reader.load(list(versions)).select(*self.schema.names)


class SnapshotTable(_Table):
    """A table that is fully replaced on every write."""

    def versions(self) -> list[str]:
        """Return the folders of all committed versions, with the current version last."""
        return _list_committed_versions(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table was never written."""
        return self._load(self.versions()[-1:])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Commit ``rows``, which may derive from this table, as a new version and return the stored rows."""
        existing_versions = files.glob(self.spark, f"{self.path}/version=*")
        version_number = (
            int(existing_versions[-1].rpartition("=")[2]) + 1
            if existing_versions
            else 1
        )
        version_path = f"{self.path}/version={version_number:09d}"
        columns = dict.fromkeys([*self.schema.names, *self.partition_by])
        options = {"compression": PARQUET_CODEC} if self.format == "parquet" else {}
        rows.select(*columns).write.format(self.format).partitionBy(
            *self.partition_by
        ).save(version_path, **options)
        files.create_file(
            self.spark, f"{version_path}/{_SCHEMA_FILE}", self.schema.json()
        )
        files.create_file(self.spark, f"{version_path}/{_COMMIT_MARKER}")
        return self._load([version_path])

    def publish_as(self, name: str) -> None:
        """Atomically point the catalog table ``name`` at the current version, without deleting any data."""
        location = self.versions()[-1].replace("\\", "\\\\").replace("'", "\\'")
        definition = (
            f"({self.schema.toDDL()}) USING {self.format} LOCATION '{location}'"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition}", {"name": name}
        )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'", {"name": name}
        )


class PartitionedTable(_Table):
    """A table of ``key=value`` partitions, such as days or loads, each of which is replaced independently."""

    def part(self, name: str) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            f"{self.path}/{name}",
            self.schema,
            self.format,
            self.partition_by,
        )

    def parts(self) -> dict[str, str]:
        """Map each committed partition, in name order, to the folder of its current version."""
        return _get_current_versions(
            _list_committed_versions(self.spark, f"{self.path}/*")
        )

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named partitions, or all partitions by default."""
        partitions = self.parts()
        return self._load(
            [partitions[name] for name in (partitions if names is None else names)]
        )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``rows``, using the DataFrame's own schema."""
    return SnapshotTable(rows.sparkSession, path, rows.schema).replace(rows)


def list_current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the table's current version folders, or an empty list if ``path`` is not a versioned table."""
    return list(_get_current_versions(_list_all_versions(spark, path)).values())


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the superseded version folders, which can be deleted once their readers have finished."""
    versions = _list_all_versions(spark, path)
    return sorted(set(versions) - set(_get_current_versions(versions).values()))


def read_stored_schema(spark: SparkSession, version_path: str) -> StructType | None:
    """Read the schema a version was written with. The data files alone may differ, as they omit partition columns."""
    schema_json = files.read_file(spark, f"{version_path}/{_SCHEMA_FILE}")
    return StructType.fromJson(json.loads(schema_json)) if schema_json else None


def _list_committed_versions(spark: SparkSession, pattern: str) -> list[str]:
    return [
        marker.removesuffix(f"/{_COMMIT_MARKER}")
        for marker in files.glob(spark, f"{pattern}/version=*/{_COMMIT_MARKER}")
    ]


def _list_all_versions(spark: SparkSession, path: str) -> list[str]:
    return _list_committed_versions(spark, path) or _list_committed_versions(
        spark, f"{path}/*=*"
    )


def _get_current_versions(versions: Sequence[str]) -> dict[str, str]:
    latest = {version.split("/")[-2]: version for version in versions}
    current: dict[str, str] = {}
    for name in sorted(latest):
        if compacted_match := _COMPACTED_NAME_PATTERN.fullmatch(name):
            current = {
                partition: version
                for partition, version in current.items()
                if partition < "".join(compacted_match.groups())
            }
        current[name] = latest[name]
    return current
