"""An ingestion manifest that tracks loaded files, so that every input row is stored exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    struct,
    unix_micros,
    xxhash64,
)

from coplay.sinks.tables import PartitionedTable
from coplay.sources.schemas import BIGINT, INT, STRING, build_schema
from coplay.staging import MaterializedFrame, run_concurrently, stage

# File stamp (path, size and modification time), content checksum, copy number of that content, and owning load.
_CONTENT_OWNERS_SCHEMA = build_schema(
    stamp=STRING, content=STRING, copy=INT, held_by=STRING
)
# Adds the source location of the rows, which identifies them after the file has been appended to.
MANIFEST_SCHEMA = build_schema(
    _CONTENT_OWNERS_SCHEMA,
    file=STRING,
    modified=BIGINT,
    portion=BIGINT,
    last_row=BIGINT,
)


class IngestionManifest:
    """Tracks ingested files by both file metadata and content checksum.

    The metadata avoids reading a file twice. The checksum distinguishes new data at an existing path,
    which is ingested, from old data that was copied or rewritten, which is skipped. If rows were
    appended to a Parquet file, only those are ingested. Rows that aren't read directly from files are
    treated as a single file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, MANIFEST_SCHEMA)

    def take_in(
        self,
        rows: DataFrame,
        write_fn: Callable[[str, DataFrame], None],
        name: str | None = None,
        portion: Column | None = None,
    ) -> list[str]:
        """Call ``write_fn`` with a load name and the new rows; return the loads that contain any of ``rows``.

        ``write_fn`` must overwrite any earlier attempt with the same name. The manifest is written last,
        so an interrupted load is retried in full. A file's rows are tracked separately for each value of
        ``portion``. If ``name`` is given, all rows are written under it and the manifest is not updated.
        """
        if name is not None:
            write_fn(name, rows)
            return [name]
        load_count = len(self.table.parts())
        load_name = f"{load_count + 1:09d}"
        rows_with_metadata = _with_file_metadata(
            rows, lit(0) if portion is None else portion
        )
        if load_count:
            portions = self._store_new(
                rows_with_metadata,
                lambda new_rows: write_fn(load_name, new_rows.select(*rows.columns)),
            )
        else:
            digests = _with_copy_number(
                _aggregate_digests(rows_with_metadata).withColumn(
                    "held_by", lit(None).cast("string")
                )
            )
            portions, _ = run_concurrently(
                rows.sparkSession,
                lambda: stage(digests).frame,
                lambda: write_fn(load_name, rows),
            )
        portions = portions.fillna({"held_by": load_name})
        self.table.part(f"load={load_name}").replace(
            portions.filter(col("portion").isNotNull())
        )
        return (
            sorted(
                owner for (owner,) in portions.select("held_by").distinct().collect()
            )
            if load_count
            else [load_name]
        )

    def _store_new(
        self, rows_with_metadata: DataFrame, write_fn: Callable[[DataFrame], None]
    ) -> DataFrame:
        """Write the new rows and return the input's portions with their owning load in ``held_by`` (null if new)."""
        manifest = self.table.read()
        input_files = stage(
            rows_with_metadata.select("stamp", "file", "modified").distinct()
        )
        unread_files = stage(
            input_files.frame.join(manifest, "stamp", "left_anti"),
            since=F.min("modified"),
        )
        # Filtering on modification time lets Spark skip older files without opening them.
        unread_rows = rows_with_metadata.filter(
            col("modified") >= lit(unread_files.metrics["since"])
        )
        unread_rows = unread_rows.join(unread_files.lookup, "stamp", "left_semi")

        ingested = manifest.join(input_files.lookup, "stamp", "left_semi").select(
            "stamp", "content", "held_by"
        )
        numbered = _with_copy_number(
            ingested.unionByName(
                _aggregate_digests(unread_rows), allowMissingColumns=True
            )
        )
        owners = manifest.groupBy("content", "copy").agg(
            F.min("held_by").alias("holder")
        )
        with_owners = numbered.join(owners, ["content", "copy"], "left")
        is_new = col("held_by").isNull()
        portions = stage(
            with_owners.withColumn("held_by", coalesce("held_by", "holder")),
            new=count_if(is_new),
        )
        if not portions.metrics["new"]:
            return portions.frame

        candidate_rows = unread_rows.join(
            portions.lookup.filter(is_new), ["stamp", "portion"], "left_semi"
        )
        appended_files = _find_appended_files(
            candidate_rows, manifest.join(unread_files.lookup, "file", "left_semi")
        )
        is_new_row = col("before").isNull() | (
            col("row_index") > col("before.last_row")
        )
        write_fn(
            candidate_rows.join(
                appended_files.lookup, ["stamp", "portion"], "left"
            ).filter(is_new_row)
        )
        # An appended file's earlier rows stay in their original loads, so copy their manifest entries to the new stamp.
        stamp_mapping = appended_files.lookup.select(
            "before.stamp", "portion", col("stamp").alias("heir")
        )
        inherited = manifest.join(stamp_mapping, ["stamp", "portion"]).withColumn(
            "stamp", col("heir")
        )
        return portions.frame.unionByName(
            inherited.select(*_CONTENT_OWNERS_SCHEMA.names, "portion"),
            allowMissingColumns=True,
        )


def _find_appended_files(
    candidate_rows: DataFrame, manifest: DataFrame
) -> MaterializedFrame:
    """Return the stamps and portions whose leading rows match the file's latest manifest entry, given as ``before``."""
    latest_entry = F.max(struct("modified", "last_row", "stamp", "content")).alias(
        "before"
    )
    prefixes = candidate_rows.join(
        stage(manifest.groupBy("file", "portion").agg(latest_entry)).lookup,
        ["file", "portion"],
    )
    prefixes = prefixes.filter(col("row_index") <= col("before.last_row")).groupBy(
        "stamp", "portion", "before"
    )
    return stage(
        prefixes.agg(_content_checksum())
        .filter(col("content") == col("before.content"))
        .drop("content")
    )


def _with_file_metadata(rows: DataFrame, portion: Column) -> DataFrame:
    try:
        metadata = rows.metadataColumn("_metadata")
        path, modified = metadata["file_path"], unix_micros(
            metadata["file_modification_time"]
        )
        stamp = concat_ws(" ", path, metadata["file_size"], modified)
        row_index = (
            metadata["row_index"]
            if "row_index" in rows.select(metadata).schema[0].dataType.names
            else lit(None)
        )
    except AnalysisException:
        stamp = path = lit(uuid.uuid4().hex)
        modified, row_index = lit(0), lit(None)
    metadata_columns = {
        "stamp": stamp,
        "file": path,
        "modified": modified.cast("long"),
        "row_index": row_index.cast("long"),
    }
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    digest = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast("decimal(20)")
    return rows.withColumns(
        {**metadata_columns, "portion": xxhash64(portion), "digest": digest}
    )


def _aggregate_digests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("stamp", "file", "modified", "portion").agg(
        _content_checksum(), F.max("row_index").alias("last_row")
    )


def _content_checksum() -> Column:
    return concat_ws(" ", count("*"), F.sum("digest")).alias("content")


def _with_copy_number(portions: DataFrame) -> DataFrame:
    """Add a ``copy`` number so that identical files in the same input are ingested separately."""
    content_window = Window.partitionBy("content").orderBy(
        asc_nulls_last("held_by"), "stamp"
    )
    return portions.withColumn("copy", row_number().over(content_window))
