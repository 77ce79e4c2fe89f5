"""Batch and streaming readers that validate a table against its declared schema before processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coplay import files
from coplay.limits import BATCH_BYTES
from coplay.sinks.ledger import KeyedLedger
from coplay.sinks.store import STORED_ROWS_SCHEMA, RecommendationStore
from coplay.sinks.tables import list_current_folders, read_stored_schema
from coplay.sources.schemas import validate_schema, conform_to_schema

CATALOG_PREFIX = "table:"


def open_table(
    spark: SparkSession, location: str, declared: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, a table written by this library, or a catalog (Hive) ``table:db.name``.

    Tables written by streaming jobs are read as their current snapshot. Partition columns use the
    types in ``declared``.
    """
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if ledger := KeyedLedger.at(spark, location):
        return ledger.read()
    if not (version_dirs := list_current_folders(spark, location)):
        return _read_parquet(spark, location, declared or StructType())
    schema = read_stored_schema(spark, version_dirs[-1])
    reader = spark.read.option("basePath", location)
    if schema == STORED_ROWS_SCHEMA:
        return RecommendationStore(spark, location).read()
    if schema is None:
        return reader.parquet(*version_dirs).drop("version")
    return reader.schema(schema).parquet(*version_dirs).select(*schema.names)


def read_table(spark: SparkSession, location: str, declared: StructType) -> DataFrame:
    """Read the declared columns from ``location``. Raises SchemaError if one is missing or has the wrong type.

    The stored schema is validated explicitly, because passing a schema to the reader would silently
    fill missing columns with nulls.
    """
    return conform_to_schema(open_table(spark, location, declared), declared)


def read_stream(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read the Parquet files that arrive at ``path`` as a stream. The directory may initially be empty."""
    is_file = files.is_file(spark, path)
    schema = declared
    if is_file or files.has_match(spark, f"{path}/[^_.]*"):
        schema = validate_schema(_read_parquet(spark, path, declared).schema, declared)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BATCH_BYTES.in_session(spark)
    )
    # The streaming file source rejects a single file path but accepts a glob that matches only that file.
    return conform_to_schema(
        reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file else path), declared
    )


def _read_parquet(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet files using the declared types for partition columns.

    Spark would otherwise infer ymd=2018-12-05 as a date and ymd=20181205 as a number.
    """
    inferred_df = spark.read.parquet(path)
    partition_cols = set(files.get_partition_columns(inferred_df)) & set(declared.names)
    schema = StructType(
        [
            declared[field.name] if field.name in partition_cols else field
            for field in inferred_df.schema
        ]
    )
    return (
        inferred_df
        if schema == inferred_df.schema
        else spark.read.schema(schema).parquet(path)
    )
