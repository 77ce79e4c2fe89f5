"""Helpers for applying NumPy and Arrow functions to DataFrame batches on executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The values of one or more columns, as NumPy arrays, Arrow arrays or lists of equal length.
Columns = Sequence

# Spark's default 10,000-row batch can be tens of megabytes for text columns, with several copies held off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    func: Callable[[pa.Array], Iterable[Columns]],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func``, which yields one or more chunks per ``input_col`` batch.

    Only ``input_col`` is serialized to Python. Other columns stay in the JVM, where they can still be pruned and filtered.
    """
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in func(batch):
                yield _to_record_batch(chunk, arrow_schema).to_struct_array()

    # Wrap the UDF in explode() so the optimizer does not duplicate the call in every filter on its output.
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, explode(array(compute_columns(input_col))))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return rows with the schema ``schema_ddl``."""
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(chunk, arrow_schema) for chunk in func(batches)
        ),
        spark_schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    schema_ddl: str,
    func: Callable[[pa.Table, pa.Table], Columns],
) -> DataFrame:
    """Cogroup both sides by ``key``, apply ``func`` to each cogroup and return rows with the schema ``schema_ddl``."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda lhs, rhs: pa.table(_to_record_batch(func(lhs, rhs), arrow_schema)),
        spark_schema,
    )
