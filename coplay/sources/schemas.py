"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# DAILY_USAGE has the log columns that runs require; PLAY_LOG is the full log, including the upload timestamp.
DAILY_USAGE = build_schema(
    onlyid=STRING,
    packagename=STRING,
    playtime_sum=BIGINT,
    open_number=BIGINT,
    ymd=STRING,
)
PLAY_LOG = build_schema(DAILY_USAGE, uploaded_at=UTC_TIME)
USER_GAME = build_schema(userid=STRING, itemid=STRING)
PREFERENCES = build_schema(USER_GAME, pref=DOUBLE)
USER_RATINGS = build_schema(PREFERENCES, rated_at=UTC_TIME)
RATING_LINES = build_schema(line_id=BIGINT, line_text=STRING)
SIMILARITIES = build_schema(itemid1=STRING, itemid2=STRING, similarity=DOUBLE)
RECOMMENDATIONS = build_schema(build_schema(recommid=STRING), PREFERENCES, ts=BIGINT)
ORDERS = build_schema(o_orderkey=BIGINT, o_custkey=BIGINT)
ORDER_LINES = build_schema(l_orderkey=BIGINT, l_partkey=BIGINT)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def validate_schema(actual: StructType, declared: StructType) -> StructType:
    """Validate ``actual`` and return the declared columns with their actual types.

    Timestamps are accepted with or without a time zone.
    """
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in declared:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType and (actual_type, field.dataType) != (
            TimestampType(),
            UTC_TIME,
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return build_schema(**{name: actual_types[name] for name in declared.names})


def conform_to_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Select the declared columns and normalize timestamps to UTC. Raises SchemaError on a mismatch."""

    def normalize_column(field: StructField):
        if field.dataType == TimestampType():
            return expr(
                f"timestampadd(MICROSECOND, unix_micros({field.name}), TIMESTAMP_NTZ'1970-01-01')"
            )
        return field.name

    return df.select(*map(normalize_column, validate_schema(df.schema, declared))).toDF(
        *declared.names
    )
