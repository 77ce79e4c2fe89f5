"""Ingestion jobs that load raw input into clean tables and track every rejected row."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    spark_partition_id,
)

from coplay.functions.days import DayWindow
from coplay.limits import FILE_ROWS
from coplay.operators.preferences import OPENS_SQUARED, Usage, compute_preference_table
from coplay.sinks.receipts import IngestionManifest
from coplay.sinks.tables import PARQUET_CODEC, PartitionedTable, SnapshotTable
from coplay.sources import play_log, ratings
from coplay.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    PLAY_LOG,
    PREFERENCES,
    RATING_LINES,
    STRING,
    USER_RATINGS,
    conform_to_schema,
    build_schema,
)
from coplay.staging import MaterializedFrame, run_concurrently, stage

PREFERENCE_TABLE_SCHEMA = build_schema(
    onlyid=STRING,
    packagename=STRING,
    playtime_sum=BIGINT,
    open_number=BIGINT,
    playtime_sum_total=BIGINT,
    open_number_total=BIGINT,
    playtime_ratio=DOUBLE,
    open_ration=DOUBLE,
    ugld=DOUBLE,
)
ACCEPTED_LOG_SCHEMA = build_schema(PLAY_LOG, play_day=DATE)
REJECTED_LOG_SCHEMA = build_schema(ACCEPTED_LOG_SCHEMA, verdict=STRING)

# A task that writes more day partitions than this falls back to sorting its remaining rows, which may spill.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


def store_preferences(
    usage: Usage, path: str, scheme: str = OPENS_SQUARED, publish_as: str | None = None
) -> MaterializedFrame:
    """Overwrite the preference table at ``path``, and the catalog table ``publish_as`` if given; return the stored rows."""
    table = SnapshotTable(usage.frame.sparkSession, path, PREFERENCE_TABLE_SCHEMA)
    stored_prefs = stage(compute_preference_table(usage, scheme), table.replace)
    if publish_as is not None:
        table.publish_as(publish_as)
    return stored_prefs


def build_preference_table(
    log: DataFrame,
    path: str,
    first_day: date,
    scheme: str = OPENS_SQUARED,
    publish_as: str | None = None,
) -> DataFrame:
    """Rebuild the preference table from plays on or after ``first_day``, and return its rows."""
    return store_preferences(
        Usage.of(play_log.get_valid_plays(log, DayWindow(first_day))),
        path,
        scheme,
        publish_as,
    ).frame


def append_to_catalog(log: DataFrame, name: str) -> None:
    """Append raw log rows to the catalog table ``name``, which is partitioned by ymd and created if missing.

    The initial load contains the full history. To avoid a full shuffle, ``log`` is scanned up to three times, and rows
    are written by the task that reads them unless that would produce small files. Incremental loads contain only
    new rows, which are cheaper to shuffle by day than to rescan, so they scan ``log`` once.
    """
    spark = log.sparkSession
    log = conform_to_schema(log, PLAY_LOG)
    output_df = (
        log.hint("rebalance", "ymd")
        if spark.catalog.tableExists(name)
        else _repartition_small_groups(log)
    )
    with _concurrent_file_writers(spark):
        output_df.write.saveAsTable(
            name,
            format="parquet",
            mode="append",
            partitionBy="ymd",
            compression=PARQUET_CODEC,
        )


def _repartition_small_groups(log: DataFrame) -> DataFrame:
    """Return all rows, rebalancing by day only the groups with too few rows per task to fill a file.

    Rows are grouped by event day and arrival day, so late-arriving data is sized separately. The group depends only
    on a row's values, so each row takes exactly one of the two branches regardless of how the log is partitioned.
    """
    group_keys = ["ymd", "arrival_day"]
    df = log.withColumn("arrival_day", col("uploaded_at").cast("date"))
    counts_per_task = (
        df.select(*group_keys)
        .withColumn("task", spark_partition_id())
        .groupBy(*group_keys, "task")
        .count()
    )
    group_sizes = counts_per_task.groupBy(*group_keys).agg(
        avg("count").alias("file_rows")
    )
    large_groups = stage(
        group_sizes.filter(col("file_rows") >= FILE_ROWS.of(log)).select(*group_keys)
    )
    if not (large_groups.rows and large_groups.is_small):
        return log.hint("rebalance", "ymd")
    passthrough_df, small_groups_df = (
        df.join(large_groups.lookup, group_keys, how).select(*log.columns)
        for how in ("left_semi", "left_anti")
    )
    return passthrough_df.union(small_groups_df.hint("rebalance", "ymd"))


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to avoid a sort, unless the session already configures them."""
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def load_play_log(log: DataFrame, folder: str, name: str | None = None) -> DataFrame:
    """Write valid log rows to ``plays``, partitioned by day, and invalid rows to ``quarantine``; return row counts.

    Previously ingested files are skipped and earlier loads are retained, except that a load with a ``name``
    overwrites the load of the same name. For the loads containing the input, returns ``row_count`` and
    ``late_count`` (rows that arrived more than a day late) per play_day and verdict.
    """
    spark = log.sparkSession
    # Partitioning by ymd enables partition pruning for readers that use only the raw log columns.
    plays_table = PartitionedTable(
        spark, f"{folder}/plays", ACCEPTED_LOG_SCHEMA, partition_by=["play_day", "ymd"]
    )
    quarantine_table = PartitionedTable(
        spark, f"{folder}/quarantine", REJECTED_LOG_SCHEMA
    )

    def write_load(load: str, df: DataFrame) -> None:
        validated_df = play_log.with_verdict(df)
        is_accepted = col("verdict") == play_log.ACCEPTED
        run_concurrently(
            spark,
            # Rebalancing assigns a small day partition to one task and splits a large one across many.
            lambda: plays_table.part(_partition_name(load)).replace(
                validated_df.filter(is_accepted).hint("rebalance", "play_day")
            ),
            lambda: quarantine_table.part(_partition_name(load)).replace(
                validated_df.filter(~is_accepted)
            ),
        )

    loads = IngestionManifest(spark, f"{folder}/receipts").take_in(
        conform_to_schema(log, PLAY_LOG), write_load, name
    )
    accepted_df, rejected_df = (
        table.read(map(_partition_name, loads))
        for table in (plays_table, quarantine_table)
    )
    is_late = datediff(col("uploaded_at").cast("date"), "play_day") > 1
    return (
        accepted_df.withColumn("verdict", lit(play_log.ACCEPTED))
        .unionByName(rejected_df)
        .groupBy("play_day", "verdict")
        .agg(count("*").alias("row_count"), count_if(is_late).alias("late_count"))
    )


def import_rating_lines(
    lines: DataFrame, folder: str, name: str | None = None
) -> DataFrame:
    """Write well-formed lines to ``ratings`` as typed rows, and malformed lines to ``quarantine`` with their raw text.

    Repeated loads are handled as in :func:`load_play_log`. Returns every stored line_id from the loads containing
    the input, with its verdict and, for accepted lines, userid, itemid and pref.
    """
    spark = lines.sparkSession
    ratings_table = PartitionedTable(
        spark, f"{folder}/ratings", build_schema(PREFERENCES, line_id=BIGINT)
    )
    quarantine_table = PartitionedTable(
        spark, f"{folder}/quarantine", build_schema(RATING_LINES, verdict=STRING)
    )

    def write_load(load: str, df: DataFrame) -> None:
        parsed_df = stage(ratings.parse_rating_lines(df)).frame
        is_accepted = col("verdict") == ratings.ACCEPTED
        run_concurrently(
            spark,
            lambda: ratings_table.part(_partition_name(load)).replace(
                parsed_df.filter(is_accepted)
            ),
            lambda: quarantine_table.part(_partition_name(load)).replace(
                parsed_df.filter(~is_accepted)
            ),
        )

    loads = IngestionManifest(spark, f"{folder}/receipts").take_in(
        conform_to_schema(lines, RATING_LINES), write_load, name
    )
    accepted_df, rejected_df = (
        table.read(map(_partition_name, loads))
        for table in (ratings_table, quarantine_table)
    )
    accepted_df = accepted_df.select(
        "line_id", lit(ratings.ACCEPTED).alias("verdict"), *PREFERENCES.names
    )
    return accepted_df.unionByName(
        rejected_df.drop("line_text"), allowMissingColumns=True
    )


def conform_ratings(raw_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``ratings`` with the latest preference per user and game, and ``quarantine`` with the invalid rows."""
    spark, raw_df = raw_df.sparkSession, conform_to_schema(raw_df, USER_RATINGS)
    ratings_table = SnapshotTable(
        spark, f"{folder}/ratings", build_schema(PREFERENCES, versions=BIGINT)
    )
    quarantine_table = SnapshotTable(
        spark, f"{folder}/quarantine", build_schema(USER_RATINGS, reason=STRING)
    )
    invalid_df = raw_df.withColumn("reason", ratings.rejection_reason()).filter(
        col("reason").isNotNull()
    )
    conformed_df, _ = run_concurrently(
        spark,
        lambda: ratings_table.replace(ratings.get_latest_ratings(raw_df)),
        lambda: quarantine_table.replace(invalid_df),
    )
    return conformed_df


def _partition_name(load: str) -> str:
    return f"load={load}"
