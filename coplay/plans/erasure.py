"""Erase user data from the stored log, ratings and recommendations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct, lit

from coplay.sinks.search_index import DELETE, BulkFiles, build_bulk_requests
from coplay.sinks.tables import (
    SnapshotTable,
    list_current_folders,
    save,
    list_superseded_folders,
)
from coplay.sources.play_log import arrived_before
from coplay.sources.schemas import BIGINT, RECOMMENDATIONS, STRING, build_schema
from coplay.sources.tables import open_table
from coplay.staging import MaterializedFrame, run_concurrently, stage


@dataclass(frozen=True)
class ErasureResult:
    # Per table_name: rows_removed, rows_kept, users_removed and users_kept.
    account: DataFrame
    # Superseded table versions, which may still contain the users' data until housekeeping deletes them.
    leftovers: list[str]


def find_inactive_users(log: DataFrame, since: datetime) -> DataFrame:
    """Return the userid of every device whose log rows all arrived before ``since``."""
    by_device = log.filter(col("onlyid").isNotNull()).groupBy(
        col("onlyid").alias("userid")
    )
    return (
        by_device.agg(bool_and(arrived_before(since)).alias("silent"))
        .filter("silent")
        .select("userid")
    )


def erase_users(
    users: DataFrame, inputs: Mapping[str, DataFrame], folder: str
) -> ErasureResult:
    """Delete all rows for the ``userid`` values in ``users`` from the named tables under ``folder``.

    A table that doesn't exist yet is created from its input without those rows, so no version of it ever
    contains them. Search index delete requests for the removed keys are written before any table is
    modified, so an interrupted run is safe to retry. The retry reports as removed only the rows
    that were still present.
    """
    spark = users.sparkSession
    erased_users = stage(users.select("userid").dropna().distinct())
    paths = {name: f"{folder}/{name}" for name in inputs}
    existing_tables = {
        name: open_table(spark, path)
        for name, path in paths.items()
        if list_current_folders(spark, path)
    }
    tables = {**inputs, **existing_tables}
    _write_delete_requests(
        [df for df in tables.values() if "recommid" in df.columns],
        erased_users,
        f"{folder}/erased_keys",
    )

    def erase_from_table(name: str) -> tuple:
        df, user_column = tables[name], (
            "onlyid" if "onlyid" in tables[name].columns else "userid"
        )
        removed_df, retained_df = (
            df.join(erased_users.lookup.toDF(user_column), user_column, how)
            for how in ("left_semi", "left_anti")
        )
        count_exprs = count("*"), count_distinct(user_column)
        rows_removed, users_removed = removed_df.agg(*count_exprs).first()
        if rows_removed or name not in existing_tables:
            df = save(retained_df.select(*df.columns), paths[name])
        rows_kept, users_kept = df.agg(*count_exprs).first()
        return name, rows_removed, rows_kept, users_removed, users_kept

    summary_schema = "table_name string, rows_removed long, rows_kept long, users_removed long, users_kept long"
    summary_df = spark.createDataFrame(
        run_concurrently(spark, *(partial(erase_from_table, name) for name in tables)),
        summary_schema,
    )
    return ErasureResult(
        summary_df,
        [
            old_folder
            for path in paths.values()
            for old_folder in list_superseded_folders(spark, path)
        ],
    )


def _write_delete_requests(
    keyed_dfs: list[DataFrame], erased_users: MaterializedFrame, folder: str
) -> None:
    """Merge keys used only by erased users with those from earlier erasures, and write delete requests for all of them."""
    keys_table = SnapshotTable(
        erased_users.frame.sparkSession,
        f"{folder}/keys",
        build_schema(recommid=STRING, ts=BIGINT),
    )
    erased_flags_df = erased_users.lookup.withColumn("erased", lit(True))
    flagged_dfs = (
        df.join(erased_flags_df, "userid", "left").select("recommid", "ts", "erased")
        for df in keyed_dfs
    )
    combined_df = reduce(
        DataFrame.union, flagged_dfs, keys_table.read().withColumn("erased", lit(True))
    )
    key_status_df = combined_df.groupBy("recommid").agg(
        F.max("ts").alias("ts"), (count("erased") == count("*")).alias("gone")
    )
    deletes = (
        keys_table.replace(key_status_df.filter("gone"))
        .to(RECOMMENDATIONS)
        .withColumn("action", lit(DELETE))
    )
    BulkFiles(f"{folder}/bulk").deliver(
        build_bulk_requests(deletes).filter(col("reason").isNull())
    )
