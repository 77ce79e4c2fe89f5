"""JSON exports for the systems that serve recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.types import ArrayType

from coplay.operators.store_audit import CHANGES_SCHEMA, diff_snapshots
from coplay.sinks.tables import SnapshotTable
from coplay.sources.offers import get_latest_scores
from coplay.sources.schemas import BIGINT, DOUBLE, STRING, build_schema

USER_DOCUMENTS_SCHEMA = build_schema(
    userid=STRING, itemids=ArrayType(STRING), prefs=ArrayType(DOUBLE), last_ts=BIGINT
)


def build_user_documents(recommendations: DataFrame, cutoff: int) -> DataFrame:
    """Return one row per user with their unexpired games and scores, sorted by descending score.

    A game stored under several keys is deduplicated to its latest row. This happens before the lists
    are collected, so list length is bounded by the catalogue size.
    """
    entry = struct((-col("pref")).alias("order"), "itemid", "pref")
    return (
        get_latest_scores(recommendations, cutoff)
        .groupBy("userid")
        .agg(
            sort_array(collect_list(entry)).alias("list"), F.max("ts").alias("last_ts")
        )
        .select(
            "userid",
            col("list.itemid").alias("itemids"),
            col("list.pref").alias("prefs"),
            "last_ts",
        )
    )


def publish_user_documents(
    recommendations: DataFrame, cutoff: int, path: str
) -> DataFrame:
    """Replace the export at ``path`` with one JSON document per user, and return the stored rows."""
    return SnapshotTable(
        recommendations.sparkSession, path, USER_DOCUMENTS_SCHEMA, "json"
    ).replace(build_user_documents(recommendations, cutoff))


def publish_changes(old: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Write the diff between two store snapshots as JSON Lines, and return the stored rows."""
    return SnapshotTable(new.sparkSession, path, CHANGES_SCHEMA, "json").replace(
        diff_snapshots(old, new)
    )
