"""Recommendations sent by previous runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from coplay.functions.days import epoch_seconds, midnight, utc_day
from coplay.functions.numbers import is_finite


def drop_missing_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null userid or itemid."""
    return rows.filter(col("userid").isNotNull() & col("itemid").isNotNull())


def get_sent_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return sent recommendations as userid, itemid, run_day and pref, keeping duplicates. Supports streaming input."""
    return drop_missing_ids(recommendations).select(
        "userid", "itemid", utc_day(col("ts")).alias("run_day"), "pref"
    )


def get_scored_offers(recommendations: DataFrame) -> DataFrame:
    """Return the maximum finite pref per (userid, itemid, run_day)."""
    return (
        get_sent_recommendations(recommendations)
        .filter(is_finite("pref"))
        .groupBy("userid", "itemid", "run_day")
        .agg(F.max("pref").alias("pref"))
    )


def get_max_scores_before(recommendations: DataFrame, day: date) -> DataFrame:
    """Return the maximum finite pref per (userid, itemid) across runs before ``day``."""
    return (
        drop_missing_ids(recommendations)
        .filter(is_finite("pref") & (col("ts") < epoch_seconds(midnight(day))))
        .groupBy("userid", "itemid")
        .agg(F.max("pref").alias("pref"))
    )


def get_latest_scores(recommendations: DataFrame, cutoff: int) -> DataFrame:
    """Return the latest finite pref and its ts per (userid, itemid), ignoring rows older than ``cutoff``."""
    return (
        drop_missing_ids(recommendations)
        .filter(is_finite("pref") & (col("ts") >= cutoff))
        .groupBy("userid", "itemid")
        .agg(F.max(struct("ts", "pref")).alias("row"))
        .select("userid", "itemid", "row.*")
    )
