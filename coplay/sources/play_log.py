"""Filtering and validation of the play log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from coplay.functions.days import ALL_DAYS, DayWindow, parse_day, time_literal
from coplay.sources.schemas import DAILY_USAGE, validate_schema

# Exclusive bounds on daily playtime in seconds, to filter out accidental launches and games left running.
PLAYTIME_LOWER_BOUND = 60
PLAYTIME_UPPER_BOUND = 3600

ACCEPTED = "accepted"


def _play_day_column() -> Column:
    # Use explode so the day is parsed once; Spark would inline a plain expression into every filter on it.
    return explode(array(parse_day(col("ymd"))))


def _format_compact_date(day: date) -> str:
    return day.isoformat().replace("-", "")


def get_valid_plays(log_df: DataFrame, window: DayWindow = ALL_DAYS) -> DataFrame:
    """Return valid plays within ``window`` as userid, itemid, playtime, opens, day and, if present, uploaded_at.

    Duplicates are kept. Supports streaming input. Raises SchemaError if a column is missing or has the wrong type.
    """
    validate_schema(log_df.schema, DAILY_USAGE)
    optional_cols = ["uploaded_at"] if "uploaded_at" in log_df.columns else []
    playtime = col("playtime_sum")
    ymd = col("ymd")
    predicate = col("onlyid").isNotNull() & col("packagename").isNotNull()
    predicate &= (playtime > PLAYTIME_LOWER_BOUND) & (playtime < PLAYTIME_UPPER_BOUND)
    # Filter on the raw ymd string to enable predicate pushdown and partition pruning. Within a year, all
    # yyyy-MM-dd values sort before all yyyyMMdd values, so each format needs its own range.
    if (first_day := window.first) is not None:
        predicate &= (
            (ymd >= first_day.isoformat()) & (ymd < f"{first_day.year:04d}-2")
        ) | (ymd >= _format_compact_date(first_day))
    if (last_day := window.last) is not None:
        predicate &= (ymd <= last_day.isoformat()) | (
            (ymd > f"{last_day.year:04d}0") & (ymd <= _format_compact_date(last_day))
        )
    return (
        log_df.filter(predicate)
        .select(
            col("onlyid").alias("userid"),
            col("packagename").alias("itemid"),
            playtime.alias("playtime"),
            col("open_number").alias("opens"),
            _play_day_column().alias("day"),
            *optional_cols,
        )
        .filter(window.contains())
    )


def get_played_games(log_df: DataFrame, window: DayWindow = ALL_DAYS) -> DataFrame:
    """Return the distinct (userid, itemid) pairs with a valid play in ``window``."""
    return get_valid_plays(log_df, window).select("userid", "itemid").distinct()


def arrived_before(cutoff: datetime) -> Column:
    """Return a predicate for rows uploaded before ``cutoff``, i.e. visible to a run starting at that time."""
    return col("uploaded_at") < time_literal(cutoff)


def with_verdict(log_df: DataFrame) -> DataFrame:
    """Add ``play_day`` and ``verdict`` (the first failed validation rule, or "accepted") to every row."""
    playtime = col("playtime_sum")
    verdict = (
        when(col("onlyid").isNull() | col("packagename").isNull(), "missing_id")
        .when(col("play_day").isNull(), "bad_day")
        .when(playtime.isNull(), "missing_playtime")
        .when(playtime <= PLAYTIME_LOWER_BOUND, "too_short")
        .when(playtime >= PLAYTIME_UPPER_BOUND, "too_long")
        .otherwise(ACCEPTED)
    )
    return log_df.withColumn("play_day", _play_day_column()).withColumn(
        "verdict", verdict
    )
