"""Parsing, validation and deduplication of explicit ratings from typed rows or tab-separated text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    size,
    split,
    struct,
    trim,
    when,
)

from coplay.functions.days import midnight, time_literal
from coplay.functions.numbers import is_finite
from coplay.staging import MaterializedFrame, stage

ACCEPTED = "accepted"

# TSV format: header fields, null marker and the pattern for valid numbers.
HEADER = ("userid", "itemid", "pref")
NULL_MARKER = r"\N"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def rejection_reason() -> Column:
    """Return the reason a (userid, itemid, pref) row is invalid, or null. Zero and negative prefs are valid."""
    return (
        when(col("userid").isNull() | col("itemid").isNull(), "missing_id")
        .when(col("pref").isNull(), "missing_pref")
        .when(~is_finite("pref"), "non_finite_pref")
    )


def get_latest_ratings(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid rating per (userid, itemid), with the pair's valid row count as ``versions``.

    Deduplication keeps the latest ``rated_at``, if that column exists, and breaks ties by the highest pref.
    """
    order_cols = [name for name in ("rated_at", "pref") if name in raw_df.columns]
    return (
        raw_df.filter(rejection_reason().isNull())
        .groupBy("userid", "itemid")
        .agg(F.max(struct(*order_cols)).alias("latest"), count("*").alias("versions"))
        .select("userid", "itemid", "latest.*", "versions")
    )


def get_rating_preferences(raw_df: DataFrame) -> DataFrame:
    """Return the latest ratings as userid, itemid and pref."""
    return get_latest_ratings(raw_df).select("userid", "itemid", "pref")


def split_ratings(
    raw_df: DataFrame, split_day: date
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Split the latest (userid, itemid, pref) ratings into those before ``split_day`` and those on or after it."""
    ratings = stage(get_latest_ratings(raw_df))
    is_before_split = col("rated_at") < time_literal(midnight(split_day))

    def filter_ratings(condition: Column) -> MaterializedFrame:
        return ratings.narrowed(
            lambda df: df.filter(condition).select("userid", "itemid", "pref")
        )

    return filter_ratings(is_before_split), filter_ratings(~is_before_split)


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add the first matching ``verdict`` to every line and parse accepted lines into userid, itemid and pref.

    Lines are split manually because the format has no quoting, and a CSV reader would hide each
    line's field count.
    """
    text, fields = col("line_text"), col("fields")
    userid, itemid, raw_pref = (
        trim(get(fields, index)) for index in range(len(HEADER))
    )
    pref = raw_pref.try_cast("double")
    verdict = (
        when(text.isNull() | (text == ""), "blank")
        .when(size(fields) != len(HEADER), "field_count")
        .when(array(userid, itemid, raw_pref) == lit(list(HEADER)), "header")
        .when(userid.isin("", NULL_MARKER) | itemid.isin("", NULL_MARKER), "missing_id")
        .when(raw_pref.rlike(NUMBER_PATTERN) & is_finite(pref), ACCEPTED)
        .otherwise("bad_pref")
    )
    is_accepted = col("verdict") == ACCEPTED
    return (
        lines_df.withColumn("fields", split(text, "\t", len(HEADER) + 1))
        .withColumn("verdict", verdict)
        .withColumns(
            {
                name: when(is_accepted, value)
                for name, value in zip(HEADER, (userid, itemid, pref))
            }
        )
        .drop("fields")
    )
