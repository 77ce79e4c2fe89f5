"""Snapshot diffs and key audits for the recommendation store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from coplay.sources.offers import drop_missing_ids
from coplay.sources.schemas import BIGINT, PREFERENCES, STRING, build_schema
from coplay.staging import run_concurrently, stage

CHANGES_SCHEMA = build_schema(
    build_schema(recommid=STRING, change_kind=STRING), PREFERENCES, ts=BIGINT
)


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the store.

    Deletes contain the old values; inserts and updates contain the new ones. Comparison is null-safe and NaN equals NaN.
    """
    values = struct("userid", "itemid", "pref", "ts")
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.select("recommid", values.alias("before"))
        .join(new_df.select("recommid", values.alias("after")), "recommid", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "recommid",
            change_kind.alias("change_kind"),
            coalesce(after, before).alias("row"),
        )
        .select("recommid", "change_kind", "row.*")
    )


def find_key_conflicts(df: DataFrame) -> DataFrame:
    """Find keys that map to multiple user-game pairs, and pairs stored under multiple keys.

    Concatenating user and game IDs without a separator is ambiguous, so one user's row can overwrite another's.
    """
    key_mappings = stage(
        drop_missing_ids(df)
        .filter(col("recommid").isNotNull())
        .groupBy("recommid", "userid", "itemid")
        .agg(F.max("ts").alias("last_ts"))
    ).frame

    def make_duplicate_check(count_column: str, *key_columns: str):
        return lambda: stage(
            key_mappings.groupBy(*key_columns)
            .agg(count("*").alias(count_column))
            .filter(col(count_column) > 1)
        )

    duplicate_keys, duplicate_pairs = run_concurrently(
        df.sparkSession,
        make_duplicate_check("pairs_on_key", "recommid"),
        make_duplicate_check("keys_on_pair", "userid", "itemid"),
    )
    return (
        key_mappings.join(duplicate_keys.lookup, "recommid", "left")
        .join(duplicate_pairs.lookup, ["userid", "itemid"], "left")
        .dropna("all", subset=["pairs_on_key", "keys_on_pair"])
        .fillna(1, ["pairs_on_key", "keys_on_pair"])
        .select(
            "recommid", "userid", "itemid", "pairs_on_key", "keys_on_pair", "last_ts"
        )
    )
