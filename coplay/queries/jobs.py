"""Batch recommendation jobs and their upstream load jobs."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coplay.files import create_scratch_dir
from coplay.functions.days import day_literal, midnight
from coplay.functions.measures import COSINE, LOG_LIKELIHOOD
from coplay.operators.preferences import OPENS_SQUARED, PLAYTIME_OPENS
from coplay.plans.backfill import backfill
from coplay.plans.daily import RunSettings, run_daily, run_on_ratings, run_unseen
from coplay.plans.erasure import erase_users, find_inactive_users
from coplay.plans.loads import (
    append_to_catalog,
    build_preference_table,
    conform_ratings,
    import_rating_lines,
    load_play_log,
)
from coplay.queries.inputs import Inputs
from coplay.sinks.index_sync import SearchIndex
from coplay.sinks.store import RETENTION_DAYS, RecommendationStore
from coplay.sources.play_log import arrived_before
from coplay.sources.schemas import DAILY_USAGE
from coplay.sources.tables import CATALOG_PREFIX, read_table
from coplay.staging import checkpoint


def daily_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the top half of the neighbours of each user's games from the last ten days."""
    inputs = Inputs(spark, data_dir)
    return run_daily(
        inputs.log(), create_scratch_dir(spark, "daily"), inputs.run_time
    ).recommendations


def daily_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return metrics comparing its recommendations with the input preferences."""
    inputs = Inputs(spark, data_dir)
    return run_daily(
        inputs.log(), create_scratch_dir(spark, "daily"), inputs.run_time
    ).metrics


def daily_job_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pre-populated store's contents after the daily job upserts new rows and deletes expired ones."""
    inputs = Inputs(spark, data_dir)
    work_dir = create_scratch_dir(spark, "daily")
    store = RecommendationStore(spark, f"{work_dir}/store")
    store.load(inputs.table("recomm_store"))
    result = run_daily(
        inputs.log(),
        work_dir,
        inputs.run_time,
        RunSettings(retention_days=RETENTION_DAYS),
    )
    if result.store_error is not None:
        raise result.store_error
    return store.read()


def daily_job_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily job's index and delete actions that sync a search index with a pre-populated store."""
    inputs = Inputs(spark, data_dir)
    work_dir = create_scratch_dir(spark, "daily")
    RecommendationStore(spark, f"{work_dir}/store").load(inputs.table("recomm_store"))
    settings = RunSettings(retention_days=RETENTION_DAYS)
    result = run_daily(
        inputs.log(),
        work_dir,
        inputs.run_time,
        settings,
        SearchIndex("recommendations"),
    )
    if result.store_error is not None:
        raise result.store_error
    return result.index_changes


def warehouse_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a catalog play log incrementally and return the preferences published by yesterday's and today's runs."""
    inputs = Inputs(spark, data_dir)
    work_dir = create_scratch_dir(spark, "warehouse")
    database = f"coplay_{uuid.uuid4().hex}"
    yesterday = inputs.run_time - timedelta(1)
    log_table = f"{database}.play_log"
    preferences_table = f"{database}.preferences"

    def append_and_run(new_records: DataFrame, run_time: datetime) -> DataFrame:
        append_to_catalog(new_records, log_table)
        run_daily(
            read_table(spark, CATALOG_PREFIX + log_table, DAILY_USAGE),
            work_dir,
            run_time,
            publish_as=preferences_table,
        )
        columns = ("onlyid", "packagename", "open_number", "open_number_total", "ugld")
        return checkpoint(
            spark.table(preferences_table).select(
                day_literal(run_time.date()).alias("run_day"), *columns
            )
        )

    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir}/database'")
    try:
        first_snapshot = append_and_run(
            inputs.log().filter(arrived_before(yesterday)), yesterday
        )
        return first_snapshot.union(
            append_and_run(
                inputs.log().filter(~arrived_before(yesterday)), inputs.run_time
            )
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def loglikelihood_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with log-likelihood similarity and return its recommendations."""
    inputs = Inputs(spark, data_dir)
    settings = RunSettings(measure=LOG_LIKELIHOOD.name)
    return run_daily(
        inputs.log(), create_scratch_dir(spark, "daily"), inputs.run_time, settings
    ).recommendations


def unseen_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend eight games each user has not played recently, using the full similarity matrix."""
    inputs = Inputs(spark, data_dir)
    return run_unseen(inputs.log(), create_scratch_dir(spark, "unseen"), inputs.run_day)


def ratings_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations from star ratings using cosine similarity."""
    inputs = Inputs(spark, data_dir)
    settings = RunSettings(measure=COSINE.name)
    result = run_on_ratings(
        inputs.table("user_ratings"),
        create_scratch_dir(spark, "ratings"),
        inputs.run_time,
        settings,
    )
    return result.recommendations


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill recommendations for the previous three days, using only the data available at each run time."""
    inputs = Inputs(spark, data_dir)
    return backfill(
        inputs.log(),
        create_scratch_dir(spark, "backfill"),
        inputs.days_ago(3),
        inputs.days_ago(1),
    )


def preference_table_opens_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 60-day preference table, scored by the squared share of opens."""
    inputs = Inputs(spark, data_dir)
    return build_preference_table(
        inputs.log(),
        create_scratch_dir(spark, "preferences"),
        inputs.days_ago(60),
        OPENS_SQUARED,
    )


def preference_table_playtime_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 30-day preference table, scored by the product of the shares of playtime and opens."""
    inputs = Inputs(spark, data_dir)
    return build_preference_table(
        inputs.log(),
        create_scratch_dir(spark, "preferences"),
        inputs.days_ago(30),
        PLAYTIME_OPENS,
    )


def play_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw play log and return total and late-arriving row counts by day and validation status."""
    return load_play_log(
        Inputs(spark, data_dir).log(), create_scratch_dir(spark, "log")
    )


def ratings_text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import ratings from text and return each line's validation status and parsed fields."""
    return import_rating_lines(
        Inputs(spark, data_dir).table("rating_lines"),
        create_scratch_dir(spark, "import"),
    )


def ratings_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid rating for each user and game."""
    return conform_ratings(
        Inputs(spark, data_dir).table("user_ratings"),
        create_scratch_dir(spark, "ratings"),
    )


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase devices inactive for 30 days and return the deleted and retained row and user counts per table."""
    inputs = Inputs(spark, data_dir)
    inactive_users = find_inactive_users(
        inputs.log(), since=midnight(inputs.days_ago(30))
    )
    return erase_users(
        inactive_users, inputs.personal_tables(), create_scratch_dir(spark, "erasure")
    ).account
