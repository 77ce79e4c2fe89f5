"""CLI commands. Each reads its inputs, runs one job and prints any operational summary."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from coplay.functions.days import DayWindow, day_literal, utc_day
from coplay.operators.monitoring import UPTAKE_WINDOW_DAYS
from coplay.operators.recommend import LIST_LENGTH
from coplay.plans import loads, training
from coplay.plans.backfill import backfill as backfill_runs
from coplay.plans.daily import (
    DAILY_SETTINGS,
    RunResult,
    RunSettings,
    run_daily,
    run_on_ratings,
    run_unseen,
)
from coplay.plans.erasure import erase_users
from coplay.plans.rolling import RollingPairCounts
from coplay.queries.catalog import all_queries
from coplay.queries.inputs import RUN_TIME_SETTING, Inputs
from coplay.sinks.index_sync import SearchIndex
from coplay.sinks.search_index import BulkFiles, HttpIndex, export_to_index
from coplay.sinks.serving import publish_changes, publish_user_documents
from coplay.sinks.store import RETENTION_DAYS, RecommendationStore, retention_cutoff
from coplay.sinks.tables import save, list_superseded_folders
from coplay.sinks.text_table import TextTable
from coplay.sources.links import clean_links
from coplay.sources.schemas import (
    DAILY_USAGE,
    PLAY_LOG,
    RATING_LINES,
    RECOMMENDATIONS,
    SIMILARITIES,
    USER_RATINGS,
)
from coplay.sources.tables import open_table, read_stream, read_table
from coplay.streaming.charts import StreamingCharts
from coplay.streaming.cooccurrence import StreamingCooccurrence
from coplay.streaming.ingest import PlayLogIngest
from coplay.streaming.store_feed import RecommendationStoreSink
from coplay.streaming.uptake import StreamingUptake, union_offers_and_plays
from coplay.streaming.user_lists import (
    StreamingPreferences,
    StreamingRecommendations,
    StreamingSuggestions,
)

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _report_result(result: RunResult) -> None:
    result.metrics.show()
    if result.store_error is not None:
        raise SystemExit("the recommendations were measured but could not be stored")
    if result.index_error is not None:
        raise SystemExit(
            "the recommendations were stored but could not be sent; the next run sends them"
        )


def _read_authorization(credentials: str | None) -> str | None:
    return None if credentials is None else Path(credentials).read_text().strip()


# Recommendation runs


@command
def daily(
    spark: SparkSession,
    log: str,
    out: str,
    settings: RunSettings,
    run_time: datetime | None = None,
    publish_as: str | None = None,
    index: str | None = None,
    address: str | None = None,
    credentials: str | None = None,
) -> None:
    """Generate and store recommendations from the usage log (as of now by default), and print precision and recall."""
    if address is not None and index is None:
        raise SystemExit("--address needs the name of an --index")
    search_index = (
        None
        if index is None
        else SearchIndex.at(index, address, _read_authorization(credentials))
    )
    _report_result(
        run_daily(
            read_table(spark, log, DAILY_USAGE),
            out,
            run_time or _now(),
            settings,
            search_index,
            publish_as,
        )
    )


@command
def from_ratings(
    spark: SparkSession,
    ratings: str,
    out: str,
    settings: RunSettings,
    run_time: datetime | None = None,
) -> None:
    """Run the daily pipeline on a ratings table instead of the usage log."""
    _report_result(
        run_on_ratings(open_table(spark, ratings), out, run_time or _now(), settings)
    )


@command
def unseen(
    spark: SparkSession,
    log: str,
    out: str,
    run_day: date,
    settings: RunSettings,
    length: int = LIST_LENGTH,
) -> None:
    """Store each user's top games, excluding recently played ones, scored against the full similarity matrix."""
    run_unseen(read_table(spark, log, DAILY_USAGE), out, run_day, settings, length)


@command
def backfill(
    spark: SparkSession,
    log: str,
    out: str,
    first_day: date,
    last_day: date,
    settings: RunSettings,
    redo: bool = False,
) -> None:
    """Backfill recommendations for missed run days, using only the rows that had arrived by each run."""
    recs = backfill_runs(
        read_table(spark, log, PLAY_LOG), out, first_day, last_day, settings, redo
    )
    recs.groupBy("run_day").count().orderBy("run_day").show(
        (last_day - first_day).days + 1
    )


# Batch loads


@command
def preferences(
    spark: SparkSession,
    log: str,
    out: str,
    first_day: date,
    scheme: str = DAILY_SETTINGS.scheme,
    publish_as: str | None = None,
) -> None:
    """Rebuild the preference table from plays on or after --first-day."""
    loads.build_preference_table(
        read_table(spark, log, DAILY_USAGE), out, first_day, scheme, publish_as
    )


@command
def load_log(
    spark: SparkSession, log: str, out: str, load_name: str | None = None
) -> None:
    """Load valid log rows partitioned by day, quarantine the rest and print row counts by validation status."""
    counts = loads.load_play_log(read_table(spark, log, PLAY_LOG), out, load_name)
    counts.groupBy("verdict").sum("row_count", "late_count").show()


@command
def import_ratings(
    spark: SparkSession, lines: str, out: str, load_name: str | None = None
) -> None:
    """Parse tab-separated ratings into typed rows and print line counts by validation status."""
    loads.import_rating_lines(
        read_table(spark, lines, RATING_LINES), out, load_name
    ).groupBy("verdict").count().show()


@command
def conform_ratings(spark: SparkSession, ratings: str, out: str) -> None:
    """Keep the latest valid rating per user and game, and quarantine invalid rows."""
    loads.conform_ratings(read_table(spark, ratings, USER_RATINGS), out)


@command
def roll_counts(
    spark: SparkSession,
    log: str,
    out: str,
    run_day: date,
    model_days: int = DAILY_SETTINGS.model_days,
) -> None:
    """Incrementally update the stored pair counts to --run-day, using rows that arrived since the last update."""
    RollingPairCounts(spark, out, model_days).catch_up(
        read_table(spark, log, PLAY_LOG), run_day
    )


# Store maintenance and exports


@command
def merge(
    spark: SparkSession,
    rows: str,
    store: str,
    snapshot: str | None = None,
    out: str | None = None,
) -> None:
    """Upsert rows into the store, keeping the latest per key. With --out, also write the changes as JSON lines."""
    target = RecommendationStore(spark, store)
    if snapshot is not None:
        target.load(read_table(spark, snapshot, RECOMMENDATIONS))
    previous_df = target.read()
    target.merge(read_table(spark, rows, RECOMMENDATIONS))
    if out is not None:
        publish_changes(previous_df, target.read(), out)


@command
def expire(
    spark: SparkSession, store: str, run_day: date, retention_days: int = RETENTION_DAYS
) -> None:
    """Delete rows older than the retention period from the store and print the number deleted."""
    print(
        RecommendationStore(spark, store).expire(
            retention_cutoff(run_day, retention_days)
        ),
        "rows expired",
    )


@command
def export_text(
    spark: SparkSession,
    rows: str,
    out: str,
    load_name: str | None = None,
    run_day: date | None = None,
) -> None:
    """Append recommendations to a tab-delimited text table. When reading from the store, export one --run-day at a time."""
    recs = read_table(spark, rows, RECOMMENDATIONS)
    if run_day is not None:
        recs = recs.filter(utc_day(recs["ts"]) == day_literal(run_day))
        load_name = load_name or run_day.isoformat()
    TextTable(spark, out).append(recs, load_name)


@command
def export_lists(
    spark: SparkSession,
    rows: str,
    out: str,
    run_day: date,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Publish one JSON document per user with their unexpired recommendations."""
    publish_user_documents(
        read_table(spark, rows, RECOMMENDATIONS),
        retention_cutoff(run_day, retention_days),
        out,
    )


@command
def export_index(
    spark: SparkSession,
    rows: str,
    out: str,
    url: str | None = None,
    credentials: str | None = None,
) -> None:
    """Bulk export recommendations to a search index and print counts by outcome."""
    index = (
        BulkFiles(f"{out}/bulk")
        if url is None
        else HttpIndex.at(url, _read_authorization(credentials))
    )
    outcomes = export_to_index(
        read_table(spark, rows, RECOMMENDATIONS), index, f"{out}/report"
    )
    outcomes.groupBy("outcome", "reason").count().show(truncate=False)


@command
def superseded(spark: SparkSession, table: str) -> None:
    """List a table's superseded directories, which can be deleted once no reader uses them."""
    for directory in list_superseded_folders(spark, table):
        print(directory)


@command
def erase(spark: SparkSession, users: str, data: str, out: str) -> None:
    """Write the log, ratings and recommendations without the given users, and print an erasure report."""
    erasure = erase_users(
        open_table(spark, users), Inputs(spark, data).personal_tables(), out
    )
    erasure.account.show()
    if erasure.leftovers:
        raise SystemExit(
            "\n".join(
                [
                    "the erasure is complete once these folders are deleted:",
                    *erasure.leftovers,
                ]
            )
        )


# Streaming jobs


@command
def stream_ingest(
    spark: SparkSession, log: str, out: str, every: str | None = None
) -> None:
    """Append each incoming play exactly once to a table partitioned by day."""
    PlayLogIngest(spark, out).start(
        read_stream(spark, log, PLAY_LOG), every
    ).awaitTermination()


@command
def stream_preferences(
    spark: SparkSession,
    log: str,
    out: str,
    first_day: date,
    scheme: str = DAILY_SETTINGS.scheme,
    every: str | None = None,
) -> None:
    """Incrementally update preferences from plays on or after --first-day."""
    job = StreamingPreferences(spark, out, DayWindow(first_day), scheme)
    job.start(read_stream(spark, log, DAILY_USAGE), every).awaitTermination()


@command
def stream_counts(
    spark: SparkSession, log: str, out: str, first_day: date, every: str | None = None
) -> None:
    """Incrementally update co-occurrence and per-game counts from plays on or after --first-day."""
    job = StreamingCooccurrence(spark, out, DayWindow(first_day))
    job.start(read_stream(spark, log, DAILY_USAGE), every).awaitTermination()


@command
def stream_lists(
    spark: SparkSession,
    log: str,
    out: str,
    run_day: date,
    settings: RunSettings,
    every: str | None = None,
) -> None:
    """Incrementally update user recommendations, using neighbours built from the log on first startup."""
    job = StreamingRecommendations(spark, out, run_day, settings)
    if not job.neighbours.exists():
        job.build_neighbours(read_table(spark, log, DAILY_USAGE))
    job.start(read_stream(spark, log, DAILY_USAGE), every).awaitTermination()


@command
def stream_suggestions(
    spark: SparkSession,
    ratings: str,
    links: str,
    out: str,
    length: int = LIST_LENGTH,
    every: str | None = None,
) -> None:
    """Update each user's top unrated games as ratings arrive."""
    job = StreamingSuggestions(
        spark, out, clean_links(read_table(spark, links, SIMILARITIES)), length
    )
    job.start(read_stream(spark, ratings, USER_RATINGS), every).awaitTermination()


@command
def stream_charts(
    spark: SparkSession,
    log: str,
    out: str,
    first_day: date,
    last_day: date,
    every: str | None = None,
) -> None:
    """Maintain game rankings for the ten-day windows ending between --first-day and --last-day, inclusive."""
    StreamingCharts(spark, out, first_day, last_day).start(
        read_stream(spark, log, DAILY_USAGE), every
    ).awaitTermination()


@command
def stream_store(
    spark: SparkSession,
    rows: str,
    out: str,
    run_day: date | None = None,
    every: str | None = None,
) -> None:
    """Upsert incoming recommendations into the store under --out, expiring rows as of --run-day (default: today)."""
    sink = RecommendationStoreSink(
        spark, out, lambda: retention_cutoff(run_day or _now().date())
    )
    sink.start(read_stream(spark, rows, RECOMMENDATIONS), every).awaitTermination()


@command
def stream_uptake(
    spark: SparkSession, rows: str, log: str, out: str, every: str | None = None
) -> None:
    """Append each play that follows a recommendation to a table."""
    recs = read_stream(spark, rows, RECOMMENDATIONS)
    plays = read_stream(spark, log, DAILY_USAGE)
    StreamingUptake(spark, out).start(
        union_offers_and_plays(recs, plays), every
    ).awaitTermination()


# Model training: each model is saved under `model` and its output under `result`


@command
def train_factors(
    spark: SparkSession, log: str, out: str, split_day: date, length: int = LIST_LENGTH
) -> None:
    """Train a matrix factorization model and use it to recommend unseen games."""
    result = training.train_factor_recommender(
        read_table(spark, log, DAILY_USAGE), f"{out}/model", split_day, length
    )
    save(result.rows, f"{out}/result")


@command
def train_ratings(spark: SparkSession, ratings: str, out: str, split_day: date) -> None:
    """Train a rating model and predict the held-out ratings on or after --split-day."""
    result = training.train_rating_model(
        read_table(spark, ratings, USER_RATINGS), f"{out}/model", split_day
    )
    save(result.rows, f"{out}/result")


@command
def train_vectors(spark: SparkSession, log: str, out: str) -> None:
    """Train a low-dimensional embedding for each game."""
    training.train_game_vectors(read_table(spark, log, DAILY_USAGE), f"{out}/model")


@command
def train_segments(
    spark: SparkSession,
    log: str,
    out: str,
    segments: int = training.DEFAULT_SEGMENT_COUNT,
) -> None:
    """Cluster users into segments by their game preferences."""
    save(
        training.train_segments(
            read_table(spark, log, DAILY_USAGE), f"{out}/model", segments
        ),
        f"{out}/result",
    )


@command
def train_uptake(
    spark: SparkSession, rows: str, log: str, out: str, split_day: date
) -> None:
    """Train a model to predict which recommendations get played, and score the runs on or after --split-day."""
    recs = read_table(spark, rows, RECOMMENDATIONS)
    plays = read_table(spark, log, DAILY_USAGE)
    training_window = DayWindow.before(split_day - timedelta(UPTAKE_WINDOW_DAYS))
    result = training.train_uptake_model(
        recs, plays, f"{out}/model", training_window, DayWindow(split_day)
    )
    save(result.rows, f"{out}/result")


@command
def train_blend(
    spark: SparkSession, log: str, out: str, run_day: date, length: int = LIST_LENGTH
) -> None:
    """Train a blend of all similarity measures and preference schemes, and use it to generate recommendations."""
    recs = training.train_blend(
        read_table(spark, log, DAILY_USAGE), f"{out}/model", run_day, length=length
    )
    save(recs, f"{out}/result")


# Reports


@command
def show(spark: SparkSession, table: str, out: str | None = None) -> None:
    """Print the first rows of a table's current snapshot, or export it to --out as plain Parquet."""
    rows = open_table(spark, table)
    if out is None:
        rows.show(truncate=False)
    else:
        rows.write.parquet(out)


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    out: str | None = None,
    run_time: datetime | None = None,
) -> None:
    """Run a predefined query on a data directory. Save the result to --out if given, otherwise print its first rows."""
    if run_time is not None:
        spark.conf.set(RUN_TIME_SETTING, run_time.isoformat())
    result = all_queries()[name](spark, data)
    if out is None:
        result.show(truncate=False)
    else:
        save(result, out)
