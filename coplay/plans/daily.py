"""Recommendation pipelines: compute preferences and similarity, then build, store and evaluate recommendations.

A run writes its tables under one folder (``preferences``, ``store`` and, if it syncs a search index, ``index``).
Each is replaced atomically, so an interrupted run is safe to retry.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime, time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.days import DayWindow, as_utc, midnight
from coplay.functions.measures import COOCCURRENCE, SimilarityMeasure, get_measure
from coplay.operators.codes import GameCodes
from coplay.operators.evaluation import precision_recall
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.preferences import OPENS_SQUARED, Usage, as_triples, preferences
from coplay.operators.recommend import (
    KEPT_FRACTION,
    LIST_LENGTH,
    to_documents,
    best_fraction,
    recommend_top_unseen,
)
from coplay.operators.similarity import (
    DEFAULT_NEIGHBOUR_COUNT,
    find_nearest_neighbours,
    compute_similarity_matrix,
)
from coplay.plans.loads import store_preferences
from coplay.sinks.index_sync import IndexSync, SearchIndex
from coplay.sinks.store import RecommendationStore, retention_cutoff
from coplay.sources.play_log import get_valid_plays
from coplay.sources.ratings import get_latest_ratings
from coplay.sources.schemas import PREFERENCES, USER_RATINGS, conform_to_schema
from coplay.staging import (
    FrameLike,
    MaterializedFrame,
    run_concurrently,
    scratch_table,
    stage,
)

logger = logging.getLogger(__name__)

# Start time of the daily run, in UTC.
RUN_START = time(6)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a recommendation run. The defaults match the daily run."""

    # Lookback windows, in days, for training the similarity model and for scoring users.
    model_days: int = 60
    scoring_days: int = 10
    scheme: str = OPENS_SQUARED
    measure: str = COOCCURRENCE.name
    neighbours: int = DEFAULT_NEIGHBOUR_COUNT
    kept_fraction: float = KEPT_FRACTION
    exclude_seen: bool = False
    # The run deletes stored rows older than this many days; None disables expiry.
    retention_days: int | None = None

    def windows(self, run_day: date) -> tuple[DayWindow, DayWindow]:
        return DayWindow.lookback(run_day, self.model_days), DayWindow.lookback(
            run_day, self.scoring_days
        )

    def span(self, run_day: date) -> DayWindow:
        """Return the date range covering both the model and scoring windows."""
        return DayWindow.lookback(run_day, max(self.model_days, self.scoring_days))

    def cutoff(self, run_day: date) -> int | None:
        return (
            None
            if self.retention_days is None
            else retention_cutoff(run_day, self.retention_days)
        )


DAILY_SETTINGS = RunSettings()


@dataclass(frozen=True)
class RunResult:
    recommendations: DataFrame
    # One row of totals, recall and precision.
    metrics: DataFrame
    # The error raised while writing to the store, if any.
    store_error: Exception | None = None
    # For runs that sync an index: the changes to send, and the delivery error, if any.
    index_changes: DataFrame | None = None
    index_error: Exception | None = None
    # For runs on ratings: the number of input rows without an ID or a finite pref.
    rejected_rows: int | None = None


def run_daily(
    log: DataFrame,
    folder: str,
    run_time: datetime,
    settings: RunSettings = DAILY_SETTINGS,
    index: SearchIndex | None = None,
    publish_as: str | None = None,
) -> RunResult:
    """Build recommendations from the usage log, store them and evaluate them against the scoring preferences.

    If ``publish_as`` is given, the preferences are published as that catalog table. If ``index`` is given, it receives
    the run's upserts and expirations. Store and index errors are returned alongside the metrics.
    """
    model_usage, scoring_usage = _aggregate_usage(
        log, as_utc(run_time).date(), settings
    )
    neighbours, preference_table = run_concurrently(
        log.sparkSession,
        lambda: build_neighbours(preferences(model_usage, settings.scheme), settings),
        lambda: store_preferences(
            scoring_usage, f"{folder}/preferences", settings.scheme, publish_as
        ),
    )
    return _publish_and_evaluate(
        preference_table.narrowed(as_triples),
        neighbours,
        folder,
        run_time,
        settings,
        index,
    )


def run_on_ratings(
    raw_df: DataFrame,
    folder: str,
    run_time: datetime,
    settings: RunSettings = DAILY_SETTINGS,
) -> RunResult:
    """Run the recommendation pipeline on a table of userid, itemid, pref and an optional ``rated_at``."""
    raw_df = conform_to_schema(
        raw_df, USER_RATINGS if "rated_at" in raw_df.columns else PREFERENCES
    )
    ratings, input_count = run_concurrently(
        raw_df.sparkSession,
        lambda: stage(get_latest_ratings(raw_df), valid=F.sum("versions")),
        raw_df.count,
    )
    rejected_count = input_count - (ratings.metrics["valid"] or 0)
    logger.info("rejected %d of %d rating rows", rejected_count, input_count)
    ratings = ratings.narrowed(lambda df: df.select(*PREFERENCES.names))
    result = _publish_and_evaluate(
        ratings, build_neighbours(ratings, settings), folder, run_time, settings
    )
    return replace(result, rejected_rows=rejected_count)


def run_unseen(
    log: DataFrame,
    folder: str,
    run_day: date,
    settings: RunSettings = DAILY_SETTINGS,
    top_n: int = LIST_LENGTH,
) -> DataFrame:
    """Store and return each user's top games not played in the scoring window, using the full similarity matrix."""
    model_usage, scoring_usage = _aggregate_usage(log, run_day, settings)
    measure = get_measure(settings.measure)
    codes = GameCodes.of(model_usage.frame)
    model_prefs, scoring_prefs = (
        codes.encode(preferences(usage, settings.scheme))
        for usage in (model_usage, scoring_usage)
    )
    similarity_matrix = stage(
        compute_similarity_matrix(
            _build_interaction_matrix(model_prefs, measure), measure
        ),
        scratch_table,
    )
    # Squared ratios can be as small as 1e-8, so scores need more decimal places than ratings do.
    recommendations = codes.decode(
        recommend_top_unseen(scoring_prefs, similarity_matrix, top_n, places=12)
    )
    documents = stage(
        to_documents(recommendations, midnight(run_day), separator="_")
    ).frame
    RecommendationStore(log.sparkSession, f"{folder}/store").upsert(
        documents, settings.cutoff(run_day)
    )
    return documents


def build_neighbours(
    prefs: FrameLike, settings: RunSettings = DAILY_SETTINGS
) -> MaterializedFrame:
    """Return each game's nearest neighbours by the configured measure, as itemid1, itemid2, similarity and place."""
    measure = get_measure(settings.measure)
    return stage(
        find_nearest_neighbours(
            _build_interaction_matrix(prefs, measure), measure, settings.neighbours
        ).drop("common_users")
    )


def build_recommendations(
    prefs: FrameLike, neighbours: FrameLike, settings: RunSettings = DAILY_SETTINGS
) -> DataFrame:
    """Return the recommendations for the given settings, as userid, itemid and pref."""
    return best_fraction(
        prefs, neighbours, settings.kept_fraction, settings.exclude_seen
    )


def _aggregate_usage(
    log: DataFrame, run_day: date, settings: RunSettings
) -> list[Usage]:
    conditions = [window.contains() for window in settings.windows(run_day)]
    return Usage.for_each(get_valid_plays(log, settings.span(run_day)), conditions)


def _build_interaction_matrix(
    prefs: FrameLike, measure: SimilarityMeasure
) -> InteractionMatrix:
    counts_only = measure.needs <= {"users"} and isinstance(prefs, DataFrame)
    return InteractionMatrix.of(prefs.drop("pref") if counts_only else prefs)


def _publish_and_evaluate(
    prefs: MaterializedFrame,
    neighbours: MaterializedFrame,
    folder: str,
    run_time: datetime,
    settings: RunSettings,
    index: SearchIndex | None = None,
) -> RunResult:
    spark = prefs.frame.sparkSession
    # Materialize once so that the same rows are stored and evaluated.
    recommendations = stage(build_recommendations(prefs, neighbours, settings))
    documents = to_documents(recommendations.frame, run_time)

    def publish() -> dict:
        store = RecommendationStore(spark, f"{folder}/store")
        cutoff = settings.cutoff(as_utc(run_time).date())
        sync = index and IndexSync(spark, f"{folder}/index", index, run_time)
        changes = None
        try:
            changes = sync and sync.record(documents, store.read(), cutoff)
            store.upsert(documents, cutoff)
        except (PySparkException, Py4JJavaError) as error:
            logger.error(
                "the recommendations could not be stored in %s/store: %s", folder, error
            )
            return {"index_changes": changes, "store_error": error}
        return {"index_changes": changes, "index_error": sync and sync.send()}

    def evaluate() -> DataFrame:
        metrics_df = precision_recall(
            documents, prefs.frame, distinct_rows=recommendations.rows + prefs.rows
        )
        staged_metrics = stage(
            metrics_df, **{name: F.max(name) for name in metrics_df.columns}
        )
        logger.info("run metrics: %s", staged_metrics.metrics)
        return staged_metrics.frame

    metrics, publish_result = run_concurrently(spark, evaluate, publish)
    return RunResult(documents, metrics, **publish_result)
