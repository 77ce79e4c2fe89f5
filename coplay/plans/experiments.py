"""Offline experiments: build recommendations as of ``split_day`` and evaluate them on holdout data from that day on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coplay.functions.arrays import for_each
from coplay.functions.days import DayWindow
from coplay.functions.measures import MEASURES
from coplay.limits import TASK_ROWS
from coplay.operators.codes import GameCodes
from coplay.operators.evaluation import (
    precision_recall,
    precision_recall_by_activity,
    precision_recall_by_scope,
)
from coplay.operators.monitoring import compute_neighbour_overlap
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.preferences import (
    SCHEMES,
    Usage,
    preferences,
    compute_preferences_by_scheme,
)
from coplay.operators.recommend import best_fraction, recommend_top_unseen
from coplay.operators.similarity import find_neighbours_by_measure
from coplay.plans.daily import (
    DAILY_SETTINGS,
    RunSettings,
    build_neighbours,
    build_recommendations,
)
from coplay.sources.play_log import get_valid_plays
from coplay.sources.ratings import split_ratings
from coplay.staging import (
    FrameLike,
    MaterializedFrame,
    run_concurrently,
    stage,
    estimate_task_count,
)


def evaluate_holdout(
    log: DataFrame, split_day: date, settings: RunSettings = DAILY_SETTINGS
) -> DataFrame:
    """Compute the daily run's precision and recall on the holdout period, for both user scopes."""
    recommendations, ground_truth, _ = _run_backtest(log, split_day, settings)
    return precision_recall_by_scope(recommendations, ground_truth)


def evaluate_holdout_by_activity(
    log: DataFrame, split_day: date, settings: RunSettings = DAILY_SETTINGS
) -> DataFrame:
    """Compute holdout metrics for users bucketed by game count in the scoring window, to find underperforming segments."""
    return precision_recall_by_activity(*_run_backtest(log, split_day, settings))


def sweep_neighbour_counts(
    log: DataFrame,
    split_day: date,
    counts: Sequence[int],
    settings: RunSettings = DAILY_SETTINGS,
) -> DataFrame:
    """Compute precision and recall for each neighbour count ``k``. Neighbours are ranked once, for the largest ``k``."""
    holdout, model_usage, scoring_usage = _split_usage(
        log, split_day, [settings.model_days, settings.scoring_days]
    )
    variants = [{"k": k} for k in counts]
    codes = GameCodes.of(model_usage.played.union(holdout.played))
    prefs = codes.encode(
        _filter_users_with_truth(
            preferences(scoring_usage, settings.scheme), holdout.played
        )
    )
    model_prefs = codes.encode(preferences(model_usage, settings.scheme))
    prefs, ranked_neighbours = _stage_scoring_inputs(
        prefs, model_prefs, replace(settings, neighbours=max(counts))
    )

    def recommend_for_k(k: int) -> DataFrame:
        neighbours = ranked_neighbours.frame.filter(col("place") <= k).drop("place")
        return best_fraction(
            prefs, neighbours, settings.kept_fraction, settings.exclude_seen
        ).withColumn("k", lit(k))

    recommendations = reduce(
        DataFrame.union,
        run_concurrently(
            log.sparkSession, *(partial(recommend_for_k, k) for k in counts)
        ),
    )
    estimated_rows = prefs.rows * sum(
        counts
    ) * settings.kept_fraction + holdout.sums.rows * len(counts)
    return precision_recall(
        recommendations, codes.encode(holdout.played), variants, estimated_rows
    )


def sweep_windows_and_schemes(
    log: DataFrame,
    split_day: date,
    scoring_days: Sequence[int],
    settings: RunSettings = DAILY_SETTINGS,
) -> DataFrame:
    """Compute precision and recall for each ``scheme`` and scoring window length (``window_days``).

    All variants share the same neighbours, built from plays alone to avoid bias towards any scheme.
    """
    holdout, model_usage, *scoring_usages = _split_usage(
        log, split_day, [settings.model_days, *scoring_days]
    )
    variants = [
        {"scheme": scheme, "window_days": days}
        for scheme in SCHEMES
        for days in scoring_days
    ]
    prefs_by_window = (
        compute_preferences_by_scheme(usage).withColumn("window_days", lit(days))
        for days, usage in zip(scoring_days, scoring_usages)
    )
    prefs = _filter_users_with_truth(
        reduce(DataFrame.union, prefs_by_window), holdout.played
    )
    prefs = prefs.unpivot(
        ["userid", "itemid", "window_days"], list(SCHEMES), "scheme", "pref"
    )
    prefs, neighbours = _stage_scoring_inputs(prefs, model_usage.sums, settings)
    codes = GameCodes.of(model_usage.played.union(holdout.played))
    prefs = prefs.narrowed(codes.encode)
    ground_truth = codes.encode(holdout.played)
    neighbours = neighbours.narrowed(
        lambda df: codes.encode(codes.encode(df, "itemid1"), "itemid2")
    )

    num_terms = prefs.rows * settings.neighbours
    task_rows = TASK_ROWS.of(log)
    evaluation_rows = num_terms * settings.kept_fraction + holdout.sums.rows * len(
        variants
    )
    # Scoring and evaluation run in the same tasks, so add up the task estimates for both steps.
    tasks = estimate_task_count(log, num_terms / task_rows) + estimate_task_count(
        log, evaluation_rows / task_rows
    )
    # Co-partition the ground truth to avoid shuffling the recommendations, unless one user's rows could overflow a task.
    if holdout.games * len(variants) <= task_rows:
        ground_truth = ground_truth.repartition(tasks, "userid")
    recommendations = best_fraction(
        prefs,
        neighbours,
        settings.kept_fraction,
        settings.exclude_seen,
        list(variants[0]),
        tasks,
    )
    return precision_recall(recommendations, ground_truth, variants)


def compare_measures(raw_ratings: DataFrame, split_day: date) -> DataFrame:
    """Compute precision and recall per ``measure`` for each user's top unrated neighbours against holdout ratings."""
    train, holdout = split_ratings(raw_ratings, split_day)
    variants = [{"measure": name} for name in MEASURES]
    codes = GameCodes.of(train.frame.union(holdout.frame))
    train = train.narrowed(codes.encode)
    holdout = holdout.narrowed(codes.encode)
    neighbours = find_neighbours_by_measure(
        InteractionMatrix.of(train), list(MEASURES)
    ).drop("place")
    prefs = _filter_users_with_truth(train.frame, holdout.frame).select(
        "*", for_each(variants)
    )
    return precision_recall(
        recommend_top_unseen(prefs, neighbours, places=10, by=["measure"]),
        holdout.frame,
        variants,
    )


def compute_neighbour_drift(log: DataFrame, run_day: date, days: int) -> DataFrame:
    """Compute each game's neighbour overlap between the two consecutive windows of length ``days`` before ``run_day``."""
    windows = [
        DayWindow.before(run_day - timedelta(days), days),
        DayWindow.before(run_day, days),
    ]
    usages = Usage.for_each(
        get_valid_plays(log, DayWindow.before(run_day, 2 * days)),
        [window.contains() for window in windows],
    )
    old_neighbours, new_neighbours = run_concurrently(
        log.sparkSession, *(partial(build_neighbours, usage.sums) for usage in usages)
    )
    return compute_neighbour_overlap(old_neighbours.frame, new_neighbours.frame)


def _run_backtest(
    log: DataFrame, split_day: date, settings: RunSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the recommendations as of ``split_day``, the ground truth, and the games played in the scoring window."""
    holdout, model_usage, scoring_usage = _split_usage(
        log, split_day, [settings.model_days, settings.scoring_days]
    )
    prefs, neighbours = _stage_scoring_inputs(
        preferences(scoring_usage, settings.scheme),
        preferences(model_usage, settings.scheme),
        settings,
    )
    return (
        build_recommendations(prefs, neighbours, settings),
        holdout.played,
        scoring_usage.played,
    )


def _split_usage(
    log: DataFrame, split_day: date, lookback_days: Sequence[int]
) -> list[Usage]:
    """Return the holdout usage from ``split_day`` on, followed by the usage for each lookback window."""
    windows = [
        DayWindow(split_day),
        *(DayWindow.before(split_day, days) for days in lookback_days),
    ]
    valid_plays = get_valid_plays(
        log, DayWindow.lookback(split_day, max(lookback_days))
    )
    return Usage.for_each(valid_plays, [window.contains() for window in windows])


def _stage_scoring_inputs(
    scoring_prefs: DataFrame, model_prefs: FrameLike, settings: RunSettings
) -> list[MaterializedFrame]:
    """Materialize the scoring preferences and the model's neighbours concurrently."""
    spark = scoring_prefs.sparkSession
    return run_concurrently(
        spark,
        lambda: stage(scoring_prefs),
        lambda: build_neighbours(model_prefs, settings),
    )


def _filter_users_with_truth(prefs: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Keep only users with ground truth. Other users don't affect the metrics, so they don't need scoring."""
    return prefs.join(ground_truth.select("userid").distinct(), "userid", "left_semi")
