"""Tests for precision, recall, ranking metrics and recommendation monitoring reports."""

import math
from datetime import date

import pytest

from coplay.operators.evaluation import (
    overlap_by_user,
    precision_recall,
    precision_recall_by_activity,
    precision_recall_by_scope,
    ranking_quality,
)
from coplay.operators.monitoring import compute_list_churn, compute_uptake_by_run
from coplay.sources.schemas import DATE, PREFERENCES, USER_GAME, build_schema
from tests.support import frame, rows


def games(spark, **games_by_user):
    """Build a (user, game) DataFrame, treating each character of a user's string as a game ID."""
    return frame(
        spark,
        [(user, game) for user, game_ids in games_by_user.items() for game in game_ids],
        USER_GAME,
    )


def make_dated_games_df(spark, date_col, games_by_day):
    """Build a DataFrame of one user's games on the given days of December 2018."""
    values = [
        ("u", game, date(2018, 12, day))
        for day, game_ids in games_by_day.items()
        for game in game_ids
    ]
    return frame(spark, values, build_schema(USER_GAME, **{date_col: DATE}))


def test_hits_use_multiset_intersection(spark):
    result_df = overlap_by_user(
        games(spark, u="abaa", only_sent="a"), games(spark, u="caa", only_true="a")
    )
    assert rows(result_df) == [("u", list("aac"), 3, list("aaab"), 4, 2)]


def test_precision_recall_are_micro_averaged_in_both_scopes(spark):
    result_df = precision_recall_by_scope(
        games(spark, u="ab", v="c", sent="a"),
        games(spark, u="axy", v="cwxy", true="ab"),
    )
    assert rows(result_df) == [
        ("all", 9, 4, 2, 0.2222, 0.5),
        ("both", 7, 3, 2, 0.2857, 0.6667),
    ]


def test_precision_recall_returns_one_row_without_common_users(spark):
    assert rows(precision_recall(games(spark, u="a"), games(spark, v="a"))) == [
        (0, 0, 0, None, None)
    ]


def test_buckets_users_by_activity(spark):
    recommended_df = games(spark, u="ab", v="ab")
    ground_truth_df = games(spark, u="a", v="c", newcomer="a")
    result_df = precision_recall_by_activity(
        recommended_df, ground_truth_df, games(spark, u="xy", v="xyz", gone="x")
    )
    assert rows(result_df) == [
        (0, 1, 1, 0, 0, 0.0, None, 0.0, None),
        (2, 2, 2, 4, 1, 0.5, 0.25, 0.3536, 0.1768),
    ]


def test_ranking_quality_for_single_user(spark):
    scores_df = frame(
        spark,
        [("u", "a", 3.0), ("u", "c", 2.0), ("u", "b", 2.0), ("u", "d", 1.0)],
        PREFERENCES,
    )
    metrics_at_1, metrics_at_4 = rows(
        ranking_quality(scores_df, games(spark, u="bdz", v="a"), [1, 4])
    )
    ndcg = (1 / math.log2(3) + 1 / math.log2(5)) / (1 + 1 / math.log2(3) + 1 / 2)
    assert metrics_at_1 == (1, 1, 0.0, 0.0, 0.0, 0.0)
    assert metrics_at_4 == pytest.approx((4, 1, 1.0, 1 / 2, (1 / 2 + 2 / 4) / 3, ndcg))


def test_churn_compares_with_previous_list_only(spark):
    result_df = compute_list_churn(
        make_dated_games_df(spark, "run_day", {1: "abb", 4: "bc", 5: "a"})
    )
    assert rows(result_df.drop("userid")) == [
        (date(2018, 12, 4), date(2018, 12, 1), 1, 1, 1, 2 / 3),
        (date(2018, 12, 5), date(2018, 12, 4), 0, 1, 2, 1.0),
    ]


def test_uptake_counts_plays_in_three_days_after_recommendation(spark):
    result_df = compute_uptake_by_run(
        make_dated_games_df(spark, "run_day", {2: "abcd"}),
        make_dated_games_df(spark, "day", {2: "a", 3: "b", 5: "bb", 6: "c"}),
    )
    assert rows(result_df.drop("run_day")) == [(False, 3, 1, 1 / 3), (True, 1, 0, 0.0)]
