"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

from coplay.functions.days import DayWindow
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.preferences import Usage
from coplay.operators.recommend import best_fraction
from coplay.operators.similarity import find_nearest_neighbours, get_top_links
from coplay.plans.experiments import sweep_windows_and_schemes
from coplay.queries.inputs import Inputs
from coplay.sources.play_log import get_played_games, get_valid_plays
from tests.support import TINY_LIMITS, settings


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_playtime_and_date_filters_are_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(
        get_played_games(Inputs(spark, small_dir).log(), DayWindow(date(2018, 11, 30))),
        capsys,
        "formatted",
    )
    for predicate in (
        "GreaterThan(playtime_sum,60)",
        "LessThan(playtime_sum,3600)",
        "GreaterThanOrEqual(ymd,2018-11-30)",
    ):
        assert predicate in plan
    assert (
        "ReadSchema: struct<onlyid:string,packagename:string,playtime_sum:bigint,ymd:string>"
        in plan
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(
        get_top_links(Inputs(spark, small_dir).table("related_games")), capsys
    )
    assert "row_number(), 8, Partial" in plan.partition("Exchange")[2]


def test_scoring_shuffles_preferences_once_with_no_shuffle_after_join(
    spark, small_dir, capsys
):
    inputs = Inputs(spark, small_dir)
    plan = get_query_plan(
        best_fraction(inputs.ratings(), get_top_links(inputs.links())), capsys
    )
    after_join, _, before_join = plan.partition("BroadcastHashJoin")
    assert "Exchange" not in after_join
    assert before_join.count("- Exchange") == 1


def test_window_sweep_evaluates_recommendations_without_reshuffling(
    spark, small_dir, capsys
):
    inputs = Inputs(spark, small_dir)
    plan = get_query_plan(
        sweep_windows_and_schemes(inputs.log(), inputs.split_day, [3, 10]), capsys
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", line)
        for line in plan.splitlines()
        if "- Exchange" in line
    ]
    assert shuffle_keys == [["scheme", "window_days"], ["userid"], ["userid"]]


def test_no_broadcast_above_size_threshold(spark, small_dir, capsys):
    with settings(spark, TINY_LIMITS):
        plan = get_query_plan(
            find_nearest_neighbours(
                InteractionMatrix.of(Inputs(spark, small_dir).ratings())
            ),
            capsys,
        )
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan


def test_large_log_usage_is_materialised_for_per_window_column_pruning(
    spark, small_dir, capsys
):
    inputs = Inputs(spark, small_dir)
    with settings(spark, TINY_LIMITS):
        _, scoring_usage = Usage.for_each(
            get_valid_plays(inputs.log()),
            [inputs.model_window.contains(), inputs.scoring_window.contains()],
        )
    plan = get_query_plan(scoring_usage.played, capsys, "formatted")
    assert "ReadSchema: struct<userid:string,itemid:string,playtime_1:bigint>" in plan
