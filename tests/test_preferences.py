"""Tests for deriving preferences from play logs and ratings."""

import math
from datetime import date, datetime

import pytest

from coplay.functions.days import DayWindow
from coplay.operators.preferences import (
    OPENS_SQUARED,
    PLAYTIME_OPENS,
    Usage,
    compute_preference_table,
    preferences,
)
from coplay.sources.play_log import get_valid_plays
from coplay.sources.ratings import get_latest_ratings, parse_rating_lines
from coplay.sources.schemas import PLAY_LOG, RATING_LINES, USER_RATINGS
from tests.support import frame, collect_as_dict, make_play_row, rows


def build_usage(spark, log):
    return Usage.of(
        get_valid_plays(frame(spark, log, PLAY_LOG), DayWindow(date(2018, 12, 1)))
    )


@pytest.mark.parametrize(
    ("scheme", "expected"),
    [
        (OPENS_SQUARED, [0.25, 0.25, 0.3333 * 0.3333, 0.6667 * 0.6667]),
        (PLAYTIME_OPENS, [0.25, 0.25, 0.0056, 0.6556]),
    ],
)
def test_preferences_match_worked_example(spark, scheme, expected):
    log = [
        make_play_row("u1", "A", 100, 3),
        make_play_row("u1", "A", 200, 1),
        make_play_row("u1", "B", 300, 4),
        make_play_row("u2", "A", 61, 1),
        make_play_row("u2", "B", 3599, 2),
        make_play_row("u2", "too short", 60),
        make_play_row("u2", "too long", 3600),
        make_play_row("u2", "too early", ymd="20181130"),
        make_play_row("u2", None),
        make_play_row(None, "A"),
    ]
    pairs = [("u1", "A"), ("u1", "B"), ("u2", "A"), ("u2", "B")]
    assert collect_as_dict(preferences(build_usage(spark, log), scheme)) == dict(
        zip(pairs, expected)
    )


def test_null_or_zero_sum_opens_are_retained_without_a_preference(spark):
    log = [
        make_play_row("u", "a", opens=None),
        make_play_row("u", "b", opens=2),
        make_play_row("v", "a", opens=1),
        make_play_row("v", "b", opens=-1),
    ]
    usage = build_usage(spark, log)
    table = collect_as_dict(
        compute_preference_table(usage), "onlyid", "packagename", "ugld"
    )
    assert table == {
        ("u", "a"): None,
        ("u", "b"): 1.0,
        ("v", "a"): None,
        ("v", "b"): None,
    }
    assert rows(preferences(usage)) == [("u", "b", 1.0)]


def test_unknown_scheme_raises(spark):
    with pytest.raises(ValueError, match="unknown scheme"):
        preferences(build_usage(spark, []), "opens")


def test_window_across_year_boundary_handles_both_date_formats(spark):
    inside = ["2018-12-30", "20181230", "20181231", "2019-01-02", "20190102"]
    outside = [
        "2018-12-29",
        "20181229",
        "20180101",
        "2019-01-03",
        "20190103",
        "2019-12-31",
    ]
    log = frame(
        spark, [make_play_row("u", ymd, ymd=ymd) for ymd in inside + outside], PLAY_LOG
    )
    result = get_valid_plays(log, DayWindow(date(2018, 12, 30), date(2019, 1, 2)))
    assert [ymd for (ymd,) in rows(result, "itemid")] == sorted(inside)


def test_keeps_latest_valid_rating(spark):
    early = datetime(2018, 1, 1)
    late = datetime(2018, 1, 2)
    raw = [
        ("u", "changed", 5.0, early),
        ("u", "changed", 1.0, late),
        ("u", "tied", 2.0, late),
        ("u", "tied", 3.0, late),
        ("u", "spoilt", -1.0, early),
        ("u", "spoilt", math.nan, late),
        ("u", "infinite", math.inf, late),
        ("u", "missing", None, late),
        (None, "changed", 4.0, late),
    ]
    result = rows(
        get_latest_ratings(frame(spark, raw, USER_RATINGS)),
        "itemid",
        "pref",
        "versions",
    )
    assert result == [("changed", 1.0, 2), ("spoilt", -1.0, 1), ("tied", 3.0, 2)]


def test_rating_lines_are_classified_by_first_matching_validation_rule(spark):
    # Synthetic lines, deliberately malformed.
    lines_by_status = {
        "blank": [None, ""],
        "field_count": [" ", "u,g,1", "u\tg", "u\tg\t1\t", "u\tg\t1\tx\ty"],
        "header": ["userid\titemid\tpref", " userid \titemid\tpref"],
        "missing_id": ["\tg\t1", "u\t \tx", "\\N\tg\t1"],
        "bad_pref": [
            f"u\tg\t{pref}"
            for pref in (
                "",
                "3,5",
                "4.0f",
                "NaN",
                "1e3",
                "+1",
                "1.",
                ".5",
                "1\n",
                "9" * 400,
            )
        ],
        "accepted": [' "u \t G\u00a0\t -03.50 '],
    }
    cases = [
        (text, status) for status, texts in lines_by_status.items() for text in texts
    ]
    parsed = parse_rating_lines(
        frame(
            spark,
            [(index, text) for index, (text, _) in enumerate(cases)],
            RATING_LINES,
        )
    )
    assert collect_as_dict(parsed, "line_text", "verdict") == dict(cases)
    assert set(rows(parsed, "userid", "itemid", "pref")) == {
        (None, None, None),
        ('"u', "G\u00a0", -3.5),
    }
