"""Tests for date, numeric, array and similarity measure functions."""

import math
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from coplay.functions.arrays import take_head_or_tail
from coplay.functions.days import DayWindow, as_utc, epoch_seconds, parse_day, utc_day
from coplay.functions.measures import COOCCURRENCE, COSINE, g_statistic, get_measure
from coplay.functions.numbers import round_half_even, is_finite
from coplay.sources.schemas import BIGINT, DOUBLE, STRING, build_schema
from tests import brute_force
from tests.support import frame, settings


def evaluate(spark, column_fn, values, data_type):
    input_df = frame(spark, [(value,) for value in values], build_schema(x=data_type))
    return [row[0] for row in input_df.select(column_fn(col("x"))).collect()]


def test_parse_day_accepts_dashed_and_compact_formats(spark):
    days = {
        "2018-12-03": date(2018, 12, 3),
        "20181203": date(2018, 12, 3),
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "99991231": date(9999, 12, 31),
    }
    assert evaluate(spark, parse_day, days, STRING) == list(days.values())


def test_parse_day_returns_null_for_invalid_input(spark):
    invalid_dates = ["2018-11-31", "20180229", "2018-00-10", "20181301"]
    padded = [
        " 2018-12-03",
        "2018-12-03 ",
        "2018-12-03\n",
        "2018-12-3 ",
        " 2018-1-03",
        "2018123 ",
        " 2018123",
    ]
    unsupported_formats = [
        "2018/12/03",
        "2018-12",
        "2018-1-3",
        "2018-12-3T",
        "+2018-1-03",
        "02018-1-03",
        "2018-1203",
        "2018",
    ]
    inputs = [
        None,
        "",
        "\uff12\uff10\uff11\uff18-12-03",
        "0002018-11",
        "00002018",
        *invalid_dates,
        *padded,
        *unsupported_formats,
    ]
    assert evaluate(spark, parse_day, inputs, STRING) == [None] * len(inputs)


def test_utc_day_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        days = evaluate(spark, utc_day, [-1, 0, 1544399999, 1544400000, 2**62], BIGINT)
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2018, 12, 9),
        date(2018, 12, 10),
        None,
    ]


def test_timezone_aware_datetime_converts_to_utc():
    tokyo_time = datetime(2018, 12, 10, 15, tzinfo=timezone(timedelta(hours=9)))
    assert as_utc(tokyo_time) == datetime(2018, 12, 10, 6)
    assert (
        epoch_seconds(tokyo_time)
        == epoch_seconds(datetime(2018, 12, 10, 6))
        == 1544421600
    )


def test_lookback_window_is_open_ended_and_holdout_window_is_bounded():
    assert DayWindow.lookback(date(2018, 12, 10), 60) == DayWindow(
        date(2018, 10, 11), None
    )
    assert DayWindow.before(date(2018, 11, 30), 10) == DayWindow(
        date(2018, 11, 20), date(2018, 11, 29)
    )


@pytest.mark.parametrize("places", [4, 8, 12])
def test_round_half_even_uses_shortest_decimal_representation(spark, places):
    rng = random.Random(places)
    ties = [float(f"{rng.randrange(-(10**6), 10**6)}.5e-{places}") for _ in range(1000)]
    near_ties = [math.nextafter(tie, rng.choice([-math.inf, math.inf])) for tie in ties]
    values = (
        ties
        + near_ties
        + [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(1000)]
    )
    actual = evaluate(
        spark, lambda value: round_half_even(value, places), values, DOUBLE
    )
    assert actual == [brute_force.half_even(value, places) for value in values]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, is_finite, values, DOUBLE) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize(
    ("count", "expected"),
    [(2, "ab"), (-2, "bc"), (0, ""), (3, "abc"), (5, "abc"), (-5, "abc")],
)
def test_take_head_or_tail(spark, count, expected):
    actual = evaluate(
        spark,
        lambda values: take_head_or_tail(values, count),
        [list("abc"), [], None],
        ArrayType(STRING),
    )
    assert actual == [list(expected), [], None]


def test_unknown_measure_defaults_to_cooccurrence_unless_strict():
    assert get_measure("cosine") is COSINE
    assert get_measure("Cosine") is COOCCURRENCE
    with pytest.raises(ValueError, match="Cosine"):
        get_measure("Cosine", strict=True)


def test_g_statistic_is_zero_for_independent_games_with_large_counts():
    pair_counts = {
        "common": 10**9,
        "users1": 5 * 10**9,
        "users2": 2 * 10**9,
        "population": 10**10,
    }
    assert (
        g_statistic(
            np, {name: np.array([count]) for name, count in pair_counts.items()}
        )
        == 0
    )
