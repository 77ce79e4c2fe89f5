"""Test that approximate queries match exact results within their documented error bounds."""

import math
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from coplay.approx.game_pairs import (
    recommend_unseen_from_neighbours,
    strong_cosine_pairs,
)
from coplay.approx.similar_users import choose_lsh_bands, find_similar_users
from coplay.approx.sketches import estimate_audience_sizes, build_audience_sketches
from coplay.operators.pairs import InteractionMatrix
from coplay.queries import approx, approx_sql
from coplay.sources.play_log import get_valid_plays
from coplay.sources.schemas import PLAY_LOG, PREFERENCES, USER_GAME
from tests import brute_force
from tests.support import (
    EDGE_CASE_IDS,
    frame,
    collect_as_dict,
    make_play_row,
    rows,
    run_sql,
    generate_skewed_ratings,
    to_triples,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates_within_tolerance(spark, data_dir):
    actual = collect_as_dict(approx.approx_game_audience(spark, data_dir))
    exact = collect_as_dict(run_sql(approx_sql.EXACT_AUDIENCES, data_dir))
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_count_each_edge_case_id_once(spark):
    log_df = frame(
        spark,
        [
            make_play_row(user, "g", ymd=ymd)
            for user in EDGE_CASE_IDS
            for ymd in ("20181209", "2031-01-01")
        ],
        PLAY_LOG,
    )
    assert rows(
        estimate_audience_sizes(
            build_audience_sketches(get_valid_plays(log_df)), date(2018, 12, 10), [1]
        )
    ) == [(1, "g", len(EDGE_CASE_IDS))]


def test_playtime_quantiles(spark, data_dir):
    exact = collect_as_dict(run_sql(approx_sql.SORTED_PLAYTIMES, data_dir))
    actual = rows(approx.approx_playtime_quantiles(spark, data_dir))
    assert [game for game, *_ in actual] == list(exact)
    for game, count, too_short, too_long, *quantiles in actual:
        playtimes = exact[game]
        assert count == len(playtimes)
        assert (too_short, too_long) == (
            sum(value <= 60 for value in playtimes),
            sum(value >= 3600 for value in playtimes),
        )
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                value
                in playtimes[
                    max(math.floor((probability - 0.01) * count) - 1, 0) : math.ceil(
                        (probability + 0.01) * count
                    )
                ]
            )


def test_cosine_pairs(spark, data_dir):
    actual = collect_as_dict(approx.approx_cosine_pairs(spark, data_dir))
    exact = collect_as_dict(run_sql(approx_sql.EXACT_COSINES, data_dir))
    assert min(actual.values()) >= 0.1
    assert actual.keys() >= {pair for pair, value in exact.items() if value >= 0.15}
    assert actual == pytest.approx({pair: exact[pair] for pair in actual}, rel=0.2)


def test_cosine_pairs_for_popular_game_dominated_by_few_high_ratings(spark):
    ratings = {
        (str(user), "large"): 5.0 if user < 320 else 0.5 for user in range(20_000)
    }
    ratings |= {(str(user), f"small{user % 20}"): 5.0 for user in range(320)} | {
        ("400", "weak"): 5.0
    }
    actual = collect_as_dict(
        strong_cosine_pairs(
            InteractionMatrix.of(frame(spark, to_triples(ratings), PREFERENCES)),
            threshold=0.1,
        )
    )
    assert actual == pytest.approx(
        {("large", f"small{game}"): 20 / math.sqrt(12_920) for game in range(20)}
    )


def test_similar_users_from_play_log(spark, data_dir):
    actual = rows(approx.approx_similar_users(spark, data_dir))
    exact = rows(run_sql(approx_sql.EXACT_SIMILAR_USERS, data_dir))
    assert Counter(actual) <= Counter(exact)
    assert len(exact) - len(actual) <= max(1, len(exact) // 10)


def test_finds_all_duplicate_and_near_duplicate_user_pairs(spark, limits):
    games_by_user = {
        user: set("abcdefghij")
        for user in [*EDGE_CASE_IDS, *(f"clone{index}" for index in range(20))]
    }
    games_by_user |= {"near": set("abcdefghiz"), "also near": set("abcdefghiz")}
    games_by_user |= {"far": set("abcdevwxyz"), "few": set("abcdefghi")}
    plays_df = frame(
        spark,
        [(user, game) for user, games in games_by_user.items() for game in games],
        USER_GAME,
    )
    expected = [
        (user1, user2, len(games_by_user[user1] & games_by_user[user2]), jaccard)
        for user1, user2 in combinations(sorted(games_by_user.keys() - {"few"}), 2)
        if (
            jaccard := len(games_by_user[user1] & games_by_user[user2])
            / len(games_by_user[user1] | games_by_user[user2])
        )
        >= 0.7
    ]
    assert rows(find_similar_users(plays_df, threshold=0.7, least_games=10)) == expected


@pytest.mark.parametrize("users", [0, 10**3, 10**9])
def test_lsh_bands_bound_false_negative_rate_at_any_scale(users):
    bands, rows_per_band = choose_lsh_bands(users, threshold=0.7, miss=0.01)
    assert (1 - 0.7**rows_per_band) ** bands <= 0.01


def test_unseen_top_n_scores_are_near_optimal(spark, data_dir):
    actual = collect_as_dict(approx.approx_unseen_top_n(spark, data_dir))
    exact = collect_as_dict(run_sql(approx_sql.EXACT_UNRATED_SCORES, data_dir))
    exact_top_k = brute_force.top_k_per_group(exact, 8)
    ranks = {
        user: sorted(games.values())
        for user, games in brute_force.group_values(actual).items()
    }
    assert ranks == {
        user: list(range(1, len(games) + 1))
        for user, games in brute_force.group_values(exact_top_k).items()
    }
    assert sum(exact[pair] for pair in actual) >= 0.95 * sum(exact_top_k.values())


def test_falls_back_to_exact_scoring_when_all_neighbours_are_seen(spark):
    games_by_user = {"u": "ab", "v": "ab", "bridge": "bc", "x": "cd", "y": "cd"}
    ratings = {
        (user, game): 1.0 for user, games in games_by_user.items() for game in games
    }
    result_df = recommend_unseen_from_neighbours(
        frame(spark, to_triples(ratings), PREFERENCES), depth=1
    )
    scores = brute_force.compute_scores(
        ratings, brute_force.compute_similarities(ratings, "cooccurrence")
    )
    assert collect_as_dict(result_df.drop("place")) == pytest.approx(
        brute_force.filter_unseen(scores, ratings)
    )


@pytest.mark.parametrize("share", [0.5, 0.99])
def test_neighbour_depth_increases_until_target_score_share_is_met(spark, share):
    ratings = generate_skewed_ratings()
    exact = brute_force.filter_unseen(
        brute_force.compute_scores(
            ratings, brute_force.compute_similarities(ratings, "cooccurrence")
        ),
        ratings,
    )
    result_df = recommend_unseen_from_neighbours(
        frame(spark, to_triples(ratings), PREFERENCES), depth=1, length=2, share=share
    )
    actual = collect_as_dict(result_df.drop("place"))
    assert sum(exact[pair] for pair in actual) >= share * sum(
        brute_force.top_k_per_group(exact, 2).values()
    )
