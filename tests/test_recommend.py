"""Tests for candidate scoring and the recommendation lists built from the scores."""

from collections import Counter
from datetime import datetime

import pytest

from coplay.operators.lists import (
    get_top_users_per_game,
    predict_from_neighbours,
    recommend_with_popular_fallback,
    recommend_with_explanations,
)
from coplay.operators.recommend import (
    score_candidates,
    to_documents,
    best_fraction,
    recommend_top_unseen,
)
from coplay.sources.schemas import PREFERENCES, SIMILARITIES, STRING, build_schema
from tests import brute_force
from tests.support import (
    frame,
    collect_as_dict,
    rows,
    generate_skewed_ratings,
    to_triples,
)
from tests.test_similarity import EXAMPLE_RATINGS

RATINGS = generate_skewed_ratings()
LINKS = brute_force.top_k_per_group(
    brute_force.compute_similarities(RATINGS, "cosine"), 5
) | {("a", "unrated"): -0.5, ("no", "a"): 1.0}


def make_input_dfs(spark, ratings=RATINGS, similarities=LINKS):
    return frame(spark, to_triples(ratings), PREFERENCES), frame(
        spark, to_triples(similarities), SIMILARITIES
    )


@pytest.mark.parametrize(
    ("k", "expected"),
    [
        (
            8,
            [
                ("u1", "C", 4.4907),
                ("u2", "C", 4.899),
                ("u3", "B", 4.0825),
                ("u4", "B", 0.6667),
            ],
        ),
        (1, [("u1", "B", 3.3333), ("u2", "B", 4.2997), ("u3", "B", 4.0825)]),
    ],
)
def test_recommendations_match_worked_example(spark, k, expected):
    neighbours = brute_force.top_k_per_group(
        brute_force.compute_similarities(EXAMPLE_RATINGS, "cooccurrence"), k
    )
    assert (
        rows(best_fraction(*make_input_dfs(spark, EXAMPLE_RATINGS, neighbours)))
        == expected
    )


@pytest.mark.parametrize("exclude_seen", [False, True])
def test_top_half_matches_brute_force(spark, limits, exclude_seen):
    actual = best_fraction(*make_input_dfs(spark), exclude_seen=exclude_seen)
    assert collect_as_dict(actual) == brute_force.recommend_top_half(
        RATINGS, LINKS, exclude_seen
    )


def test_candidate_scores_match_brute_force(spark, limits):
    actual = score_candidates(*make_input_dfs(spark)).toArrow()
    expected = brute_force.compute_scores(RATINGS, LINKS)
    assert collect_as_dict(actual, "userid", "itemid", "pref") == pytest.approx(
        expected
    )
    assert collect_as_dict(
        actual, "userid", "itemid", "sources"
    ) == brute_force.compute_scores(RATINGS, LINKS, lambda term: 1)
    assert collect_as_dict(actual, "userid", "itemid", "seen") == {
        pair: pair in RATINGS for pair in expected
    }


def test_top_unseen_games_match_brute_force(spark, limits):
    expected = brute_force.top_k_per_group(
        brute_force.filter_unseen(brute_force.compute_scores(RATINGS, LINKS), RATINGS),
        3,
        places=8,
    )
    assert collect_as_dict(
        recommend_top_unseen(*make_input_dfs(spark), length=3).drop("place")
    ) == pytest.approx(expected)


def test_fallback_pads_short_lists_with_popular_games(spark, limits):
    extra_users_df = frame(
        spark, [("newcomer",), ("newcomer",), (None,)], build_schema(userid=STRING)
    )
    actual = collect_as_dict(
        recommend_with_popular_fallback(
            *make_input_dfs(spark), extra_users_df, length=7
        ),
        "userid",
        "place",
        "itemid",
    )
    rating_counts = Counter(game for _, game in RATINGS)
    scores_by_user = brute_force.group_values(
        brute_force.filter_unseen(brute_force.compute_scores(RATINGS, LINKS), RATINGS)
    )
    expected = {}
    for user in {"newcomer", *(user for user, _ in RATINGS)}:
        similar = sorted(
            (-brute_force.half_even(score, 8), game)
            for game, score in scores_by_user[user].items()
        )
        popular = sorted(
            (-rating_counts[game], game)
            for game in rating_counts.keys() - scores_by_user[user]
            if (user, game) not in RATINGS
        )
        expected |= {
            (user, rank): game
            for rank, (_, game) in enumerate((similar + popular)[:7], start=1)
        }
    assert actual == expected


def test_explanations_list_top_contributing_games(spark):
    ratings = {("u", game): pref for game, pref in zip("abcd", [1.0, 4.0, 2.0, 2.0])}
    similarities = {(game, "new"): 0.5 for game in "abcd"} | {("a", "b"): 1.0}
    assert rows(
        recommend_with_explanations(*make_input_dfs(spark, ratings, similarities))
    ) == [("u", "new", 4.5, ["b", "c", "d"], 2.0)]


def test_audience_size_is_counted_before_top_n_limit(spark):
    ratings = {
        ("u", "a"): 1.0,
        ("v", "a"): 3.0,
        ("w", "a"): 1.0,
        ("owner", "a"): 5.0,
        ("owner", "b"): 0.0,
    }
    actual = get_top_users_per_game(
        *make_input_dfs(spark, ratings, {("a", "b"): 0.5}), size=2
    )
    assert rows(actual) == [("b", "u", 0.5, 2, 3), ("b", "v", 1.5, 1, 3)]


def test_predicts_rating_only_when_neighbours_exist(spark):
    test_df = frame(
        spark, [("u1", "C", 4.0), ("u5", "A", 1.0), ("stranger", "A", 2.0)], PREFERENCES
    )
    actual = predict_from_neighbours(
        frame(spark, to_triples(EXAMPLE_RATINGS), PREFERENCES), test_df
    )
    weighted_mean = (0.2292273020 * 5 + 0.6206896552 * 3) / (
        0.2292273020 + 0.6206896552
    )
    assert rows(actual) == [
        ("stranger", "A", 2.0, 0, None),
        ("u1", "C", 4.0, 2, pytest.approx(weighted_mean)),
        ("u5", "A", 1.0, 0, None),
    ]


def test_to_documents_adds_key_and_timestamp(spark):
    recommendations_df = frame(spark, [("u", "g", 1.0), ("", "", 2.0)], PREFERENCES)
    run_time = datetime(2018, 12, 10, 6)
    assert rows(to_documents(recommendations_df, run_time), "recommid", "ts") == [
        ("", 1544421600),
        ("ug", 1544421600),
    ]
    assert rows(to_documents(recommendations_df, run_time, "_"), "recommid") == [
        ("_",),
        ("u_g",),
    ]
