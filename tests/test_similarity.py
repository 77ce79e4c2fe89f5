"""Tests for similarity matrices, nearest neighbours and association rules."""

import random
from collections import Counter
from itertools import combinations

import pytest

from coplay.functions.measures import COSINE, MEASURES
from coplay.limits import TILE_SIDE
from coplay.operators.giants import find_heavy_users
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.rules import mine_association_rules
from coplay.operators.similarity import (
    find_nearest_neighbours,
    find_neighbours_by_measure,
    compute_similarity_matrix,
)
from coplay.sources.schemas import PREFERENCES
from tests import brute_force
from tests.support import (
    frame,
    collect_as_dict,
    rows,
    settings,
    generate_skewed_ratings,
    to_triples,
)

RATINGS = generate_skewed_ratings()

# Small enough to work out by hand. Game D has no user in common with any other.
EXAMPLE_RATINGS = {
    ("u1", "A"): 5.0,
    ("u1", "B"): 3.0,
    ("u2", "A"): 4.0,
    ("u2", "B"): 4.0,
    ("u2", "C"): 2.0,
    ("u3", "B"): 2.0,
    ("u3", "C"): 5.0,
    ("u4", "A"): 1.0,
    ("u5", "D"): 3.0,
}
EXAMPLE_SIMILARITIES = {
    "cooccurrence": {"AB": 0.6666666667, "AC": 0.4082482905, "BC": 0.8164965809},
    "cosine": {"AB": 0.8882557953, "AC": 0.2292273020, "BC": 0.6206896552},
    "euclidean": {"AB": 0.6666666667, "AC": 0.3333333333, "BC": 0.4342585459},
    "logLikelihoodSimilar": {
        "AB": 0.1216072703,
        "AC": 0.1216072703,
        "BC": 0.7443129878,
    },
}


def build_audiences(spark, ratings):
    return InteractionMatrix.of(frame(spark, to_triples(ratings), PREFERENCES))


def test_similarity_matrices_match_worked_example(spark):
    interactions = build_audiences(spark, EXAMPLE_RATINGS)
    for name, similarities in EXAMPLE_SIMILARITIES.items():
        expected = {
            tuple(ordered_pair): value
            for pair, value in similarities.items()
            for ordered_pair in (pair, pair[::-1])
        }
        assert collect_as_dict(
            compute_similarity_matrix(interactions, MEASURES[name])
        ) == pytest.approx(expected, abs=1e-10), name


def test_similarity_matrices_match_brute_force(spark, limits):
    interactions = build_audiences(spark, RATINGS)
    for name, measure in MEASURES.items():
        expected = brute_force.compute_similarities(RATINGS, name)
        assert collect_as_dict(
            compute_similarity_matrix(interactions, measure)
        ) == pytest.approx(expected, abs=1e-12), name


def test_cosine_drops_zero_norm_games_but_keeps_zero_and_negative_similarities(spark):
    ratings = {
        ("u", "zero"): 0.0,
        ("u", "a"): 2.0,
        ("u", "b"): -1.0,
        ("u", "c"): 0.0,
        ("v", "c"): 1.0,
    }
    matrix = compute_similarity_matrix(build_audiences(spark, ratings), COSINE)
    assert collect_as_dict(matrix.filter("itemid1 < itemid2")) == {
        ("a", "b"): -1.0,
        ("a", "c"): 0.0,
        ("b", "c"): 0.0,
    }


def test_neighbours_match_top_k_of_full_matrix(spark, limits):
    actual = find_neighbours_by_measure(
        build_audiences(spark, RATINGS), list(MEASURES), k=3
    )
    expected = [
        (name, *pair)
        for name in MEASURES
        for pair in brute_force.top_k_per_group(
            brute_force.compute_similarities(RATINGS, name), 3, 8
        )
    ]
    assert rows(actual, "measure", "itemid1", "itemid2") == sorted(expected)


@pytest.mark.parametrize("giants", [1, 3])
def test_heavy_user_plan_preserves_neighbours(spark, limits, giants):
    rng, ratings = random.Random(giants), generate_skewed_ratings(giants)
    catalogue = sorted({game for _, game in ratings}) + [
        f"rare{index}" for index in range(40)
    ]
    ratings |= {
        (f"giant{index}", game): 1.0
        for index in range(giants)
        for game in rng.sample(catalogue, 80)
    }
    with settings(spark, {TILE_SIDE.key: 60}):
        interactions = build_audiences(spark, ratings)
        assert len(find_heavy_users(interactions, k=2)) == giants
        actual = collect_as_dict(
            find_nearest_neighbours(interactions, k=2),
            "itemid1",
            "itemid2",
            "similarity",
        )
    assert actual == brute_force.top_k_per_group(
        brute_force.compute_similarities(ratings, "cooccurrence"), 2
    )


@pytest.mark.parametrize("giants", [1, 2])
def test_heavy_user_plan_preserves_neighbours_for_all_measures(spark, giants):
    # Build a long tail with many tied similarities. Regular users raise some of them and lower others.
    rng, ratings = random.Random(giants), generate_skewed_ratings(
        giants, users=30, games=25
    )
    long_tail_games = [f"rare{index:03d}" for index in range(130)]
    catalogue = sorted({game for _, game in ratings}) + long_tail_games
    for heavy_user_index in range(giants):
        ratings |= {
            (f"giant{heavy_user_index}", game): rng.choice([-1.0, 2.0, 2.0])
            for game in rng.sample(catalogue, 145)
        }
    for index, game in enumerate(long_tail_games):
        ratings[f"fan{index % 45}", game] = rng.choice([-3.0, 3.0])
    with settings(spark, {TILE_SIDE.key: 64}):
        interactions = build_audiences(spark, ratings)
        assert len(find_heavy_users(interactions, 2, list(MEASURES.values()))) == giants
        for measure_names in (list(MEASURES), ["euclidean"], ["logLikelihoodSimilar"]):
            actual = collect_as_dict(
                find_neighbours_by_measure(interactions, measure_names, k=2).drop(
                    "place"
                )
            )
            top_k_by_measure = {
                name: brute_force.top_k_per_group(
                    brute_force.compute_similarities(ratings, name), 2, 8
                )
                for name in measure_names
            }
            expected = {
                (name, *pair): value
                for name in measure_names
                for pair, value in top_k_by_measure[name].items()
            }
            assert actual == pytest.approx(expected, abs=1e-8)


def test_association_rules_match_brute_force(spark, limits):
    rng = random.Random(1)
    baskets = {
        f"u{index}": sorted({"hot", *rng.sample("abcdefg", rng.randint(0, 3))})
        for index in range(60)
    }
    support = Counter(
        itemset
        for basket in baskets.values()
        for n in (1, 2, 3)
        for itemset in combinations(basket, n)
    )
    expected = [
        (
            list(antecedent_games),
            game,
            count,
            count / support[antecedent_games],
            count / support[antecedent_games] * 60 / support[game,],
        )
        for itemset, count in support.items()
        for game in itemset
        if (antecedent_games := tuple(other for other in itemset if other != game))
        and count >= max(4, support[antecedent_games] / 4)
    ]
    interactions = build_audiences(
        spark,
        {(user, game): 1.0 for user, basket in baskets.items() for game in basket},
    )
    assert any(len(antecedent) == 2 for antecedent, *_ in expected)
    assert rows(
        mine_association_rules(interactions, support=4, confidence=0.25)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "ratings", [{}, {("u", "a"): 1.0, ("v", "b"): 1.0}], ids=["empty", "disjoint"]
)
def test_returns_no_neighbours_without_common_users(spark, ratings):
    assert rows(find_nearest_neighbours(build_audiences(spark, ratings))) == []
