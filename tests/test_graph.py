"""Test graph algorithms against Python reference implementations and on graphs that need many iterations."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from coplay.graph import core
from coplay.graph.communities import detect_communities
from coplay.graph.components import find_game_families
from coplay.graph.core import find_dense_core
from coplay.graph.neighbour_graph import NeighbourGraph
from coplay.graph.walks import compute_exposure, pagerank, compute_hops_from_popular
from coplay.queries import common_sql, graph, graph_sql
from coplay.sources.schemas import BIGINT, DOUBLE, PREFERENCES, STRING, build_schema
from coplay.staging import stage
from tests.support import (
    frame,
    collect_as_dict,
    rows,
    run_sql,
    settings,
    generate_skewed_ratings,
    to_triples,
)


def build_graph(spark, user_counts, edges):
    vertices_df = frame(
        spark, user_counts.items(), build_schema(itemid=STRING, users=BIGINT)
    )
    edges_df = frame(
        spark, to_triples(edges), build_schema(src=STRING, dst=STRING, weight=DOUBLE)
    )
    return NeighbourGraph(stage(vertices_df), stage(edges_df))


def modularity(edges, community_by_game):
    undirected = {tuple(sorted(pair)): weight for pair, weight in edges.items()}
    total_weight = sum(undirected.values())
    volumes = Counter()
    for pair, weight in undirected.items():
        for game in pair:
            volumes[community_by_game[game]] += weight
    internal_weight = sum(
        weight
        for (src, dst), weight in undirected.items()
        if community_by_game[src] == community_by_game[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def reference_pagerank(games, edges):
    transitions = np.array(
        [[edges.get((src, dst), 0.0) for dst in games] for src in games]
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            games,
            np.linalg.solve(
                np.eye(len(games)) - 0.85 * transitions.T,
                [0.15 / len(games)] * len(games),
            ),
        )
    )


def reference_k_core(ratings, min_user_degree, min_game_degree):
    core, previous_core = ratings, None
    while core != previous_core:
        user_degrees, game_degrees = Counter(user for user, _ in core), Counter(
            game for _, game in core
        )
        previous_core, core = core, {
            (u, g): core[u, g]
            for u, g in core
            if user_degrees[u] >= min_user_degree and game_degrees[g] >= min_game_degree
        }
    return sorted(
        (user, game, pref, user_degrees[user], game_degrees[game])
        for user, game, pref in to_triples(core)
    )


def test_pagerank_matches_reference(spark):
    games = ["", "a", "b", "dead end", "alone"]
    edges = {
        ("", "a"): 0.1,
        ("", "dead end"): 0.3,
        ("a", "b"): 0.5,
        ("b", ""): 0.2,
        ("b", "a"): 0.5,
    }
    actual = collect_as_dict(
        pagerank(build_graph(spark, dict.fromkeys(games, 1), edges))
    )
    assert actual == pytest.approx(reference_pagerank(games, edges), rel=1e-7)


def test_centrality_matches_reference_on_edge_case_data(spark, odd_dir):
    games = list(collect_as_dict(run_sql(graph_sql.GAMES, odd_dir)))
    edges = collect_as_dict(run_sql(graph_sql.EDGES, odd_dir).drop_columns("place"))
    assert collect_as_dict(graph.game_centrality(spark, odd_dir)) == pytest.approx(
        reference_pagerank(games, edges), rel=1e-7
    )


def test_connected_component_spans_long_chain_of_mutual_edges_only(spark):
    chain = [f"g{index:03d}" for index in range(100)]
    edges = {
        pair: 1.0 for edge in zip(chain, chain[1:]) for pair in permutations(edge)
    } | {("", "g050"): 1.0}
    result_df = find_game_families(
        build_graph(spark, dict.fromkeys(["", *chain], 1), edges)
    )
    assert rows(result_df) == [("", "", 1), *((game, "g000", 100) for game in chain)]


def test_hops_from_popular_traverse_full_directed_paths(spark):
    chain = ["top", *(f"g{index}" for index in range(9))]
    user_counts = dict.fromkeys([*chain, "upstream"], 1) | {"top": 9, "second": 5}
    edges = dict.fromkeys(
        [*zip(chain, chain[1:]), ("second", "g0"), ("upstream", "top")], 1.0
    )
    assert rows(compute_hops_from_popular(build_graph(spark, user_counts, edges))) == [
        *((f"g{index}", index + 1, "second") for index in range(9)),
        ("second", 0, "second"),
        ("top", 0, "top"),
        ("upstream", None, None),
    ]


def test_exposure_counts_incoming_edges(spark):
    result_df = compute_exposure(
        build_graph(
            spark,
            {"a": 1, "b": 10, "c": 100},
            {("a", "c"): 0.1, ("b", "c"): 0.2, ("c", "b"): 0.2},
        )
    )
    assert rows(result_df) == [("a", 1, 0, 0), ("b", 10, 1, 100), ("c", 100, 2, 11)]


def test_communities_separate_two_cliques(spark):
    edges = {
        pair: 1.0 for clique in ("abcd", "wxyz") for pair in permutations(clique, 2)
    } | {("d", "w"): 0.1}
    actual = collect_as_dict(
        detect_communities(
            build_graph(spark, dict.fromkeys(["", *"abcdwxyz"], 1), edges)
        )
    )
    assert actual == {"": ""} | dict.fromkeys("abcd", "a") | dict.fromkeys("wxyz", "w")


def test_play_log_communities_are_deterministic_with_high_modularity(spark, medium_dir):
    actual = collect_as_dict(graph.game_communities(spark, medium_dir))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_as_dict(graph.game_communities(spark, medium_dir)) == actual
    assert actual.keys() == collect_as_dict(run_sql(graph_sql.GAMES, medium_dir)).keys()
    assert all(actual[label] == label <= game for game, label in actual.items())
    assert (
        modularity(
            collect_as_dict(run_sql(graph_sql.EDGES, medium_dir).drop_columns("place")),
            actual,
        )
        >= 0.55
    )


def test_dense_core_matches_reference_k_core(spark, limits):
    # Removals cascade: each node in this tail only falls below the minimum degree once the next one is removed.
    tail = {
        (f"t{index}", f"tail{index + step}"): 1.0
        for index in range(5)
        for step in (0, 1)
    }
    ratings = generate_skewed_ratings() | tail | {("shared", "tail0"): 1.0}
    result_df = find_dense_core(
        frame(spark, to_triples(ratings), PREFERENCES), per_user=2, per_game=2
    )
    assert rows(result_df) == reference_k_core(ratings, 2, 2)


def test_dense_core_prunes_long_chain_in_few_passes_and_keeps_cycle(spark, monkeypatch):
    cycle = {
        (f"r{index}", f"ring{(index + step) % 9}"): 1.0
        for index in range(9)
        for step in (0, 1)
    }
    chain = {
        (f"c{index}", f"chain{index + step}"): 1.0
        for index in range(300)
        for step in (0, 1)
    }
    ratings = cycle | chain | {("r0", "chain0"): 1.0}
    passes = []
    original_scratch_table = core.scratch_table
    monkeypatch.setattr(core, "_PASSES_PER_SHORTCUT", 2)
    monkeypatch.setattr(
        core,
        "scratch_table",
        lambda degrees: passes.append(1) or original_scratch_table(degrees),
    )
    assert (
        rows(find_dense_core(frame(spark, to_triples(ratings), PREFERENCES), 2, 2))
        == reference_k_core(ratings, 2, 2)
        != []
    )
    assert len(passes) <= 4


def test_dense_core_matches_reference_on_edge_case_data(spark, odd_dir):
    ratings = collect_as_dict(
        run_sql(common_sql.RATINGS, odd_dir), "userid", "itemid", "pref"
    )
    assert (
        rows(graph.ratings_dense_core(spark, odd_dir))
        == reference_k_core(ratings, 3, 5)
        != []
    )


def test_dense_core_can_be_empty(spark):
    assert (
        rows(
            find_dense_core(
                frame(spark, to_triples(generate_skewed_ratings()), PREFERENCES),
                per_user=6,
                per_game=2,
            )
        )
        == []
    )
