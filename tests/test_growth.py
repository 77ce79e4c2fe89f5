"""Shuffle volume scales with the input and task size stays bounded, without changing the results."""

import random
from collections import Counter
from datetime import date
from itertools import groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    translate,
    when,
)

from coplay.functions.measures import LOG_LIKELIHOOD, MEASURES
from coplay.graph.neighbour_graph import NeighbourGraph
from coplay.graph.walks import recommend_by_walk
from coplay.learning import factors
from coplay.learning.blend import build_blend_features
from coplay.limits import BLOCK_ROWS, BROADCAST_BYTES, TASK_ROWS, TILE_SIDE
from coplay.operators import sparse
from coplay.operators.blocks import SparseProductSpec
from coplay.operators.diversity import rerank_for_diversity
from coplay.operators.evaluation import precision_recall
from coplay.operators.joins import tiled_join
from coplay.operators.lists import predict_from_neighbours
from coplay.operators.pairs import InteractionMatrix
from coplay.operators.preferences import SCHEMES, Usage
from coplay.operators.ranking import top_k
from coplay.operators.recommend import (
    best_fraction,
    recommend_top_unseen,
    join_neighbours,
    stage_inputs,
)
from coplay.operators.sequels import find_next_games
from coplay.operators.similarity import (
    find_nearest_neighbours,
    find_neighbours_by_measure,
    compute_similarity_matrix,
)
from coplay.plans.daily import RunSettings
from coplay.plans.experiments import compare_measures, sweep_windows_and_schemes
from coplay.sinks.tables import save
from coplay.sources.play_log import get_valid_plays
from coplay.sources.schemas import PLAY_LOG, PREFERENCES, SIMILARITIES
from tests.support import (
    frame,
    collect_as_dict,
    make_play_row,
    rows,
    settings,
    to_triples,
)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_diversity_rerank_joins_candidates_only_to_selected_games(spark, capsys):
    scores = frame(
        spark, [("u", "hub", 4.0), ("u", "g7", 3.0), ("u", "loner", 2.0)], PREFERENCES
    )
    reranked = rerank_for_diversity(
        scores,
        frame(spark, [(f"g{game}", "hub", 0.5) for game in range(300)], SIMILARITIES),
        10,
    )
    joins = [
        line for line in get_query_plan(reranked, capsys).splitlines() if "Join" in line
    ]
    assert joins and all("other#" in join for join in joins)
    assert rows(reranked, "place", "itemid", "gain") == [
        (1, "hub", 1.0),
        (2, "loner", 0.5),
        (3, "g7", 0.25),
    ]


def generate_random_ratings(num_users, num_games, ratings_per_user):
    rng = random.Random(0)
    pairs = [
        (f"u{user}", f"g{game}")
        for user in range(num_users)
        for game in rng.sample(range(num_games), ratings_per_user)
    ]
    return {pair: rng.randint(1, 10) / 2 for pair in pairs}


@pytest.fixture
def products(monkeypatch):
    """Capture the term count and output cells of each sparse matrix product."""
    captured = []
    for name in ("_by_result", "_by_key"):

        def spy(left, right, load, *args, original=getattr(sparse, name)):
            captured.append((load.terms, cells := original(left, right, load, *args)))
            return cells

        monkeypatch.setattr(sparse, name, spy)
    return captured


@pytest.fixture
def shuffled(monkeypatch):
    """Capture each DataFrame shuffled by a sparse matrix product."""
    captured = []
    apply_to_blocks = sparse._apply_to_blocks

    def spy(blocks, *args):
        captured.append(blocks)
        return apply_to_blocks(blocks, *args)

    monkeypatch.setattr(sparse, "_apply_to_blocks", spy)
    return captured


def test_large_matrix_is_shuffled_once_and_scores_are_pruned(spark, products, shuffled):
    ratings = generate_random_ratings(1500, 120, 3) | {
        ("u0", "g0"): -4.0,
        ("indifferent", "g1"): 0.0,
    }
    links = {
        (f"g{a}", f"g{b}"): 0.5 ** min(abs(a - b), 7)
        for a in range(120)
        for b in range(120)
        if a != b
    }
    inputs = frame(spark, to_triples(ratings), PREFERENCES), frame(
        spark, to_triples(links), SIMILARITIES
    )
    with settings(spark, {TASK_ROWS.key: 4000}):
        recommendations = rows(recommend_top_unseen(*inputs, length=3))
    assert products[-1][1].count() < 2 * len(recommendations)
    assert max(blocks.count() for blocks in shuffled) <= len(links) + len(ratings)
    assert recommendations == rows(recommend_top_unseen(*inputs, length=3))


@pytest.mark.parametrize("k", [1, 8])
def test_sparse_input_uses_matrix_product_only_for_popular_games(spark, products, k):
    ratings = generate_random_ratings(300, 1500, 14) | {
        (f"u{user}", "hit"): 1.0 for user in range(0, 300, 3)
    }
    ratings |= {(f"twin of {user}", game): 1.0 for user, game in list(ratings)[:1400:2]}
    interactions = InteractionMatrix.of(frame(spark, to_triples(ratings), PREFERENCES))
    with settings(
        spark, {TASK_ROWS.key: 20_000, BLOCK_ROWS.key: 2000, TILE_SIDE.key: 50}
    ):
        result = rows(find_nearest_neighbours(interactions, k=k))
    assert [terms for terms, _ in products] == [100 * 15]
    assert result == rows(find_nearest_neighbours(interactions, k=k))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_partitions_are_sized_by_actual_neighbour_count(spark, broadcast_bytes):
    ratings = frame(
        spark, to_triples(generate_random_ratings(1000, 33, 2)), PREFERENCES
    )
    links = frame(
        spark,
        [(f"g{a}", f"g{b}", 0.5) for a in range(33) for b in range(33) if a != b],
        SIMILARITIES,
    )
    with settings(spark, {TASK_ROWS.key: 2000, BROADCAST_BYTES.key: broadcast_bytes}):
        sizes = collect_as_dict(
            join_neighbours(*stage_inputs(ratings, links))
            .groupBy(spark_partition_id())
            .count()
        ).values()
    assert sum(sizes) == 64_000 and max(sizes) < 4000


def assert_same_in_small_blocks(spark, shuffled, compute, task_rows=2000):
    """Assert that a block limit far below the task limit bounds block size without changing the result.

    The last column of the result must be numeric.
    """
    with settings(spark, {TASK_ROWS.key: task_rows, BLOCK_ROWS.key: 100}):
        result = collect_as_dict(compute())
    assert shuffled
    for blocks in shuffled:
        size = F.size("matches") if "matches" in blocks.columns else lit(1)
        assert (
            max(collect_as_dict(blocks.groupBy("block").agg(F.sum(size))).values())
            < 600
        )
    assert result == pytest.approx(collect_as_dict(compute()))


def test_prediction_uses_bounded_blocks(spark, shuffled):
    train_df = frame(
        spark, to_triples(generate_random_ratings(1200, 300, 3)), PREFERENCES
    )
    test_df = train_df.withColumn("itemid", translate("itemid", "12", "21"))
    assert_same_in_small_blocks(
        spark, shuffled, lambda: predict_from_neighbours(train_df, test_df)
    )


def make_plays_df(spark, pairs):
    log = [
        make_play_row(*pair, ymd=f"2018-12-0{index % 5 + 1}")
        for index, pair in enumerate(pairs)
    ]
    return get_valid_plays(frame(spark, log, PLAY_LOG))


def test_fit_factors_avoids_shuffling_a_vector_per_play_for_small_catalogue(
    spark, monkeypatch
):
    usage = Usage.of(
        make_plays_df(
            spark,
            generate_random_ratings(40, 20, 3) | generate_random_ratings(2, 20, 18),
        )
    )

    def fit_and_collect():
        model = factors.fit_factors(usage, rank=2, tolerance=0.3)
        return collect_as_dict(model.select("kind", "id", posexplode("factors")))

    with settings(spark, {BROADCAST_BYTES.key: 0}):
        expected = fit_and_collect()
    monkeypatch.delattr(factors, "_solve")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert fit_and_collect() == pytest.approx(expected, abs=1e-10)


def assert_no_strings_shuffled(shuffled):
    dtypes = [
        dtype
        for blocks in shuffled
        for name, dtype in blocks.dtypes
        if name.startswith("itemid")
    ]
    assert dtypes and not any("string" in dtype for dtype in dtypes)


def test_transition_counts_use_encoded_ids(spark, shuffled):
    result = find_next_games(
        make_plays_df(spark, [("u", "c"), ("u", "b"), ("u", "a")]), within_days=10, k=1
    )
    assert collect_as_dict(result, "itemid1", "itemid2") == {"b": "a", "c": "a"}
    assert_no_strings_shuffled(shuffled)


def test_prediction_uses_encoded_ids_and_clusters_ratings_by_user(spark, monkeypatch):
    join_spy = Mock(wraps=tiled_join)
    top_k_spy = Mock(wraps=top_k)
    monkeypatch.setattr("coplay.operators.lists.tiled_join", join_spy)
    monkeypatch.setattr("coplay.operators.lists.top_k", top_k_spy)
    train_df = frame(
        spark, to_triples(generate_random_ratings(50, 10, 4)), PREFERENCES
    ).repartition(4, "itemid")
    predict_from_neighbours(train_df, frame(spark, [("u0", "g0", 1.0)], PREFERENCES))
    targets, known_ratings, _ = join_spy.call_args.args
    assert_no_strings_shuffled([targets, known_ratings, top_k_spy.call_args.args[0]])
    assert len(list(groupby(row.userid for row in known_ratings.collect()))) == 50


def test_prediction_keeps_edge_case_rows_and_breaks_ties_by_id_byte_order(
    spark, limits
):
    lower_id, higher_id = "\uff5e", "\U0001f3ae"
    train_rows = [("fan", game, 1.0) for game in ("", higher_id, lower_id, None)]
    train_rows += [("u", higher_id, -2.0), ("u", lower_id, 2.0), ("u", None, 0.5)]
    unmatched = [
        (None, "", 1.0),
        ("stranger", "", 2.0),
        ("u", None, 3.0),
        ("u", "new", 4.0),
    ]
    duplicates = [("u", "", 5.0)] * 2

    def predict(*inputs):
        return Counter(
            rows(
                predict_from_neighbours(
                    *(frame(spark, records, PREFERENCES) for records in inputs), k=1
                )
            )
        )

    expected = [(*row, 0, None) for row in unmatched] + [
        (*row, 1, 2.0) for row in duplicates
    ]
    assert predict(train_rows, unmatched + duplicates) == Counter(expected)
    assert predict([], duplicates) == {("u", "", 5.0, 0, None): 2}
    assert not predict(train_rows, [])


def test_blend_candidates_are_filtered_and_labelled_without_a_shuffle(spark, capsys):
    model = Usage.of(
        make_plays_df(spark, [*(("fan", game) for game in "abcd"), ("loner", "e")])
    )
    scoring, labels = (
        Usage.of(make_plays_df(spark, [("u", game) for game in games]))
        for games in ("ab", "ace")
    )
    assert (
        "Exchange"
        not in get_query_plan(build_blend_features(model, scoring), capsys).partition(
            "HashAggregate"
        )[0]
    )
    assert collect_as_dict(
        build_blend_features(model, scoring, labels), "itemid", "played"
    ) == {"c": True, "d": False}
    assert "LeftAnti" not in get_query_plan(
        build_blend_features(model, scoring, labels), capsys
    )


def test_game_totals_are_not_shuffled_with_partial_sums(spark, shuffled):
    interactions = InteractionMatrix.of(
        frame(spark, to_triples(generate_random_ratings(1200, 300, 3)), PREFERENCES)
    )
    with settings(spark, {TASK_ROWS.key: 2000}):
        result = rows(find_neighbours_by_measure(interactions, list(MEASURES)))
    assert not {"users2", "squares2"} & set(shuffled[-1].columns)
    assert result == rows(find_neighbours_by_measure(interactions, list(MEASURES)))


def test_scoring_many_users_against_few_links_uses_bounded_blocks(spark, shuffled):
    ratings = frame(
        spark, to_triples(generate_random_ratings(2000, 30, 3)), PREFERENCES
    )
    links = frame(
        spark, [(f"g{game}", f"g{game + 1}", 0.5) for game in range(30)], SIMILARITIES
    )
    assert_same_in_small_blocks(
        spark, shuffled, lambda: recommend_top_unseen(ratings, links), task_rows=20_000
    )


def test_random_walk_scoring_uses_encoded_ids(spark, shuffled):
    user_games = make_plays_df(
        spark, [("fan", "c"), ("fan", "b"), ("fan", "a")]
    ).select("userid", "itemid")
    result = recommend_by_walk(
        NeighbourGraph.of(user_games), user_games.filter("itemid = 'c'"), length=1
    )
    assert rows(result, "userid", "itemid") == [("fan", "a")]
    assert_no_strings_shuffled(shuffled)


def test_neighbour_search_uses_bounded_blocks_for_all_measures(spark, shuffled):
    interactions = InteractionMatrix.of(
        frame(spark, to_triples(generate_random_ratings(1200, 300, 3)), PREFERENCES)
    )
    assert_same_in_small_blocks(
        spark,
        shuffled,
        lambda: find_neighbours_by_measure(interactions, list(MEASURES)),
    )


@pytest.mark.parametrize("giant_games", [0, 300])
def test_neighbour_search_uses_bounded_blocks_even_when_ratings_fit_one_task(
    spark, shuffled, giant_games
):
    ratings = generate_random_ratings(1200, 300, 3) | {
        ("giant", f"g{game}"): 1.0 for game in range(giant_games)
    }
    with settings(spark, {TILE_SIDE.key: 32}):
        interactions = InteractionMatrix.of(
            frame(spark, to_triples(ratings), PREFERENCES)
        )
        assert_same_in_small_blocks(
            spark,
            shuffled,
            lambda: find_neighbours_by_measure(interactions, list(MEASURES)),
            task_rows=TASK_ROWS.default,
        )


def test_compare_measures_uses_encoded_ids(spark, shuffled):
    ratings = [
        ("fan", "a", 4.0),
        ("fan", "b", 4.0),
        ("u", "a", 4.0),
        ("u", "b", 5.0),
        ("u", "new", 5.0),
    ]
    rated_at = (
        when(col("pref") == 5, "2018-12-05")
        .otherwise("2018-11-05")
        .cast("timestamp_ntz")
    )
    result = compare_measures(
        frame(spark, ratings, PREFERENCES).withColumn("rated_at", rated_at),
        date(2018, 11, 30),
    )
    assert rows(result, "truth_total", "recommended_total", "hits") == [
        (2, 1, 1)
    ] * len(MEASURES)
    assert_no_strings_shuffled(shuffled)


def test_window_sweep_deduplicates_plays_and_ignores_invalid_rows(spark, limits):
    history = [make_play_row("fan", game, ymd="2018-10-15") for game in "abc"] + [
        make_play_row("", "a", ymd="20181110")
    ]
    history += [
        make_play_row(user, "a", ymd="2018-11-29") for user in ("u", "u", "gone", None)
    ]
    history += [
        make_play_row(user, "a", opens=opens, ymd="2018-11-29")
        for user, opens in (("unknown", None), ("idle", 0))
    ]
    holdout = [
        make_play_row(user, "b")
        for user in ("u", "u", "unknown", "idle", "newcomer", None)
    ]
    holdout += [
        make_play_row("u", "new"),
        make_play_row("u", None),
        make_play_row("", "c"),
    ]

    def get_totals(log):
        result = sweep_windows_and_schemes(
            frame(spark, log, PLAY_LOG), date(2018, 11, 30), [3, 30]
        )
        return rows(
            result, "scheme", "window_days", "truth_total", "recommended_total", "hits"
        )

    assert get_totals(history + holdout) == [
        (name, *totals) for name in SCHEMES for totals in ((3, 2, 1, 1), (30, 3, 2, 1))
    ]
    assert (
        get_totals(history)
        == get_totals([])
        == [(name, days, 0, 0, 0) for name in SCHEMES for days in (3, 30)]
    )


def test_window_sweep_uses_encoded_ids_and_shares_include_games_before_model_window(
    spark, monkeypatch
):
    scoring_spy = Mock(wraps=best_fraction)
    monkeypatch.setattr("coplay.plans.experiments.best_fraction", scoring_spy)
    log = [
        make_play_row("u", "old", opens=3, ymd="2018-11-05"),
        make_play_row("u", "a", ymd="2018-11-29"),
        make_play_row("u", "b"),
    ]
    sweep_windows_and_schemes(
        frame(spark, log, PLAY_LOG), date(2018, 11, 30), [30], RunSettings(model_days=5)
    )
    prefs, neighbours = (side.frame for side in scoring_spy.call_args.args[:2])
    assert ("opens_squared", 0.25**2) in rows(prefs, "scheme", "pref")
    assert_no_strings_shuffled([prefs, neighbours])


def test_full_similarity_matrix_uses_bounded_blocks(spark, shuffled):
    interactions = InteractionMatrix.of(
        frame(spark, to_triples(generate_random_ratings(1200, 300, 3)), PREFERENCES)
    )
    assert_same_in_small_blocks(
        spark, shuffled, lambda: compute_similarity_matrix(interactions, LOG_LIKELIHOOD)
    )


def test_long_matrix_rows_do_not_skew_block_sizes(spark, shuffled):
    ratings = [(f"u{game // 90}", f"g{game}", 1.0) for game in range(180)]
    interactions = InteractionMatrix.of(frame(spark, ratings, PREFERENCES))
    with settings(spark, {BLOCK_ROWS.key: 100}):
        sides = (
            interactions.members.select("userid", col("itemid").alias(name))
            for name in ("first", "second")
        )
        cells = sparse._by_key(
            *sides, interactions.load, SparseProductSpec(["first"], ["second"]), tasks=2
        )
    assert collect_as_dict(cells) == {
        (a, b): 1 for user, a, _ in ratings for other, b, _ in ratings if user == other
    }
    assert (
        max(
            collect_as_dict(
                shuffled[-1].groupBy("block").agg(F.sum(F.size("matches")))
            ).values()
        )
        <= 100
    )


def test_recommendations_are_zstd_compressed_and_evaluated_in_one_shuffle(
    spark, capsys, tmp_path
):
    recommendations, truth = (
        frame(spark, to_triples(generate_random_ratings(50, 10, per_user)), PREFERENCES)
        for per_user in (4, 2)
    )
    assert all(
        name.endswith(".zstd.parquet")
        for name in save(recommendations, str(tmp_path)).inputFiles()
    )
    metrics = precision_recall(recommendations, truth, distinct_rows=100_000)
    assert get_query_plan(metrics, capsys).count("Exchange hashpartitioning") == 1
    assert rows(metrics) == rows(precision_recall(recommendations, truth))


@pytest.mark.parametrize(
    "games, kind", [(1 << 16, "array<smallint>"), ((1 << 16) + 2, "array<int>")]
)
def test_partial_sums_use_narrowest_integer_type_for_encoded_ids(
    spark, shuffled, games, kind
):
    user_games = spark.range(games).select(
        expr("string(id div 2) AS userid"), expr("string(id) AS itemid")
    )
    with settings(spark, {TASK_ROWS.key: 30_000}):
        result = collect_as_dict(
            compute_similarity_matrix(InteractionMatrix.of(user_games))
        )
    assert dict(shuffled[-1].dtypes)["code2"] == kind
    assert result == {(str(game), str(game ^ 1)): 1.0 for game in range(games)}
