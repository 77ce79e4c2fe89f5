"""Trained models outperform simple baselines on holdout data, without data leakage."""

import math
from collections import Counter
from datetime import date, datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from coplay.functions.days import parse_day
from coplay.learning import logistic
from coplay.learning.biases import fit_biases
from coplay.learning.factor_lists import recommend_by_factors
from coplay.learning.factors import FACTORS, fit_factors
from coplay.learning.segments import UserProfiles, fit_centres
from coplay.limits import MAX_ITERATIONS, ConvergenceError
from coplay.operators.preferences import Usage
from coplay.plans import training
from coplay.queries import graph_sql, learned, learned_sql
from coplay.queries.inputs import Inputs
from coplay.sources.play_log import get_valid_plays
from coplay.sources.schemas import PLAY_LOG, PREFERENCES, USER_GAME, USER_RATINGS
from tests.support import (
    EDGE_CASE_IDS,
    TINY_LIMITS,
    frame,
    collect_as_dict,
    make_play_row,
    rows,
    run_sql,
    settings,
    generate_skewed_ratings,
    to_triples,
)


def read_log_before(inputs, day):
    return inputs.log().where(parse_day(col("ymd")) < day)


def recommend_popular_games(played, users):
    """Return the eight most popular unplayed games for each user."""
    player_counts = Counter(game for _, game in played)
    ranked_games = sorted(player_counts, key=lambda game: (-player_counts[game], game))
    return {
        (user, game)
        for user in users
        for game in islice((g for g in ranked_games if (user, g) not in played), 8)
    }


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_factor_recommender_beats_popularity_baseline_without_leakage(
    spark, medium_dir, tmp_path
):
    inputs = Inputs(spark, medium_dir)
    train_plays = set(rows(run_sql(learned_sql.TRAIN_PLAYS, medium_dir)))
    holdout_plays = set(rows(run_sql(learned_sql.HOLDOUT_PLAYS, medium_dir)))
    baseline = recommend_popular_games(train_plays, {user for user, _ in train_plays})
    evaluation = training.train_factor_recommender(
        inputs.log(), f"{tmp_path}/all", inputs.split_day
    )
    result = collect_as_dict(evaluation.rows.drop("place"))
    assert Counter(user for user, _ in result) == Counter(user for user, _ in baseline)
    assert not train_plays & result.keys()
    assert (evaluation.model, evaluation.baseline) == (
        len(holdout_plays & result.keys()),
        len(holdout_plays & baseline),
    )
    assert evaluation.model >= 1.3 * evaluation.baseline
    without_holdout = training.train_factor_recommender(
        read_log_before(inputs, inputs.split_day), f"{tmp_path}/blind", inputs.split_day
    )
    assert collect_as_dict(without_holdout.rows.drop("place")) == pytest.approx(
        result, abs=1e-6
    )


def test_recommends_game_played_by_similar_users(spark):
    log = [
        make_play_row(f"{group}{user}", game)
        for group in ("abc", "xyz")
        for user in range(30)
        for game in group[not user :]
    ]
    usage = Usage.of(get_valid_plays(frame(spark, log, PLAY_LOG)))
    result = recommend_by_factors(fit_factors(usage, rank=2), usage.played, length=1)
    assert {("abc0", "a"), ("xyz0", "x")} <= set(rows(result, "userid", "itemid"))


def test_factors_solve_normal_equations_regardless_of_hot_key_splitting(spark):
    playtimes = {
        pair: int(400 * pref) + 500 for pair, pref in generate_skewed_ratings().items()
    }
    usage = Usage.of(
        get_valid_plays(
            frame(
                spark,
                [make_play_row(*pair, seconds) for pair, seconds in playtimes.items()],
                PLAY_LOG,
            )
        )
    )

    def fit_and_recommend():
        model = fit_factors(usage, rank=3, tolerance=0.1)
        return collect_as_dict(model, "kind", "id", "factors"), collect_as_dict(
            recommend_by_factors(model, usage.played).drop("place")
        )

    vectors, recommendations = fit_and_recommend()
    with settings(
        spark, TINY_LIMITS | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert fit_and_recommend()[1] == pytest.approx(recommendations, abs=1e-8)
    users = {name: vector for (kind, name), vector in vectors.items() if kind == "user"}
    matrix = np.array(list(users.values()))
    seconds = np.array([playtimes.get((user, "game0"), 0) for user in users])
    confidence = 1 + 2 * np.log1p(seconds / 600)
    lhs = matrix.T * confidence @ matrix + 0.2 * np.count_nonzero(seconds) * np.eye(3)
    assert vectors["game", "game0"] == pytest.approx(
        np.linalg.solve(lhs, matrix.T @ (confidence * (seconds > 0)))
    )


def test_fit_raises_when_not_converged_within_max_iterations(spark):
    ratings = frame(spark, to_triples(generate_skewed_ratings()), PREFERENCES)
    usage = Usage.of(
        get_valid_plays(
            frame(
                spark,
                [make_play_row(*pair) for pair in generate_skewed_ratings()],
                PLAY_LOG,
            )
        )
    )
    fits = (
        lambda: fit_biases(ratings),
        lambda: fit_factors(usage, rank=2),
        lambda: fit_centres(UserProfiles.of(usage), 3),
        lambda: logistic.fit_logistic(
            ratings.withColumn("liked", col("pref") > 2), ["pref"], "liked"
        ),
    )
    for fit in fits:
        with settings(spark, {MAX_ITERATIONS.key: 1}), pytest.raises(ConvergenceError):
            fit()


def test_area_under_roc_is_exact(spark):
    rng = np.random.default_rng(0)
    scores = rng.random(20_000).round(4)
    labels = rng.random(len(scores)) < scores
    scored_df = spark.createDataFrame(pd.DataFrame({"score": scores, "label": labels}))
    assert logistic.area_under_roc(scored_df, "score", "label") == pytest.approx(
        area_under_roc(scores, labels), abs=1e-12
    )


def test_factor_recommendations_are_exact_across_blocks(spark):
    rng = np.random.default_rng(0)
    users = {user: rng.normal(size=3) for user in EDGE_CASE_IDS}
    games = {f"g{index}": rng.normal(size=3) * rng.exponential() for index in range(18)}
    seen = {
        (user, game)
        for index, user in enumerate(users)
        for game in list(games)[: 2 * index]
    }
    vectors = [
        (key, list(vector), "user" if key in users else "game")
        for key, vector in (users | games).items()
    ]
    result = recommend_by_factors(
        frame(spark, vectors, FACTORS),
        frame(spark, seen, USER_GAME),
        3,
        games_per_block=7,
    )
    expected = {}
    for user, vector in users.items():
        ranked = sorted(
            (-vector @ games[game], game) for game in games if (user, game) not in seen
        )
        expected |= {
            (user, rank): game for rank, (_, game) in enumerate(ranked[:3], start=1)
        }
    assert collect_as_dict(result, "userid", "place", "itemid") == expected


def test_predicted_ratings_beat_mean_baseline(spark, medium_dir):
    train_ratings = run_sql(learned_sql.EARLIER_RATINGS, medium_dir)["pref"].to_numpy()
    result = learned.learned_rating_prediction(spark, medium_dir).toArrow()
    actual = result["actual"].to_numpy()
    predicted = result["predicted"].to_numpy()
    assert rows(result, "userid", "itemid", "actual") == rows(
        run_sql(learned_sql.LATER_RATINGS, medium_dir)
    )
    assert (
        train_ratings.min() <= predicted.min() <= predicted.max() <= train_ratings.max()
    )
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(
        train_ratings.mean() - actual
    )


def test_cold_start_prediction_falls_back_to_training_mean(spark, tmp_path):
    before_split = datetime(2018, 1, 1)
    after_split = datetime(2018, 3, 1)
    raw = [
        ("u", "a", 1.0, before_split),
        ("v", "b", 4.0, before_split),
        ("u", "c", math.nan, before_split),
        ("", "new", 1e9, after_split),
    ]
    evaluation = training.train_rating_model(
        frame(spark, raw, USER_RATINGS), str(tmp_path), date(2018, 2, 1)
    )
    assert rows(evaluation.rows) == [("", "new", 1e9, 2.5)]


def test_neighbour_embeddings_are_more_similar_than_average(spark, medium_dir):
    result = learned.learned_game_vectors(spark, medium_dir).toArrow()
    player_counts = collect_as_dict(run_sql(graph_sql.GAMES, medium_dir))
    assert collect_as_dict(result, "itemid", "users") == {
        game: users for game, users in player_counts.items() if users >= 5
    }
    vectors = collect_as_dict(result, "itemid", "embedding")
    matrix = np.array(list(vectors.values()))
    assert matrix.shape[1] == 16
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    neighbours = rows(run_sql(learned_sql.FREQUENT_GAME_NEIGHBOURS, medium_dir))
    mean_similarity = (matrix @ matrix.T)[~np.eye(len(matrix), dtype=bool)].mean()
    assert (
        np.mean([np.dot(vectors[game], vectors[other]) for game, other in neighbours])
        >= mean_similarity + 0.2
    )


def test_segments_explain_part_of_profile_variance(spark, medium_dir):
    result = (
        learned.learned_user_segments(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .set_index("userid")
        .sort_index()
    )
    playtimes = (
        run_sql(learned_sql.PLAYTIMES, medium_dir)
        .to_pandas()
        .pivot(index="userid", columns="itemid")
    )
    assert result["games"].equals(playtimes.count(axis=1))
    assert result["segment"].between(0, 11).all()
    profiles = playtimes.fillna(0).to_numpy()
    profiles = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    clusters = (
        profiles[result["segment"] == segment] for segment in set(result["segment"])
    )
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.92 * len(profiles) * profiles.var(0).sum()
    )


def test_equal_profiles_share_a_segment(spark, tmp_path):
    log = [
        make_play_row("u", "a", 100),
        make_play_row("u", "b", 200),
        make_play_row("", "a", 300),
        make_play_row("", "b", 600),
        make_play_row("w", ""),
    ]
    segments = collect_as_dict(
        training.train_segments(frame(spark, log, PLAY_LOG), str(tmp_path)),
        "userid",
        "segment",
    )
    assert segments["u"] == segments[""] != segments["w"]


def test_uptake_model_beats_pref_baseline_without_run_day_leakage(
    spark, medium_dir, tmp_path
):
    result = rows(learned.learned_uptake_model(spark, medium_dir))
    offers = rows(run_sql(learned_sql.HELD_OUT_OFFERS, medium_dir))
    assert [row[:-1] for row in result] == [row[:-1] for row in offers]
    *_, labels, probabilities = zip(*result)
    assert 0 <= min(probabilities) <= max(probabilities) <= 1
    assert (
        area_under_roc(probabilities, labels)
        >= area_under_roc([row[-1] for row in offers], labels) + 0.05
    )

    inputs = Inputs(spark, medium_dir)
    first_run_day = date(2018, 12, 4)
    read_log_before(inputs, first_run_day).write.parquet(f"{tmp_path}/play_log.parquet")
    inputs.table("recomm_batches").write.parquet(f"{tmp_path}/recomm_batches.parquet")
    without_holdout = rows(
        learned.learned_uptake_model(spark, str(tmp_path)).where(
            col("run_day") == first_run_day
        )
    )
    assert [row[-1] for row in without_holdout] == pytest.approx(
        [row[-1] for row in result if row[2] == first_run_day], abs=1e-9
    )


def test_blend_beats_popularity_baseline_on_holdout(spark, medium_dir, tmp_path):
    inputs = Inputs(spark, medium_dir)
    result = collect_as_dict(
        training.train_blend(
            read_log_before(inputs, inputs.split_day), str(tmp_path), inputs.split_day
        ).drop("place")
    )
    train_plays = set(rows(run_sql(learned_sql.TRAIN_PLAYS, medium_dir)))
    holdout_plays = set(rows(run_sql(learned_sql.HOLDOUT_PLAYS, medium_dir)))
    assert 0 < min(result.values()) <= max(result.values()) < 1
    assert len(holdout_plays & result.keys()) > len(
        holdout_plays
        & recommend_popular_games(train_plays, {user for user, _ in result})
    )


def test_factor_recommendations_are_full_length_on_edge_case_data(spark, odd_dir):
    train_plays = set(rows(run_sql(learned_sql.TRAIN_PLAYS, odd_dir)))
    result = collect_as_dict(
        learned.learned_implicit_recommend(spark, odd_dir).drop("place")
    )
    baseline = recommend_popular_games(train_plays, {user for user, _ in train_plays})
    assert Counter(user for user, _ in result) == Counter(user for user, _ in baseline)
    assert not train_plays & result.keys()
    assert np.isfinite(list(result.values())).all()


def test_embeddings_have_unit_norm_on_edge_case_data(spark, odd_dir):
    vectors = collect_as_dict(
        learned.learned_game_vectors(spark, odd_dir), "itemid", "embedding"
    )
    assert list(vectors) == [
        game for game, users in rows(run_sql(graph_sql.GAMES, odd_dir)) if users >= 5
    ]
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)


def test_uptake_model_labels_and_scores_every_offer_on_edge_case_data(spark, odd_dir):
    result = collect_as_dict(learned.learned_uptake_model(spark, odd_dir))
    assert (
        result.keys()
        == collect_as_dict(run_sql(learned_sql.HELD_OUT_OFFERS, odd_dir)).keys()
    )
    assert all(0 <= probability <= 1 for probability in result.values())


def test_blend_excludes_recently_played_games_on_edge_case_data(spark, odd_dir):
    result = collect_as_dict(
        learned.learned_measure_blend(spark, odd_dir).drop("place")
    )
    assert result
    assert result.keys().isdisjoint(rows(run_sql(learned_sql.HOLDOUT_PLAYS, odd_dir)))
    assert all(0 <= probability <= 1 for probability in result.values())
