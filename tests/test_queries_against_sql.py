"""Verify that every exact query matches its reference SQL in columns, types and rows."""

import pytest

from coplay.queries import (
    approx,
    approx_sql,
    evaluation,
    evaluation_sql,
    graph,
    graph_sql,
    jobs,
    jobs_sql,
    scoring,
    scoring_sql,
    similarity,
    similarity_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

REFERENCE_SQL = {
    jobs.daily_recommend_job: jobs_sql.DAILY_RECOMMENDATIONS,
    jobs.daily_job_metrics: jobs_sql.DAILY_METRICS,
    jobs.daily_job_store_refresh: jobs_sql.REFRESHED_STORE,
    jobs.daily_job_index_sync: jobs_sql.INDEX_CHANGES,
    jobs.warehouse_daily_job: jobs_sql.PUBLISHED_PREFERENCES,
    jobs.loglikelihood_recommend_job: jobs_sql.LOG_LIKELIHOOD_RECOMMENDATIONS,
    jobs.unseen_recommend_job: jobs_sql.UNSEEN_RECOMMENDATIONS,
    jobs.ratings_recommend_job: jobs_sql.RATING_RECOMMENDATIONS,
    jobs.backfill_daily_runs: jobs_sql.BACKFILLED_LISTS,
    jobs.preference_table_opens_squared: jobs_sql.OPENS_SQUARED_PREFERENCES,
    jobs.preference_table_playtime_opens: jobs_sql.PLAYTIME_OPENS_PREFERENCES,
    jobs.play_log_load: jobs_sql.LOG_VERDICT_COUNTS,
    jobs.ratings_text_import: jobs_sql.PARSED_RATING_LINES,
    jobs.ratings_conform: jobs_sql.CONFORMED_RATINGS,
    jobs.user_erasure_job: jobs_sql.ERASURE_COUNTS,
    store.store_upsert: store_sql.MERGED_STORE,
    store.store_retention: store_sql.UNEXPIRED_ROWS,
    store.store_change_feed: store_sql.STORE_CHANGES,
    store.store_key_audit: store_sql.KEY_CONFLICTS,
    store.recomm_text_export: store_sql.EXPORTED_LINES,
    store.serving_lists: store_sql.USER_DOCUMENTS,
    store.search_index_export: store_sql.EXPORT_OUTCOMES,
    similarity.similarity_cooccurrence: similarity_sql.COOCCURRENCE_MATRIX,
    similarity.similarity_loglikelihood: similarity_sql.LOG_LIKELIHOOD_MATRIX,
    similarity.similarity_cosine: similarity_sql.COSINE_MATRIX,
    similarity.similarity_euclidean: similarity_sql.EUCLIDEAN_MATRIX,
    similarity.neighbours_by_measure: similarity_sql.NEIGHBOURS_BY_MEASURE,
    similarity.significant_game_pairs: similarity_sql.SIGNIFICANT_PAIRS,
    similarity.game_statistics: similarity_sql.GAME_STATISTICS,
    similarity.similarity_capped_users: similarity_sql.CAPPED_NEIGHBOURS,
    similarity.similarity_window_roll: similarity_sql.CHANGED_PAIRS,
    similarity.heavy_user_pair_load: similarity_sql.HEAVIEST_USERS,
    similarity.purchase_neighbours: similarity_sql.PART_NEIGHBOURS,
    similarity.game_association_rules: similarity_sql.ASSOCIATION_RULES,
    similarity.next_game_transitions: similarity_sql.NEXT_GAMES,
    scoring.candidate_scores: scoring_sql.CANDIDATE_SCORES,
    scoring.recommend_top_half: scoring_sql.TOP_HALF,
    scoring.recommend_unseen_top_n: scoring_sql.TOP_UNRATED,
    scoring.recommend_with_fallback: scoring_sql.LISTS_WITH_FALLBACK,
    scoring.recommendation_reasons: scoring_sql.EXPLANATIONS,
    scoring.diversified_lists: scoring_sql.DIVERSIFIED_LISTS,
    scoring.audience_per_game: scoring_sql.TOP_USERS_PER_GAME,
    scoring.neighbour_rating_prediction: scoring_sql.NEIGHBOUR_PREDICTIONS,
    scoring.history_head_tail: scoring_sql.FIRST_AND_LAST_GAMES,
    evaluation.evaluation_per_user: evaluation_sql.OVERLAP_BY_USER,
    evaluation.evaluation_precision_recall: evaluation_sql.PRECISION_RECALL,
    evaluation.holdout_evaluation: evaluation_sql.HOLDOUT_METRICS,
    evaluation.holdout_by_activity: evaluation_sql.HOLDOUT_METRICS_BY_ACTIVITY,
    evaluation.measure_comparison: evaluation_sql.METRICS_BY_MEASURE,
    evaluation.neighbour_count_sweep: evaluation_sql.METRICS_BY_NEIGHBOUR_COUNT,
    evaluation.window_scheme_sweep: evaluation_sql.HITS_BY_WINDOW_AND_SCHEME,
    evaluation.ranking_metrics: evaluation_sql.RANKING_QUALITY,
    evaluation.coverage_and_novelty: evaluation_sql.COVERAGE_BY_RUN,
    evaluation.list_churn: evaluation_sql.LIST_CHURN,
    evaluation.recommendation_uptake: evaluation_sql.UPTAKE_BY_RUN,
    evaluation.neighbour_drift: evaluation_sql.NEIGHBOUR_OVERLAP,
    streams.stream_play_log_ingest: streams_sql.RECORDS_BY_DAY,
    streams.stream_preferences: streams_sql.CURRENT_PREFERENCES,
    streams.stream_cooccurrence: streams_sql.PAIR_COUNTS,
    streams.stream_recommend_job: streams_sql.CURRENT_LISTS,
    streams.stream_store_upsert: streams_sql.CURRENT_STORE,
    streams.stream_recommend_refresh: streams_sql.CURRENT_SUGGESTIONS,
    streams.stream_popular_games: streams_sql.TOP_GAMES_BY_WINDOW,
    streams.stream_uptake_join: streams_sql.UPTAKE_MATCHES,
    graph.game_families: graph_sql.CONNECTED_COMPONENTS,
    graph.game_exposure: graph_sql.REFERRALS_BY_GAME,
    graph.neighbour_reach: graph_sql.DISTANCES_FROM_POPULAR,
    graph.random_walk_recommend: graph_sql.WALK_RECOMMENDATIONS,
    approx.approx_frequent_pairs: approx_sql.FREQUENT_PAIRS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
    )
