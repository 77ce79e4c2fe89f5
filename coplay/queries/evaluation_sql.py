"""DuckDB reference queries for :mod:`coplay.queries.evaluation`."""

from coplay.queries import common_sql as sql

_HOLDOUT_PLAYS = sql.played(sql.SCORING_WINDOW_FILTER)


def _days_before_split(days: int) -> str:
    return f"day BETWEEN DATE '2018-11-30' - {days} AND DATE '2018-11-29'"


def _games_by_user(table: str, name: str) -> str:
    return f"(SELECT userid, list(itemid ORDER BY itemid) AS {name} FROM {table} WHERE itemid IS NOT NULL GROUP BY ALL)"


def _backtest_recommendations(k: int = 8) -> str:
    return sql.daily_recommendations(_days_before_split(60), _days_before_split(10), k)


OVERLAP_BY_USER = f"""
SELECT userid, truth_items, len(truth_items)::INT AS truth_len, recommended_items,
       len(recommended_items)::INT AS recommended_len, both_sides::INT AS hits
FROM {_games_by_user("user_ratings", "truth_items")}
JOIN {_games_by_user("recomm_batches", "recommended_items")} USING (userid)
JOIN {sql.game_overlap("recomm_batches", "user_ratings")} USING (userid)"""

PRECISION_RECALL = f"SELECT * FROM {sql.metrics('recomm_batches', 'user_ratings')}"

HOLDOUT_METRICS = f"""
SELECT 'both' AS scope, * FROM {sql.metrics(_backtest_recommendations(), _HOLDOUT_PLAYS)}
UNION ALL
SELECT 'all', * FROM {sql.metrics(_backtest_recommendations(), _HOLDOUT_PLAYS, users="true")}"""

HOLDOUT_METRICS_BY_ACTIVITY = f"""
WITH banded AS (
    SELECT counts.*, coalesce(pow(2, floor(log2(games))), 0)::BIGINT AS least_games
    FROM {sql.game_overlap(_backtest_recommendations(), _HOLDOUT_PLAYS)} counts
    LEFT JOIN (SELECT userid, count(*) AS games FROM {sql.played(_days_before_split(10))} GROUP BY ALL) USING (userid)),
bands AS (
    SELECT least_games, count(*) AS users, sum(truths)::BIGINT AS truth_total, sum(offers)::BIGINT AS recommended_total,
           sum(both_sides)::BIGINT AS hits, hits / nullif(truth_total, 0) AS r, hits / nullif(recommended_total, 0) AS p
    FROM banded GROUP BY least_games),
spreads AS (
    SELECT least_games, sum((both_sides - r * truths) ** 2) AS r2, sum((both_sides - p * offers) ** 2) AS p2
    FROM banded JOIN bands USING (least_games) GROUP BY ALL)
SELECT least_games, users, truth_total, recommended_total, hits,
       {sql.round_half_even("r")} AS recall_rate, {sql.round_half_even("p")} AS precision_rate,
       {sql.round_half_even("sqrt(r2) / truth_total")} AS recall_error,
       {sql.round_half_even("sqrt(p2) / recommended_total")} AS precision_error
FROM bands JOIN spreads USING (least_games)"""


def _metrics_for_measure(name: str) -> str:
    neighbours = sql.neighbours(
        sql.similarity_matrix(
            sql.TRAIN_RATINGS, sql.round_half_even(sql.SIMILARITY_FORMULAS[name], 8)
        )
    )
    recommendations = sql.top_unrated(sql.TRAIN_RATINGS, neighbours, 10)
    return f"SELECT '{name}' AS measure, * FROM {sql.metrics(recommendations, sql.HOLDOUT_RATINGS)}"


METRICS_BY_MEASURE = " UNION ALL ".join(
    map(_metrics_for_measure, sql.SIMILARITY_FORMULAS)
)

METRICS_BY_NEIGHBOUR_COUNT = " UNION ALL ".join(
    f"SELECT {k} AS k, * FROM {sql.metrics(_backtest_recommendations(k), _HOLDOUT_PLAYS)}"
    for k in (4, 8, 16, 32)
)

_SCHEMES = {
    "opens_squared": "open_ration * open_ration",
    "playtime_opens": sql.round_half_even("playtime_ratio * open_ration"),
}


def _scheme_hits(scheme: str, window_days: int) -> str:
    neighbours = sql.neighbours(
        sql.similarity_matrix(sql.played(_days_before_split(60)))
    )
    recommendations = sql.top_half(
        sql.preferences(_days_before_split(window_days), _SCHEMES[scheme]), neighbours
    )
    return f"""
SELECT '{scheme}' AS scheme, {window_days} AS window_days, truth_total, recommended_total, hits
FROM {sql.metrics(recommendations, _HOLDOUT_PLAYS)}"""


HITS_BY_WINDOW_AND_SCHEME = " UNION ALL ".join(
    _scheme_hits(scheme, days) for scheme in _SCHEMES for days in (3, 10, 30)
)

_STORED_SCORES = """(
SELECT userid, itemid, max(pref) AS pref FROM recomm_store
WHERE userid IS NOT NULL AND itemid IS NOT NULL AND isfinite(pref) AND ts < 1543190400 GROUP BY ALL)"""


def _ranking_quality(k: int) -> str:
    return f"""(
WITH truth AS {sql.played("day >= DATE '2018-11-26'")},
listed AS (
    SELECT userid, place, (truth.pref IS NOT NULL)::INT AS hit,
           count(truth.pref) OVER (PARTITION BY userid ORDER BY place) AS hits_so_far
    FROM {sql.top_k(_STORED_SCORES, "userid", "pref DESC, itemid", k)} LEFT JOIN truth USING (userid, itemid)),
by_user AS (
    SELECT max(hit) AS any_hit, max(hit / place) AS rr, sum(hit * hits_so_far / place) / reachable AS ap,
           sum(hit / log2(place + 1)) / list_sum([1 / log2(p + 2) FOR p IN range(reachable)]) AS gain
    FROM listed JOIN (SELECT userid, least(count(*), {k}) AS reachable FROM truth GROUP BY userid) USING (userid)
    GROUP BY userid, reachable)
SELECT {k} AS k, count(*) AS users, avg(any_hit) AS hit_rate, avg(rr) AS mrr, avg(ap) AS mean_ap, avg(gain) AS ndcg
FROM by_user)"""


RANKING_QUALITY = " UNION ALL ".join(map(_ranking_quality, (1, 4, 8)))

COVERAGE_BY_RUN = f"""
WITH played AS MATERIALIZED {sql.played()},
catalogue AS (SELECT itemid, count(*) AS players FROM played GROUP BY ALL),
counted AS (
    SELECT run_day, itemid, players, count(*) AS c FROM {sql.OFFERS} JOIN catalogue USING (itemid) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_day ORDER BY c) AS i, count(*) OVER (PARTITION BY run_day) AS m
    FROM counted)
SELECT run_day, sum(c)::BIGINT AS offers, m AS games, m / (SELECT count(*) FROM catalogue) AS coverage,
       sum(c * log2((SELECT count(DISTINCT userid) FROM played) / players)) / sum(c) AS novelty,
       sum((2 * i - m - 1) * c) / (m * sum(c)) AS gini
FROM ranked GROUP BY run_day, m"""

LIST_CHURN = f"""
SELECT userid, run_day, previous_day, len(list_intersect(games, previous)) AS kept, len(games) - kept AS added,
       len(previous) - kept AS dropped, (added + dropped) / (kept + added + dropped) AS churn
FROM (
    SELECT *, lag(run_day) OVER runs AS previous_day, lag(games) OVER runs AS previous
    FROM (SELECT userid, run_day, list(DISTINCT itemid) AS games FROM {sql.SENT_RECOMMENDATIONS} GROUP BY ALL)
    WINDOW runs AS (PARTITION BY userid ORDER BY run_day))
WHERE previous_day IS NOT NULL"""

UPTAKE_BY_RUN = f"""
SELECT run_day, played_before, count(*) AS offers, count(*) FILTER (is_taken) AS taken, avg(is_taken::INT) AS uptake
FROM (
    SELECT run_day, coalesce(bool_or(day <= run_day), false) AS played_before,
           coalesce(bool_or(day - run_day BETWEEN 1 AND 3), false) AS is_taken
    FROM {sql.OFFERS} LEFT JOIN {sql.plays()} USING (userid, itemid) GROUP BY userid, itemid, run_day)
GROUP BY ALL"""


def _neighbours_between(start_day: str, end_day: str) -> str:
    return sql.neighbours(
        sql.similarity_matrix(
            sql.played(f"day BETWEEN DATE '{start_day}' AND DATE '{end_day}'")
        )
    )


NEIGHBOUR_OVERLAP = f"""
SELECT itemid1 AS itemid, count(o.place)::INT AS old_neighbours, count(n.place)::INT AS new_neighbours,
       count(o.place + n.place)::INT AS kept, kept / (old_neighbours + new_neighbours - kept) AS overlap
FROM {_neighbours_between("2018-10-11", "2018-11-09")} o
FULL JOIN {_neighbours_between("2018-11-10", "2018-12-09")} n USING (itemid1, itemid2)
GROUP BY itemid1"""
