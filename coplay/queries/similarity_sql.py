"""DuckDB reference queries for :mod:`coplay.queries.similarity`."""

from coplay.queries import common_sql as sql

_MODEL_PREFERENCES = sql.preferences(sql.MODEL_WINDOW_FILTER)

COOCCURRENCE_MATRIX = f"SELECT itemid1, itemid2, similarity FROM {sql.similarity_matrix(_MODEL_PREFERENCES)}"

LOG_LIKELIHOOD_MATRIX = f"""
SELECT itemid1, itemid2, round(similarity, 6) AS similarity
FROM {sql.similarity_matrix(_MODEL_PREFERENCES, sql.SIMILARITY_FORMULAS["logLikelihoodSimilar"])}"""

COSINE_MATRIX = f"SELECT itemid1, itemid2, similarity FROM {sql.similarity_matrix(sql.RATINGS, sql.SIMILARITY_FORMULAS['cosine'])}"

EUCLIDEAN_MATRIX = f"SELECT itemid1, itemid2, similarity FROM {sql.similarity_matrix(sql.RATINGS, sql.SIMILARITY_FORMULAS['euclidean'])}"

NEIGHBOURS_BY_MEASURE = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, itemid1, itemid2, similarity, place
        FROM {sql.neighbours(sql.similarity_matrix(sql.RATINGS, sql.round_half_even(formula, 8)))}"""
    for name, formula in (
        sql.SIMILARITY_FORMULAS | {"Cosine": sql.SIMILARITY_FORMULAS["cooccurrence"]}
    ).items()
)

SIGNIFICANT_PAIRS = f"""
SELECT itemid1, itemid2, k11, k12, k21, everyone - k11 - k12 - k21 AS k22, {sql.G_STATISTIC} AS llr
FROM {sql.pair_sums(sql.played())} WHERE itemid1 < itemid2 AND k11 * k22 > k12 * k21 AND llr >= 10.83"""

GAME_STATISTICS = f"""
SELECT itemid, count(*) AS raters, avg(pref) AS mean_pref, sqrt(sum(pref * pref)) AS norm,
       count(*) / (SELECT count(DISTINCT userid) FROM {sql.RATINGS}) AS user_share
FROM {sql.RATINGS} GROUP BY itemid"""

_PLAYTIMES = f"(SELECT userid, itemid, sum(playtime_sum)::DOUBLE AS pref FROM {sql.plays(sql.MODEL_WINDOW_FILTER)} GROUP BY ALL)"

CAPPED_NEIGHBOURS = f"""
SELECT itemid1, itemid2, similarity, k11 AS common_users, place
FROM {sql.neighbours(sql.similarity_matrix(sql.top_k(_PLAYTIMES, "userid", "pref DESC, itemid", 50)))}"""

_OLD_WINDOW = (
    "day >= DATE '2018-10-10' AND uploaded_at < TIMESTAMP '2018-12-09 06:00:00'"
)

CHANGED_PAIRS = f"""
SELECT itemid1, itemid2, coalesce(o.k11, 0) AS old_users, coalesce(n.k11, 0) AS new_users, similarity
FROM {sql.pair_sums(sql.played(_OLD_WINDOW))} o
FULL JOIN {sql.similarity_matrix(sql.played(sql.MODEL_WINDOW_FILTER))} n USING (itemid1, itemid2)
WHERE itemid1 < itemid2 AND old_users <> new_users"""

HEAVIEST_USERS = f"""
SELECT *, sum(pair_share) OVER (ORDER BY place) AS running_share
FROM (
    SELECT userid, (row_number() OVER (ORDER BY games DESC, userid))::INT AS place, games, pairs,
           pairs / nullif(sum(pairs) OVER (), 0) AS pair_share
    FROM (
        SELECT userid, count(*) AS games, count(*) * (count(*) - 1) // 2 AS pairs
        FROM {sql.played(sql.MODEL_WINDOW_FILTER)} GROUP BY userid))
WHERE place <= 100"""

_PURCHASES = """(
SELECT DISTINCT o_custkey AS userid, l_partkey::VARCHAR AS itemid, 1 AS pref
FROM orders JOIN lineitem ON l_orderkey = o_orderkey WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL)"""

PART_NEIGHBOURS = f"SELECT itemid1, itemid2, similarity, place FROM {sql.neighbours(sql.similarity_matrix(_PURCHASES))}"

ASSOCIATION_RULES = f"""
WITH m AS MATERIALIZED {sql.played(sql.MODEL_WINDOW_FILTER)},
population AS (SELECT count(DISTINCT userid) AS n FROM m),
counted AS (
    SELECT [itemid] AS games, count(*) AS support FROM m GROUP BY itemid
    UNION ALL
    SELECT [a.itemid, b.itemid], count(*) FROM m a JOIN m b ON a.userid = b.userid AND a.itemid < b.itemid
    GROUP BY a.itemid, b.itemid
    UNION ALL
    SELECT [a.itemid, b.itemid, c.itemid], count(*)
    FROM m a JOIN m b ON a.userid = b.userid AND a.itemid < b.itemid
    JOIN m c ON b.userid = c.userid AND b.itemid < c.itemid
    GROUP BY a.itemid, b.itemid, c.itemid HAVING count(*) >= 5),
frequent AS MATERIALIZED (SELECT * FROM counted WHERE support >= 5 AND support >= (SELECT n / 500 FROM population)),
rules AS (
    SELECT list_filter(games, lambda game: game <> consequent) AS antecedent, consequent, support
    FROM (SELECT *, unnest(games) AS consequent FROM frequent WHERE len(games) > 1))
SELECT rules.*, rules.support / a.support AS confidence, confidence * (SELECT n FROM population) / c.support AS lift
FROM rules JOIN frequent a ON a.games = antecedent JOIN frequent c ON c.games = [consequent]
WHERE rules.support / a.support >= 0.25"""

_GAME_TRANSITIONS = """(
SELECT a.itemid AS itemid1, b.itemid AS itemid2, count(*) AS followers,
       count(*) / sqrt(a.users * b.users) AS strength, avg(b.day - a.day) AS mean_gap_days
FROM starts a JOIN starts b ON a.userid = b.userid AND b.day - a.day BETWEEN 1 AND 10
GROUP BY a.itemid, b.itemid, a.users, b.users)"""

NEXT_GAMES = f"""
WITH starts AS MATERIALIZED (
    SELECT userid, itemid, min(day) AS day, count(*) OVER (PARTITION BY itemid) AS users
    FROM {sql.plays()} GROUP BY userid, itemid)
SELECT * FROM {sql.neighbours(_GAME_TRANSITIONS, strength="strength")}"""
