"""DuckDB reference queries for the exact results that :mod:`coplay.queries.approx` approximates."""

from coplay.queries import common_sql as sql

FREQUENT_PAIRS = f"""
SELECT itemid1, itemid2, k11 AS common_users FROM {sql.pair_sums(sql.played())}
WHERE itemid1 < itemid2 AND k11 * 200 >= everyone"""

EXACT_AUDIENCES = f"""
SELECT window_days, itemid, count(DISTINCT userid) AS users
FROM {sql.plays()} JOIN (VALUES (10), (30), (60)) AS windows(window_days) ON day >= DATE '2018-12-10' - window_days
GROUP BY ALL"""

EXACT_COSINES = f"""
SELECT itemid1, itemid2, similarity FROM {sql.similarity_matrix(sql.RATINGS, sql.SIMILARITY_FORMULAS["cosine"])} WHERE itemid1 < itemid2"""

EXACT_SIMILAR_USERS = f"""
WITH m AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY userid) AS games FROM {sql.played()} QUALIFY games >= 10)
SELECT a.userid AS userid1, b.userid AS userid2, count(*) AS common_games,
       count(*) / (a.games + b.games - count(*)) AS jaccard
FROM m a JOIN m b ON a.itemid = b.itemid AND a.userid < b.userid
GROUP BY a.userid, b.userid, a.games, b.games HAVING jaccard >= 0.7"""

SORTED_PLAYTIMES = """
SELECT packagename AS itemid, list(playtime_sum ORDER BY playtime_sum) AS playtimes FROM play_log
WHERE packagename IS NOT NULL AND playtime_sum IS NOT NULL GROUP BY ALL"""

EXACT_UNRATED_SCORES = f"""
SELECT * FROM {sql.unrated(sql.scores(sql.RATINGS, sql.similarity_matrix(sql.RATINGS), "sum(p.pref * similarity)"))}"""
