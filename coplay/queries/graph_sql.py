"""DuckDB reference queries for the parts of :mod:`coplay.queries.graph` that can be expressed in SQL."""

from coplay.queries import common_sql as sql

GAMES = f"SELECT itemid, count(*) AS users FROM {sql.played()} GROUP BY ALL"

EDGES = f"SELECT itemid1, itemid2, similarity, place FROM {sql.neighbours(sql.similarity_matrix(sql.played()))}"

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE pointers AS MATERIALIZED (SELECT itemid1, itemid2 FROM ({EDGES}) WHERE place <= 3),
mutual AS MATERIALIZED (SELECT * FROM (SELECT * FROM pointers INTERSECT SELECT itemid2, itemid1 FROM pointers)),
related(itemid, member) AS (
    SELECT itemid, itemid FROM ({GAMES})
    UNION
    SELECT itemid, itemid2 FROM related JOIN mutual ON member = itemid1)
SELECT itemid, min(member) AS family, count(*) AS family_size FROM related GROUP BY itemid"""

REFERRALS_BY_GAME = f"""
WITH games AS MATERIALIZED ({GAMES})
SELECT g.itemid, g.users, count(itemid1) AS referrers, coalesce(sum(r.users), 0)::BIGINT AS referrer_users
FROM games g LEFT JOIN ({EDGES}) ON g.itemid = itemid2 LEFT JOIN games r ON r.itemid = itemid1 GROUP BY ALL"""

DISTANCES_FROM_POPULAR = f"""
WITH RECURSIVE pointers AS MATERIALIZED ({EDGES}),
games AS MATERIALIZED ({GAMES}),
reached(itemid, hops, nearest_start) USING KEY (itemid) AS (
    (SELECT itemid, 0, itemid FROM games
     QUALIFY row_number() OVER (ORDER BY users DESC, itemid) <= ceil(count(*) OVER () / 10))
    UNION ALL
    (SELECT itemid2, min(hops) + 1, min(nearest_start) FROM reached JOIN pointers ON itemid = itemid1
     WHERE itemid2 NOT IN (SELECT itemid FROM recurring.reached) GROUP BY itemid2))
SELECT itemid, hops, nearest_start FROM games LEFT JOIN reached USING (itemid)"""


def _random_walk_step(distribution: str) -> str:
    return f"""(
SELECT userid, itemid2 AS itemid, sum(mass * chance) AS mass FROM {distribution} m JOIN moves ON m.itemid = itemid1
GROUP BY 1, 2)"""


WALK_RECOMMENDATIONS = f"""
WITH moves AS MATERIALIZED (
    SELECT itemid1, itemid2, similarity / sum(similarity) OVER (PARTITION BY itemid1) AS chance FROM ({EDGES})),
starts AS (SELECT userid, itemid, 1 / count(*) OVER (PARTITION BY userid) AS mass FROM {sql.played(sql.SCORING_WINDOW_FILTER)}),
one AS {_random_walk_step("starts")}, two AS {_random_walk_step("one")}, three AS {_random_walk_step("two")},
visits AS (
    SELECT * FROM one UNION ALL SELECT userid, itemid, mass / 2 FROM two
    UNION ALL SELECT userid, itemid, mass / 4 FROM three),
scored AS (SELECT userid, itemid, sum(mass) AS pref FROM visits ANTI JOIN starts USING (userid, itemid) GROUP BY ALL)
SELECT userid, itemid, pref FROM {sql.top_k("scored", "userid", "round(pref, 10) DESC, itemid")}"""
