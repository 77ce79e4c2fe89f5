"""DuckDB reference queries for :mod:`coplay.queries.scoring`."""

from coplay.queries import common_sql as sql

_SCORES = sql.scores(sql.RATINGS, sql.LINKS)

CANDIDATE_SCORES = f"SELECT * FROM {_SCORES}"

TOP_HALF = sql.documents(sql.top_half(sql.RATINGS, sql.neighbours(sql.LINKS)))

TOP_UNRATED = sql.documents(sql.SUGGESTIONS, "_", 1544400000)

LISTS_WITH_FALLBACK = f"""
WITH rated AS MATERIALIZED {sql.RATINGS},
scored AS MATERIALIZED {sql.unrated(_SCORES)},
everyone AS (SELECT userid FROM rated UNION SELECT onlyid FROM play_log WHERE onlyid IS NOT NULL),
choices AS (
    SELECT userid, itemid, 'similar' AS origin, pref, 0 AS raters FROM scored
    UNION ALL
    SELECT userid, itemid, 'popular', NULL, raters
    FROM (SELECT * FROM everyone, (SELECT itemid, count(*) AS raters FROM rated GROUP BY ALL))
    ANTI JOIN rated USING (userid, itemid) ANTI JOIN scored USING (userid, itemid))
SELECT userid, itemid, place, origin, pref
FROM {sql.top_k("choices", "userid", "origin DESC, pref DESC, raters DESC, itemid")}"""

EXPLANATIONS = f"""
SELECT userid, itemid, pref, list(source ORDER BY term DESC, source)[1:3] AS because_of, max(term) AS top_term
FROM (
    SELECT s.userid, s.itemid, s.pref, r.itemid AS source, round(r.pref * similarity, 8) AS term
    FROM {sql.SUGGESTIONS} s JOIN {sql.RATINGS} r ON r.userid = s.userid
    JOIN {sql.LINKS} l ON itemid1 = r.itemid AND itemid2 = s.itemid)
GROUP BY userid, itemid, pref"""

_WITH_CANDIDATE_COUNTS = f"(SELECT *, count(*) OVER (PARTITION BY itemid) AS candidates FROM {sql.unrated(_SCORES)})"

TOP_USERS_PER_GAME = f"""
SELECT itemid, userid, pref, place, candidates FROM {sql.top_k(_WITH_CANDIDATE_COUNTS, "itemid", "pref DESC, userid", 100)}"""

NEIGHBOUR_PREDICTIONS = f"""
WITH sources AS (
    SELECT t.userid, t.itemid, itemid2, similarity, e.pref AS rating
    FROM {sql.HOLDOUT_RATINGS} t JOIN {sql.TRAIN_RATINGS} e ON e.userid = t.userid
    JOIN {sql.similarity_matrix(sql.TRAIN_RATINGS, sql.SIMILARITY_FORMULAS["cosine"])} m ON itemid1 = t.itemid AND itemid2 = e.itemid
    WHERE similarity > 0)
SELECT userid, itemid, pref AS actual, count(place)::INT AS neighbours,
       sum(similarity * rating) / sum(similarity) AS predicted
FROM {sql.HOLDOUT_RATINGS}
LEFT JOIN {sql.top_k("sources", "userid, itemid", "round(similarity, 8) DESC, itemid2")} USING (userid, itemid)
GROUP BY ALL"""

FIRST_AND_LAST_GAMES = f"""
SELECT userid, len(history)::INT AS games, history[1:8] AS first_games,
       history[greatest(len(history) - 7, 1):len(history)] AS last_games
FROM (
    SELECT userid, list(itemid ORDER BY discovered, itemid) AS history
    FROM (SELECT userid, itemid, min(day) AS discovered FROM {sql.plays()} GROUP BY ALL) GROUP BY ALL)"""


def _rerank_step(place: int) -> str:
    redundancy = "coalesce(max(similarity), 0)"
    return f"""
placed{place} AS MATERIALIZED (
    SELECT * FROM placed{place - 1}
    UNION ALL (
    SELECT c.userid, c.itemid, {place}, c.pref, {redundancy}, relevance - {redundancy}
    FROM (SELECT * FROM candidates ANTI JOIN placed{place - 1} USING (userid, itemid)) c
    LEFT JOIN placed{place - 1} p ON p.userid = c.userid
    LEFT JOIN close ON itemid1 = c.itemid AND itemid2 = p.itemid
    GROUP BY c.userid, c.itemid, c.pref, relevance
    QUALIFY row_number() OVER (PARTITION BY c.userid ORDER BY relevance - {redundancy} DESC, c.itemid) = 1))"""


DIVERSIFIED_LISTS = f"""
WITH candidates AS MATERIALIZED (
    SELECT userid, itemid, pref, coalesce(pref / nullif(max(abs(pref)) OVER (PARTITION BY userid), 0), 0) AS relevance
    FROM (
        SELECT * FROM recomm_store
        WHERE userid IS NOT NULL AND itemid IS NOT NULL AND isfinite(pref) AND ts >= 1541808000
        QUALIFY row_number() OVER (PARTITION BY userid, itemid ORDER BY ts DESC, pref DESC) = 1)),
close AS MATERIALIZED (
    SELECT * FROM (SELECT * FROM {sql.LINKS} UNION ALL SELECT itemid2, itemid1, similarity FROM {sql.LINKS})
    WHERE similarity > 0),
placed0 AS (SELECT userid, itemid, 0 AS place, pref, pref AS redundancy, pref AS gain FROM candidates WHERE false),
{",".join(map(_rerank_step, range(1, 9)))}
SELECT * FROM placed8"""
