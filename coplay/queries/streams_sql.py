"""DuckDB batch reference queries for :mod:`coplay.queries.streams`."""

from coplay.queries import common_sql as sql

RECORDS_BY_DAY = f"""
SELECT day AS play_day, count(*) AS records, count(DISTINCT userid) AS users,
       sum(playtime_sum)::BIGINT AS playtime_total
FROM (SELECT DISTINCT userid, itemid, day, playtime_sum, open_number FROM {sql.plays()}) GROUP BY day"""

CURRENT_PREFERENCES = f"SELECT * FROM {sql.preferences(sql.SCORING_WINDOW_FILTER)}"

PAIR_COUNTS = f"""
SELECT itemid1, itemid2, k11 AS common_users, similarity
FROM {sql.similarity_matrix(sql.played(sql.MODEL_WINDOW_FILTER))} WHERE itemid1 < itemid2"""

CURRENT_LISTS = f"""SELECT * FROM {sql.daily_recommendations(f"{sql.MODEL_WINDOW_FILTER} AND uploaded_at < TIMESTAMP '2018-12-09'")}"""

CURRENT_STORE = f"SELECT * FROM {sql.MERGED_STORE} WHERE ts >= 1541808000"

CURRENT_SUGGESTIONS = f"SELECT * FROM {sql.SUGGESTIONS}"

_PLAYER_COUNTS = f"""(
SELECT day + later::INT AS window_end, itemid, count(DISTINCT userid) AS players
FROM {sql.plays()}, range(10) AS offsets(later)
WHERE window_end BETWEEN DATE '2018-09-20' AND DATE '2018-12-09' GROUP BY ALL)"""

TOP_GAMES_BY_WINDOW = (
    f"SELECT * FROM {sql.top_k(_PLAYER_COUNTS, 'window_end', 'players DESC, itemid')}"
)

UPTAKE_MATCHES = f"""
SELECT DISTINCT userid, itemid, run_day, day AS play_day
FROM {sql.SENT_RECOMMENDATIONS} JOIN {sql.plays()} USING (userid, itemid) WHERE day - run_day BETWEEN 1 AND 3"""
