"""DuckDB reference queries for :mod:`coplay.queries.jobs`."""

from coplay.queries import common_sql as sql

DAILY_RECOMMENDATIONS = sql.documents(sql.daily_recommendations())

DAILY_METRICS = f"SELECT * FROM {sql.metrics(sql.daily_recommendations(), sql.preferences(sql.SCORING_WINDOW_FILTER))}"

REFRESHED_STORE = f"""
WITH run AS MATERIALIZED (
    SELECT * FROM ({DAILY_RECOMMENDATIONS})
    QUALIFY row_number() OVER (PARTITION BY recommid ORDER BY pref DESC, userid) = 1)
SELECT * FROM run
UNION ALL
SELECT * FROM recomm_store WHERE ts >= 1541808000 AND recommid NOT IN (SELECT recommid FROM run)"""

_LOG_LIKELIHOOD_NEIGHBOURS = sql.neighbours(
    sql.similarity_matrix(
        sql.preferences(sql.MODEL_WINDOW_FILTER),
        sql.SIMILARITY_FORMULAS["logLikelihoodSimilar"],
    ),
    strength=f"round({sql.G_STATISTIC}, 6)",
)
LOG_LIKELIHOOD_RECOMMENDATIONS = sql.documents(
    sql.top_half(sql.preferences(sql.SCORING_WINDOW_FILTER), _LOG_LIKELIHOOD_NEIGHBOURS)
)

_UNSEEN = sql.top_unrated(
    sql.preferences(sql.SCORING_WINDOW_FILTER),
    sql.similarity_matrix(sql.preferences(sql.MODEL_WINDOW_FILTER)),
    12,
)
UNSEEN_RECOMMENDATIONS = sql.documents(_UNSEEN, "_", 1544400000)

_COSINE_NEIGHBOURS = sql.neighbours(
    sql.similarity_matrix(sql.RATINGS, sql.SIMILARITY_FORMULAS["cosine"]),
    strength="round(similarity, 8)",
)
RATING_RECOMMENDATIONS = sql.documents(sql.top_half(sql.RATINGS, _COSINE_NEIGHBOURS))


def _backfill_query(day: str) -> str:
    model_filter, scoring_filter = (
        f"day >= DATE '{day}' - {days} AND uploaded_at < TIMESTAMP '{day} 06:00:00'"
        for days in (60, 10)
    )
    return f"SELECT DATE '{day}' AS run_day, * FROM {sql.daily_recommendations(model_filter, scoring_filter)}"


BACKFILLED_LISTS = " UNION ALL ".join(
    map(_backfill_query, ("2018-12-07", "2018-12-08", "2018-12-09"))
)

OPENS_SQUARED_PREFERENCES = (
    f"SELECT * FROM {sql.preference_table(sql.MODEL_WINDOW_FILTER)}"
)

PLAYTIME_OPENS_PREFERENCES = f"""
SELECT * FROM {sql.preference_table("day >= DATE '2018-11-10'", sql.round_half_even("playtime_ratio * open_ration"))}"""

LOG_VERDICT_COUNTS = f"""
SELECT play_day,
       CASE WHEN onlyid IS NULL OR packagename IS NULL THEN 'missing_id'
            WHEN play_day IS NULL THEN 'bad_day'
            WHEN playtime_sum IS NULL THEN 'missing_playtime'
            WHEN playtime_sum <= 60 THEN 'too_short'
            WHEN playtime_sum >= 3600 THEN 'too_long'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count, count(*) FILTER (uploaded_at::DATE - play_day > 1) AS late_count
FROM (SELECT *, {sql.DAY} AS play_day FROM play_log) GROUP BY ALL"""

PARSED_RATING_LINES = r"""
WITH split AS (SELECT *, string_split(line_text, chr(9)) AS fields FROM rating_lines),
trimmed AS (SELECT *, trim(fields[1], ' ') AS u, trim(fields[2], ' ') AS i, trim(fields[3], ' ') AS p FROM split),
checked AS (
    SELECT *, CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                   WHEN len(fields) <> 3 THEN 'field_count'
                   WHEN u = 'userid' AND i = 'itemid' AND p = 'pref' THEN 'header'
                   WHEN u IN ('', '\N') OR i IN ('', '\N') THEN 'missing_id'
                   WHEN regexp_full_match(p, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(p AS DOUBLE)) THEN 'accepted'
                   ELSE 'bad_pref' END AS verdict
    FROM trimmed)
SELECT line_id, verdict, u AS userid, i AS itemid, try_cast(p AS DOUBLE) AS pref FROM checked WHERE verdict = 'accepted'
UNION ALL
SELECT line_id, verdict, NULL, NULL, NULL FROM checked WHERE verdict <> 'accepted'"""

CONFORMED_RATINGS = f"""
SELECT userid, itemid, first(pref ORDER BY rated_at DESC, pref DESC) AS pref, count(*) AS versions
FROM {sql.VALID_RATINGS} GROUP BY ALL"""

INDEX_CHANGES = f"""
WITH run AS MATERIALIZED (
    SELECT * FROM ({DAILY_RECOMMENDATIONS})
    QUALIFY row_number() OVER (PARTITION BY recommid ORDER BY pref DESC, userid) = 1)
SELECT recommid, 'index' AS action, userid, itemid, pref, ts FROM run
UNION ALL
SELECT recommid, 'delete', NULL, NULL, NULL, NULL FROM recomm_store
WHERE ts < 1541808000 AND recommid NOT IN (SELECT recommid FROM run)"""

PUBLISHED_PREFERENCES = " UNION ALL ".join(
    f"""SELECT DATE '{day}' AS run_day, onlyid, packagename, open_number, open_number_total, ugld
    FROM {sql.preference_table(f"day >= DATE '{day}' - 10 AND {arrival_filter}")}"""
    for day, arrival_filter in (
        ("2018-12-09", "uploaded_at < TIMESTAMP '2018-12-09 06:00:00'"),
        ("2018-12-10", "true"),
    )
)

_INACTIVE_USERS = """(
SELECT onlyid AS silent FROM play_log GROUP BY onlyid HAVING max(uploaded_at) < TIMESTAMP '2018-11-10')"""

_USER_COLUMNS = {
    "play_log": "onlyid",
    "user_ratings": "userid",
    "recomm_store": "userid",
    "recomm_batches": "userid",
}

ERASURE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(silent) AS rows_removed, count(*) - count(silent) AS rows_kept,
           count(DISTINCT silent) AS users_removed, count(DISTINCT {user_col}) - count(DISTINCT silent) AS users_kept
    FROM {table} LEFT JOIN {_INACTIVE_USERS} ON {user_col} = silent"""
    for table, user_col in _USER_COLUMNS.items()
)
