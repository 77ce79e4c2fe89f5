"""Shared SQL fragments for the DuckDB reference queries that the tests compare Spark results against.

They implement the definitions naively, with self-joins and full-window scans, and share no code or
constants with the Spark implementation. Each fragment is a parenthesised subquery or an expression.
"""

from __future__ import annotations

MODEL_WINDOW_FILTER = "day >= DATE '2018-10-11'"
SCORING_WINDOW_FILTER = "day >= DATE '2018-11-30'"

DAY = """
CASE WHEN regexp_full_match(ymd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ymd, '%Y-%m-%d')::DATE
     WHEN regexp_full_match(ymd, '[0-9]{8}') THEN try_strptime(ymd, '%Y%m%d')::DATE END"""

RUN_DAY = "DATE '1970-01-01' + floor(ts / 86400)::INT"

VALID_RATINGS = "(SELECT * FROM user_ratings WHERE userid IS NOT NULL AND itemid IS NOT NULL AND isfinite(pref))"

RATINGS = f"""(
SELECT * FROM {VALID_RATINGS}
QUALIFY row_number() OVER (PARTITION BY userid, itemid ORDER BY rated_at DESC, pref DESC) = 1)"""

TRAIN_RATINGS = f"(SELECT * FROM {RATINGS} WHERE rated_at < TIMESTAMP '2018-11-30')"
HOLDOUT_RATINGS = f"(SELECT * FROM {RATINGS} WHERE rated_at >= TIMESTAMP '2018-11-30')"

LINKS = """(
SELECT itemid1, itemid2, max(similarity) AS similarity FROM related_games
WHERE itemid1 <> itemid2 AND isfinite(similarity) GROUP BY ALL)"""

SENT_RECOMMENDATIONS = f"""(
SELECT userid, itemid, {RUN_DAY} AS run_day, pref FROM recomm_batches
WHERE userid IS NOT NULL AND itemid IS NOT NULL)"""

OFFERS = f"(SELECT userid, itemid, run_day, max(pref) AS pref FROM {SENT_RECOMMENDATIONS} WHERE isfinite(pref) GROUP BY ALL)"


def round_half_even(expr: str, scale: int = 4) -> str:
    """Round a double's shortest decimal representation to ``scale`` decimal places, with ties to even."""
    return f"round_even(({expr})::DOUBLE::VARCHAR::DECIMAL(38, 24), {scale})::VARCHAR::DOUBLE"


def plays(condition: str = "true") -> str:
    return f"""(
SELECT * FROM (
    SELECT onlyid AS userid, packagename AS itemid, playtime_sum, open_number, uploaded_at, {DAY} AS day
    FROM play_log)
WHERE userid IS NOT NULL AND itemid IS NOT NULL AND playtime_sum > 60 AND playtime_sum < 3600
  AND day IS NOT NULL AND {condition})"""


def played(condition: str = "true") -> str:
    """Select the distinct user-game pairs with a valid play, with ``pref`` set to 1."""
    return (
        f"(SELECT DISTINCT userid, itemid, 1::DOUBLE AS pref FROM {plays(condition)})"
    )


def preference_table(condition: str, formula: str = "open_ration * open_ration") -> str:
    return f"""(
SELECT *, {formula} AS ugld FROM (
    SELECT *, {round_half_even("playtime_sum / playtime_sum_total")} AS playtime_ratio,
           {round_half_even("open_number / nullif(open_number_total, 0)")} AS open_ration
    FROM (
        SELECT *, (sum(playtime_sum) OVER (PARTITION BY onlyid))::BIGINT AS playtime_sum_total,
               (sum(open_number) OVER (PARTITION BY onlyid))::BIGINT AS open_number_total
        FROM (
            SELECT userid AS onlyid, itemid AS packagename, sum(playtime_sum)::BIGINT AS playtime_sum,
                   sum(open_number)::BIGINT AS open_number
            FROM {plays(condition)} GROUP BY ALL))))"""


def preferences(condition: str, formula: str = "open_ration * open_ration") -> str:
    return f"""(
SELECT onlyid AS userid, packagename AS itemid, open_number AS opens, ugld AS pref
FROM {preference_table(condition, formula)} WHERE ugld IS NOT NULL)"""


def pair_sums(prefs: str) -> str:
    return f"""(
WITH members AS MATERIALIZED {prefs},
totals AS (SELECT itemid, count(*) AS n, sum(pref * pref) AS q FROM members GROUP BY ALL),
sums AS (
    SELECT a.itemid AS itemid1, b.itemid AS itemid2, count(*) AS k11, sum(a.pref * b.pref) AS dot,
           sum((a.pref - b.pref) * (a.pref - b.pref)) AS gap
    FROM members a JOIN members b ON a.userid = b.userid AND a.itemid <> b.itemid GROUP BY ALL)
SELECT sums.*, x.n AS n1, y.n AS n2, x.q AS q1, y.q AS q2, (SELECT count(DISTINCT userid) FROM members) AS everyone,
       n2 - k11 AS k12, n1 - k11 AS k21
FROM sums JOIN totals x ON x.itemid = itemid1 JOIN totals y ON y.itemid = itemid2)"""


def _g_statistic_term(observed: str, row_total: str, column_total: str) -> str:
    return f"CASE WHEN {observed} > 0 THEN {observed} * ln({observed} / ({row_total} * {column_total} / everyone)) ELSE 0 END"


G_STATISTIC = f"""greatest(0, 2 * (
    {_g_statistic_term("k11", "n1", "n2")} + {_g_statistic_term("k12", "(everyone - n1)", "n2")} + {_g_statistic_term("k21", "n1", "(everyone - n2)")}
    + {_g_statistic_term("(everyone - n1 - k12)", "(everyone - n1)", "(everyone - n2)")}))"""

SIMILARITY_FORMULAS = {
    "cooccurrence": "k11 / sqrt(n1 * n2)",
    "cosine": "dot / nullif(sqrt(q1 * q2), 0)",
    "euclidean": "k11 / (1 + sqrt(gap))",
    "logLikelihoodSimilar": f"1 - 1 / (1 + {G_STATISTIC})",
}


def similarity_matrix(
    prefs: str, formula: str = SIMILARITY_FORMULAS["cooccurrence"]
) -> str:
    return f"(SELECT * FROM (SELECT *, {formula} AS similarity FROM {pair_sums(prefs)}) WHERE similarity IS NOT NULL)"


def top_k(relation: str, partition_by: str, order_by: str, k: int = 8) -> str:
    return f"""(
SELECT * FROM (SELECT *, (row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS place FROM {relation})
WHERE place <= {k})"""


def neighbours(similarities: str, k: int = 8, strength: str = "similarity") -> str:
    return top_k(similarities, "itemid1", f"{strength} DESC, itemid2", k)


def top_half(prefs: str, similarities: str) -> str:
    return f"""(
SELECT * FROM (
    SELECT userid, itemid2 AS itemid, {round_half_even(f"sum({round_half_even('p.pref * similarity')})")} AS pref
    FROM {prefs} p JOIN {similarities} l ON p.itemid = itemid1 GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY pref DESC, itemid) * 2
     <= count(*) OVER (PARTITION BY userid))"""


def daily_recommendations(
    model_filter: str = MODEL_WINDOW_FILTER,
    scoring_filter: str = SCORING_WINDOW_FILTER,
    k: int = 8,
) -> str:
    return top_half(
        preferences(scoring_filter),
        neighbours(similarity_matrix(preferences(model_filter)), k),
    )


def scores(
    prefs: str,
    similarities: str,
    score_expr: str = "round(sum(p.pref * similarity), 8)",
) -> str:
    return f"""(
WITH given AS MATERIALIZED {prefs}
SELECT s.*, own.userid IS NOT NULL AS already_rated FROM (
    SELECT userid, itemid2 AS itemid, {score_expr} AS pref, count(*) AS sources
    FROM given p JOIN {similarities} l ON p.itemid = itemid1 GROUP BY 1, 2) s
LEFT JOIN given own ON own.userid = s.userid AND own.itemid = s.itemid)"""


def unrated(scored: str) -> str:
    return f"(SELECT userid, itemid, pref FROM {scored} WHERE NOT already_rated)"


def top_unrated(prefs: str, similarities: str, scale: int) -> str:
    unrounded_scores = unrated(scores(prefs, similarities, "sum(p.pref * similarity)"))
    return top_k(unrounded_scores, "userid", f"round(pref, {scale}) DESC, itemid")


SUGGESTIONS = top_k(unrated(scores(RATINGS, LINKS)), "userid", "pref DESC, itemid")


def documents(recommendations: str, separator: str = "", ts: int = 1544421600) -> str:
    key = f"userid || '{separator}' || itemid"
    return f"SELECT {key} AS recommid, userid, itemid, pref, {ts}::BIGINT AS ts FROM {recommendations}"


def game_overlap(recommendations: str, ground_truth: str) -> str:
    def count_by_user_game(relation: str, alias: str) -> str:
        keys_not_null = "userid IS NOT NULL AND itemid IS NOT NULL"
        return f"(SELECT userid, itemid, count(*) AS {alias} FROM {relation} WHERE {keys_not_null} GROUP BY ALL)"

    return f"""(
SELECT userid, sum(coalesce(t, 0)) AS truths, sum(coalesce(r, 0)) AS offers,
       sum(least(coalesce(t, 0), coalesce(r, 0))) AS both_sides
FROM {count_by_user_game(ground_truth, "t")} FULL JOIN {count_by_user_game(recommendations, "r")} USING (userid, itemid) GROUP BY ALL)"""


def metrics(
    recommendations: str, ground_truth: str, users: str = "truths > 0 AND offers > 0"
) -> str:
    return f"""(
SELECT *, {round_half_even("hits / nullif(truth_total, 0)")} AS recall_rate,
       {round_half_even("hits / nullif(recommended_total, 0)")} AS precision_rate
FROM (
    SELECT coalesce(sum(truths), 0)::BIGINT AS truth_total, coalesce(sum(offers), 0)::BIGINT AS recommended_total,
           coalesce(sum(both_sides), 0)::BIGINT AS hits
    FROM {game_overlap(recommendations, ground_truth)} WHERE {users}))"""


MERGED_STORE = """(
SELECT recommid, userid, itemid, pref, ts
FROM (SELECT *, 0 AS sent FROM recomm_store UNION ALL SELECT *, 1 FROM recomm_batches)
QUALIFY row_number() OVER (
    PARTITION BY recommid ORDER BY ts DESC, sent DESC, pref DESC, userid NULLS FIRST, itemid NULLS FIRST) = 1)"""
