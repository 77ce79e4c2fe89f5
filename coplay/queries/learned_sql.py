"""DuckDB queries for the datasets used to evaluate :mod:`coplay.queries.learned`."""

from coplay.queries import common_sql as sql

TRAIN_PLAYS = (
    f"SELECT userid, itemid FROM {sql.played(f'NOT {sql.SCORING_WINDOW_FILTER}')}"
)

HOLDOUT_PLAYS = f"SELECT userid, itemid FROM {sql.played(sql.SCORING_WINDOW_FILTER)}"

EARLIER_RATINGS = f"SELECT userid, itemid, pref FROM {sql.TRAIN_RATINGS}"

LATER_RATINGS = f"SELECT userid, itemid, pref FROM {sql.HOLDOUT_RATINGS}"

PLAYTIMES = f"SELECT userid, itemid, sum(playtime_sum)::DOUBLE AS playtime FROM {sql.plays()} GROUP BY ALL"

_FREQUENT_GAME_PLAYS = (
    f"(SELECT * FROM {sql.played()} QUALIFY count(*) OVER (PARTITION BY itemid) >= 5)"
)

FREQUENT_GAME_NEIGHBOURS = f"SELECT itemid1, itemid2 FROM {sql.neighbours(sql.similarity_matrix(_FREQUENT_GAME_PLAYS))}"

HELD_OUT_OFFERS = f"""
SELECT userid, itemid, run_day, coalesce(bool_or(day - run_day BETWEEN 1 AND 3), false) AS taken, pref
FROM {sql.OFFERS} LEFT JOIN {sql.plays()} USING (userid, itemid)
WHERE run_day BETWEEN DATE '2018-12-04' AND DATE '2018-12-06' GROUP BY ALL"""
