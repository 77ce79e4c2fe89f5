"""DuckDB reference queries for :mod:`coplay.queries.store`."""

from coplay.queries import common_sql as sql

MERGED_STORE = f"SELECT * FROM {sql.MERGED_STORE}"

UNEXPIRED_ROWS = "SELECT * FROM recomm_store WHERE ts >= 1541808000"

STORE_CHANGES = f"""
WITH fresh AS (SELECT * FROM {sql.MERGED_STORE} WHERE ts >= 1541808000)
SELECT recommid,
       CASE WHEN recommid IN (SELECT recommid FROM recomm_store) THEN 'update' ELSE 'insert' END AS change_kind,
       userid, itemid, pref, ts
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM recomm_store)
UNION ALL
SELECT recommid, 'delete', userid, itemid, pref, ts FROM recomm_store ANTI JOIN fresh USING (recommid)"""

KEY_CONFLICTS = """
SELECT recommid, userid, itemid, count(*) OVER (PARTITION BY recommid) AS pairs_on_key,
       count(*) OVER (PARTITION BY userid, itemid) AS keys_on_pair, last_ts
FROM (
    SELECT recommid, userid, itemid, max(ts) AS last_ts
    FROM (SELECT * FROM recomm_store UNION ALL SELECT * FROM recomm_batches)
    WHERE userid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL)
QUALIFY pairs_on_key > 1 OR keys_on_pair > 1"""

EXPORTED_LINES = r"""
SELECT userid, itemid, pref::FLOAT AS pref FROM recomm_batches
WHERE NOT regexp_matches(concat(userid, itemid), '[\t\r\n]')
  AND userid IS DISTINCT FROM '\N' AND itemid IS DISTINCT FROM '\N'"""

USER_DOCUMENTS = """
SELECT userid, list(itemid ORDER BY pref DESC, itemid) AS itemids, list(pref ORDER BY pref DESC, itemid) AS prefs,
       max(ts) AS last_ts
FROM (
    SELECT * FROM recomm_store WHERE userid IS NOT NULL AND itemid IS NOT NULL AND isfinite(pref) AND ts >= 1541808000
    QUALIFY row_number() OVER (PARTITION BY userid, itemid ORDER BY ts DESC, pref DESC) = 1)
GROUP BY ALL"""

EXPORT_OUTCOMES = """
SELECT recommid, ts, CASE WHEN reason IS NULL THEN 'written' ELSE 'failed' END AS outcome, reason
FROM (
    SELECT *, CASE WHEN strlen(recommid) NOT BETWEEN 1 AND 512 THEN 'bad_key'
                   WHEN userid IS NULL OR itemid IS NULL THEN 'missing_id'
                   WHEN NOT isfinite(pref) THEN 'non_finite_pref' END AS reason
    FROM recomm_batches
    QUALIFY row_number() OVER (
        PARTITION BY recommid ORDER BY ts DESC, pref DESC, userid NULLS FIRST, itemid NULLS FIRST) = 1)"""
