"""DuckDB SQL equivalents of the ``reach`` jobs."""

from turnout.plans.shared_sql import TRACEABLE_ROWS, month_start

_AUDIENCES = f"""{TRACEABLE_ROWS},
    attended AS (FROM traceable_rows WHERE event IS NOT NULL AND event_date IS NOT NULL),
    audiences AS MATERIALIZED (
        SELECT state_code AS area, household, event, event_date FROM attended JOIN zip_county USING (zip)
        UNION SELECT 'nation', household, event, event_date FROM attended)"""

_GREEDY_PICK_CTES = ", ".join(
    f"""pick{pick} AS MATERIALIZED (
            SELECT area, {pick} AS pick, event, event_date, count(*) AS added FROM left{pick - 1} GROUP BY 1, 3, 4
            QUALIFY row_number() OVER (PARTITION BY area ORDER BY added DESC, event_date, event) = 1),
        left{pick} AS MATERIALIZED (
            FROM left{pick - 1}
            ANTI JOIN (FROM audiences JOIN pick{pick} USING (area, event, event_date)) USING (area, household))"""
    for pick in range(1, 11)
)

WIDEST_REACH_EVENTS = f"""
    WITH {_AUDIENCES}, left0 AS (FROM audiences), {_GREEDY_PICK_CTES}
    SELECT nullif(area, 'nation') AS state_code, pick, event, event_date, audience, added,
        (sum(added) OVER (PARTITION BY area ORDER BY pick))::bigint AS reach, reach / total AS share
    FROM ({" UNION ALL ".join(f"FROM pick{pick}" for pick in range(1, 11))})
    JOIN (SELECT area, event, event_date, count(*) AS audience FROM audiences GROUP BY ALL)
        USING (area, event, event_date)
    JOIN (SELECT area, count(DISTINCT household) AS total FROM audiences GROUP BY ALL) USING (area)"""

EXACT_REACH_ROLLUP = f"""
    WITH {_AUDIENCES}
    SELECT nullif(area, 'nation') AS state_code, month, count(DISTINCT household) AS households
    FROM (SELECT *, {month_start("event_date")} AS month FROM audiences) GROUP BY area, ROLLUP (month)"""
