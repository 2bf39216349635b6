"""DuckDB reference queries for the expected contents of the streaming tables after all input is processed."""

from turnout.plans.attendance_sql import ATTENDANCE_BY_COUNTY_EVENT
from turnout.plans.shared_sql import (
    COUNTY,
    DAILY_DONATIONS,
    FEED_RECORDS,
    HOUSEHOLD_KEY,
    HOUSEHOLD_ROWS,
    METRICS,
    TRACEABLE_ROWS,
    ZIP_POINT_COUNTIES,
)

STREAM_FEED_INGEST = f"""
    WITH {FEED_RECORDS} SELECT DISTINCT * EXCLUDE (response_id, record_no, fetched_at) FROM feed_records"""

STREAM_HOUSEHOLDS_BY_COUNTY = f"""
    WITH {HOUSEHOLD_ROWS}, {ZIP_POINT_COUNTIES},
    counts AS (
        SELECT {COUNTY}, count(DISTINCT ({HOUSEHOLD_KEY})) AS n, min(fetched_at) AS first_fetched_at
        FROM household_rows JOIN zip_point_counties USING (zip) GROUP BY ALL)
    SELECT {COUNTY}, county, state_name AS state, n, first_fetched_at
    FROM counts LEFT JOIN region_codes USING ({COUNTY})"""

STREAM_ATTENDANCE_BY_COUNTY_EVENT = ATTENDANCE_BY_COUNTY_EVENT

STREAM_DONATION_TOTALS = f"""
    WITH {METRICS}, {DAILY_DONATIONS}
    SELECT event_date, name, coalesce(gifts, 0) AS gifts, donations, min_amount, max_amount
    FROM charted LEFT JOIN daily_gifts USING (event_date)"""

STREAM_DAILY_SIGNUPS = """
    WITH changes AS (
        SELECT registration_id, changed_at, event, min(fetched_at) > changed_at + INTERVAL 72 HOURS AS is_late
        FROM registrations GROUP BY 1, 2, 3)
    SELECT changed_at::date AS day, event, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
    FROM changes GROUP BY ALL"""

STREAM_SIGNUP_VISITS = f"""
    WITH {TRACEABLE_ROWS},
    paused AS (
        SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY household ORDER BY changed_at) AS pause
        FROM traceable_rows),
    numbered AS (
        SELECT *,
            count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY household ORDER BY changed_at) AS visit
        FROM paused)
    SELECT {HOUSEHOLD_KEY}, min(changed_at) AS started_at, max(changed_at) AS ended_at,
        count(DISTINCT registration_id) AS registrations, count(DISTINCT event) AS events
    FROM numbered GROUP BY {HOUSEHOLD_KEY}, visit"""
