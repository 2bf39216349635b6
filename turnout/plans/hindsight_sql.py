"""DuckDB reference queries for ``hindsight``."""

from turnout.plans.shared_sql import (
    CLEANED,
    COUNTY_ID,
    IS_DOMESTIC,
    parse_date,
    month_start,
)

SIGNUP_PACE = f"""
    WITH signups AS (
        SELECT event, {parse_date("event_date")} AS day, registration_id, min(changed_at)::date AS made
        FROM registrations GROUP BY 1, 2, 3 HAVING event IS NOT NULL AND day IS NOT NULL),
    pace AS (
        SELECT event, day AS event_date, n::int AS days_before,
            count(*) FILTER (day - made >= n) AS signups_so_far, count(*) AS total
        FROM signups, range(29) AS days (n) GROUP BY ALL)
    SELECT *, signups_so_far / total AS share, sum(signups_so_far) OVER earlier / sum(total) OVER earlier AS usual_share
    FROM pace
    WINDOW earlier AS (
        PARTITION BY days_before ORDER BY event_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

# SQL cannot read the downloaded files, so this query requires a ``listings`` table of crosswalk rows with a published date.
REPLAYED_ATTENDANCE = f"""
    WITH {CLEANED},
    months AS (
        SELECT month, lead(month) OVER (ORDER BY month) AS next
        FROM (SELECT DISTINCT {month_start("fetched_at")} AS month FROM registrations)),
    latest AS (
        FROM cleaned JOIN months ON {month_start("fetched_at")} <= month
        QUALIFY row_number() OVER (PARTITION BY month, registration_id ORDER BY changed_at DESC, fetched_at DESC) = 1),
    counted AS (SELECT month, next, registration_id, zip[:5] AS code FROM latest WHERE {IS_DOMESTIC}),
    members AS (
        SELECT DISTINCT month, next, registration_id, {COUNTY_ID} AS id
        FROM counted LEFT JOIN listings ON zip = code AND {month_start("published")} <= month)
    SELECT month, id, count(is_in) AS households, count(*) - count(was_in) AS gained, count(*) - count(is_in) AS lost
    FROM (SELECT month, id, registration_id, true AS is_in FROM members)
    FULL JOIN (SELECT next AS month, id, registration_id, true AS was_in FROM members WHERE next IS NOT NULL)
        USING (month, id, registration_id)
    GROUP BY ALL"""
