"""DuckDB SQL equivalents of the ``attendance`` reports."""

from turnout.plans.shared_sql import (
    ATTENDANCE_ROWS,
    COUNTY,
    COUNTY_ID,
    PARSED_POPULATION,
    STRICT_PARTICIPANTS,
    month_start,
)

COUNTY_REGISTRATIONS_UNNESTED = f"""
    WITH {ATTENDANCE_ROWS}
    SELECT {COUNTY_ID} AS id, county, state_abbr AS state, event, event_date, participants
    FROM attendance_rows LEFT JOIN zip_county USING (zip) LEFT JOIN region_codes USING ({COUNTY})"""

ATTENDANCE_BY_COUNTY_EVENT = f"""
    SELECT id, county, state, event, event_date, count(*) AS households, {STRICT_PARTICIPANTS} AS participants
    FROM ({COUNTY_REGISTRATIONS_UNNESTED}) GROUP BY ALL"""

_EVENT_LIST = "list(struct_pack(event, event_date, participants) ORDER BY event_date, event, participants)"

EVENTS_NESTED_BY_ZIP = f"""
    WITH {ATTENDANCE_ROWS}
    SELECT zip, count(*) AS entries, {_EVENT_LIST} AS events FROM attendance_rows GROUP BY zip"""

EVENT_PAGES_BY_ZIP = f"""
    WITH {ATTENDANCE_ROWS},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY zip ORDER BY event_date, event, participants) AS entry_no
        FROM attendance_rows)
    SELECT zip, ceil(entry_no / 1000)::bigint AS page, count(*) AS entries, {_EVENT_LIST} AS events
    FROM numbered GROUP BY 1, 2"""

ATTENDANCE_APPORTIONED = f"""
    WITH {ATTENDANCE_ROWS},
    shares AS (
        SELECT *, if(sum(residents) OVER w > 0, residents / sum(residents) OVER w, 1 / count(*) OVER w) AS share
        FROM (SELECT *, {PARSED_POPULATION} AS residents FROM zip_county) WINDOW w AS (PARTITION BY zip))
    SELECT {COUNTY_ID} AS id, {month_start("event_date")} AS month, sum(coalesce(share, 1)) AS households,
        sum(coalesce(share, 1) * coalesce(participants, 0)) AS participants
    FROM attendance_rows LEFT JOIN shares USING (zip) WHERE coalesce(share, 1) > 0 GROUP BY 1, 2"""

ATTENDANCE_ROLLUP = f"""
    WITH {ATTENDANCE_ROWS},
    places AS (
        SELECT zip, 'county' AS level, {COUNTY} FROM zip_county
        UNION SELECT zip, 'state', state_code, NULL FROM zip_county
        UNION SELECT zip, 'nation', NULL, NULL FROM zip_county),
    periods AS (
        SELECT *, unnest([{month_start("event_date")}, NULL]) AS month
        FROM attendance_rows WHERE event_date IS NOT NULL)
    SELECT level, {COUNTY}, month, count(*) AS households, coalesce(sum(participants), 0)::bigint AS participants,
        count(*) - count(periods.participants) AS unknown_guests
    FROM periods JOIN places USING (zip) GROUP BY ALL"""

TOP_COUNTIES_PER_EVENT = f"""
    WITH {ATTENDANCE_ROWS},
    listed AS (
        SELECT *, count(*) OVER (PARTITION BY event, event_date) AS audience
        FROM attendance_rows SEMI JOIN zip_county USING (zip)),
    counts AS (
        SELECT event, event_date, {COUNTY_ID} AS id, county, state_abbr, audience, count(*) AS households
        FROM listed JOIN zip_county USING (zip) LEFT JOIN region_codes USING ({COUNTY}) GROUP BY ALL)
    SELECT event, event_date, (row_number() OVER w)::int AS place, id, county, state_abbr AS state, households,
        households / audience AS share
    FROM counts WINDOW w AS (PARTITION BY event, event_date ORDER BY households DESC, id) QUALIFY place <= 5"""
