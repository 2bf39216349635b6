"""DuckDB SQL equivalent of ``registration_reports_run``."""

from turnout.plans.attendance_sql import ATTENDANCE_BY_COUNTY_EVENT
from turnout.plans.households_sql import HOUSEHOLDS_BY_CITY, HOUSEHOLDS_BY_COUNTY
from turnout.plans.shared_sql import FEED_RECORDS

REGISTRATION_REPORTS_RUN = f"""
    WITH {FEED_RECORDS}, registrations AS MATERIALIZED (FROM feed_records)
    SELECT 'attendance' AS report, * RENAME (county AS place) FROM ({ATTENDANCE_BY_COUNTY_EVENT})
    UNION ALL BY NAME
    SELECT 'cities' AS report, city AS place, state, n AS households FROM ({HOUSEHOLDS_BY_CITY})
    UNION ALL BY NAME
    SELECT 'counties' AS report, county AS place, state, n AS households FROM ({HOUSEHOLDS_BY_COUNTY})"""
