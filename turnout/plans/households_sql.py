"""DuckDB reference queries for ``households``."""

from turnout.plans.shared_sql import (
    COUNTY,
    HOUSEHOLD_KEY,
    HOUSEHOLD_ROWS,
    HOUSEHOLDS,
    TITLE_CASE_CITY,
    ZIP_POINT_COUNTIES,
)

HOUSEHOLDS_BY_CITY = f"""
    WITH {HOUSEHOLDS}
    SELECT {TITLE_CASE_CITY} AS city, zip_state AS state, count(*) AS n
    FROM (SELECT zip FROM households) LEFT JOIN zip_lookup USING (zip) GROUP BY 1, 2"""

HOUSEHOLDS_BY_COUNTY = f"""
    WITH {HOUSEHOLDS}, {ZIP_POINT_COUNTIES}
    SELECT county, state_name AS state, count(*) AS n
    FROM households JOIN zip_point_counties USING (zip) LEFT JOIN region_codes USING ({COUNTY}) GROUP BY 1, 2"""

HOUSEHOLD_DIRECTORY = f"""
    WITH {HOUSEHOLD_ROWS},
    dated AS (SELECT *, max(event_date) OVER (PARTITION BY {HOUSEHOLD_KEY}) AS latest FROM household_rows)
    SELECT {HOUSEHOLD_KEY}, zip_city, zip_state, count(DISTINCT registration_id) AS registrations,
        count(DISTINCT event_date || event) AS events, min(event_date) AS first_date, max(event_date) AS last_date,
        min(event) FILTER (event_date = latest) AS last_event
    FROM dated LEFT JOIN zip_lookup USING (zip) GROUP BY ALL"""
