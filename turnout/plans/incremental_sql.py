"""DuckDB reference query for ``incremental``."""

from turnout.plans.shared_sql import (
    CLEANED,
    COUNTY_ID,
    IS_DOMESTIC,
    STRICT_PARTICIPANTS,
)

ATTENDANCE_INCREMENTAL_REFRESH = f"""
    WITH {CLEANED},
    latest AS (
        SELECT * FROM cleaned
        QUALIFY row_number() OVER (PARTITION BY registration_id ORDER BY changed_at DESC, fetched_at DESC) = 1),
    counted AS (SELECT * REPLACE (zip[:5] AS zip) FROM latest WHERE {IS_DOMESTIC})
    SELECT {COUNTY_ID} AS id, event, event_date, count(*) AS households, {STRICT_PARTICIPANTS} AS participants
    FROM counted LEFT JOIN zip_county USING (zip) GROUP BY ALL"""
