"""DuckDB reference queries for the ``files`` jobs whose input DuckDB can read."""

from turnout.plans.ingest_sql import SCAN_BOUNDARY_FILES
from turnout.plans.shared_sql import FEED_RECORDS, HOUSEHOLDS

LANDED_REGISTRATIONS = (
    f"WITH {FEED_RECORDS} SELECT * EXCLUDE (response_id, record_no) FROM feed_records"
)

BOUNDARY_EXTENTS = f"""
    WITH shapes AS (
        SELECT 'county' AS kind, state_code || county_code AS id, geometry FROM county_shapes
        UNION ALL SELECT 'zip', zip, geometry FROM zcta_shapes
        UNION ALL
        SELECT 'download', state_code || county_code, geometry FROM ({SCAN_BOUNDARY_FILES}) WHERE status = 'ok')
    SELECT kind, id, len(geometry)::int AS polygons, len(corners)::int AS vertices,
        list_min([v.x FOR v IN corners]) AS west, list_max([v.x FOR v IN corners]) AS east,
        list_min([v.y FOR v IN corners]) AS south, list_max([v.y FOR v IN corners]) AS north
    FROM (SELECT *, flatten(flatten(geometry)) AS corners FROM shapes)"""

DONATIONS_CSV_EXPORT = "SELECT * FROM donations"

MONTHLY_METRICS_WORKBOOKS = """
    SELECT * REPLACE (nullif(trim(name, ' ' || chr(9)), '') AS name) FROM event_metrics
    WHERE concat(event_date, name, registered, zoom, youtube, facebook) != ''"""

ZIP_HOUSEHOLD_COUNTS = (
    f"WITH {HOUSEHOLDS} SELECT zip, count(*) AS households FROM households GROUP BY zip"
)

GEOCODER_POINTS_EXPORT = (
    "SELECT lon, lat FROM address_points WHERE lon IS NOT NULL AND lat IS NOT NULL"
)
