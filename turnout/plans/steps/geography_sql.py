"""DuckDB reference queries for the ``geography`` jobs."""

from turnout.plans.households_sql import HOUSEHOLDS_BY_COUNTY
from turnout.plans.ingest_sql import SCAN_BOUNDARY_FILES
from turnout.plans.shared_sql import (
    ADDRESS_LINE,
    ATTENDANCE_ROWS,
    COUNTY,
    COUNTY_ID,
    HOUSEHOLD_KEY,
    HOUSEHOLDS,
    TITLE_CASE_CITY,
    ZIP_POINT_COUNTIES,
    albers,
    point_in_polygon_query,
)

HOUSEHOLD_TOWNS = f"""
    WITH {HOUSEHOLDS}
    SELECT zip, street, city, state, zip_city, zip_state FROM households LEFT JOIN zip_lookup USING (zip)"""

TOWN_DISPLAY_NAMES = f"""
    SELECT zip, count(*) AS households, zip_city, zip_state, {TITLE_CASE_CITY} AS city
    FROM ({HOUSEHOLD_TOWNS}) GROUP BY zip, zip_city, zip_state"""

CROSSWALK_ROWS = f"""
    WITH {ATTENDANCE_ROWS}
    SELECT zip, event, event_date, participants, {COUNTY} FROM attendance_rows LEFT JOIN zip_county USING (zip)"""

ATTENDED_COUNTY_IDS = (
    f"SELECT DISTINCT zip, {COUNTY}, {COUNTY_ID} AS id FROM ({CROSSWALK_ROWS})"
)

ATTENDED_COUNTY_NAMES = f"""
    SELECT {COUNTY}, count(*) AS households, state_abbr, state_name, county
    FROM ({CROSSWALK_ROWS}) LEFT JOIN region_codes USING ({COUNTY}) GROUP BY ALL"""

ATTENDANCE_ON_THE_MAP = f"""
    SELECT {COUNTY}, households, county, state_name AS state FROM ({ATTENDED_COUNTY_NAMES})
    WHERE coalesce(state_name, '') NOT IN ('Hawaii', 'Alaska', 'Puerto Rico')"""

LOCATED_ADDRESSES = (
    "SELECT * FROM address_points WHERE lon IS NOT NULL AND lat IS NOT NULL"
)

GEOCODED_ADDRESSES = f"""
    SELECT * FROM (
        SELECT {ADDRESS_LINE} AS address, {HOUSEHOLD_KEY}, count(*) AS registrations FROM registrations GROUP BY ALL)
    LEFT JOIN ({LOCATED_ADDRESSES}) USING (address)"""

HOUSEHOLD_POINTS = f"""
    WITH {HOUSEHOLDS}
    SELECT {HOUSEHOLD_KEY}, struct_pack(x := lon, y := lat) AS geometry FROM households JOIN zip_lookup USING (zip)
    WHERE lon IS NOT NULL AND lat IS NOT NULL"""

ADDRESS_COUNTIES = f"""
    SELECT * FROM address_points JOIN ({point_in_polygon_query("address_points", "county_shapes", COUNTY)}) USING (lon, lat)"""

ZIP_CENTRE_COUNTIES = f"""
    WITH {HOUSEHOLDS}, {ZIP_POINT_COUNTIES}
    SELECT zip, count(*) AS households, {COUNTY} FROM households JOIN zip_point_counties USING (zip) GROUP BY ALL"""

COUNTY_REPORT_CODES = f"""
    SELECT report.*, {COUNTY} FROM ({HOUSEHOLDS_BY_COUNTY}) report
    LEFT JOIN region_codes codes ON codes.county = report.county AND state_name = state"""

COUNTY_SHAPES_IN_WGS84 = f"""
    SELECT * FROM county_shapes
    UNION ALL SELECT {COUNTY}, geometry FROM ({SCAN_BOUNDARY_FILES}) WHERE status = 'ok'
"""

PROJECTED_ADDRESSES = "SELECT address, {} AS x, {} AS y FROM ({})".format(
    *albers("lon", "lat"), LOCATED_ADDRESSES
)
