"""DuckDB reference queries for the jobs in ``maps`` whose results are uniquely defined."""

from turnout.plans.households_sql import HOUSEHOLDS_BY_COUNTY
from turnout.plans.shared_sql import (
    COUNTY,
    HOUSEHOLD_KEY,
    HOUSEHOLD_ROWS,
    HOUSEHOLDS,
    PARSED_POPULATION,
    ZIP_POINT_COUNTIES,
    albers,
    shape_edges_query,
    lines,
    month_start,
    shown,
)

_VERTEX_X, _VERTEX_Y = albers("v.x", "v.y")
_POINT_X, _POINT_Y = albers("lon", "lat")

PROJECTED_SHAPES = f"""projected_shapes AS (
    SELECT {COUNTY}, list_transform(geometry, lambda polygon: list_transform(polygon, lambda ring:
        list_transform(ring, lambda v: struct_pack(x := {_VERTEX_X}, y := {_VERTEX_Y})))) AS geometry
    FROM county_shapes)"""

COUNTY_MAP_TABLE = f"""
    WITH {PROJECTED_SHAPES},
    named AS (SELECT *, state_name AS state FROM projected_shapes LEFT JOIN region_codes USING ({COUNTY}))
    SELECT {COUNTY}, county, state, n, if(n <= 200, (n - 1) / 199, NULL) AS fill,
        {lines(shown("county") + " || ', ' || " + shown("state"), "'Households: ' || " + shown("n"))} AS label, geometry
    FROM named LEFT JOIN ({HOUSEHOLDS_BY_COUNTY}) USING (county, state)
    WHERE coalesce(state, '') NOT IN ('Hawaii', 'Alaska', 'Puerto Rico')"""

COUNTY_HOUSEHOLD_DENSITY = f"""
    WITH {HOUSEHOLDS}, {ZIP_POINT_COUNTIES}, {PROJECTED_SHAPES},
    rings AS (
        SELECT {COUNTY}, polygon_no, ring_no, abs(sum(ax * by_ - bx * ay)) / 2e6 AS area
        FROM ({shape_edges_query("projected_shapes", COUNTY)}) GROUP BY ALL),
    areas AS (SELECT {COUNTY}, sum(if(ring_no = 1, area, -area)) AS area_km2 FROM rings GROUP BY ALL),
    counts AS (SELECT {COUNTY}, count(*) AS n FROM households JOIN zip_point_counties USING (zip) GROUP BY ALL),
    people AS (SELECT {COUNTY}, sum({PARSED_POPULATION})::bigint AS residents FROM zip_county GROUP BY ALL)
    SELECT {COUNTY}, coalesce(n, 0) AS households, area_km2, coalesce(residents, 0) AS population,
        1000 * coalesce(n, 0) / area_km2 AS per_1000_km2,
        10000 * coalesce(n, 0) / nullif(residents, 0) AS per_10000_residents
    FROM areas LEFT JOIN counts USING ({COUNTY}) LEFT JOIN people USING ({COUNTY})"""

COUNTY_MAP_MONTHLY_FRAMES = f"""
    WITH {HOUSEHOLD_ROWS}, {ZIP_POINT_COUNTIES},
    starts AS (SELECT {HOUSEHOLD_KEY}, {month_start("min(event_date)")} AS started FROM household_rows GROUP BY ALL),
    frames AS (
        SELECT {COUNTY}, unnest(generate_series(DATE '2020-01-01', DATE '2021-12-01', INTERVAL 1 MONTH))::date AS month
        FROM county_shapes),
    counts AS (
        SELECT {COUNTY}, month, count(*) FILTER (started = month) AS new_households,
            count(*) FILTER (started <= month) AS n
        FROM frames LEFT JOIN (FROM starts JOIN zip_point_counties USING (zip)) USING ({COUNTY}) GROUP BY ALL)
    SELECT *, if(n BETWEEN 1 AND 200, (n - 1) / 199, NULL) AS fill FROM counts"""

ADDRESS_GRID_DENSITY = f"""
    WITH places AS (
        SELECT {_POINT_X} AS x, {_POINT_Y} AS y, unnest([5, 20, 80]) AS cell_km
        FROM address_points WHERE lon BETWEEN -125 AND -66 AND lat BETWEEN 24 AND 50)
    SELECT cell_km, floor(x / (1000 * cell_km))::int AS cell_x, floor(y / (1000 * cell_km))::int AS cell_y,
        count(*) AS addresses, avg(x) AS mean_x, avg(y) AS mean_y
    FROM places GROUP BY ALL"""
