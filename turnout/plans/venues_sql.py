"""DuckDB reference queries for the ``venues`` jobs that have an exact expected result."""

from turnout.plans.shared_sql import HOUSEHOLDS, ZIP_POINT_COUNTIES

HOUSEHOLDS_WITHIN_RADIUS = f"""
    WITH {HOUSEHOLDS},
    zips AS (
        SELECT zip, radians(lon) AS lon, radians(lat) AS lat, floor(lat) AS degree, coalesce(n, 0) AS own
        FROM zip_lookup LEFT JOIN (SELECT zip, count(*) AS n FROM households GROUP BY zip) USING (zip)
        WHERE lon IS NOT NULL AND lat IS NOT NULL),
    homes AS (SELECT *, unnest([degree - 1, degree, degree + 1]) AS near FROM zips WHERE own > 0),
    distances AS (
        SELECT a.zip, a.own, b.own AS others, 2 * 6371.0088 * asin(least(1, sqrt(
            sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) AS km
        FROM zips a LEFT JOIN homes b ON a.degree = b.near)
    SELECT zip, own, sum(if(km <= 25, others, 0))::bigint AS within_25km,
        sum(if(km <= 100, others, 0))::bigint AS within_100km
    FROM distances GROUP BY ALL"""

AUDIENCE_REGIONS = f"""
    WITH RECURSIVE {HOUSEHOLDS}, {ZIP_POINT_COUNTIES},
    counts AS MATERIALIZED (
        SELECT state_code || county_code AS id, count(*) AS n
        FROM households JOIN zip_point_counties USING (zip) GROUP BY 1),
    strong AS (FROM counts WHERE n >= (SELECT median(n) FROM counts)),
    corners AS (
        SELECT id, unnest(flatten(flatten(geometry))) AS corner
        FROM county_shapes JOIN strong ON id = state_code || county_code),
    neighbours AS MATERIALIZED (SELECT DISTINCT a.id, b.id AS other FROM corners a JOIN corners b USING (corner)),
    reached AS (
        SELECT id, id AS origin FROM strong
        UNION SELECT other, origin FROM reached JOIN neighbours USING (id) WHERE other > origin),
    regions AS (SELECT id, min(origin) AS region FROM reached GROUP BY id)
    SELECT id, n AS households, region, count(*) OVER w AS region_counties, (sum(n) OVER w)::bigint AS region_households
    FROM strong JOIN regions USING (id) WINDOW w AS (PARTITION BY region)"""
