"""DuckDB reference queries for the point-based jobs in ``geocoding``."""

from turnout.plans.shared_sql import (
    ADDRESS_LINE,
    COUNTY,
    HOUSEHOLD_KEY,
    point_in_polygon_query,
    shape_edges_query,
)

_LOCATED = "located AS (SELECT * FROM address_points WHERE lon IS NOT NULL AND lat IS NOT NULL)"

_DOMESTIC_POINTS = f"""{_LOCATED},
    domestic_points AS (
        SELECT *, row_number() OVER (ORDER BY {HOUSEHOLD_KEY}) AS address_no
        FROM (SELECT DISTINCT {HOUSEHOLD_KEY} FROM registrations WHERE country = 'United States')
        JOIN located ON address = {ADDRESS_LINE})"""

PARTICIPANT_POINTS = f"""
    WITH {_LOCATED}
    SELECT * FROM (SELECT DISTINCT {HOUSEHOLD_KEY}, country, {ADDRESS_LINE} AS address FROM registrations)
    LEFT JOIN located USING (address)"""

GEOCODED_HOUSEHOLDS_BY_COUNTY = f"""
    WITH {_DOMESTIC_POINTS},
    covers AS (
        SELECT *, count(*) OVER (PARTITION BY lon, lat) AS counties
        FROM ({point_in_polygon_query("located", "county_shapes", COUNTY)}))
    SELECT {COUNTY}, county, state_name AS state, count(*) AS addresses, count(*) FILTER (counties > 1) AS on_border
    FROM domestic_points JOIN covers USING (lon, lat) LEFT JOIN region_codes USING ({COUNTY}) GROUP BY 1, 2, 3, 4"""

ZIP_AREA_CHECK = f"""
    WITH {_DOMESTIC_POINTS},
    covers AS (SELECT lon, lat, zip AS area FROM ({point_in_polygon_query("located", "zcta_shapes", "zip")})),
    verdicts AS (
        SELECT address_no, zip[:5] AS typed, area,
            CASE WHEN bool_or(area = zip[:5]) OVER (PARTITION BY address_no) THEN 'inside'
                WHEN area IS NULL THEN 'nowhere' ELSE 'elsewhere' END AS verdict
        FROM domestic_points LEFT JOIN covers USING (lon, lat)),
    voted AS (SELECT *, count(*) OVER (PARTITION BY typed, verdict, area) AS votes FROM verdicts)
    SELECT typed AS zip, count(DISTINCT address_no) FILTER (verdict = 'inside') AS inside,
        count(DISTINCT address_no) FILTER (verdict = 'elsewhere') AS elsewhere,
        count(DISTINCT address_no) FILTER (verdict = 'nowhere') AS nowhere,
        first(area ORDER BY votes DESC, area) FILTER (verdict = 'elsewhere') AS likely_zip
    FROM voted GROUP BY typed"""

NEAREST_COUNTY_FOR_STRAY_POINTS = f"""
    WITH {_LOCATED},
    strays AS (FROM located ANTI JOIN ({point_in_polygon_query("located", "county_shapes", COUNTY)}) USING (lon, lat)),
    borders AS MATERIALIZED ({shape_edges_query("county_shapes", COUNTY)}),
    near AS (
        SELECT *, greatest(0, least(1,
            ((lon - ax) * (bx - ax) + (lat - ay) * (by_ - ay)) / ((bx - ax) ^ 2 + (by_ - ay) ^ 2))) AS along
        FROM strays JOIN borders ON lon BETWEEN least(ax, bx) - 0.6 AND greatest(ax, bx) + 0.6
            AND lat BETWEEN least(ay, by_) - 0.6 AND greatest(ay, by_) + 0.6),
    distances AS (
        SELECT address, {COUNTY},
            min(sqrt((ax + along * (bx - ax) - lon) ^ 2 + (ay + along * (by_ - ay) - lat) ^ 2)) AS distance_deg
        FROM near GROUP BY ALL),
    winners AS (
        SELECT * FROM (SELECT *, min(distance_deg) OVER (PARTITION BY address) AS least_distance FROM distances)
        WHERE least_distance <= 0.5 AND distance_deg <= least_distance + 1e-9
        QUALIFY row_number() OVER (PARTITION BY address ORDER BY {COUNTY}) = 1)
    SELECT address, {COUNTY}, distance_deg FROM strays LEFT JOIN winners USING (address)"""
