"""DuckDB SQL equivalents of the ``placing`` plans."""

from turnout.plans.geocoding_sql import PARTICIPANT_POINTS
from turnout.plans.shared_sql import HOUSEHOLD_KEY, trimmed

_NUMBER_AND_ROAD = """try_cast(regexp_extract(address, '^([0-9]{1,9}) ', 1) AS int) AS number,
    [coalesce(MAP {'street': 'st', 'avenue': 'ave', 'road': 'rd', 'drive': 'dr', 'lane': 'ln', 'court': 'ct'}[w], w)
        FOR w IN [lower(word) FOR word IN regexp_extract_all(address, '[A-Za-z]+')] IF w != 'apt']
    || [string_split(address, ', ')[-1][:5]] AS road"""


def _point_estimate_ctes(lower_bound_op: str) -> str:
    coordinate_columns = ", ".join(
        f"""CASE match_level WHEN 'zip' THEN z.{axis} WHEN 'town' THEN t.{axis} ELSE coalesce(
            a.{axis} + (b.{axis} - a.{axis}) * (h.number - a.number) / (b.number - a.number), a.{axis}, b.{axis})
        END AS new_{axis}, z.{axis} AS zip_{axis}"""
        for axis in ("lon", "lat")
    )
    return f"""houses AS (SELECT *, {_NUMBER_AND_ROAD} FROM ({PARTICIPANT_POINTS})),
        marks AS (
            SELECT road, number, avg(lon) AS lon, avg(lat) AS lat
            FROM (SELECT *, {_NUMBER_AND_ROAD} FROM address_points) WHERE lon + lat + number IS NOT NULL GROUP BY ALL),
        zips AS (FROM zip_lookup WHERE lon + lat IS NOT NULL),
        towns AS (
            SELECT upper({trimmed("zip_city")}) AS town, upper({trimmed("zip_state")}) AS area,
                avg(lon) AS lon, avg(lat) AS lat
            FROM zips GROUP BY ALL),
        flanked AS (
            SELECT *, (SELECT max(number) FROM marks WHERE road = h.road AND number {lower_bound_op} h.number) AS below,
                (SELECT min(number) FROM marks WHERE road = h.road AND number > h.number) AS above,
                if(country = 'United States', {trimmed("zip")}[:5], NULL) AS code,
                if(country = 'United States', upper({trimmed("city")}), NULL) AS town
            FROM houses h),
        estimates AS (
            SELECT h.*, CASE WHEN below = h.number OR below + above IS NOT NULL THEN 'interpolated'
                WHEN coalesce(below, above) IS NOT NULL THEN 'road' WHEN z.lon IS NOT NULL THEN 'zip'
                WHEN t.lon IS NOT NULL THEN 'town' ELSE 'none' END AS match_level, {coordinate_columns}
            FROM flanked h LEFT JOIN marks a ON a.road = h.road AND a.number = below
            LEFT JOIN marks b ON b.road = h.road AND b.number = above LEFT JOIN zips z ON z.zip = code
            LEFT JOIN towns t ON t.town = h.town AND t.area = upper({trimmed("h.state")}))"""


def _haversine_km(prefix: str) -> str:
    return f"""2 * 6371.0088 * asin(sqrt(sin(radians({prefix}_lat - lat) / 2) ^ 2
        + cos(radians({prefix}_lat)) * cos(radians(lat)) * sin(radians({prefix}_lon - lon) / 2) ^ 2))"""


GEOCODE_WITH_FALLBACK = f"""
    WITH {_point_estimate_ctes("<=")}
    SELECT {HOUSEHOLD_KEY}, country, address, if(lon IS NULL, match_level, 'exact') AS match_level,
        coalesce(lon, new_lon) AS lon, coalesce(lat, new_lat) AS lat
    FROM estimates"""

GEOCODE_HOLDOUT_ERROR = f"""
    WITH {_point_estimate_ctes("<")},
    errors AS (SELECT match_level, lon, {_haversine_km("new")} AS km, {_haversine_km("zip")} AS zip_km FROM estimates WHERE lon IS NOT NULL)
    SELECT match_level, count(lon) AS addresses, avg(km) AS mean_km, median(km) AS median_km, max(km) AS max_km,
        avg(zip_km) AS zip_mean_km
    FROM (SELECT unnest(['interpolated', 'road', 'zip', 'town', 'none']) AS match_level)
    LEFT JOIN errors USING (match_level) GROUP BY ALL"""

GEOCODER_REPLY_AUDIT = f"""
    WITH points AS (
        SELECT *, [nullif(nullif(upper({trimmed("field")}), ''), 'NA') FOR field IN fields] AS f,
            coalesce(f[-2], f[-3]) || ', ' || coalesce(f[-1][:5], f[-3]) AS area
        FROM (SELECT address, lon, lat, string_split(address, ', ') AS fields FROM address_points
            UNION ALL SELECT NULL, lon, lat, [zip_city, zip_state, zip] FROM zip_lookup)),
    seen AS (SELECT DISTINCT area, lon, lat FROM points WHERE area IS NOT NULL AND lon + lat IS NOT NULL),
    centres AS (
        SELECT area, count(*) AS n, median(round(63710.088 * cos(radians(lat)) * cos(radians(lon)))) AS x,
            median(round(63710.088 * cos(radians(lat)) * sin(radians(lon)))) AS y,
            median(round(63710.088 * sin(radians(lat)))) AS z,
            degrees(atan2(y, x)) AS mid_lon, degrees(atan2(z, sqrt(x * x + y * y))) AS mid_lat
        FROM seen GROUP BY area),
    areas AS (
        SELECT area, n, mid_lon, mid_lat, median(round(10 * {_haversine_km("mid")})) AS reach_km
        FROM seen JOIN centres USING (area) GROUP BY ALL)
    SELECT address, lon, lat, area, coalesce(n, 0) AS witnesses, {_haversine_km("mid")} AS off_centre_km,
        CASE WHEN lon + lat IS NULL THEN 'no_point' WHEN n >= 3 AND off_centre_km > greatest(50, reach_km) THEN 'stray'
            WHEN count(DISTINCT number) OVER (PARTITION BY lon, lat) > 1 THEN 'coarse'
            WHEN n >= 3 THEN 'sound' ELSE 'unchecked' END AS verdict
    FROM (SELECT *, {_NUMBER_AND_ROAD} FROM points WHERE address IS NOT NULL) LEFT JOIN areas USING (area)"""
