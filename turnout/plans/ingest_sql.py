"""DuckDB reference queries for the JSON jobs in ``ingest``."""

from turnout.plans.shared_sql import FEED_RECORDS

FEED_INGEST = f"WITH {FEED_RECORDS} SELECT * EXCLUDE (fetched_at) FROM feed_records"

FEED_RESPONSE_AUDIT = f"""
    WITH {FEED_RECORDS},
    sized AS (
        SELECT *,
            if(json_type(document, '$.value') = 'ARRAY', json_array_length(document, '$.value')::int, NULL) AS records
        FROM parsed_responses)
    SELECT response_id,
        CASE WHEN body IS NULL THEN 'no_body' WHEN document IS NULL THEN 'bad_json'
            WHEN records IS NULL THEN 'no_value' WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status,
        records,
        if(records > 0, nullif(min(response_id) OVER (PARTITION BY body), response_id), NULL) AS repeat_of
    FROM sized"""

SCAN_BOUNDARY_FILES = """
    WITH feature_lines AS (
        SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1)::int AS line_no
        FROM (SELECT *, string_split(body, chr(10)) AS texts FROM lookup_files WHERE kind = 'county_shapes')),
    features AS (SELECT *, if(json_valid(line), line, NULL)::json AS feature FROM feature_lines WHERE line != ''),
    parsed AS (
        SELECT *, feature ->> '$.properties.STATEFP' AS state_code, feature ->> '$.properties.COUNTYFP' AS county_code,
            CASE feature ->> '$.geometry.type'
                WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS double[][][])]
                WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS double[][][][])
            END AS polygons
        FROM features)
    SELECT file_id, line_no, state_code, county_code,
        CASE WHEN json_type(feature) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN state_code IS NULL OR county_code IS NULL THEN 'no_codes'
            WHEN coalesce(len(flatten(polygons)), 0) = 0 THEN 'not_polygon'
            WHEN list_bool_or([len(ring) < 4 OR ring[1] != ring[-1] FOR ring IN flatten(polygons)]) THEN 'bad_ring'
            WHEN list_bool_or([abs(v[1]) > 180 OR abs(v[2]) > 90 FOR v IN flatten(flatten(polygons))])
                THEN 'out_of_range'
            ELSE 'ok' END AS status,
        if(status = 'ok', [[[{x: v[1], y: v[2]} FOR v IN ring] FOR ring IN polygon] FOR polygon IN polygons], NULL)
            AS geometry
    FROM parsed"""
