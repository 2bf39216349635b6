"""DuckDB SQL equivalents of the ``quality`` jobs."""

from turnout.plans.shared_sql import (
    ATTENDANCE_ROWS,
    COUNTY,
    HOUSEHOLDS,
    ZIP_POINT_COUNTIES,
    parse_date,
    month_start,
    trim_to_null,
    trimmed,
)

ADDRESS_FIELD_PROFILE = f"""
    WITH typed AS (
        SELECT {month_start("fetched_at")} AS month, unnest(['street', 'city', 'state', 'zip', 'country']) AS field,
            unnest([street, city, state, zip, country]) AS raw
        FROM registrations)
    SELECT month, field, count(*) AS total, count(*) FILTER (raw IS NULL) AS null_values,
        count(*) FILTER (bare = '') AS blank_values, count(*) FILTER (bare NOT IN ('', raw)) AS padded_values,
        count(DISTINCT nullif(bare, '')) AS distinct_values, max(length(raw))::int AS max_length
    FROM (SELECT *, {trimmed("raw")} AS bare FROM typed) GROUP BY ALL"""

ADDRESS_LOSS_FUNNEL = f"""
    WITH {ZIP_POINT_COUNTIES},
    zips AS (
        SELECT zip AS known, lon, lat, count(state_code) AS counties
        FROM zip_lookup LEFT JOIN zip_point_counties USING (zip) GROUP BY ALL),
    staged AS (
        SELECT (street, city, state, zip[:5], country) AS address, registration_id,
            CASE WHEN country IS NULL THEN 1 WHEN country != 'United States' THEN 2
                WHEN city IS NULL AND zip IS NULL THEN 3 WHEN zip IS NULL THEN 4 WHEN known IS NULL THEN 5
                WHEN lon IS NULL OR lat IS NULL THEN 6 WHEN counties = 0 THEN 7 WHEN counties > 1 THEN 8 ELSE 9
            END AS stage
        FROM registrations LEFT JOIN zips ON known = zip[:5]),
    stages AS (
        SELECT unnest(range(1, 10))::int AS stage, unnest(['no_country', 'other_country', 'no_place', 'no_zip',
            'zip_unknown', 'no_point', 'outside', 'border', 'placed']) AS outcome)
    SELECT stage, outcome, count(registration_id) AS registrations, count(DISTINCT address) AS addresses
    FROM stages LEFT JOIN staged USING (stage) GROUP BY ALL"""

UNMATCHED_ZIPS = f"""
    WITH {ATTENDANCE_ROWS},
    zips AS (
        SELECT zip, zip IN (SELECT zip FROM zip_lookup) AS in_lookup,
            zip IN (SELECT zip FROM zip_county) AS in_crosswalk,
            count(*) AS registrations, split_part(zip, '-', 1) AS digits
        FROM attendance_rows WHERE zip IS NOT NULL GROUP BY zip)
    SELECT zips.* EXCLUDE (digits), known.zip AS suggested_zip
    FROM zips LEFT JOIN zip_lookup known
        ON known.zip = if(regexp_full_match(digits, '[0-9]{{3,4}}'), lpad(digits, 5, '0'), NULL)
    WHERE NOT in_lookup OR NOT in_crosswalk"""

LOOKUP_INTEGRITY_CHECK = f"""
    WITH {ZIP_POINT_COUNTIES}
    SELECT 'zip_without_point' AS issue, zip AS subject FROM zip_lookup WHERE lon IS NULL OR lat IS NULL
    UNION SELECT 'point_outside_counties', zip
        FROM zip_lookup ANTI JOIN zip_point_counties USING (zip) WHERE lon IS NOT NULL AND lat IS NOT NULL
    UNION SELECT 'point_not_in_crosswalk_county', zip
        FROM zip_point_counties SEMI JOIN zip_county USING (zip)
        WHERE zip NOT IN (SELECT zip FROM zip_point_counties JOIN zip_county USING (zip, {COUNTY}))
    UNION SELECT 'zip_without_county', zip FROM zip_lookup ANTI JOIN zip_county USING (zip)
    UNION SELECT 'crosswalk_zip_unknown', zip FROM zip_county ANTI JOIN zip_lookup USING (zip)
    UNION SELECT 'county_without_name', state_code || county_code
        FROM (SELECT {COUNTY} FROM zip_county UNION SELECT {COUNTY} FROM county_shapes)
        ANTI JOIN region_codes USING ({COUNTY})
    UNION SELECT 'county_without_shape', state_code || county_code
        FROM (SELECT {COUNTY} FROM zip_county UNION SELECT {COUNTY} FROM region_codes)
        ANTI JOIN county_shapes USING ({COUNTY})
    UNION SELECT 'name_repeated', state_code || county_code
        FROM region_codes QUALIFY count(*) OVER (PARTITION BY county, state_name) > 1"""

REGISTERED_RECONCILIATION = f"""
    WITH mentions AS (
        SELECT {parse_date("event_date")} AS event_date, {trim_to_null("event")} AS name, registration_id, NULL AS registered
        FROM registrations
        UNION ALL SELECT event_date, {trim_to_null("name")}, NULL, registered FROM event_metrics)
    SELECT event_date, name, max(registered) AS reported, count(DISTINCT registration_id) AS counted,
        reported - counted AS difference,
        CASE WHEN count(registration_id) = count(*) THEN 'feed_only' WHEN counted = 0 THEN 'sheet_only'
            WHEN reported IS NULL THEN 'unreported' WHEN reported = counted THEN 'equal' ELSE 'differs' END AS status
    FROM mentions WHERE event_date IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2"""

COUNTY_METHOD_COMPARISON = f"""
    WITH {HOUSEHOLDS}, {ZIP_POINT_COUNTIES},
    ways AS (
        SELECT zip, {COUNTY}, 'point' AS way FROM zip_point_counties
        UNION ALL SELECT zip, {COUNTY}, 'crosswalk' FROM zip_county),
    placed AS (SELECT * EXCLUDE (way), list(way) AS found FROM households JOIN ways USING (zip) GROUP BY ALL)
    SELECT {COUNTY}, count(*) FILTER ('point' IN found) AS by_point,
        count(*) FILTER ('crosswalk' IN found) AS by_crosswalk,
        count(*) FILTER (len(found) = 2) AS by_both, by_both / count(*) AS agreement
    FROM placed GROUP BY 1, 2"""
