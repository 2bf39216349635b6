"""DuckDB SQL equivalents of the ``matching`` plans."""

from turnout.plans.shared_sql import HOUSEHOLDS, trim_to_null

# DuckDB computes edit distance over bytes, so each character is first mapped to a single-byte placeholder.
RECOVER_CITY_WITHOUT_ZIP = f"""
    WITH {HOUSEHOLDS},
    typed AS (
        SELECT upper({trim_to_null("city")}) AS typed_city, upper({trim_to_null("state")}) AS typed_state, count(*) AS households
        FROM households ANTI JOIN zip_lookup USING (zip)
        WHERE typed_city IS NOT NULL AND typed_state IS NOT NULL GROUP BY ALL),
    candidates AS (
        SELECT typed_city, typed_state, town, list_distinct(string_split(typed_city || town, '')) AS alphabet
        FROM typed JOIN (SELECT DISTINCT upper(zip_city) AS town, zip_state FROM zip_lookup) ON zip_state = typed_state
        WHERE abs(length(town) - length(typed_city)) <= 2),
    recoded AS (
        SELECT *, array_to_string(alphabet, '') AS letters,
            array_to_string(list_transform(alphabet, lambda letter, place: chr(place::int)), '') AS stand_ins
        FROM candidates),
    matches AS (
        SELECT typed_city, typed_state, town AS matched_city,
            levenshtein(translate(typed_city, letters, stand_ins), translate(town, letters, stand_ins))::int AS distance
        FROM recoded WHERE distance <= 2
        QUALIFY row_number() OVER (PARTITION BY typed_city, typed_state ORDER BY distance, town) = 1)
    SELECT * FROM typed LEFT JOIN matches USING (typed_city, typed_state)"""

HOUSEHOLD_RESOLUTION = """
    WITH RECURSIVE
    parsed AS (
        SELECT DISTINCT zip[:5] AS zip, street, regexp_extract_all(street, '[0-9]+') AS numbers,
            coalesce(array_to_string(list_transform(regexp_extract_all(street, '[A-Za-z]+'), lambda word:
                CASE lower(word) WHEN 'street' THEN 'st' WHEN 'avenue' THEN 'ave' WHEN 'road' THEN 'rd'
                    WHEN 'drive' THEN 'dr' WHEN 'lane' THEN 'ln' WHEN 'court' THEN 'ct'
                    ELSE lower(word) END), ''), '') AS words
        FROM registrations WHERE country = 'United States' AND zip IS NOT NULL AND street IS NOT NULL),
    links AS MATERIALIZED (
        SELECT zip, a.street, b.street AS other FROM parsed a JOIN parsed b USING (zip, numbers)
        WHERE len(numbers) > 0 AND a.street != b.street AND levenshtein(a.words, b.words) <= 1),
    reached AS (
        SELECT zip, street, street AS other FROM parsed
        UNION SELECT r.zip, r.street, l.other FROM reached r JOIN links l ON l.zip = r.zip AND l.street = r.other)
    SELECT zip, street, min(other) AS main_street, count(*) AS spellings FROM reached GROUP BY ALL"""
