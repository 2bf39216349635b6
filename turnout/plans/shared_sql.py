"""Shared DuckDB SQL fragments for the jobs' reference queries: expressions, subqueries and CTE lists."""

_WHITESPACE_PATTERN = r"[\s\x0B\x{85}\p{Z}]"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null(text: str) -> str:
    return f"nullif({trimmed(text)}, '')"


def parse_date(text: str) -> str:
    return rf"if(regexp_matches({text}, '^\d\d\d\d-\d\d-\d\d'), try_cast({text}[:10] AS date), NULL)"


def month_start(date: str) -> str:
    return f"date_trunc('month', {date})::date"


def shown(value: str) -> str:
    return f"coalesce(({value})::varchar, 'NA')"


def format_decimal(value: str) -> str:
    return shown(f"rtrim(rtrim(({value})::varchar, '0'), '.')")


def format_dollars(value: str) -> str:
    return f"if({value} < 0, '-$', '$') || format('{{:,}}', round_even(abs({value}), 0)::bigint)"


def json_field_text(name: str) -> str:
    return f"if(json_type(item -> '{name}') IN ('OBJECT', 'ARRAY'), NULL, item ->> '{name}')"


def lines(*parts: str) -> str:
    return " || chr(10) || ".join(parts)


def shape_edges_query(shapes_table: str, keys: str) -> str:
    """Build a query returning one row per polygon edge, (ax, ay) to (bx, by_), with its polygon_no and ring_no."""
    return f"""
        SELECT {keys}, polygon_no, ring_no, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS bx, ring[i + 1].y AS by_
        FROM (
            SELECT *, unnest(range(1, len(ring))) AS i FROM (
                SELECT {keys}, polygon_no, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
                FROM (
                    SELECT {keys}, unnest(geometry) AS polygon, generate_subscripts(geometry, 1) AS polygon_no
                    FROM {shapes_table})))"""


def point_in_polygon_query(points_table: str, shapes_table: str, keys: str) -> str:
    """Build a spatial join returning lon, lat and keys per point and covering shape, using northward ray casting."""
    return f"""
        WITH edges AS MATERIALIZED ({shape_edges_query(shapes_table, keys)}),
        boxes AS (
            SELECT {keys}, polygon_no, min(ax) AS west, max(ax) AS east, min(ay) AS south, max(ay) AS north
            FROM edges GROUP BY ALL),
        near AS MATERIALIZED (
            SELECT lon, lat, {keys}, polygon_no
            FROM (SELECT DISTINCT lon, lat FROM {points_table})
            JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN south AND north),
        sided AS (
            SELECT *, (bx - ax) * (lat - ay) - (by_ - ay) * (lon - ax) AS side
            FROM near JOIN edges USING ({keys}, polygon_no))
        SELECT DISTINCT lon, lat, {keys} FROM sided GROUP BY lon, lat, {keys}, polygon_no
        HAVING count_if((ax > lon) != (bx > lon) AND (side < 0) = (bx > ax)) % 2 = 1
            OR bool_or(side = 0 AND (lon - ax) * (lon - bx) <= 0 AND (lat - ay) * (lat - by_) <= 0)"""


def albers(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL expressions for x and y in EPSG:5070, using precomputed Albers projection constants."""
    e = "0.08181919104281579::double"
    sin_lat = f"sin(radians({lat}))"
    q = f"(1 - {e} ^ 2) * ({sin_lat} / (1 - ({e} * {sin_lat}) ^ 2) - ln((1 - {e} * {sin_lat}) / (1 + {e} * {sin_lat})) / (2 * {e}))"
    n = 0.60290276906576
    c = 1.34918203156097
    origin_radius = 9928937.0042488
    radius = f"6378137 * sqrt({c} - {n} * {q}) / {n}"
    angle = f"{n} * radians(if({lon} >= 84, {lon} - 264, {lon} + 96))"
    return f"({radius} * sin({angle}))", f"({origin_radius} - {radius} * cos({angle}))"


HOUSEHOLD_KEY = "street, city, state, zip"
COUNTY = "state_code, county_code"
COUNTY_ID = "coalesce(state_code || county_code, 'NANA')"
IS_DOMESTIC = "country = 'United States' AND (city IS NOT NULL OR zip IS NOT NULL)"
ADDRESS_LINE = f"regexp_replace(concat_ws(', ', {', '.join(map(shown, HOUSEHOLD_KEY.split(', ')))}), '#', '')"
TOTAL_VIEWS = "coalesce(zoom, 0) + coalesce(youtube, 0) + coalesce(facebook, 0)"
PARSED_POPULATION = (
    "if(regexp_full_match(population, '[0-9]+'), try_cast(population AS bigint), 0)"
)
STRICT_PARTICIPANTS = (
    "if(count(participants) = count(*), try_cast(sum(participants) AS int), NULL)"
)

# A word is a sequence of letters and digits. An apostrophe or full stop between letters is not a word boundary.
TITLE_CASE_CITY = r"""array_to_string(list_transform(
    regexp_extract_all(zip_city, '[\pL\pN\pM_]+(?:[''’.]\pL[\pL\pN\pM_]*)*|[^\pL\pN\pM_]+'),
    lambda word: upper(word[1]) || lower(word[2:])), '')"""

CLEANED = f"""cleaned AS (
    SELECT registration_id, event, {parse_date("event_date")} AS event_date,
        if(participants < 1, 1, participants) AS participants,
        {", ".join(f"{trim_to_null(field)} AS {field}" for field in ("street", "city", "state", "zip", "country"))},
        changed_at, fetched_at
    FROM registrations)"""

ATTENDANCE_ROWS = f"""{CLEANED},
    attendance_rows AS (SELECT * REPLACE (zip[:5] AS zip) FROM cleaned WHERE {IS_DOMESTIC})"""

HOUSEHOLD_ROWS = f"""household_rows AS (
    SELECT * REPLACE (zip[:5] AS zip, {parse_date("event_date")} AS event_date)
    FROM registrations WHERE {IS_DOMESTIC})"""

HOUSEHOLDS = f"{HOUSEHOLD_ROWS}, households AS (SELECT DISTINCT {HOUSEHOLD_KEY} FROM household_rows)"

TRACEABLE_ROWS = f"""{HOUSEHOLD_ROWS},
    traceable_rows AS (
        SELECT *, dense_rank() OVER (ORDER BY {HOUSEHOLD_KEY}) AS household
        FROM household_rows WHERE {trimmed("street")} != '')"""

ZIP_POINT_COUNTIES = f"""zip_point_counties AS (
    SELECT zip, {COUNTY} FROM zip_lookup JOIN ({point_in_polygon_query("zip_lookup", "county_shapes", COUNTY)}) USING (lon, lat))"""

METRICS = """metrics AS (SELECT * FROM event_metrics WHERE event_date >= DATE '2020-04-01'),
    charted AS (SELECT DISTINCT event_date, name FROM metrics)"""

DAILY_DONATIONS = """daily_gifts AS (
    SELECT event_date, count(*) AS gifts, coalesce(sum(amount), 0)::decimal(28, 2) AS donations,
        min(amount) AS min_amount, median(amount::decimal(38, 3)) AS median_amount, max(amount) AS max_amount
    FROM donations GROUP BY ALL)"""

FEED_RECORDS = f"""parsed_responses AS (
        SELECT *, if(json_valid(body), body, NULL)::json AS document FROM feed_responses),
    elements AS (
        SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
        FROM (SELECT *, document -> '$.value[*]' AS items FROM parsed_responses)
        WHERE json_type(document, '$.value') = 'ARRAY'),
    feed_records AS (
        SELECT response_id, record_no::int AS record_no,
            try_cast(item ->> 'RecordId' AS bigint) AS registration_id,
            {json_field_text("RegistrantEventEventname")} AS event,
            {json_field_text("RegistrantEventEventstartdate")} AS event_date,
            try_cast(item ->> 'RegistrantNumberofguests' AS int) AS participants,
            {json_field_text("AddressPrimaryAddressline1")} AS street,
            {json_field_text("AddressPrimaryCity")} AS city,
            {json_field_text("AddressPrimaryState")} AS state,
            {json_field_text("AddressPrimaryZIP")} AS zip,
            {json_field_text("AddressPrimaryCountry")} AS country,
            try_cast(item ->> 'DateChanged' AS timestamp) AS changed_at,
            fetched_at
        FROM elements)"""
