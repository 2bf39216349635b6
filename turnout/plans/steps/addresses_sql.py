"""DuckDB reference queries for the ``addresses`` jobs."""

from turnout.plans.shared_sql import (
    ADDRESS_LINE,
    ATTENDANCE_ROWS,
    CLEANED,
    HOUSEHOLDS,
    parse_date,
    shown,
    trimmed,
)

_ADDRESS_FIELDS = ("street", "city", "state", "zip", "country")


def _select_from_registrations(*columns: str) -> str:
    return f"SELECT registration_id, {', '.join(columns)} FROM registrations"


TYPED_ADDRESSES = _select_from_registrations(
    *[f"{field} AS typed_{field}" for field in _ADDRESS_FIELDS]
)
TRIMMED_ADDRESSES = _select_from_registrations(
    *[f"{trimmed(field)} AS {field}" for field in _ADDRESS_FIELDS]
)
EMPTY_FIELDS_AS_NULL = _select_from_registrations(
    *[f"nullif({field}, '') AS {field}" for field in _ADDRESS_FIELDS]
)
SHORTENED_ZIPS = _select_from_registrations("zip", "zip[:5] AS short_zip")
PARSED_EVENT_DATES = _select_from_registrations(
    "event_date", f"{parse_date('event_date')} AS day"
)
RAISED_GUEST_COUNTS = _select_from_registrations(
    "participants", "if(participants < 1, 1, participants) AS counted"
)
ONE_LINE_ADDRESSES = _select_from_registrations(
    f"concat_ws(', ', {', '.join(map(shown, _ADDRESS_FIELDS[:4]))}) AS line"
)
GEOCODER_REQUESTS = _select_from_registrations(f"{ADDRESS_LINE} AS address")

REGISTRATIONS_WITHOUT_ADDRESS = (
    "SELECT * EXCLUDE (street, city, state, country) FROM registrations"
)
TYPED_HOME_COUNTRY = "SELECT * FROM registrations WHERE country = 'United States'"
TYPED_OTHER_COUNTRY = "SELECT * FROM registrations WHERE country != 'United States'"
REGISTRATIONS_WITH_PLACE = (
    "SELECT * FROM registrations WHERE coalesce(city, zip) IS NOT NULL"
)

DERIVED_FIELDS = f"WITH {CLEANED} SELECT * FROM cleaned"
UNPACKED_EVENT_PAGES = f"WITH {ATTENDANCE_ROWS} SELECT zip, event, event_date, participants FROM attendance_rows"
DISTINCT_HOUSEHOLDS = f"WITH {HOUSEHOLDS} SELECT * FROM households"
COUNTRY_SPELLINGS = "SELECT country, count(*) AS n FROM registrations GROUP BY country ORDER BY n DESC, country"
ROWS_PER_PULL = (
    "SELECT fetched_at, count(*) AS n FROM registrations GROUP BY fetched_at"
)

EVENT_TALLIES = f"""
    WITH {ATTENDANCE_ROWS}
    SELECT event, event_date, count(*) AS households, coalesce(sum(participants), 0)::bigint AS known_guests,
        count(*) - count(participants) AS unknown_guests
    FROM attendance_rows GROUP BY ALL"""

GUESTS_PER_ZIP = f"""
    WITH {ATTENDANCE_ROWS}
    SELECT zip, if(bool_and(participants IS NOT NULL), sum(participants)::bigint, NULL) AS guests
    FROM attendance_rows GROUP BY zip"""

REPORTABLE_GUEST_TOTALS = f"""
    SELECT event, event_date, known_guests, try_cast(known_guests AS int) AS reportable FROM ({EVENT_TALLIES})"""
