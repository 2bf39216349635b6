"""DuckDB reference queries for the registration jobs in ``maintenance``."""

from turnout.plans.shared_sql import FEED_RECORDS

_CONTENT_COLUMNS = "event, event_date, participants, street, city, state, zip, country"

REGISTRATIONS_UPSERT = f"""
    WITH {FEED_RECORDS}
    SELECT registration_id, {_CONTENT_COLUMNS}, changed_at, fetched_at,
        CASE WHEN registration_id NOT IN (SELECT registration_id FROM registrations) THEN 'inserted'
            WHEN response_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
    FROM (FROM registrations UNION ALL BY NAME FROM feed_records)
    WHERE registration_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY registration_id
        ORDER BY changed_at DESC, fetched_at DESC, response_id DESC NULLS LAST, record_no DESC)"""

REGISTRATION_HISTORY = f"""
    WITH entries AS (
        FROM registrations
        QUALIFY row_number() OVER (PARTITION BY registration_id, changed_at ORDER BY fetched_at DESC) = 1),
    changes AS (
        FROM entries
        QUALIFY ({_CONTENT_COLUMNS}) IS DISTINCT FROM lag(({_CONTENT_COLUMNS})) OVER (PARTITION BY registration_id ORDER BY changed_at))
    SELECT registration_id, (row_number() OVER w)::int AS version, changed_at AS valid_from,
        lead(changed_at) OVER w AS valid_to, {_CONTENT_COLUMNS}
    FROM changes WINDOW w AS (PARTITION BY registration_id ORDER BY changed_at)"""
