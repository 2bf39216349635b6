"""DuckDB SQL equivalents of the ``registrations`` jobs."""

from turnout.plans.shared_sql import CLEANED, HOUSEHOLD_KEY

CLEAN_REGISTRATIONS = (
    f"WITH {CLEANED} SELECT * EXCLUDE (changed_at, fetched_at) FROM cleaned"
)

INTERNATIONAL_REGISTRATIONS = f"{CLEAN_REGISTRATIONS} WHERE country != 'United States'"

REGISTRATIONS_CSV_EXPORT = f"""
    WITH {CLEANED}
    SELECT registration_id, nullif(nullif(event, ''), 'NA') AS event, event_date, participants,
        nullif(street, 'NA') AS street, nullif(city, 'NA') AS city, nullif(state, 'NA') AS state,
        nullif(zip, 'NA') AS zip, nullif(country, 'NA') AS country
    FROM cleaned"""

INTERNATIONAL_BY_COUNTRY = f"""
    SELECT country, count(*) AS registrations, count(DISTINCT ({HOUSEHOLD_KEY})) AS addresses,
        count(DISTINCT event_date || event) AS events, coalesce(sum(participants), 0)::bigint AS participants,
        min(event_date) AS first_date, count(*) / sum(count(*)) OVER () AS share
    FROM ({INTERNATIONAL_REGISTRATIONS}) GROUP BY country"""
