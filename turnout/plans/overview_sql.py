"""DuckDB SQL equivalents of the ``overview`` plans."""

from turnout.plans.shared_sql import TOTAL_VIEWS, DAILY_DONATIONS, METRICS, trim_to_null

_EVENT_VIEWS = f"event_views AS (SELECT event_date, name, sum({TOTAL_VIEWS})::bigint AS views FROM metrics GROUP BY ALL)"

EVENT_SCORECARD = f"""
    WITH {METRICS}, {DAILY_DONATIONS}, {_EVENT_VIEWS},
    counted AS (
        SELECT e.*, count(DISTINCT registration_id) AS registrations,
            count(DISTINCT registration_id) FILTER ({trim_to_null("country")} != 'United States') AS international
        FROM event_views e LEFT JOIN registrations r ON r.event = e.name AND r.event_date[:10] = e.event_date::varchar
        GROUP BY ALL)
    SELECT counted.*, donations AS day_donations,
        donations * if(sum(views) OVER w = 0, 1 / count(*) OVER w, views / sum(views) OVER w) AS attributed_donations
    FROM counted LEFT JOIN daily_gifts USING (event_date) WINDOW w AS (PARTITION BY event_date)"""

DAILY_TREND = f"""
    WITH {METRICS}, {DAILY_DONATIONS}, {_EVENT_VIEWS},
    calendar AS (
        SELECT unnest(generate_series(DATE '2020-04-01', max(event_date), INTERVAL 1 DAY))::date AS event_date
        FROM metrics),
    series AS (
        SELECT event_date AS day, count(views) AS events, coalesce(sum(views), 0)::bigint AS views,
            coalesce(any_value(donations), 0) AS donations
        FROM calendar LEFT JOIN event_views USING (event_date) LEFT JOIN daily_gifts USING (event_date) GROUP BY 1)
    SELECT *, (sum(views) OVER recent)::bigint AS views_28d, sum(donations) OVER recent AS donations_28d,
        sum(donations) OVER (ORDER BY day) AS donations_to_date
    FROM series WINDOW recent AS (ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING)"""
