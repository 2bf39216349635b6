"""DuckDB reference queries for the ``charts`` jobs."""

from turnout.plans.shared_sql import (
    DAILY_DONATIONS,
    HOUSEHOLDS,
    METRICS,
    format_dollars,
    lines,
    shown,
)

_UNPIVOTED_METRICS = """figures AS (
    SELECT event_date, name, registered, unnest(['facebook', 'youtube', 'zoom']) AS source,
        unnest([facebook, youtube, zoom]) AS views, unnest(['Facebook', 'Youtube', 'Zoom']) AS platform,
        unnest([1, 2, 3]) AS platform_rank
    FROM event_metrics)"""

PROGRAMME_FIGURES = f"WITH {METRICS} SELECT * FROM metrics"

LONG_VIEWING_FIGURES = (
    f"WITH {_UNPIVOTED_METRICS} SELECT event_date, name, source, views FROM figures"
)

LABELLED_VIEWING_FIGURES = (
    f"WITH {_UNPIVOTED_METRICS} SELECT * EXCLUDE (registered) FROM figures"
)

FILLED_VIEWING_FIGURES = """
    SELECT * REPLACE (coalesce(zoom, 0) AS zoom, coalesce(youtube, 0) AS youtube, coalesce(facebook, 0) AS facebook)
    FROM event_metrics"""

STACKED_VIEWING_FIGURES = f"""
    WITH {_UNPIVOTED_METRICS}
    SELECT *, (sum(views) OVER w - views)::bigint AS ymin, (sum(views) OVER w)::bigint AS ymax
    FROM (SELECT * EXCLUDE (source, views), coalesce(views, 0) AS views FROM figures)
    WINDOW w AS (PARTITION BY event_date ORDER BY name, platform DESC, views, registered ROWS UNBOUNDED PRECEDING)"""

REGISTRANT_TOOLTIPS = f"""
    SELECT event_date, name,
        {lines(shown("name"), shown("event_date"), "'Registrants: ' || " + shown("registered"))} AS label
    FROM event_metrics"""

EVENT_CALENDAR = (
    "SELECT DISTINCT event_date, name FROM event_metrics ORDER BY event_date, name"
)

GIFT_COUNTS_PER_EVENT = f"""
    WITH {DAILY_DONATIONS}
    SELECT DISTINCT event_date, name, gifts FROM event_metrics LEFT JOIN daily_gifts USING (event_date)"""

DAILY_GIFT_TOTALS = (
    f"WITH {DAILY_DONATIONS} SELECT event_date, donations FROM daily_gifts"
)

DAILY_MEDIAN_GIFTS = f"""
    WITH {DAILY_DONATIONS}
    SELECT event_date, median_amount::double AS median_amount FROM daily_gifts WHERE min_amount IS NOT NULL"""

DAILY_GIFT_EXTREMES = (
    f"WITH {DAILY_DONATIONS} SELECT event_date, min_amount, max_amount FROM daily_gifts"
)

PLOTTABLE_GIFTS = "SELECT donation_id, amount, if(amount BETWEEN 0 AND 1050, amount, NULL) AS plotted FROM donations"

GIFT_AXIS_LABELS = f"""
    SELECT *, strftime(event_date, '%b') AS month_label, {format_dollars("donations")} AS dollar_label
    FROM ({DAILY_GIFT_TOTALS})"""

ZIP_SHADES = f"""
    WITH {HOUSEHOLDS}
    SELECT zip, count(*) AS households, if(count(*) <= 200, (count(*) - 1) / 199, NULL) AS fill
    FROM households GROUP BY zip"""
