"""DuckDB SQL equivalents of the queries in ``viewing``."""

from turnout.plans.shared_sql import METRICS, lines, month_start, shown

VIEWS_BY_PLATFORM = f"""
    WITH {METRICS}
    SELECT event_date, name, registered, unnest(['Facebook', 'Youtube', 'Zoom']) AS platform,
        unnest([1, 2, 3]) AS platform_rank, coalesce(unnest([facebook, youtube, zoom]), 0) AS views
    FROM metrics"""

PARTICIPATION_SERIES = f"""
    SELECT event_date, name, registered, platform, views,
        (sum(views) OVER w - views)::bigint AS ymin, (sum(views) OVER w)::bigint AS ymax,
        {lines(shown("name"), "event_date", "platform || ' Views: ' || views")} AS views_label,
        {lines(shown("name"), "event_date", "'Registrants: ' || " + shown("registered"))} AS registered_label,
        strftime(event_date, '%b') AS month_label
    FROM ({VIEWS_BY_PLATFORM})
    WINDOW w AS (PARTITION BY event_date ORDER BY name, platform DESC, views, registered ROWS UNBOUNDED PRECEDING)"""

PLATFORM_SHARE_MONTHLY = f"""
    WITH monthly AS (
        SELECT {month_start("event_date")} AS month, platform, sum(views)::bigint AS views
        FROM ({VIEWS_BY_PLATFORM}) GROUP BY ALL)
    SELECT m.*, m.views / nullif(sum(m.views) OVER (PARTITION BY m.month), 0) AS share,
        m.views / nullif(earlier.views, 0) - 1 AS growth,
        (sum(m.views) OVER (PARTITION BY m.platform ORDER BY m.month))::bigint AS views_to_date
    FROM monthly m LEFT JOIN monthly earlier
        ON earlier.platform = m.platform AND earlier.month + INTERVAL 1 MONTH = m.month"""
