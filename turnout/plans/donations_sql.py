"""DuckDB SQL equivalents of the ``donations`` reports."""

from turnout.plans.shared_sql import (
    DAILY_DONATIONS,
    METRICS,
    format_dollars,
    lines,
    month_start,
    shown,
    format_decimal,
)


def _label(**exprs_by_caption: str) -> str:
    tooltip_lines = [
        f"'{caption}: ' || {format_decimal(expr)}"
        for caption, expr in exprs_by_caption.items()
    ]
    return lines(shown("name"), "event_date", *tooltip_lines)


DONATION_TOTALS = f"""
    WITH {METRICS}, {DAILY_DONATIONS}
    SELECT event_date, name, donations, if(donations BETWEEN 0 AND 3000, donations, NULL) AS plotted,
        {format_dollars("plotted")} AS plotted_label, {_label(Amount="donations")} AS label,
        strftime(event_date, '%b') AS month_label
    FROM charted LEFT JOIN daily_gifts USING (event_date)"""

DONATION_SPREAD = f"""
    WITH {METRICS}, {DAILY_DONATIONS}
    SELECT event_date, name, min_amount, median_amount::double AS median_amount, max_amount,
        if(min_amount BETWEEN 0 AND 1050, min_amount, NULL) AS plotted_min,
        if(median_amount BETWEEN 0 AND 1050, median_amount::double, NULL) AS plotted_median,
        if(max_amount BETWEEN 0 AND 1050, max_amount, NULL) AS plotted_max,
        {_label(Median="daily_gifts.median_amount", Min="min_amount", Max="max_amount")} AS label,
        strftime(event_date, '%b') AS month_label
    FROM charted LEFT JOIN daily_gifts USING (event_date)"""

DONATION_LEVELS = f"""
    WITH gifts_at_levels AS (
        SELECT {month_start("event_date")} AS month, amount, unnest([0, 10, 25, 50, 100, 250, 1000]) AS level,
            unnest([10, 25, 50, 100, 250, 1000, NULL]) AS next_level
        FROM donations WHERE event_date IS NOT NULL AND amount > 0),
    marked AS (SELECT *, amount >= level AND (amount < next_level) IS NOT FALSE AS is_own FROM gifts_at_levels)
    SELECT month, level, count(*) FILTER (is_own) AS gifts, sum(if(is_own, amount, 0))::decimal(28, 2) AS donations,
        sum(if(is_own, amount, 0))::double / sum(amount) AS money_share,
        count(*) FILTER (amount >= level) AS gifts_at_or_above
    FROM marked GROUP BY ALL"""

ORPHAN_DONATIONS = f"""
    WITH {METRICS}, {DAILY_DONATIONS},
    orphans AS (
        SELECT *, (SELECT max(c.event_date) FROM charted c WHERE c.event_date < g.event_date) AS previous_event_date
        FROM daily_gifts g ANTI JOIN charted USING (event_date))
    SELECT event_date,
        CASE WHEN event_date IS NULL THEN 'no_date' WHEN event_date < DATE '2020-04-01' THEN 'before_cutoff'
            ELSE 'no_event' END AS reason,
        gifts, donations, previous_event_date, (event_date - previous_event_date)::int AS days_after
    FROM orphans"""
