"""DuckDB reference queries for the jobs in ``loyalty``."""

from turnout.plans.shared_sql import TRACEABLE_ROWS, month_start

_ATTENDED = f"""{TRACEABLE_ROWS},
    attended AS (
        SELECT DISTINCT household, event, event_date FROM traceable_rows
        WHERE event IS NOT NULL AND event_date IS NOT NULL)"""

NEW_AND_RETURNING_HOUSEHOLDS = f"""
    WITH {_ATTENDED},
    gaps AS (
        SELECT this.*, this.event_date - earlier.event_date AS gap
        FROM attended this ASOF LEFT JOIN attended earlier
            ON this.household = earlier.household AND this.event_date > earlier.event_date)
    SELECT event, event_date, count(*) AS households, count(*) - count(gap) AS new_households,
        count(gap) AS returning_households, median(gap) AS median_gap_days
    FROM gaps GROUP BY ALL"""

HOUSEHOLD_COHORT_RETENTION = f"""
    WITH {TRACEABLE_ROWS},
    months AS (
        SELECT DISTINCT household, {month_start("event_date")} AS month
        FROM traceable_rows WHERE event_date IS NOT NULL),
    activity AS (SELECT *, min(month) OVER (PARTITION BY household) AS cohort FROM months),
    grid AS (
        SELECT cohort,
            unnest(generate_series(0, datediff('month', cohort, (SELECT max(month) FROM months))))::int AS months_since,
            count(DISTINCT household) AS cohort_size
        FROM activity GROUP BY cohort)
    SELECT grid.*, count(household) AS active, count(household) / cohort_size AS retention
    FROM grid LEFT JOIN activity
        ON activity.cohort = grid.cohort AND datediff('month', activity.cohort, month) = months_since
    GROUP BY 1, 2, 3"""

EVENT_AUDIENCE_OVERLAP = f"""
    WITH {_ATTENDED},
    sized AS (SELECT *, count(*) OVER (PARTITION BY event, event_date) AS audience FROM attended)
    SELECT a.event AS event_a, a.event_date AS date_a, b.event AS event_b, b.event_date AS date_b, count(*) AS shared,
        count(*) / (any_value(a.audience + b.audience) - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.household = b.household AND (a.event_date, a.event) < (b.event_date, b.event)
    GROUP BY ALL HAVING count(*) >= 2"""
