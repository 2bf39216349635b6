"""DuckDB SQL equivalent of the ``drift`` report."""

from turnout.plans.shared_sql import FEED_RECORDS, month_start
from turnout.sources.feed import FIELD_TO_COLUMN

FEED_SCHEMA_DRIFT = f"""
    WITH {FEED_RECORDS},
    objects AS (SELECT {month_start("fetched_at")} AS month, item FROM elements WHERE json_type(item) = 'OBJECT'),
    members AS (
        SELECT month, member, regexp_replace(replace(lower(nullif(json_type(item, '$."' || member || '"'), 'NULL')),
            'varchar', 'string'), 'u?bigint|double', 'number') AS type
        FROM (SELECT *, unnest(json_keys(item)) AS member FROM objects)),
    figures AS (
        SELECT month, member, member IN {tuple(FIELD_TO_COLUMN)} AS expected, records, count(members.month) AS present,
            count(members.month) - count(type) AS null_values,
            coalesce(string_agg(DISTINCT type, ',' ORDER BY type), '') AS types
        FROM (SELECT month, count(*) AS records FROM objects GROUP BY ALL)
        CROSS JOIN (SELECT member FROM members UNION SELECT unnest({list(FIELD_TO_COLUMN)}))
        LEFT JOIN members USING (month, member) GROUP BY month, member, records)
    SELECT *, CASE WHEN lag(month) OVER past IS NULL THEN NULL
        WHEN present > 0 AND lag(present) OVER past = 0 THEN 'new'
        WHEN present = 0 AND lag(present) OVER past > 0 THEN 'lost'
        WHEN nullif(types, '') != nullif(lag(types) OVER past, '') THEN 'retyped' ELSE 'same' END AS change
    FROM figures WINDOW past AS (PARTITION BY member ORDER BY month)"""
