"""DuckDB SQL equivalent of the only exact report in ``estimates``."""

from turnout.plans.shared_sql import ATTENDANCE_ROWS

APPROX_BUSIEST_ZIPS = f"""
    WITH {ATTENDANCE_ROWS}
    SELECT zip, zip_city, zip_state, count(*) AS registrations, (sum(count(*)) OVER ())::bigint AS total
    FROM attendance_rows LEFT JOIN zip_lookup USING (zip) WHERE zip IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY count(*) * 500 >= total"""
