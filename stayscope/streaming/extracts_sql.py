"""DuckDB reference queries for the final output of the ``extracts`` streaming jobs."""

from stayscope.plans.dashboards_sql import SEGMENT_COUNTS
from stayscope.plans.ingestion_sql import (
    LOAD_EMPLOYEE_EXTRACTS_SQL,
    UPSERT_EMPLOYEE_SNAPSHOT_SQL,
)

STREAM_EXTRACT_QUALITY_SQL = f"""
SELECT coalesce(site, '(unknown)') AS site, count(*) AS n_lines,
    count(*) FILTER (status = 'ok') AS n_accepted, n_lines - n_accepted AS n_rejected,
    n_rejected / n_lines AS reject_rate,
    count(*) FILTER (years_in_current_role > years_at_company) AS n_tenure_anomalies
FROM ({LOAD_EMPLOYEE_EXTRACTS_SQL}) LEFT JOIN extract_files USING (file_id) GROUP BY 1"""

STREAM_DEPARTMENT_ATTRITION_SQL = f"""
SELECT department, {SEGMENT_COUNTS}, attrited / nullif(total, 0) AS attrition_rate
FROM ({UPSERT_EMPLOYEE_SNAPSHOT_SQL}) WHERE department IS NOT NULL GROUP BY department"""
