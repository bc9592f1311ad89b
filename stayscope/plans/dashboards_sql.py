"""DuckDB SQL equivalents of the ``dashboards`` plans, run against the input tables."""

from itertools import combinations

from stayscope.plans.dashboards import (
    COMPARED_MEASURES,
    CROSSTAB_DIMENSIONS,
    HEADCOUNT_DIMENSIONS,
    HISTOGRAM_BINS,
    RATE_DIMENSIONS,
    RATING_SCALES,
)
from stayscope.plans.profiling_sql import union_per_column, quartiles_sql

SEGMENT_COUNTS = (
    "count(attrition) AS total, count(*) FILTER (attrition = 'Yes') AS attrited"
)


def _percent(count_expr: str) -> str:
    return f"round_even(1000 * ({count_expr}) / nullif(total, 0), 0) / 10"


def _box_stats_sql(values_sql: str, keys: str) -> str:
    return f"""
    WITH measured AS ({values_sql}),
    boxes AS (SELECT {keys}, count(*) AS n, {quartiles_sql("x")} FROM measured GROUP BY ALL)
    SELECT {keys}, n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
        max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM measured JOIN boxes USING ({keys})
    ) GROUP BY ALL"""


EXECUTIVE_DASHBOARD_SQL = """
SELECT count(*) AS total_employees, count(*) FILTER (attrition = 'Yes') AS attrition_count,
    total_employees - attrition_count AS retained_count,
    attrition_count / nullif(total_employees, 0) AS attrition_rate,
    1 - attrition_rate AS retention_rate,
    count(*) FILTER (overtime = 'Yes') / nullif(total_employees, 0) AS overtime_share,
    median(age) AS median_age, median(years_at_company) AS median_tenure,
    median(monthly_income) AS median_income, avg(job_satisfaction) AS avg_job_satisfaction,
    avg(work_life_balance) AS avg_work_life_balance,
    avg(relationship_with_manager) AS avg_relationship_with_manager,
    avg(job_involvement) AS avg_job_involvement
FROM employees"""

DEPARTMENT_SUMMARY_SQL = f"""
SELECT *, total - attrited AS retained, attrited / nullif(total, 0) AS attrition_rate,
    total / nullif(sum(total) OVER (), 0) AS headcount_share,
    row_number() OVER (ORDER BY attrited DESC, department)::INT AS display_order
FROM (SELECT department, {SEGMENT_COUNTS} FROM employees WHERE department IS NOT NULL GROUP BY 1)"""

ROLE_RETENTION_SQL = f"""
SELECT *, (total - attrited) / nullif(total, 0) AS retention_rate,
    printf('%.1f%%', {_percent("total - attrited")}) AS retention_text,
    row_number() OVER (ORDER BY total DESC, job_role)::INT AS display_order
FROM (SELECT job_role, {SEGMENT_COUNTS} FROM employees WHERE job_role IS NOT NULL GROUP BY 1)"""

_TEXT_VALUES = """
SELECT '{c}' AS column_name, {c}::VARCHAR AS column_value, attrition
FROM employees WHERE {c} IS NOT NULL"""

_CLASS_VALUES = """
SELECT '{c}' AS column_name, attrition, {c} AS x
FROM employees WHERE {c} IS NOT NULL AND attrition IN ('Yes', 'No')"""

WORKFORCE_DASHBOARD_SQL = f"""
SELECT column_name, column_value, count(*) AS n_rows, count(*) FILTER (attrition = 'Yes') AS n_yes,
    count(*) FILTER (attrition = 'No') AS n_no
FROM ({union_per_column(HEADCOUNT_DIMENSIONS, _TEXT_VALUES)}) GROUP BY ALL"""

HISTOGRAMS_BY_CLASS_SQL = f"""
WITH measured AS ({union_per_column(HISTOGRAM_BINS, _CLASS_VALUES)}),
bins AS (
    SELECT column_name, k, min(x)::HUGEINT AS lo, max(x)::HUGEINT AS hi,
        unnest(range(1, k + 1))::INT AS bin_no
    FROM measured JOIN (VALUES {str(list(HISTOGRAM_BINS.items()))[1:-1]}) wanted(column_name, k)
    USING (column_name) GROUP BY column_name, k
)
SELECT column_name, bin_no, lo + (bin_no - 1) * (hi - lo) / k AS bin_low,
    lo + bin_no * (hi - lo) / k AS bin_high,
    count(*) FILTER (inside AND attrition = 'Yes') AS n_yes,
    count(*) FILTER (inside AND attrition = 'No') AS n_no
FROM (
    SELECT *, (x - lo) * k >= (bin_no - 1) * (hi - lo)
        AND ((x - lo) * k < bin_no * (hi - lo) OR bin_no = k) AS inside
    FROM bins JOIN measured USING (column_name)
) GROUP BY ALL"""

SATISFACTION_MEANS_BY_CLASS_SQL = union_per_column(
    RATING_SCALES,
    """
    SELECT '{c}' AS scale_name, count({c}) FILTER (attrition = 'Yes') AS n_yes,
        count({c}) FILTER (attrition = 'No') AS n_no,
        avg({c}) FILTER (attrition = 'Yes') AS mean_yes,
        avg({c}) FILTER (attrition = 'No') AS mean_no
    FROM employees""",
)

_INCOMES = """
SELECT department, attrition, monthly_income AS x FROM employees
WHERE attrition IN ('Yes', 'No') AND department IS NOT NULL AND monthly_income IS NOT NULL"""

INCOME_BOX_BY_DEPARTMENT_SQL = f"""
SELECT * EXCLUDE (n_outliers) FROM ({_box_stats_sql(_INCOMES, "department, attrition")})"""

ATTRITION_DASHBOARD_SQL = f"""
SELECT *, attrited / nullif(total, 0) AS attrition_rate, {_percent("attrited")} AS attrition_pct,
    row_number() OVER (
        PARTITION BY column_name ORDER BY attrition_rate DESC NULLS LAST, column_value
    )::INT AS rate_rank
FROM (
    SELECT column_name, column_value, {SEGMENT_COUNTS}
    FROM ({union_per_column(RATE_DIMENSIONS, _TEXT_VALUES)}) GROUP BY ALL
)"""

BOX_STATS_BY_CLASS_SQL = _box_stats_sql(
    union_per_column(COMPARED_MEASURES, _CLASS_VALUES), "column_name, attrition"
)

NUMERIC_STATS_BY_CLASS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{statistic}' AS statistic,
        {agg_func}({column}) FILTER (attrition = 'Yes') AS value_yes,
        {agg_func}({column}) FILTER (attrition = 'No') AS value_no
    FROM employees"""
    for column in COMPARED_MEASURES
    for statistic, agg_func in (
        ("Mean", "avg"),
        ("Median", "median"),
        ("Std Dev", "stddev_samp"),
    )
)

CROSSTAB_ALL_PAIRS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{x}' AS x_column, '{y}' AS y_column, {x}::VARCHAR AS x_value, {y}::VARCHAR AS y_value,
        {SEGMENT_COUNTS}, {_percent("attrited")} AS rate_pct
    FROM employees WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY {x}, {y}"""
    for x, y in combinations(CROSSTAB_DIMENSIONS, 2)
)

CROSSTAB_PIVOT_SQL = f"""
WITH cells AS (
    SELECT department, job_role, {SEGMENT_COUNTS}, {_percent("attrited")} AS rate_pct
    FROM employees WHERE department IS NOT NULL AND job_role IS NOT NULL GROUP BY 1, 2
)
SELECT department, job_roles, [rates[list_position(roles, r)] FOR r IN job_roles] AS rates_pct
FROM (
    SELECT department, list(job_role ORDER BY job_role) AS roles,
        list(rate_pct ORDER BY job_role) AS rates,
        (SELECT list_sort(list(DISTINCT job_role)) FROM cells) AS job_roles
    FROM cells GROUP BY department
)"""
