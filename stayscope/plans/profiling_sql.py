"""DuckDB SQL equivalents of the ``profiling`` jobs, run against the input tables."""

from collections.abc import Iterable

from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_TYPES,
    SUSPECTED_LEAKAGE_COLUMNS,
    NUMERIC_COLUMNS,
    EXPECTED_RANGES,
)


def union_per_column(columns: Iterable[str], template: str) -> str:
    """Substitute each column for ``{c}`` in ``template`` and combine the queries with UNION ALL."""
    return " UNION ALL ".join(
        f"({template.replace('{c}', column)})" for column in columns
    )


def quartiles_sql(column: str) -> str:
    quartiles = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    return ", ".join(
        f"quantile_cont({column}::DOUBLE, {p}) AS {name}" for name, p in quartiles
    )


_LABEL = "CASE attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"
_CORRELATION = f"nullif(corr({{c}}, {_LABEL}), 'NaN'::DOUBLE)"
_COLUMN_TYPES = (
    f"(VALUES {str(list(EMPLOYEE_TYPES.items()))[1:-1]}) types(column_name, data_type)"
)

_COLUMN_PROFILE = """
SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_missing,
    100 * n_missing / nullif(n_rows, 0) AS missing_pct, count(DISTINCT {c}) AS n_distinct,
    n_distinct = n_rows AS is_key
FROM employees"""

_MOMENTS = f"""
SELECT '{{c}}' AS column_name, min({{c}}) AS min_value, max({{c}}) AS max_value,
    avg({{c}}) AS mean, stddev_samp({{c}}) AS std, {_CORRELATION} AS target_corr
FROM employees"""

PROFILE_DATASET_SQL = f"""
SELECT * FROM {_COLUMN_TYPES}
JOIN ({union_per_column(EMPLOYEE_COLUMNS, _COLUMN_PROFILE)}) USING (column_name)
LEFT JOIN ({union_per_column(NUMERIC_COLUMNS, _MOMENTS)}) USING (column_name)"""

CLASS_DISTRIBUTION_SQL = """
SELECT attrition, count(*) AS n_rows, count(*) / (SELECT count(*) FROM employees) AS share,
    max(count(*)) OVER () / count(*) AS imbalance_ratio
FROM employees WHERE attrition IS NOT NULL GROUP BY attrition"""

_VALUE_COUNTS = """
SELECT '{c}' AS column_name, {c}::VARCHAR AS column_value, count(*) AS n_rows
FROM employees WHERE {c} IS NOT NULL GROUP BY {c}"""

CATEGORICAL_DISTRIBUTION_SQL = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, column_value)::INT
        AS value_rank
FROM ({union_per_column(CATEGORICAL_COLUMNS, _VALUE_COUNTS)})"""

DUPLICATE_RECORDS_SQL = f"""
SELECT min(employee_id) AS first_employee_id, max(employee_id) AS last_employee_id,
    count(*) AS n_rows, count(*) - 1 AS n_surplus
FROM employees GROUP BY {", ".join(EMPLOYEE_COLUMNS[1:])} HAVING count(*) > 1"""

TENURE_RULE_VIOLATIONS_SQL = """
WITH marked AS (SELECT *, years_in_current_role > years_at_company AS violates FROM employees)
SELECT count(*) AS n_rows, count(*) FILTER (violates IS NULL) AS n_unknown,
    count(*) FILTER (violates) AS n_violations,
    100 * n_violations / nullif(n_rows, 0) AS violation_pct,
    coalesce(list(employee_id ORDER BY employee_id) FILTER (violates), [])[:4] AS sample_ids,
    coalesce(list(years_at_company ORDER BY employee_id) FILTER (violates), [])[:4]
        AS sample_company_years,
    coalesce(list(years_in_current_role ORDER BY employee_id) FILTER (violates), [])[:4]
        AS sample_role_years
FROM marked"""

RANGE_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {low}::BIGINT AS low, {high}::BIGINT AS high,
        count({name}) AS n_values, count(*) FILTER ({name} < {low}) AS n_below,
        count(*) FILTER ({name} > {high}) AS n_above, count(*) FILTER ({name} < 0) AS n_negative,
        n_below = 0 AND n_above = 0 AS passed
    FROM employees""" for name, (low, high) in EXPECTED_RANGES.items())

INCOME_BY_JOB_LEVEL_SQL = f"""
SELECT job_level, count(*) AS n, {quartiles_sql("monthly_income")}
FROM employees WHERE job_level IS NOT NULL AND monthly_income IS NOT NULL GROUP BY job_level"""

_COLUMN_CORRELATION = f"""
SELECT '{{c}}' AS column_name, count({{c}}) AS n, {_CORRELATION} AS r
FROM employees WHERE attrition IN ('Yes', 'No')"""

TARGET_CORRELATION_SQL = f"""
SELECT *, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name)::INT AS abs_rank,
    column_name IN {SUSPECTED_LEAKAGE_COLUMNS} AS leakage_suspect
FROM ({union_per_column(NUMERIC_COLUMNS, _COLUMN_CORRELATION)})"""

ENCODING_PLAN_SQL = f"""
WITH needed AS (
    SELECT column_name FROM ({union_per_column(EMPLOYEE_COLUMNS, _VALUE_COUNTS)})
    QUALIFY 100 * (sum(n_rows) OVER (
            PARTITION BY column_name ORDER BY n_rows DESC, column_value) - n_rows)
        < 99 * sum(n_rows) OVER (PARTITION BY column_name)
)
SELECT column_name, n_common, CASE
    WHEN column_name = 'employee_id' THEN 'drop'
    WHEN column_name = 'attrition' THEN 'target'
    WHEN data_type = 'string' THEN CASE WHEN n_common <= 2 THEN 'binary' ELSE 'one_hot' END
    WHEN n_common <= 5 THEN 'ordinal' ELSE 'scale' END AS advice
FROM (
    SELECT types.*, count(needed.column_name) AS n_common
    FROM {_COLUMN_TYPES} LEFT JOIN needed ON types.column_name = needed.column_name GROUP BY ALL
)"""
