"""DuckDB SQL equivalents of the ``scoring`` jobs, run against the input tables."""

from stayscope.plans.evaluation_sql import metric_columns
from stayscope.plans.ingestion_sql import UPSERT_EMPLOYEE_SNAPSHOT_SQL
from stayscope.plans.preparation_sql import (
    DERIVED_COLUMNS,
    SCORABLE,
    SPLIT_ROWS,
    TERM_VALUE,
    unpivot_profiles,
)
from stayscope.plans.profiling_sql import CATEGORICAL_DISTRIBUTION_SQL
from stayscope.schema import OVERRIDE_COLUMNS

LIVE_MODEL = "model_tag = 'live'"


def build_term_values_sql(
    profiles: str, key_columns: str, model_filter: str = LIVE_MODEL
) -> str:
    """Build SQL for the encoded ``value`` per scorable profile and term of each selected model."""
    scorable_sql = f"SELECT *, {DERIVED_COLUMNS} FROM {profiles} WHERE {SCORABLE}"
    return f"""
    SELECT {key_columns}, model_tag, term_no, feature, coefficient, {TERM_VALUE} AS value
    FROM ({unpivot_profiles(scorable_sql, key_columns)}) JOIN model_terms USING (source_column) WHERE {model_filter}"""


def scores(profiles: str, key_columns: str, model_filter: str = LIVE_MODEL) -> str:
    """Build SQL for log-odds, probability and risk tier per scorable profile and selected model."""
    return f"""
    SELECT model_tag, {key_columns}, intercept + total AS log_odds,
        1 / (1 + exp(-log_odds)) AS attrition_probability,
        CASE WHEN attrition_probability >= coalesce(threshold, 0.4) THEN 'High Risk'
             WHEN attrition_probability >= 0.2 THEN 'Moderate Risk'
             ELSE 'Low Risk' END AS risk_label
    FROM (
        SELECT model_tag, {key_columns}, list_sum(list(coefficient * value ORDER BY term_no)) AS total
        FROM ({build_term_values_sql(profiles, key_columns, model_filter)}) GROUP BY ALL
    ) JOIN saved_models USING (model_tag)"""


ENCODE_WITH_SAVED_MODEL_SQL = f"""
SELECT employee_id, list(value ORDER BY term_no) AS features
FROM ({build_term_values_sql("employees", "employee_id")}) GROUP BY employee_id"""

UNSEEN_CATEGORIES_SQL = f"""
WITH known(column_name, column_value) AS (
    SELECT source_column, category FROM model_terms WHERE {LIVE_MODEL} AND kind = 'indicator'
    UNION ALL VALUES
        ('department', 'Finance'), ('job_role', 'Analyst'), ('marital_status', 'Divorced'),
        ('gender', 'Female'), ('gender', 'Male'), ('overtime', 'No'), ('overtime', 'Yes')
)
SELECT column_name, column_value, n_rows, n_rows / (SELECT count(*) FROM employees) AS share,
    CASE WHEN column_name IN ('gender', 'overtime') THEN 'unknown' ELSE 'baseline' END AS encoded_as
FROM ({CATEGORICAL_DISTRIBUTION_SQL}) ANTI JOIN known USING (column_name, column_value)"""

SCORE_ALL_SAVED_MODELS_SQL = scores("employees", "employee_id", "true")

RISK_TIERS_BY_SEGMENT_SQL = f"""
SELECT department, job_role, risk_label, count(*) AS n_employees,
    count(*) / sum(count(*)) OVER (PARTITION BY department, job_role) AS tier_share,
    avg(attrition_probability) AS mean_probability, avg((attrition = 'Yes')::INT) AS observed_rate
FROM ({scores("employees", "employee_id, department, job_role, attrition")}) GROUP BY 1, 2, 3"""

_SCENARIO_PROFILES_SQL = f"""(
    SELECT * REPLACE (
        {", ".join(f"coalesce(scenario.{name}, {name}) AS {name}" for name in OVERRIDE_COLUMNS)}
    ), scenario.scenario_id
    FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios)) AS scenario FROM employees)
)"""

WHAT_IF_SCORES_SQL = f"""
SELECT scenario_id, employee_id, base.attrition_probability AS base_probability,
    changed.attrition_probability AS scenario_probability, base.risk_label AS base_risk_label,
    changed.risk_label
FROM ({scores("employees", "employee_id")}) base
JOIN ({scores(_SCENARIO_PROFILES_SQL, "scenario_id, employee_id")}) changed USING (employee_id)"""

WHAT_IF_DEPARTMENT_IMPACT_SQL = f"""
SELECT scenario_id, employees.department, scenario_name, count(*) AS n_employees,
    sum(base_probability) AS base_expected_leavers,
    sum(scenario_probability) AS scenario_expected_leavers,
    count(*) FILTER (risk_label = 'High Risk' AND base_risk_label <> 'High Risk') AS n_into_high,
    count(*) FILTER (risk_label <> 'High Risk' AND base_risk_label = 'High Risk') AS n_out_of_high
FROM ({WHAT_IF_SCORES_SQL}) JOIN employees USING (employee_id) JOIN scenarios USING (scenario_id)
GROUP BY 1, 2, 3"""

REFRESH_RISK_SCORES_SQL = f"""
WITH merged AS MATERIALIZED ({UPSERT_EMPLOYEE_SNAPSHOT_SQL})
SELECT employee_id, fresh.attrition_probability, fresh.risk_label,
    earlier.risk_label AS previous_risk_label, source_file_id IS NOT NULL AS rescored
FROM ({scores("merged", "employee_id, source_file_id")}) fresh
LEFT JOIN ({scores("employees", "employee_id")}) earlier USING (employee_id)"""

BACKTEST_SAVED_MODELS_SQL = f"""
WITH known AS MATERIALIZED (
    SELECT 'snapshot' AS population, * FROM employees
    WHERE employee_id IN (SELECT employee_id FROM ({SPLIT_ROWS}) WHERE split = 'test')
    UNION ALL
    SELECT 'delivered', * EXCLUDE (source_file_id, change)
    FROM ({UPSERT_EMPLOYEE_SNAPSHOT_SQL}) WHERE source_file_id IS NOT NULL
),
scored AS MATERIALIZED (
    SELECT model_tag, population, coalesce(threshold, 0.4) AS threshold,
        (attrition = 'Yes')::INT AS y_true, attrition_probability AS y_prob
    FROM ({scores("known", "population, employee_id, attrition", "true")})
    JOIN saved_models USING (model_tag)
),
best AS (
    SELECT DISTINCT ON (model_tag, population) model_tag, population, y_prob AS best_threshold,
        2 * sum(y_true) OVER falling / (count(*) OVER falling + sum(y_true) OVER whole) AS best_f1
    FROM scored
    WINDOW whole AS (PARTITION BY model_tag, population),
        falling AS (PARTITION BY model_tag, population ORDER BY y_prob DESC)
    ORDER BY best_f1 DESC, y_prob
)
SELECT model_tag, population, n_rows, threshold, tp, fp, fn, tn, "precision", recall, f1,
    flagged_rate, prevalence, roc_auc, pr_auc, best_threshold, best_f1
FROM ({metric_columns("FROM scored", "model_tag, population, threshold", "threshold")})
JOIN best USING (model_tag, population)"""
