"""DuckDB SQL equivalents of the ``explanations`` jobs, defined over the input tables."""

from stayscope.plans.preparation_sql import TRAIN_ROWS
from stayscope.plans.scoring_sql import LIVE_MODEL, scores, build_term_values_sql
from stayscope.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

_TRAIN = f"({TRAIN_ROWS})"

FIT_LINEAR_EXPLAINER_SQL = f"""
SELECT model_tag, feature, coefficient, background_mean,
    intercept + sum(coefficient * background_mean) OVER (PARTITION BY model_tag) AS base_value,
    coalesce(n_rows, 0) AS n_background
FROM saved_models JOIN model_terms USING (model_tag)
LEFT JOIN (
    SELECT model_tag, feature, favg(value) AS background_mean, count(*) AS n_rows
    FROM ({build_term_values_sql(_TRAIN, "employee_id", "true")}) GROUP BY ALL
) USING (model_tag, feature)"""


def _attributions_sql(profiles: str, keys: str, model_filter: str = LIVE_MODEL) -> str:
    return f"""
    SELECT *, value AS transformed_value, value - background_mean AS deviation,
        coefficient * deviation AS attribution,
        CASE WHEN attribution > 0 THEN '(+) increases risk' ELSE '(-) decreases risk' END
            AS direction,
        row_number() OVER (PARTITION BY model_tag, {keys} ORDER BY abs(attribution) DESC, term_no)
            ::INT AS feature_rank
    FROM ({build_term_values_sql(profiles, keys, model_filter)})
    JOIN ({FIT_LINEAR_EXPLAINER_SQL}) USING (model_tag, feature, coefficient)"""


_EMPLOYEE_ATTRIBUTIONS = _attributions_sql("employees", "employee_id, department")
_EMPLOYEE_SCORES = scores("employees", "employee_id")

COEFFICIENT_IMPORTANCE_SQL = """
SELECT model_tag, feature, coefficient, abs(coefficient) AS abs_coef,
    row_number() OVER (PARTITION BY model_tag ORDER BY abs_coef DESC, term_no)::INT AS abs_rank,
    row_number() OVER (PARTITION BY model_tag ORDER BY coefficient DESC, term_no)::INT
        AS signed_rank,
    CASE WHEN coefficient > 0 THEN '(+) higher attrition risk' ELSE '(-) lower attrition risk' END
        AS direction
FROM model_terms"""

GLOBAL_ATTRIBUTION_IMPORTANCE_SQL = f"""
SELECT model_tag, feature, avg(abs(attribution)) AS mean_abs_attribution,
    row_number() OVER (PARTITION BY model_tag ORDER BY mean_abs_attribution DESC, term_no)::INT
        AS importance_rank
FROM ({_attributions_sql(_TRAIN, "employee_id", "true")}) GROUP BY model_tag, feature, term_no"""

IMPORTANCE_REPORTS_SQL = f"""
SELECT model_tag, 'coefficient' AS method, abs_rank AS importance_rank, feature,
    coefficient AS score,
    printf('%-5d %-38s %11.4f  %s', abs_rank, feature, coefficient, direction) AS report_line
FROM ({COEFFICIENT_IMPORTANCE_SQL}) SEMI JOIN saved_models USING (model_tag) WHERE abs_rank <= 15
UNION ALL
SELECT model_tag, 'attribution', importance_rank, feature, mean_abs_attribution,
    printf('%-5d %-38s %10.4f', importance_rank, feature, mean_abs_attribution)
FROM ({GLOBAL_ATTRIBUTION_IMPORTANCE_SQL}) WHERE importance_rank <= 15"""

DEPARTMENT_RISK_DRIVERS_SQL = f"""
SELECT department, feature, count(*) AS n_employees, avg(attribution) AS mean_attribution,
    avg(abs(attribution)) AS mean_abs_attribution,
    row_number() OVER (PARTITION BY department ORDER BY mean_abs_attribution DESC, term_no)::INT
        AS driver_rank
FROM ({_EMPLOYEE_ATTRIBUTIONS}) GROUP BY department, feature, term_no"""

LINEAR_ATTRIBUTIONS_SQL = f"""
SELECT employee_id, list(attribution ORDER BY term_no) AS attributions, base_value, log_odds
FROM ({_EMPLOYEE_ATTRIBUTIONS}) JOIN ({_EMPLOYEE_SCORES}) USING (employee_id) GROUP BY ALL"""

LOCAL_TOP_ATTRIBUTIONS_SQL = f"""
SELECT employee_id, feature_rank, feature, coefficient, transformed_value, deviation, attribution,
    direction
FROM ({_EMPLOYEE_ATTRIBUTIONS}) WHERE feature_rank <= 10"""

_TOP_THREE = ", ".join(
    f"max({column}) FILTER (feature_rank = {rank}) AS top_{column}_{rank}"
    for column in ("feature", "attribution")
    for rank in (1, 2, 3)
)

SCORE_AND_EXPLAIN_WORKFORCE_SQL = f"""
SELECT employee_id, attrition_probability, risk_label, {_TOP_THREE}
FROM ({_EMPLOYEE_ATTRIBUTIONS}) JOIN ({_EMPLOYEE_SCORES}) USING (employee_id) GROUP BY ALL"""

GENERATE_EXPLANATION_ARTIFACTS_SQL = f"""
WITH scored AS (
    SELECT employee_id, attrition_probability AS probability, risk_label
    FROM ({scores(_TRAIN, "employee_id")})
),
positions AS (
    SELECT sorted, unnest([1, 2, 3, 4, 5]) AS i, unnest([10, 30, 50, 70, 90]) AS q
    FROM (SELECT list(probability ORDER BY probability) AS sorted FROM scored)
),
nearest AS (
    SELECT i, q, unnest([
        sorted[(q * (len(sorted) - 1) + 49) // 100 + 1],
        sorted[(q * (len(sorted) - 1) + 50) // 100 + 1]
    ]) AS probability
    FROM positions
),
samples AS (
    SELECT 'sample_' || i || '_pct' || q AS employee_sample, min(employee_id) AS employee_id
    FROM nearest JOIN scored USING (probability) GROUP BY i, q
)
SELECT employee_sample, feature_rank, employee_id, probability, risk_label, feature,
    transformed_value, attribution, direction
FROM samples JOIN scored USING (employee_id) JOIN ({_EMPLOYEE_ATTRIBUTIONS}) USING (employee_id)
WHERE feature_rank <= 5"""

_PAYLOAD_FIELDS = ", ".join(
    f"CASE WHEN json_type(body, '$.{name}') IN {json_types}"
    f" THEN try_cast(body ->> '$.{name}' AS {sql_type}) END AS {name}"
    for names, json_types, sql_type in (
        (NUMERIC_COLUMNS, ["BIGINT", "UBIGINT"], "BIGINT"),
        (CATEGORICAL_COLUMNS, ["VARCHAR"], "VARCHAR"),
    )
    for name in names
)

_PROFILES = f"""(
    SELECT request_id, model_tag AS asked_for, {_PAYLOAD_FIELDS}
    FROM (
        SELECT DISTINCT request_id, model_tag,
            CASE WHEN json_valid(payload) THEN payload END AS body
        FROM profile_requests
    )
)"""
_REQUESTED_MODEL_ARGS = (_PROFILES, "request_id, asked_for", "model_tag = asked_for")

SCORED_REQUESTS = f"""
SELECT request_id, requested_at, model_tag,
    CASE WHEN intercept IS NULL THEN 'unknown_model'
         WHEN log_odds IS NULL THEN 'bad_profile' ELSE 'ok' END AS status,
    attrition_probability, risk_label
FROM (SELECT DISTINCT * FROM profile_requests)
LEFT JOIN saved_models USING (model_tag)
LEFT JOIN ({scores(*_REQUESTED_MODEL_ARGS)}) USING (request_id, model_tag)"""

EXPLAIN_PROFILE_REQUESTS_SQL = f"""
SELECT request_id, status, attrition_probability, threshold, risk_label, base_value, top_features,
    top_attributions
FROM ({SCORED_REQUESTS}) LEFT JOIN (
    SELECT request_id, coalesce(threshold, 0.4) AS threshold, base_value,
        list(feature ORDER BY feature_rank) AS top_features,
        list(attribution ORDER BY feature_rank) AS top_attributions
    FROM ({_attributions_sql(*_REQUESTED_MODEL_ARGS)}) JOIN saved_models USING (model_tag)
    WHERE feature_rank <= 15 GROUP BY ALL
) USING (request_id)"""
