"""DuckDB SQL equivalents of the ``preparation`` jobs, run against the input tables."""

from stayscope.plans.profiling_sql import union_per_column, quartiles_sql
from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    SUSPECTED_LEAKAGE_COLUMNS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    ORDINAL_COLUMNS,
    PROFILE_COLUMNS,
)

_RATIOS = [
    "satisfaction_composite",
    "tenure_promotion_ratio",
    "hours_overload",
    "income_to_role_ratio",
]
_ENGINEERED = ["role_tenure_anomaly", *_RATIOS]
_CLAMPED = "years_in_current_role_clamped"
_SCALED = [*CONTINUOUS_COLUMNS, *_RATIOS, _CLAMPED]
_UNSCALED = ["gender", "overtime", *ORDINAL_COLUMNS, "role_tenure_anomaly"]

DERIVED_COLUMNS = f"""
    coalesce(years_in_current_role > years_at_company, false)::INT AS role_tenure_anomaly,
    list_avg([job_satisfaction, work_life_balance, work_environment_satisfaction,
        relationship_with_manager, job_involvement]) AS satisfaction_composite,
    years_at_company / nullif(years_since_last_promotion + 1, 0) AS tenure_promotion_ratio,
    average_hours_worked_per_week - 40 AS hours_overload,
    monthly_income / nullif(job_level, 0) AS income_to_role_ratio,
    least(years_in_current_role, years_at_company) AS {_CLAMPED}"""

SCORABLE = (
    " AND ".join(f"{name} IS NOT NULL" for name in PROFILE_COLUMNS)
    + " AND job_level <> 0 AND years_since_last_promotion <> -1"
)

_NUMERIC_SOURCE_COLUMNS = [*NUMERIC_COLUMNS, *_ENGINEERED, _CLAMPED]
_TEXT_SOURCE_COLUMNS = list(CATEGORICAL_COLUMNS)
_SOURCE_TEXT = f"[{', '.join(_TEXT_SOURCE_COLUMNS)}][list_position({_TEXT_SOURCE_COLUMNS}, source_column)]"
_SOURCE_NUMBER = f"[{', '.join(_NUMERIC_SOURCE_COLUMNS)}][list_position({_NUMERIC_SOURCE_COLUMNS}, source_column)]"


def unpivot_profiles(profiles_sql: str, key_columns: str) -> str:
    """Build SQL that unpivots profiles into ``source_column``, ``text`` and ``number`` rows."""
    return f"""
    SELECT {key_columns}, source_column, {_SOURCE_TEXT} AS text, {_SOURCE_NUMBER} AS number
    FROM (SELECT *, unnest({_TEXT_SOURCE_COLUMNS + _NUMERIC_SOURCE_COLUMNS}) AS source_column FROM ({profiles_sql}))"""


TERM_VALUE = """
    CASE kind
        WHEN 'indicator' THEN coalesce(text = category, false)::DOUBLE
        WHEN 'binary' THEN CASE source_column || '=' || text
            WHEN 'gender=Female' THEN 0 WHEN 'overtime=No' THEN 0
            WHEN 'gender=Male' THEN 1 WHEN 'overtime=Yes' THEN 1 ELSE -1 END
        ELSE (number - center) / spread END"""

BUILD_FEATURE_TABLE_SQL = f"""
SELECT * EXCLUDE ({_CLAMPED}) FROM (SELECT employee_id, {DERIVED_COLUMNS} FROM employees)"""

_DESCRIPTION = f"""
SELECT '{{c}}' AS feature, count({{c}}) AS n, avg({{c}}) AS mean, stddev_samp({{c}}) AS std,
    min({{c}})::DOUBLE AS min_value, {quartiles_sql("{c}")}, max({{c}})::DOUBLE AS max_value
FROM feature_table"""

DESCRIBE_ENGINEERED_FEATURES_SQL = f"""
WITH feature_table AS ({BUILD_FEATURE_TABLE_SQL}) {union_per_column(_ENGINEERED, _DESCRIPTION)}"""

CANDIDATE_FEATURES_SQL = """
SELECT employee_id, years_in_current_role / nullif(years_at_company, 0) AS role_tenure_ratio,
    absenteeism / nullif(years_at_company, 0) AS absenteeism_per_year,
    training_hours_last_year / nullif(project_count, 0) AS training_per_project,
    (marital_status IS NOT DISTINCT FROM 'Single')::INT AS is_single,
    (overtime IS NOT DISTINCT FROM 'Yes')::INT AS is_overtime
FROM employees"""

_SHUFFLE_ORDER = "ORDER BY md5(employee_id || ':42'), employee_id"

SPLIT_ROWS = f"""
SELECT *, {DERIVED_COLUMNS}, (attrition = 'Yes')::INT AS label,
    CASE WHEN row_number() OVER (PARTITION BY attrition {_SHUFFLE_ORDER})
        <= round(count(*) OVER (PARTITION BY attrition) / 5) THEN 'test' ELSE 'train' END AS split
FROM employees WHERE {SCORABLE} AND attrition IN ('Yes', 'No')"""

TRAIN_ROWS = f"SELECT * FROM ({SPLIT_ROWS}) WHERE split = 'train'"

_FOLD_ROWS = f"""
SELECT *, ((row_number() OVER (PARTITION BY label {_SHUFFLE_ORDER}) - 1) % 5)::INT AS fold,
    CASE WHEN role_tenure_anomaly = 0 THEN
        ((row_number() OVER (PARTITION BY label, role_tenure_anomaly {_SHUFFLE_ORDER}) - 1) % 5)::INT
    END AS exclude_fold
FROM ({TRAIN_ROWS})"""

STRATIFIED_SPLIT_SQL = f"SELECT employee_id, label, split FROM ({SPLIT_ROWS})"

STRATIFIED_FOLDS_SQL = (
    f"SELECT employee_id, label, fold, exclude_fold FROM ({_FOLD_ROWS})"
)

_UNNEST_TREATMENTS = "unnest(['flag_only', 'clamp_and_flag', 'exclude']) AS treatment"

_TREATED_ROWS = f"""
SELECT * FROM (SELECT *, {_UNNEST_TREATMENTS} FROM ({SPLIT_ROWS}))
WHERE NOT (treatment = 'exclude' AND split = 'train' AND role_tenure_anomaly = 1)"""

ANOMALY_TREATMENTS_SQL = f"""
SELECT treatment, employee_id, split, years_at_company, years_in_current_role, role_tenure_anomaly,
    CASE WHEN treatment = 'clamp_and_flag' THEN {_CLAMPED} END AS {_CLAMPED}
FROM ({_TREATED_ROWS})"""

CLASS_WEIGHTS_SQL = f"""
SELECT treatment, label, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY treatment) / (2 * count(*)) AS balanced_weight,
    (1 + 3 * label)::DOUBLE AS boosting_weight
FROM ({_TREATED_ROWS}) WHERE split = 'train' GROUP BY treatment, label"""

_SCALING = """
    avg(number) AS center,
    CASE WHEN min(number) = max(number) THEN 1 ELSE stddev_pop(number) END AS spread"""

_LEARNED_TERMS = f"""
WITH cells AS ({unpivot_profiles(TRAIN_ROWS, "employee_id")}),
terms AS (
    SELECT source_column || '_' || text AS feature, source_column, 'indicator' AS kind,
        text AS category
    FROM (SELECT DISTINCT source_column, text FROM cells WHERE source_column IN {NOMINAL_COLUMNS})
    QUALIFY row_number() OVER (PARTITION BY source_column ORDER BY text) > 1
    UNION ALL
    SELECT name, name, CASE WHEN name IN ('gender', 'overtime') THEN 'binary' ELSE 'number' END,
        NULL
    FROM unnest({_UNSCALED + _SCALED}) names(name)
),
scaling AS (
    SELECT source_column, {_SCALING} FROM cells WHERE source_column IN {_SCALED} GROUP BY 1
)
SELECT feature_set, feature, source_column, kind, category,
    row_number() OVER (
        PARTITION BY feature_set
        ORDER BY list_position({[*NOMINAL_COLUMNS, *_UNSCALED, *_SCALED]}, source_column), category
    )::INT AS term_no,
    coalesce(center, 0) AS center, coalesce(spread, 1) AS spread
FROM (SELECT *, unnest(['primary', 'clamped', 'sensitivity']) AS feature_set FROM terms)
LEFT JOIN scaling USING (source_column)
WHERE (source_column <> '{_CLAMPED}' OR feature_set = 'clamped')
    AND (source_column NOT IN {SUSPECTED_LEAKAGE_COLUMNS} OR feature_set <> 'sensitivity')"""

FIT_PREPROCESSOR_SQL = f"""
SELECT feature_set, term_no, feature, center, spread FROM ({_LEARNED_TERMS})"""

PREPARE_TRAINING_DATA_SQL = f"""
SELECT employee_id, label, split, list({TERM_VALUE} ORDER BY term_no) AS features
FROM ({unpivot_profiles(SPLIT_ROWS, "employee_id, label, split")})
JOIN ({_LEARNED_TERMS}) USING (source_column)
WHERE feature_set = 'clamped' GROUP BY employee_id, label, split"""

FOLD_SCALING_STATISTICS_SQL = f"""
WITH cells AS ({unpivot_profiles(_FOLD_ROWS, "fold, exclude_fold")}),
wanted AS (
    SELECT *, unnest({_SCALED}) AS feature
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM (SELECT {_UNNEST_TREATMENTS}))
)
SELECT treatment, wanted.fold, feature, count(number) AS n_fit, {_SCALING}
FROM wanted LEFT JOIN cells ON feature = source_column
    AND wanted.fold <> CASE WHEN treatment = 'exclude' THEN exclude_fold ELSE cells.fold END
WHERE feature <> '{_CLAMPED}' OR treatment = 'clamp_and_flag'
GROUP BY treatment, wanted.fold, feature"""
