"""Input table schemas and the employee column groups used in analysis."""

from __future__ import annotations

from collections.abc import Mapping

ID = "employee_id"
TARGET = "attrition"
SEED = 42

# Employee table schema: column name to Spark type, in table order.
EMPLOYEE_TYPES = {
    "employee_id": "bigint",
    "age": "bigint",
    "gender": "string",
    "marital_status": "string",
    "department": "string",
    "job_role": "string",
    "job_level": "bigint",
    "monthly_income": "bigint",
    "hourly_rate": "bigint",
    "years_at_company": "bigint",
    "years_in_current_role": "bigint",
    "years_since_last_promotion": "bigint",
    "work_life_balance": "bigint",
    "job_satisfaction": "bigint",
    "performance_rating": "bigint",
    "training_hours_last_year": "bigint",
    "overtime": "string",
    "project_count": "bigint",
    "average_hours_worked_per_week": "bigint",
    "absenteeism": "bigint",
    "work_environment_satisfaction": "bigint",
    "relationship_with_manager": "bigint",
    "job_involvement": "bigint",
    "distance_from_home": "bigint",
    "number_of_companies_worked": "bigint",
    "attrition": "string",
}
EMPLOYEE_COLUMNS = tuple(EMPLOYEE_TYPES)

# Profile columns are the model inputs: all columns except the ID and the target.
PROFILE_COLUMNS = tuple(name for name in EMPLOYEE_COLUMNS if name not in (ID, TARGET))
NUMERIC_COLUMNS = tuple(
    name for name in PROFILE_COLUMNS if EMPLOYEE_TYPES[name] == "bigint"
)
CATEGORICAL_COLUMNS = tuple(
    name for name in PROFILE_COLUMNS if EMPLOYEE_TYPES[name] == "string"
)

NOMINAL_COLUMNS = ("department", "job_role", "marital_status")
# Binary columns: (value encoded as 0, value encoded as 1).
BINARY_VALUES = {"gender": ("Female", "Male"), "overtime": ("No", "Yes")}
ORDINAL_COLUMNS = (
    "job_level",
    "work_life_balance",
    "job_satisfaction",
    "performance_rating",
    "work_environment_satisfaction",
    "relationship_with_manager",
    "job_involvement",
    "number_of_companies_worked",
)
CONTINUOUS_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in ORDINAL_COLUMNS
)

# Possible target leakage: these may change because an employee has already decided to leave.
SUSPECTED_LEAKAGE_COLUMNS = (
    "absenteeism",
    "training_hours_last_year",
    "performance_rating",
    "years_since_last_promotion",
)

# Documented (min, max) range of each numeric column; both bounds are inclusive.
EXPECTED_RANGES = {
    "age": (20, 59),
    "job_level": (1, 5),
    "monthly_income": (3000, 19999),
    "hourly_rate": (15, 99),
    "years_at_company": (1, 29),
    "years_in_current_role": (1, 14),
    "years_since_last_promotion": (0, 9),
    "work_life_balance": (1, 4),
    "job_satisfaction": (1, 5),
    "performance_rating": (1, 4),
    "training_hours_last_year": (0, 99),
    "project_count": (1, 9),
    "average_hours_worked_per_week": (30, 59),
    "absenteeism": (0, 19),
    "work_environment_satisfaction": (1, 4),
    "relationship_with_manager": (1, 4),
    "job_involvement": (1, 4),
    "distance_from_home": (1, 49),
    "number_of_companies_worked": (1, 4),
}

# The profile columns that a what-if scenario can override.
OVERRIDE_COLUMNS = (
    "department",
    "job_level",
    "monthly_income",
    "years_in_current_role",
    "years_since_last_promotion",
    "work_life_balance",
    "overtime",
    "average_hours_worked_per_week",
    "distance_from_home",
)

TABLE_TYPES: dict[str, Mapping[str, str]] = {
    "employees": EMPLOYEE_TYPES,
    "extract_files": {
        "file_id": "bigint",
        "site": "string",
        "header_line": "string",
        "expected_rows": "bigint",
        "exported_at": "timestamp",
        "received_at": "timestamp",
    },
    "extract_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "employee_exports": {
        "export_id": "bigint",
        "block_no": "bigint",
        "block_text": "string",
    },
    "predictions": {
        "config_id": "bigint",
        "employee_id": "bigint",
        "stage": "string",
        "fold": "int",
        "y_true": "int",
        "y_prob": "double",
        "scored_at": "timestamp",
    },
    "profile_requests": {
        "request_id": "bigint",
        "requester_id": "bigint",
        "model_tag": "string",
        "requested_at": "timestamp",
        "payload": "string",
    },
    "model_configs": {"config_id": "bigint", "model": "string", "treatment": "string"},
    "saved_models": {
        "model_tag": "string",
        "model": "string",
        "treatment": "string",
        "intercept": "double",
        "threshold": "double",
    },
    "model_terms": {
        "model_tag": "string",
        "term_no": "int",
        "feature": "string",
        "source_column": "string",
        "kind": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
        "coefficient": "double",
    },
    "scenarios": {
        "scenario_id": "bigint",
        "scenario_name": "string",
        **{name: EMPLOYEE_TYPES[name] for name in OVERRIDE_COLUMNS},
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
