"""Row-level employee features and validation rules for scoring and training."""

from __future__ import annotations

from collections.abc import Iterable

from stayscope.functions.sql import case_when, literal
from stayscope.schema import PROFILE_COLUMNS, TARGET

STANDARD_WEEK_HOURS = 40
# The five survey scales that make up the satisfaction composite.
SATISFACTION_SCALES = (
    "job_satisfaction",
    "work_life_balance",
    "work_environment_satisfaction",
    "relationship_with_manager",
    "job_involvement",
)

HAS_LEFT = f"{TARGET} = 'Yes'"
HAS_STAYED = f"{TARGET} = 'No'"
HAS_LABEL = f"{TARGET} IN ('Yes', 'No')"
LABEL = case_when([(HAS_LEFT, "1"), (HAS_STAYED, "0")])

# Role tenure cannot exceed company tenure.
IS_TENURE_INVALID = "years_in_current_role > years_at_company"
ANOMALY_FLAG = "role_tenure_anomaly"
CLAMPED_TENURE = "years_in_current_role_clamped"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def row_mean(columns: Iterable[str]) -> str:
    """Return the row-wise mean of ``columns``, ignoring nulls; null if all values are null."""
    columns = list(columns)
    total = " + ".join(f"coalesce(DOUBLE({name}), 0D)" for name in columns)
    non_null_count = " + ".join(f"INT({name} IS NOT NULL)" for name in columns)
    return f"try_divide({total}, {non_null_count})"


ENGINEERED_FEATURES = {
    ANOMALY_FLAG: flag(IS_TENURE_INVALID),
    "satisfaction_composite": row_mean(SATISFACTION_SCALES),
    "tenure_promotion_ratio": "try_divide(years_at_company, years_since_last_promotion + 1D)",
    "hours_overload": f"try_subtract(average_hours_worked_per_week, {STANDARD_WEEK_HOURS}L)",
    "income_to_role_ratio": "try_divide(monthly_income, job_level)",
}

# All inputs available to model terms besides the profile columns. The clamp uses CASE WHEN
# because least() skips nulls and would replace a missing tenure with the other one.
DERIVED_FEATURES = {
    **ENGINEERED_FEATURES,
    CLAMPED_TENURE: case_when(
        [
            (IS_TENURE_INVALID, "years_at_company"),
            ("years_at_company IS NOT NULL", "years_in_current_role"),
        ]
    ),
}

# Features suggested by profiling but not yet used by any model.
CANDIDATE_FEATURES = {
    "role_tenure_ratio": "try_divide(years_in_current_role, years_at_company)",
    "absenteeism_per_year": "try_divide(absenteeism, years_at_company)",
    "training_per_project": "try_divide(training_hours_last_year, project_count)",
    "is_single": flag("marital_status = 'Single'"),
    "is_overtime": flag("overtime = 'Yes'"),
}

# Column values that would cause division by zero in an engineered ratio.
_ZERO_DIVISORS = {"job_level": 0, "years_since_last_promotion": -1}

# A scorable row has a profile that can be encoded; a trainable row also has a valid label.
IS_SCORABLE = " AND ".join(
    [f"{name} IS NOT NULL" for name in PROFILE_COLUMNS]
    + [f"{name} <> {value}" for name, value in _ZERO_DIVISORS.items()]
)
IS_TRAINABLE = f"{IS_SCORABLE} AND {HAS_LABEL}"

_PROFILE_ERROR_CASES = [
    *((f"{name} IS NULL", literal(f"missing {name}")) for name in PROFILE_COLUMNS),
    *(
        (f"{name} = {value}", literal(f"zero divisor from {name}"))
        for name, value in _ZERO_DIVISORS.items()
    ),
]
_TARGET_ERROR_CASES = [
    (f"{TARGET} IS NULL", literal(f"missing {TARGET}")),
    (f"NOT {HAS_LABEL}", literal(f"unexpected {TARGET}")),
]

# A row's first validation error, or null if it satisfies IS_SCORABLE or IS_TRAINABLE respectively.
UNSCORABLE_REASON = case_when(_PROFILE_ERROR_CASES)
UNTRAINABLE_REASON = case_when(_TARGET_ERROR_CASES + _PROFILE_ERROR_CASES)
