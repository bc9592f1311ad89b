"""What-if analysis: rescore employees with overrides applied to their profile columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stayscope.functions.risk import HIGH_RISK
from stayscope.functions.sql import array_of, literal, to_aliased_columns
from stayscope.models.linear import LinearModel
from stayscope.operators.features import scorable_rows
from stayscope.schema import ID, OVERRIDE_COLUMNS, PROFILE_COLUMNS, TABLE_TYPES, to_ddl
from stayscope.sources.tables import collect_parameters


def rescore(
    employees: DataFrame, scenarios: DataFrame, model: LinearModel
) -> DataFrame:
    """Return baseline and scenario scores, with one row per scenario and employee.

    Only employees who are scorable both before and after the overrides are included. Scenarios are
    inlined in the query plan as literals, so ``employees`` is scanned once and never shuffled.
    ``home_department`` is the department before any override.
    """
    scenario_rows = collect_parameters(scenarios, "scenarios")
    scenarios_sql = array_of(
        f"struct({', '.join(map(literal, row))})" for row in scenario_rows
    )
    cast_sql = (
        f"CAST({scenarios_sql} AS array<struct<{to_ddl(TABLE_TYPES['scenarios'])}>>)"
    )
    baseline_df = scorable_rows(employees).selectExpr(
        ID,
        *PROFILE_COLUMNS,
        "department AS home_department",
        f"{model.probability_sql} AS base_probability",
    )
    overridden_df = baseline_df.selectExpr(
        "*", f"explode({cast_sql}) AS scenario"
    ).withColumns(
        {name: expr(f"coalesce(scenario.{name}, {name})") for name in OVERRIDE_COLUMNS}
    )
    return model.score(scorable_rows(overridden_df)).selectExpr(
        "scenario.scenario_id",
        "scenario.scenario_name",
        ID,
        "home_department",
        "base_probability",
        "attrition_probability AS scenario_probability",
        f"{model.risk_label_sql('base_probability')} AS base_risk_label",
        "risk_label",
    )


def compute_department_impact(rescored_df: DataFrame) -> DataFrame:
    """Aggregate expected leavers and high-risk transitions by scenario and home department."""
    was_high = f"base_risk_label = {literal(HIGH_RISK)}"
    is_high = f"risk_label = {literal(HIGH_RISK)}"
    aggregates = {
        "n_employees": "count(*)",
        "base_expected_leavers": "sum(base_probability)",
        "scenario_expected_leavers": "sum(scenario_probability)",
        "n_into_high": f"count_if({is_high} AND NOT {was_high})",
        "n_out_of_high": f"count_if({was_high} AND NOT {is_high})",
    }
    department = col("home_department").alias("department")
    return rescored_df.groupBy("scenario_id", department, "scenario_name").agg(
        *to_aliased_columns(aggregates)
    )
