"""Validation checks for an employee table: columns, shape, nulls and target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from stayscope.errors import ValidationError
from stayscope.functions.features import HAS_LABEL, HAS_LEFT, HAS_STAYED
from stayscope.functions.sql import array_of, quote_identifier, to_aliased_columns
from stayscope.schema import EMPLOYEE_COLUMNS, TARGET
from stayscope.sources.artifacts import write_table
from stayscope.sources.tables import create_small_df

_MAX_EXAMPLES = 20
_REPORT_SCHEMA = (
    "check_no int, check_name string, n_bad bigint, passed boolean, "
    "is_first_failure boolean, detail string"
)


@dataclass(frozen=True)
class Check:
    """The result of a validation check, with its violation count and details."""

    name: str
    n_bad: int
    detail: str


def check_employees(
    df: DataFrame, expected_shape: tuple[int | None, int], labels_path: str
) -> list[Check]:
    """Run all four checks, in order, on a DataFrame with any schema.

    ``expected_shape`` is (rows, columns); None accepts any row count. Every unexpected
    label is written to ``labels_path`` with its row count.
    """
    columns = df.columns
    aggregates = {
        "n_rows": "count(*)",
        "n_values": array_of(f"count({quote_identifier(name)})" for name in columns),
    }
    if TARGET in columns:
        aggregates |= {
            "n_yes": f"count_if({HAS_LEFT})",
            "n_no": f"count_if({HAS_STAYED})",
        }
        df = df.withColumn(TARGET, df[TARGET].cast("string"))
    counts = df.agg(*to_aliased_columns(aggregates)).first()

    missing_columns = [name for name in EMPLOYEE_COLUMNS if name not in columns]
    null_counts = {
        name: counts.n_rows - n_values
        for name, n_values in zip(columns, counts.n_values, strict=True)
        if n_values < counts.n_rows
    }
    return [
        Check("columns", len(missing_columns), f"missing columns: {missing_columns}"),
        _check_shape((counts.n_rows, len(columns)), expected_shape),
        Check("nulls", sum(null_counts.values()), f"nulls per column: {null_counts}"),
        _check_target(df, counts, labels_path),
    ]


def _check_shape(shape: tuple[int, int], expected: tuple[int | None, int]) -> Check:
    n_bad = sum(
        n_expected not in (None, n)
        for n, n_expected in zip(shape, expected, strict=True)
    )
    n_rows, n_columns = expected
    expected_text = f"({'any' if n_rows is None else n_rows}, {n_columns})"
    return Check("shape", n_bad, f"shape is {shape}, expected {expected_text}")


def _check_target(df: DataFrame, counts: Row, labels_path: str) -> Check:
    """Check that every label is 'Yes' or 'No' and that both classes are present."""
    if TARGET not in df.columns:
        return Check("target", counts.n_rows + 2, f"there is no column {TARGET}")
    n_invalid = counts.n_rows - counts.n_yes - counts.n_no
    missing_labels = [
        label for label, n in (("Yes", counts.n_yes), ("No", counts.n_no)) if n == 0
    ]
    invalid_groups = df.filter(
        f"({HAS_LABEL}) IS NOT TRUE" if n_invalid else "FALSE"
    ).groupBy(TARGET)
    invalid_counts = write_table(
        invalid_groups.agg(*to_aliased_columns({"n_rows": "count(*)"})), labels_path
    )
    examples = [
        row[TARGET] for row in invalid_counts.orderBy(TARGET).take(_MAX_EXAMPLES)
    ]
    detail = f"unexpected values such as {examples}, all in {labels_path}; never seen: {missing_labels}"
    return Check("target", n_invalid + len(missing_labels), detail)


def first_failure(checks: Sequence[Check]) -> Check | None:
    return next((check for check in checks if check.n_bad), None)


def raise_on_failure(checks: Sequence[Check]) -> None:
    """Raise ``ValidationError`` with the details of the first failed check, if any."""
    if failure := first_failure(checks):
        raise ValidationError(f"Check '{failure.name}' failed: {failure.detail}")


def build_check_report(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Build a validation report with one row per check."""
    failure = first_failure(checks)
    rows = [
        (
            check_no,
            check.name,
            check.n_bad,
            check.n_bad == 0,
            check is failure,
            check.detail,
        )
        for check_no, check in enumerate(checks, start=1)
    ]
    return create_small_df(spark, rows, _REPORT_SCHEMA)
