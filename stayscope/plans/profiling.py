"""Data profiling and quality checks for the employee snapshot, run before downstream jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import distributions, profiling
from stayscope.operators.frequencies import measure_counts
from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    ID,
    SUSPECTED_LEAKAGE_COLUMNS,
    NUMERIC_COLUMNS,
    EXPECTED_RANGES,
)
from stayscope.sources.artifacts import write_tables
from stayscope.sources.tables import read_employees
from stayscope.sources.workspace import resolve_output_dir


def profile_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each employee column: null and distinct counts, uniqueness, moments and correlation.

    Writes and returns ``column_profile``. Also writes the class and categorical distributions and
    the results of the duplicate, tenure rule and range checks.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "profile")
    employees = read_employees(spark, data_dir)
    table_builders = {
        "column_profile": partial(profiling.column_profile, employees, NUMERIC_COLUMNS),
        "class_distribution": partial(profiling.class_shares, employees),
        "categorical_distribution": partial(
            profiling.category_shares, employees, CATEGORICAL_COLUMNS
        ),
        "duplicate_records": partial(profiling.duplicate_groups, employees, ID),
        "tenure_rule_violations": partial(profiling.tenure_violations, employees),
        "range_check": partial(profiling.range_violations, employees, EXPECTED_RANGES),
    }
    return write_tables(spark, output_path, table_builders)["column_profile"]


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts and quartiles for tables too large to profile exactly."""
    return profiling.approx_profile(read_employees(spark, data_dir), NUMERIC_COLUMNS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and imbalance ratio per attrition value, including invalid ones."""
    return profiling.class_shares(read_employees(spark, data_dir))


def categorical_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, ranked by descending frequency."""
    return profiling.category_shares(
        read_employees(spark, data_dir), CATEGORICAL_COLUMNS
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records that differ only by employee ID."""
    return profiling.duplicate_groups(read_employees(spark, data_dir), ID)


def tenure_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often role tenure exceeds company tenure, with sample records."""
    return profiling.tenure_violations(read_employees(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range and negative values in each numeric column."""
    return profiling.range_violations(read_employees(spark, data_dir), EXPECTED_RANGES)


def income_by_job_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact income quartiles per job level to show whether pay rises with level."""
    counts = measure_counts(
        read_employees(spark, data_dir), "monthly_income", ["job_level"]
    )
    income_stats = distributions.describe(counts, ["job_level"])
    return income_stats.select("job_level", "n", *distributions.QUARTILES)


def approx_income_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate income quartiles by department, job role and job level."""
    group_columns = ["department", "job_role", "job_level"]
    employees = read_employees(spark, data_dir)
    return distributions.approximate_quartiles(
        employees, "monthly_income", group_columns
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by correlation with attrition and flag suspected target leakage."""
    employees = read_employees(spark, data_dir)
    return profiling.rank_correlations(
        employees, NUMERIC_COLUMNS, SUSPECTED_LEAKAGE_COLUMNS
    )


def encoding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an encoding for each column based on its type and cardinality."""
    return profiling.recommend_encodings(read_employees(spark, data_dir))
