"""Build the tables for the executive, workforce and attrition dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.features import HAS_LABEL, SATISFACTION_SCALES
from stayscope.operators import distributions, segments
from stayscope.operators.frequencies import measure_counts
from stayscope.schema import TARGET
from stayscope.sources.artifacts import write_tables
from stayscope.sources.tables import read_employees
from stayscope.sources.workspace import checkpoint, resolve_output_dir

# Columns shown on each dashboard, in display order.
HEADLINE_MEDIANS = {
    "median_age": "age",
    "median_tenure": "years_at_company",
    "median_income": "monthly_income",
}
HEADLINE_MEANS = (
    "job_satisfaction",
    "work_life_balance",
    "relationship_with_manager",
    "job_involvement",
)
RATING_SCALES = (*SATISFACTION_SCALES, "performance_rating")
HEADCOUNT_DIMENSIONS = (
    "department",
    "job_role",
    "job_level",
    "gender",
    "marital_status",
    "overtime",
    *RATING_SCALES,
)
RATE_DIMENSIONS = (
    "department",
    "job_role",
    "gender",
    "marital_status",
    "overtime",
    "job_level",
    "performance_rating",
)
CROSSTAB_DIMENSIONS = (*RATE_DIMENSIONS, "work_life_balance")
COMPARED_MEASURES = (
    "age",
    "monthly_income",
    "years_at_company",
    "years_in_current_role",
    "years_since_last_promotion",
    "distance_from_home",
    "average_hours_worked_per_week",
    "training_hours_last_year",
    "absenteeism",
    "project_count",
    "number_of_companies_worked",
)
COMPARED_STATISTICS = {"Mean": "mean", "Median": "median", "Std Dev": "std"}
HISTOGRAM_BINS = {
    "age": 25,
    "years_at_company": 20,
    "years_in_current_role": 20,
    "years_since_last_promotion": 15,
    "distance_from_home": 25,
    "number_of_companies_worked": 10,
    "monthly_income": 30,
    "average_hours_worked_per_week": 20,
    "training_hours_last_year": 20,
    "project_count": 10,
}


def executive_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the executive overview: one row of workforce KPIs, medians and mean ratings.

    Writes the result as ``kpis``, along with ``department_summary`` and ``role_retention``.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "executive_dashboard")
    employees = read_employees(spark, data_dir)
    builders = {
        "kpis": partial(
            segments.headline_figures, employees, HEADLINE_MEDIANS, HEADLINE_MEANS
        ),
        "department_summary": partial(
            segments.segment_summary, employees, "department"
        ),
        "role_retention": partial(segments.segment_retention, employees, "job_role"),
    }
    return write_tables(spark, output_path, builders)["kpis"]


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise headcount, share of the workforce and attrition per department."""
    return segments.segment_summary(read_employees(spark, data_dir), "department")


def role_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise headcount and retention per job role."""
    return segments.segment_retention(read_employees(spark, data_dir), "job_role")


def workforce_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the workforce overview: headcounts by attrition class across twelve dimensions.

    Writes the result as ``headcounts``, along with ``histograms_by_class``,
    ``satisfaction_means_by_class`` and ``income_box_by_department``.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "workforce_dashboard")
    employees = read_employees(spark, data_dir)
    builders = {
        "headcounts": partial(segments.headcounts, employees, HEADCOUNT_DIMENSIONS),
        "histograms_by_class": partial(
            distributions.class_histograms, employees, HISTOGRAM_BINS
        ),
        "satisfaction_means_by_class": partial(
            distributions.class_means, employees, RATING_SCALES
        ),
        "income_box_by_department": partial(_income_box_stats, employees),
    }
    return write_tables(spark, output_path, builders)["headcounts"]


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ten numeric columns into equal-width histograms, split by attrition class."""
    return distributions.class_histograms(
        read_employees(spark, data_dir), HISTOGRAM_BINS
    )


def satisfaction_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of six rating scales per attrition class."""
    return distributions.class_means(read_employees(spark, data_dir), RATING_SCALES)


def income_box_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of income per department and attrition class."""
    return _income_box_stats(read_employees(spark, data_dir))


def _income_box_stats(employees: DataFrame) -> DataFrame:
    keys = ["department", TARGET]
    counts = checkpoint(
        measure_counts(employees.filter(HAS_LABEL), "monthly_income", keys)
    )
    return distributions.box_statistics(counts, keys).drop("n_outliers")


def attrition_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the attrition analysis: attrition rates ranked within each of seven dimensions.

    Writes the result as ``segment_rates``, along with ``box_stats_by_class``,
    ``numeric_stats_by_class`` and ``crosstab_all_pairs``.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "attrition_dashboard")
    employees = read_employees(spark, data_dir)
    counts = checkpoint(distributions.counts_by_class(employees, COMPARED_MEASURES))
    builders = {
        "segment_rates": partial(segments.ranked_rates, employees, RATE_DIMENSIONS),
        "box_stats_by_class": partial(
            distributions.box_statistics, counts, ["column_name", TARGET]
        ),
        "numeric_stats_by_class": partial(
            distributions.compare_classes,
            counts,
            COMPARED_MEASURES,
            COMPARED_STATISTICS,
        ),
        "crosstab_all_pairs": partial(
            segments.pairwise_rates, employees, CROSSTAB_DIMENSIONS
        ),
    }
    return write_tables(spark, output_path, builders)["segment_rates"]


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics and outlier counts of eleven measures per class."""
    counts = distributions.counts_by_class(
        read_employees(spark, data_dir), COMPARED_MEASURES
    )
    return distributions.box_statistics(checkpoint(counts), ["column_name", TARGET])


def numeric_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and sample std of eleven measures per attrition class."""
    counts = distributions.counts_by_class(
        read_employees(spark, data_dir), COMPARED_MEASURES
    )
    return distributions.compare_classes(counts, COMPARED_MEASURES, COMPARED_STATISTICS)


def crosstab_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute attrition rates for every pair of the eight crosstab dimensions."""
    return segments.pairwise_rates(read_employees(spark, data_dir), CROSSTAB_DIMENSIONS)


def crosstab_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot attrition rates into a department by job-role matrix for a heat map."""
    matrix = segments.rate_matrix(
        read_employees(spark, data_dir), "department", "job_role"
    )
    return matrix.withColumnRenamed("headings", "job_roles")
