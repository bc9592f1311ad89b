"""Attrition metrics by segment.

Null segments are excluded throughout. ``total`` counts a segment's rows with a non-null attrition
value, and ``attrited`` counts those where it is exactly 'Yes'.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from stayscope.functions.features import HAS_LEFT
from stayscope.functions.fractions import percent_to_one_decimal
from stayscope.functions.sql import (
    array_of,
    literal,
    to_aliased_columns,
    inline_records,
    struct_of,
)
from stayscope.operators.distributions import describe
from stayscope.operators.frequencies import class_counts, value_counts
from stayscope.operators.ordering import with_row_number
from stayscope.schema import TARGET
from stayscope.sources.tables import collect_parameters
from stayscope.sources.workspace import checkpoint

ATTRITION_RATE = "try_divide(attrited, total)"
_ATTRITION_PERCENT = percent_to_one_decimal("attrited", "total")
_COUNTS = {"total": f"count({TARGET})", "attrited": f"count_if({HAS_LEFT})"}


def segment_counts(employees: DataFrame, *dimensions: str) -> DataFrame:
    """Return ``total`` and ``attrited`` for each combination of dimension values."""
    non_null_rows = employees.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in dimensions)
    )
    return non_null_rows.groupBy(*dimensions).agg(*to_aliased_columns(_COUNTS))


def headline_figures(
    employees: DataFrame, medians: Mapping[str, str], means: Sequence[str]
) -> DataFrame:
    """Return one row of workforce KPIs, with exact ``medians`` (alias to column) and ``means``."""
    column_stats = describe(
        value_counts(employees, list(medians.values())), ["column_name"]
    )
    median_exprs = {
        name: f"max(IF(column_name = {literal(column)}, median, NULL))"
        for name, column in medians.items()
    }
    attrition_count = f"count_if({HAS_LEFT})"
    kpis = {
        "total_employees": "count(*)",
        "attrition_count": attrition_count,
        "retained_count": f"count(*) - {attrition_count}",
        "attrition_rate": f"try_divide({attrition_count}, count(*))",
        "retention_rate": f"1 - try_divide({attrition_count}, count(*))",
        "overtime_share": "try_divide(count_if(overtime = 'Yes'), count(*))",
    }
    mean_exprs = {f"avg_{column}": f"avg({column})" for column in means}
    return (
        employees.agg(*to_aliased_columns({**kpis, **mean_exprs}))
        .withColumn(
            "medians", column_stats.selectExpr(struct_of(median_exprs)).scalar()
        )
        .selectExpr(*kpis, "medians.*", *mean_exprs)
    )


def segment_summary(employees: DataFrame, dimension: str) -> DataFrame:
    """Return headcount, attrition and workforce share per segment, ranked by attrition count."""
    order = [desc("attrited"), col(dimension)]
    ranked = with_row_number(
        segment_counts(employees, dimension), [], order, "display_order", ["total"]
    )
    return ranked.selectExpr(
        dimension,
        "total",
        "attrited",
        "total - attrited AS retained",
        f"{ATTRITION_RATE} AS attrition_rate",
        "try_divide(total, total_total) AS headcount_share",
        "display_order",
    )


def segment_retention(employees: DataFrame, dimension: str) -> DataFrame:
    """Return headcount and retention rate per segment, ranked by descending headcount."""
    order = [desc("total"), col(dimension)]
    retention_pct = percent_to_one_decimal("total - attrited", "total")
    return with_row_number(
        segment_counts(employees, dimension), [], order, "display_order"
    ).selectExpr(
        dimension,
        "total",
        "attrited",
        "try_divide(total - attrited, total) AS retention_rate",
        f"concat(CAST({retention_pct} AS DECIMAL(4, 1)), '%') AS retention_text",
        "display_order",
    )


def headcounts(employees: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return overall, attrited and retained row counts for each value of each dimension."""
    return class_counts(employees, dimensions).selectExpr(
        "column_name", "STRING(value) AS column_value", "n_rows", "n_yes", "n_no"
    )


def ranked_rates(employees: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the attrition rate of each dimension value, ranked within its dimension."""
    rates = (
        class_counts(employees, dimensions)
        .selectExpr(
            "column_name",
            "STRING(value) AS column_value",
            "n_labelled AS total",
            "n_yes AS attrited",
        )
        .withColumn("attrition_rate", expr(ATTRITION_RATE))
        .withColumn("attrition_pct", expr(_ATTRITION_PERCENT))
    )
    order = [desc_nulls_last("attrition_rate"), col("column_value")]
    return with_row_number(rates, ["column_name"], order, "rate_rank")


def pairwise_rates(employees: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the attrition percentage for each value combination of each pair of dimensions.

    Pre-aggregates by all dimensions so that only the aggregated rows are exploded into pairs.
    """
    counts = employees.groupBy(*dimensions).agg(*to_aliased_columns(_COUNTS))
    pairs = (
        {"x": str(x), "y": str(y)} for x, y in combinations(range(len(dimensions)), 2)
    )
    names = array_of(map(literal, dimensions))
    values = array_of(f"STRING({name})" for name in dimensions)
    return (
        counts.selectExpr(f"{values} AS cell", *_COUNTS)
        .selectExpr("*", inline_records(pairs))
        .selectExpr("x", "y", "cell[x] AS x_value", "cell[y] AS y_value", *_COUNTS)
        .filter("x_value IS NOT NULL AND y_value IS NOT NULL")
        .groupBy("x", "y", "x_value", "y_value")
        .agg(*to_aliased_columns({name: f"sum({name})" for name in _COUNTS}))
        .selectExpr(
            f"{names}[x] AS x_column",
            f"{names}[y] AS y_column",
            "x_value",
            "y_value",
            *_COUNTS,
            f"{_ATTRITION_PERCENT} AS rate_pct",
        )
    )


def rate_matrix(employees: DataFrame, row_dim: str, column_dim: str) -> DataFrame:
    """Build an attrition heat map with ``headings`` and ``rates_pct`` per ``row_dim`` value.

    Every row lists all distinct ``column_dim`` values, so they must fit in the query plan.
    """
    counts = checkpoint(segment_counts(employees, row_dim, column_dim))
    distinct_values = collect_parameters(
        counts.select(column_dim).distinct(), f"values of {column_dim}"
    )
    values = array_of(literal(value) for (value,) in sorted(distinct_values))
    headings = f"CAST({values} AS array<{dict(counts.dtypes)[column_dim]}>)"
    rates = (
        f"map_from_entries(collect_list(struct({column_dim}, {_ATTRITION_PERCENT})))"
    )
    return (
        counts.groupBy(row_dim)
        .agg(*to_aliased_columns({"headings": headings, "rates": rates}))
        .selectExpr(
            row_dim,
            "headings",
            "transform(headings, heading -> rates[heading]) AS rates_pct",
        )
    )


def risk_tier_distribution(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return tier share and predicted vs. observed attrition per segment and ``risk_label``."""
    aggregates = {
        "n_employees": "count(*)",
        "mean_probability": "avg(attrition_probability)",
    }
    segment_size = F.sum("n_employees").over(
        Window.partitionBy(*dimensions)
    )  # one row per tier
    return (
        scored.groupBy(*dimensions, "risk_label")
        .agg(*to_aliased_columns({**aggregates, **_COUNTS}))
        .select(
            *dimensions,
            "risk_label",
            "n_employees",
            (col("n_employees") / segment_size).alias("tier_share"),
            "mean_probability",
            expr(ATTRITION_RATE).alias("observed_rate"),
        )
    )
