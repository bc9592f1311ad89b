"""Exact quartiles, box plots and histograms, computed from frequency tables.

Spark's built-in ``percentile`` holds all of a group's distinct values in one aggregation buffer.
This module derives quantiles from cumulative value counts instead, avoiding that memory limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from stayscope.functions.features import HAS_LABEL, HAS_LEFT, HAS_STAYED
from stayscope.functions.sql import (
    case_when,
    literal,
    to_aliased_columns,
    inline_records,
)
from stayscope.operators.frequencies import (
    class_counts,
    fill_missing_column_stats,
    value_counts,
)
from stayscope.operators.ordering import running_totals
from stayscope.schema import TARGET
from stayscope.sources.tables import create_small_df
from stayscope.sources.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# A KLL sketch of this size has a rank error below 0.1%.
_SKETCH_SIZE = 4096

_CLASSES = {"yes": HAS_LEFT, "no": HAS_STAYED}


def _interpolated_quantile(fraction: float) -> str:
    position = f"({fraction}D * (total_n_rows - 1))"
    rows_before = "running_n_rows - n_rows"
    lower = f"DOUBLE(max(IF({rows_before} <= floor({position}), value, NULL)))"
    upper = f"DOUBLE(max(IF({rows_before} <= ceil({position}), value, NULL)))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def describe(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n, mean, sample std, min, max and exact quartiles per group of a frequency table."""
    weighted_df = counts.selectExpr(
        *keys, "value", "n_rows", "DOUBLE(value) * n_rows AS mass"
    )
    cumulative_df = running_totals(
        weighted_df, keys, [col("value")], ["n_rows", "mass"]
    )
    sum_of_squares = "sum(n_rows * power(value - total_mass / total_n_rows, 2))"
    statistics = {
        "n": "sum(n_rows)",
        "mean": "sum(mass) / sum(n_rows)",
        "std": f"sqrt(try_divide(IF(count(*) > 1, {sum_of_squares}, 0D), sum(n_rows) - 1))",
        "min_value": "min(value)",
        **{
            name: _interpolated_quantile(fraction)
            for name, fraction in QUARTILES.items()
        },
        "max_value": "max(value)",
    }
    return cumulative_df.groupBy(*keys).agg(*to_aliased_columns(statistics))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``describe`` on several numeric columns, cast to double, in a single scan."""
    doubles_df = df.selectExpr(*(f"DOUBLE({name}) AS {name}" for name in columns))
    stats_df = describe(value_counts(doubles_df, columns), ["column_name"])
    return fill_missing_column_stats(stats_df, columns, zero=["n"])


def box_statistics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group of a frequency table.

    ``counts`` is read twice.
    """
    fence_offset = f"{IQR_MULTIPLIER}D * (q3 - q1)"
    within_fences = f"value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"
    whiskers = {
        "whisker_low": f"min(IF({within_fences}, value, NULL))",
        "whisker_high": f"max(IF({within_fences}, value, NULL))",
        "n_outliers": f"sum(IF({within_fences}, 0, n_rows))",
    }
    quartiles_df = describe(counts, keys).select(*keys, "n", *QUARTILES)
    return (
        counts.join(quartiles_df, list(keys))
        .groupBy(*quartiles_df.columns)
        .agg(*to_aliased_columns(whiskers))
    )


def counts_by_class(employees: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the frequency table of each measure by attrition class."""
    return value_counts(employees.filter(HAS_LABEL), measures, by=[TARGET])


def compare_classes(
    counts: DataFrame, measures: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    """Summarize the output of ``counts_by_class``, pivoted to one column per attrition class.

    The result has one row per measure and statistic. ``statistics`` maps display names to output
    columns of ``describe``.
    """
    stats_df = describe(counts, ["column_name", TARGET])
    measures_df = create_small_df(
        counts.sparkSession, zip(measures), "column_name string"
    )
    records = (
        {"statistic": literal(name), "value": column}
        for name, column in statistics.items()
    )
    pivot_exprs = {
        f"value_{label}": f"max(IF({condition}, value, NULL))"
        for label, condition in _CLASSES.items()
    }
    return (
        stats_df.unionByName(
            measures_df, allowMissingColumns=True
        )  # Keep measures with no values
        .selectExpr("column_name", TARGET, inline_records(records))
        .groupBy("column_name", "statistic")
        .agg(*to_aliased_columns(pivot_exprs))
    )


def class_means(employees: DataFrame, scales: Sequence[str]) -> DataFrame:
    """Return one row per ``scale_name`` with its count and mean for each attrition class."""
    records = (
        {
            "scale_name": literal(scale),
            **{
                f"{prefix}_{label}": f"{function}(IF({condition}, {scale}, NULL))"
                for prefix, function in (("n", "count"), ("mean", "avg"))
                for label, condition in _CLASSES.items()
            },
        }
        for scale in scales
    )
    return employees.selectExpr(inline_records(records))


def class_histograms(employees: DataFrame, bin_counts: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of integer columns by attrition class, including empty bins.

    A value on a bin edge falls in the upper bin, and a column's maximum falls in the last bin.
    """
    counts = checkpoint(class_counts(employees.filter(HAS_LABEL), list(bin_counts)))
    n_bins = case_when(
        (f"column_name = {literal(c)}", str(k)) for c, k in bin_counts.items()
    )
    ranges_df = counts.groupBy("column_name").agg(
        *to_aliased_columns({"lo": "min(value)", "hi": "max(value)", "k": n_bins})
    )
    # Use integer arithmetic to bin edge values exactly, and DECIMAL to avoid overflow.
    low = "CAST(lo AS DECIMAL(20))"
    bin_no = f"IF(value = hi, k, INT((value - {low}) * k div (hi - {low})) + 1)"
    binned_df = counts.join(
        broadcast(ranges_df), "column_name"
    ).selectExpr(  # One range per column
        *ranges_df.columns, f"{bin_no} AS bin_no", "n_yes", "n_no"
    )
    empty_bins_df = ranges_df.selectExpr(
        "*", "explode(sequence(1, k)) AS bin_no", "0L AS n_yes", "0L AS n_no"
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*ranges_df.columns, "bin_no")
        .agg(*to_aliased_columns({"n_yes": "sum(n_yes)", "n_no": "sum(n_no)"}))
        .selectExpr(
            "column_name",
            "bin_no",
            "lo + (bin_no - 1) * (DOUBLE(hi) - lo) / k AS bin_low",
            "lo + bin_no * (DOUBLE(hi) - lo) / k AS bin_high",
            "n_yes",
            "n_no",
        )
    )


def approx_quartile_aggregates(measure: str) -> dict[str, str]:
    """Return aggregate expressions for the approximate quartiles of a bigint column.

    Each quartile is a value present in the column. The expressions share one mergeable sketch of
    bounded size, so raw values are not shuffled.
    """
    sketch = f"kll_sketch_agg_bigint({measure}, {_SKETCH_SIZE})"
    return {
        name: f"IF(count({measure}) > 0, kll_sketch_get_quantile_bigint({sketch}, {rank}D), NULL)"
        for name, rank in QUARTILES.items()
    }


def approximate_quartiles(
    df: DataFrame, measure: str, keys: Sequence[str]
) -> DataFrame:
    """Compute the exact count and approximate quartiles of a measure per group, excluding nulls."""
    non_null_df = df.dropna(subset=[measure, *keys])
    return non_null_df.groupBy(*keys).agg(
        *to_aliased_columns({"n": "count(*)", **approx_quartile_aggregates(measure)})
    )
