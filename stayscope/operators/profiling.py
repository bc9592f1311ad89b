"""Column profiling and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from stayscope.functions.features import IS_TENURE_INVALID, LABEL
from stayscope.functions.sql import (
    case_when,
    literal,
    to_aliased_columns,
    inline_records,
)
from stayscope.operators.distributions import QUARTILES, approx_quartile_aggregates
from stayscope.operators.frequencies import (
    aggregate_columns,
    fill_missing_column_stats,
    value_counts,
)
from stayscope.operators.ordering import with_row_number, window_totals
from stayscope.schema import ID, TARGET
from stayscope.sources.workspace import checkpoint

# Percentage of a column's rows that its common values must cover; the rest is treated as noise.
COMMON_VALUE_PERCENT = 99
MAX_BINARY_VALUES = 2
MAX_ORDINAL_VALUES = 5

# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4%.
_HLL_REGISTER_BITS = 16

# Spark skips codegen for aggregates with over 100 buffer fields; each column needs about 22.
_COLUMNS_PER_AGGREGATE = 4


def _column_type_sql(rows: DataFrame) -> str:
    """Build a SQL expression that maps ``column_name`` to its data type in ``rows``."""
    return case_when(
        (f"column_name = {literal(c)}", literal(dtype)) for c, dtype in rows.dtypes
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's type, null count, exact distinct count and whether it is a key."""
    counts = aggregate_columns(rows, rows.columns, {"n": "count(*)"}, by=["value"])
    aggregates = {
        "n_rows": "sum(n)",
        "n_missing": "sum(IF(value IS NULL, n, 0))",
        "n_distinct": "count(value)",
    }
    column_stats = counts.groupBy("column_name").agg(*to_aliased_columns(aggregates))
    return fill_missing_column_stats(
        column_stats, rows.columns, zero=list(aggregates)
    ).selectExpr(
        "column_name",
        f"{_column_type_sql(rows)} AS data_type",
        "n_rows",
        "n_missing",
        "try_divide(100 * n_missing, n_rows) AS missing_pct",
        "n_distinct",
        "n_distinct = n_rows AS is_key",
    )


def numeric_summary(employees: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's min, max, mean, sample std and Pearson correlation with the 0/1 label.

    ``n_paired`` counts the rows used for the correlation: those with a value and a valid label.
    """

    def build_record(name: str) -> dict[str, str]:
        # corr() raises on a constant column, so compute it from covariance and standard deviations.
        value = f"IF(label IS NULL, NULL, {name})"
        label = f"IF({name} IS NULL, NULL, label)"
        both_vary = f"min({value}) < max({value}) AND min({label}) < max({label})"
        stddev_product = f"stddev_pop({value}) * stddev_pop({label})"
        correlation = f"try_divide(covar_pop({name}, label), {stddev_product})"
        return {
            "column_name": literal(name),
            "min_value": f"min({name})",
            "max_value": f"max({name})",
            "mean": f"avg({name})",
            "std": f"stddev_samp({name})",
            "n_paired": f"count({value})",
            "target_corr": f"IF({both_vary}, {correlation}, NULL)",
        }

    labelled = employees.selectExpr("*", f"{LABEL} AS label")
    batch_exprs = (
        inline_records(map(build_record, batch))
        for batch in batched(columns, _COLUMNS_PER_AGGREGATE)
    )
    return reduce(DataFrame.union, map(labelled.selectExpr, batch_exprs))


def column_profile(employees: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Left-join ``profile_columns`` with the ``numeric_summary`` of the ``numeric`` columns."""
    summary = numeric_summary(employees, numeric).drop("n_paired")
    return profile_columns(employees).join(summary, "column_name", "left")


def rank_correlations(
    employees: DataFrame, columns: Sequence[str], leakage_suspects: Sequence[str]
) -> DataFrame:
    """Rank columns by absolute correlation with attrition and flag ``leakage_suspects``."""
    rank_window = Window.orderBy(F.abs("r").desc_nulls_last(), "column_name")
    return (
        numeric_summary(employees, columns)
        .selectExpr("column_name", "n_paired AS n", "target_corr AS r")
        .withColumn("abs_rank", row_number().over(rank_window))  # one row per column
        .withColumn("leakage_suspect", col("column_name").isin(*leakage_suspects))
    )


def approx_profile(rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Estimate distinct counts and quartiles in a single scan that shuffles only sketches."""

    def build_record(name: str) -> dict[str, str]:
        # Hash values first, because the sketch would skip empty strings.
        hashed = f"IF({name} IS NULL, NULL, xxhash64({name}))"
        sketch = f"hll_sketch_agg({hashed}, {_HLL_REGISTER_BITS})"
        return {
            "column_name": literal(name),
            "n_values": f"count({name})",
            "approx_distinct": f"hll_sketch_estimate({sketch})",
            **(
                approx_quartile_aggregates(name)
                if name in numeric
                else dict.fromkeys(QUARTILES, "NULL")
            ),
        }

    return rows.selectExpr(inline_records(map(build_record, rows.columns)))


def class_shares(employees: DataFrame) -> DataFrame:
    """Return each attrition class's count, share of all rows and majority-to-class ratio."""
    counts = checkpoint(
        employees.groupBy(TARGET).agg(*to_aliased_columns({"n_rows": "count(*)"}))
    )
    is_labelled = f"{TARGET} IS NOT NULL"
    total, majority_count = counts.selectExpr(
        "sum(n_rows)", f"max(IF({is_labelled}, n_rows, 0))"
    ).first()
    return counts.filter(is_labelled).selectExpr(
        TARGET,
        "n_rows",
        f"n_rows / {literal(total)} AS share",
        f"{literal(majority_count)} / n_rows AS imbalance_ratio",
    )


def category_shares(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count, share and frequency rank within its column."""
    counts = value_counts(rows, columns)
    order = [desc("n_rows"), col("value")]
    return with_row_number(
        counts, ["column_name"], order, "value_rank", ["n_rows"]
    ).selectExpr(
        "column_name",
        "value AS column_value",
        "n_rows",
        "n_rows / total_n_rows AS share",
        "value_rank",
    )


def duplicate_groups(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per group of duplicate records, comparing all columns except ``key``."""
    aggregates = {
        f"first_{key}": f"min({key})",
        f"last_{key}": f"max({key})",
        "n_rows": "count(*)",
    }
    return (
        rows.groupBy(*(name for name in rows.columns if name != key))
        .agg(*to_aliased_columns(aggregates))
        .filter("n_rows > 1")
        .selectExpr(*aggregates, "n_rows - 1 AS n_surplus")
    )


def tenure_violations(employees: DataFrame, n_examples: int = 4) -> DataFrame:
    """Count rows where role tenure exceeds company tenure, listing the lowest ids as examples."""
    company_col = "years_at_company"
    role_col = "years_in_current_role"
    examples = (
        employees.filter(IS_TENURE_INVALID)
        .orderBy(ID)
        .limit(n_examples)
        .selectExpr(
            f"sort_array(collect_list(struct({ID}, {company_col}, {role_col})))"
        )
    )
    aggregates = {
        "n_rows": "count(*)",
        "n_unknown": f"count_if({company_col} IS NULL OR {role_col} IS NULL)",
        "n_violations": f"count_if({IS_TENURE_INVALID})",
        "violation_pct": f"try_divide(100 * count_if({IS_TENURE_INVALID}), count(*))",
    }
    return (
        employees.agg(*to_aliased_columns(aggregates))
        .withColumn("examples", examples.scalar())
        .selectExpr(
            *aggregates,
            f"examples.{ID} AS sample_ids",
            f"examples.{company_col} AS sample_company_years",
            f"examples.{role_col} AS sample_role_years",
        )
    )


def range_violations(
    rows: DataFrame, ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Count each column's below-range, above-range and negative values."""
    records = (
        {
            "column_name": literal(name),
            "low": literal(low),
            "high": literal(high),
            "n_values": f"count({name})",
            "n_below": f"count_if({name} < {literal(low)})",
            "n_above": f"count_if({name} > {literal(high)})",
            "n_negative": f"count_if({name} < 0)",
        }
        for name, (low, high) in ranges.items()
    )
    return rows.selectExpr(inline_records(records)).selectExpr(
        "*", "n_below + n_above = 0 AS passed"
    )


def recommend_encodings(employees: DataFrame) -> DataFrame:
    """Recommend a feature encoding for each column from its type and number of common values."""
    # Group values by frequency. A column of n rows has fewer than sqrt(2n) distinct
    # frequencies, which bounds the window partition size even for a column of unique ids.
    by_frequency = (
        value_counts(employees, employees.columns)
        .groupBy("column_name", "n_rows")
        .agg(*to_aliased_columns({"n_values": "count(*)", "covered": "sum(n_rows)"}))
    )
    cumulative = window_totals(
        by_frequency, ["column_name"], [desc("n_rows")], ["covered"]
    )
    required_rows = f"({COMMON_VALUE_PERCENT} * total_covered + 99) div 100"
    remaining_rows = f"greatest({required_rows} - (running_covered - covered), 0)"
    n_common_values = f"least(n_values, ({remaining_rows} + n_rows - 1) div n_rows)"
    common_counts = cumulative.groupBy("column_name").agg(
        *to_aliased_columns({"n_common": f"sum({n_common_values})"})
    )
    is_string = f"{_column_type_sql(employees)} = 'string'"
    encoding = case_when(
        [
            (f"column_name = {literal(ID)}", "'drop'"),
            (f"column_name = {literal(TARGET)}", "'target'"),
            (f"{is_string} AND n_common <= {MAX_BINARY_VALUES}", "'binary'"),
            (is_string, "'one_hot'"),
            (f"n_common <= {MAX_ORDINAL_VALUES}", "'ordinal'"),
        ],
        otherwise="'scale'",
    )
    column_stats = fill_missing_column_stats(
        common_counts, employees.columns, zero=["n_common"]
    )
    return column_stats.selectExpr("*", f"{encoding} AS advice")
