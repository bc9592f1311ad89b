"""Build the compact frequency tables from which most descriptive statistics are derived.

Counts are partially aggregated before the shuffle, so even a heavily skewed value produces only
one row per task. Any number of columns can be counted in a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from stayscope.functions.features import HAS_LEFT, HAS_STAYED
from stayscope.functions.sql import (
    array_of,
    quote_identifier,
    literal,
    to_aliased_columns,
)
from stayscope.schema import TARGET
from stayscope.sources.tables import create_small_df

# Counted per value alongside the row total: rows with a non-null label, leavers and stayers.
_CLASS_CONDITIONS = {
    "n_labelled": f"{TARGET} IS NOT NULL",
    "n_yes": HAS_LEFT,
    "n_no": HAS_STAYED,
}


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``value`` and aggregate per ``column_name`` and ``by``.

    If the columns have different types, they are all cast to string.
    """
    dtypes = dict(df.dtypes)
    template = "{}" if len({dtypes[name] for name in columns}) == 1 else "STRING({})"
    values = array_of(template.format(quote_identifier(name)) for name in columns)
    names = array_of(map(literal, columns))
    return (
        df.selectExpr("*", f"posexplode({values}) AS (position, value)")
        .groupBy("position", *by)
        .agg(*to_aliased_columns(aggregates))
        .selectExpr(f"{names}[position] AS column_name", *by, *aggregates)
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n_rows`` per ``column_name``, non-null ``value`` and ``by``."""
    counts = aggregate_columns(df, columns, {"n_rows": "count(*)"}, ["value", *by])
    return counts.filter("value IS NOT NULL")


def class_counts(employees: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with additional counts per attrition class."""
    flagged_df = employees.select(*columns, *to_aliased_columns(_CLASS_CONDITIONS))
    aggregates = {
        "n_rows": "count(*)",
        **{name: f"count_if({name})" for name in _CLASS_CONDITIONS},
    }
    return aggregate_columns(flagged_df, columns, aggregates, ["value"]).filter(
        "value IS NOT NULL"
    )


def measure_counts(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Return a measure's frequency table per segment, excluding null measures and segments."""
    non_null_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (measure, *by))
    )
    return non_null_df.groupBy(*by, col(measure).alias("value")).agg(
        *to_aliased_columns({"n_rows": "count(*)"})
    )


def fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Return a row for each of ``columns``, even if empty, filling null ``zero`` counts with 0.

    ``stats_df`` has at most one row per ``column_name``, which bounds the broadcast size.
    """
    columns_df = create_small_df(
        stats_df.sparkSession, zip(columns), "column_name string"
    )
    return columns_df.join(broadcast(stats_df), "column_name", "left").fillna(
        0, list(zero)
    )
