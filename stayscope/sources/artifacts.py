"""Readers and writers for job outputs.

Writers create missing directories and overwrite existing output. Readers take an explicit schema
and fail on records that do not match it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscope.sources import files
from stayscope.threads import parallel_map

# Comma-delimited, with embedded quotes doubled and whitespace preserved. An explicit line
# separator preserves carriage returns inside values.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back, avoiding recomputation."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.selectExpr(*rows.columns) if partition_by else stored_df


def write_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``folder/<name>``."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    return dict(
        zip(builders, parallel_map(spark, build_and_write, builders), strict=True)
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str, what: str
) -> DataFrame:
    files.require_path(spark, path, what)
    return spark.read.schema(schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with a header. A null is an empty field; an empty string is ``""``."""
    rows.write.mode("overwrite").options(**_CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. The header must match the schema's column names and order."""
    files.require_path(spark, path, "CSV data")
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST")
        # Spark always reads an empty field as null, and the default nullValue does the same
        # to "". A sentinel that never occurs in the data preserves empty strings.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields."""
    rows.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    files.require_path(spark, path, "JSON data")
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_text(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write the single non-partition column as plain text."""
    rows.write.mode("overwrite").partitionBy(*partition_by).text(path)
