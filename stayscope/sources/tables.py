"""Read input tables and transfer small parameter tables between the driver and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.errors import SchemaError, TooLargeError
from stayscope.schema import TABLE_TYPES
from stayscope.settings import PARAMETER_ROWS
from stayscope.sources import files

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
# Maps each declared type to the source types that may be implicitly cast to it.
_CASTABLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": {"float"},
    "timestamp": {"timestamp_ntz"},
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_unchecked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, f"Input table '{name}'")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising ``SchemaError`` if incompatible."""
    return conform_to_schema(
        read_unchecked(spark, data_dir, name), TABLE_TYPES[name], name
    )


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the raw extract lines and their file manifest."""
    lines_df = read_table(spark, data_dir, "extract_lines")
    return lines_df, read_table(spark, data_dir, "extract_files")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few splits across all cores before expensive per-row work.

    A large table already has enough splits and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > n_cores
        else df.repartition(n_cores, *keys)
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``SchemaError`` listing any of ``columns`` that are missing."""
    existing_columns = set(df.columns)
    missing = [name for name in columns if name not in existing_columns]
    if missing:
        raise SchemaError(f"{description} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, types: Mapping[str, str], name: str) -> DataFrame:
    """Select the declared columns in order and cast them to their declared types."""
    require_columns(df, types, f"Table '{name}'")
    if df.dtypes == list(types.items()):
        return df
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_types[column]}, not {declared}"
        for column, declared in types.items()
        if actual_types[column] != declared
        and actual_types[column] not in _CASTABLE_TYPES.get(declared, ())
    ]
    if mismatches:
        raise SchemaError(
            f"Table '{name}' has columns of the wrong type: {'; '.join(mismatches)}"
        )
    casts = (
        f"CAST({column} AS {declared}) AS {column}"
        for column, declared in types.items()
    )
    return df.selectExpr(*casts)


def collect_parameters(df: DataFrame, description: str) -> list[Row]:
    """Collect a parameter table for inlining into a plan, enforcing ``PARAMETER_ROWS``."""
    limit = PARAMETER_ROWS.of(df.sparkSession)
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(
            f"More than {limit} {description}; raise {PARAMETER_ROWS.key} to allow it"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
