"""Helpers for comparing Spark results with DuckDB results and with each other."""

import importlib.util
import math
from pathlib import Path

import duckdb
import pandas as pd

from stayscope.jobs import JOBS
from stayscope.schema import TABLE_TYPES


def get_job_sql(name):
    """Return a job's SQL from its sibling `_sql` module, or None if it has none."""
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), f"{name.upper()}_SQL", None)


def run_sql(data_dir, sql):
    """Run a DuckDB query against a data directory and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_TYPES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def read_csv_folder(path):
    """Read a directory's CSV files in filename order, as an external consumer would."""
    part_files = sorted(Path(path).glob("*.csv"))
    return pd.concat(pdf for pdf in map(pd.read_csv, part_files) if len(pdf))


def stop(*_):
    """Simulate a failure when patched in for the commit step of a write."""
    raise OSError("stopped before the commit")


def _values_match(actual, expected):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert equal rows and column order, ignoring row order. Floats must match to nine digits."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    approx_columns = {
        name
        for row in expected
        for name, v in row.items()
        if isinstance(v, float | list)
    }
    exact_columns = [name for name in expected[0] if name not in approx_columns]

    def sort_key(row):
        return [repr(row[name]) for name in exact_columns], row.get("threshold") or 0

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"
