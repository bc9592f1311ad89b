"""Parse and validate CSV extracts from sites, at line level and file level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col

from stayscope.functions.csv_text import parse_csv_fields
from stayscope.functions.features import HAS_LABEL, HAS_LEFT, HAS_STAYED
from stayscope.functions.sql import (
    array_of,
    case_when,
    literal,
    to_aliased_columns,
    once,
)
from stayscope.operators.joins import fits_broadcast, latest_per_key
from stayscope.schema import EMPLOYEE_COLUMNS, EMPLOYEE_TYPES, ID, TARGET
from stayscope.sources.tables import spread

# Sort key for an employee's records. Export time takes precedence, regardless of arrival order.
RECORD_VERSION = "struct(exported_at, file_id, line_no)"
RECORD_VERSION_TYPE = "struct<exported_at: timestamp, file_id: bigint, line_no: bigint>"

# Destination table for a parsed line or request.
OUTCOME = "IF(status = 'ok', 'accepted', 'quarantined')"

_NUMBER_COLUMNS = [name for name, dtype in EMPLOYEE_TYPES.items() if dtype == "bigint"]
HAS_BAD_NUMBER = " OR ".join(
    ["NOT only_digits", *(f"{name} IS NULL" for name in _NUMBER_COLUMNS)]
)

_MANIFEST_ROW_BYTES = 256
_LINES_PER_BLOCK = 50_000


def with_header_layouts(files: DataFrame) -> DataFrame:
    """Add ``n_columns``, ``missing_columns`` and ``positions`` to the manifest.

    ``positions`` holds each employee column's index in the file; it is null if one is missing.
    """
    header = col("header_line")
    required = array_of(map(literal, EMPLOYEE_COLUMNS))
    positions = f"transform({required}, name -> INT(array_position(names, name)) - 1)"
    return (
        files.withColumn(
            "names", coalesce(parse_csv_fields(header), F.split(header, ","), array())
        )
        .selectExpr(
            "*", f"array_join(array_except({required}, names), ',') AS missing_columns"
        )
        .selectExpr(
            *files.columns,
            "size(names) AS n_columns",
            "missing_columns",
            f"IF(missing_columns = '', {positions}, NULL) AS positions",
        )
    )


def join_manifest(lines: DataFrame, manifest: DataFrame, how: str) -> DataFrame:
    """Join ``lines`` to ``manifest`` on ``file_id``.

    The manifest is broadcast if its measured size allows. Otherwise the join key also includes a
    block of line numbers, so one very large file is spread across tasks instead of causing skew.
    """
    string_columns = [name for name, dtype in manifest.dtypes if dtype == "string"]
    row_bytes = f"{_MANIFEST_ROW_BYTES} + octet_length(concat_ws('', {array_of(string_columns)}))"
    n_bytes = manifest.selectExpr(
        f"sum({row_bytes if string_columns else _MANIFEST_ROW_BYTES})"
    ).first()[0]
    if fits_broadcast(manifest, n_bytes or 0):
        return lines.join(broadcast(manifest), "file_id", how)
    lines_with_block = lines.selectExpr(
        "*", f"line_no div {_LINES_PER_BLOCK} AS _block"
    )
    block_manifest = (
        lines_with_block.select("file_id", "_block")
        .distinct()
        .join(manifest, "file_id")
    )
    return lines_with_block.join(block_manifest, ["file_id", "_block"], how).drop(
        "_block"
    )


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines, following the usual CSV convention."""
    return lines.filter("line_text <> ''")


def _split_lines(
    lines: DataFrame,
    files: DataFrame,
    carry: Sequence[str] = (),
    only_listed: bool = False,
) -> DataFrame:
    manifest = with_header_layouts(files).select(
        "file_id", "n_columns", "positions", *carry
    )
    records = filter_record_lines(spread(lines, "file_id", "line_no"))
    joined_df = join_manifest(records, manifest, "inner" if only_listed else "left")
    return joined_df.withColumn("fields", parse_csv_fields(col("line_text")))


def with_typed_fields(split: DataFrame) -> DataFrame:
    """Extract typed employee columns and their raw ``texts`` from ``fields`` by ``positions``.

    Evaluate ``HAS_BAD_NUMBER`` on the result to detect invalid numeric values.
    """
    raw_df = split.selectExpr(
        "*", "transform(positions, position -> get(fields, position)) AS texts"
    ).selectExpr(
        "*", *(f"get(texts, {i}) AS {name}" for i, name in enumerate(EMPLOYEE_COLUMNS))
    )
    # A cast alone would accept surrounding whitespace and a plus sign.
    only_digits = rf"concat({', '.join(_NUMBER_COLUMNS)}) RLIKE r'\A[-0-9]*+\z'"
    return raw_df.selectExpr(
        *(name for name in raw_df.columns if name not in _NUMBER_COLUMNS),
        f"{only_digits} AS only_digits",
        *(f"try_cast({name} AS bigint) AS {name}" for name in _NUMBER_COLUMNS),
    )


def parse_lines(
    lines: DataFrame,
    files: DataFrame,
    carry: Sequence[str] = (),
    only_listed: bool = False,
) -> DataFrame:
    """Parse each non-empty line, adding its ``status`` and the manifest columns in ``carry``.

    Lines with status 'ok' have the typed employee columns; the others keep their ``line_text``.
    With ``only_listed``, lines whose file is not in ``files`` are skipped instead of rejected.
    """
    metadata_columns = ["file_id", "line_no", *carry]
    typed_df = with_typed_fields(_split_lines(lines, files, carry, only_listed))
    status = case_when(
        [
            ("texts IS NULL", "'missing_columns'"),
            ("NOT size(fields) <=> n_columns", "'bad_shape'"),
            ("array_contains(texts, '')", "'missing_value'"),
            (HAS_BAD_NUMBER, "'bad_number'"),
            (f"NOT {HAS_LABEL}", "'bad_target'"),
        ],
        otherwise="'ok'",
    )
    # Prevent predicate pushdown on status, which would re-parse the line for every field.
    return typed_df.selectExpr("*", f"{once(status)} AS status").selectExpr(
        *metadata_columns,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in EMPLOYEE_COLUMNS),
        "IF(status = 'ok', NULL, line_text) AS line_text",
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the location, status and raw text of lines rejected by ``parse_lines``."""
    return parsed_df.filter("status <> 'ok'").select(
        "file_id", "line_no", "status", "line_text"
    )


def get_latest_records(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each employee's latest accepted record: ID, ``record_version`` and ``columns``."""
    accepted_df = parsed_df.filter("status = 'ok'")
    versioned_df = accepted_df.selectExpr(
        ID, f"{RECORD_VERSION} AS record_version", *columns
    )
    return latest_per_key(versioned_df, ID, "record_version")


def filter_newer_records(records: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Keep records whose employee has no version in ``stored_df``, or an older one."""
    stored_versions = stored_df.filter("record_version IS NOT NULL").selectExpr(
        ID, "record_version AS held"
    )
    joined_df = records.join(stored_versions, ID, "left")
    return joined_df.filter("held IS NULL OR record_version > held").drop("held")


def validate_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Report the first failed check (columns, shape, nulls, target) for each manifest row."""
    n_expected_columns = len(EMPLOYEE_COLUMNS)
    target = f"get(fields, get(positions, {EMPLOYEE_COLUMNS.index(TARGET)}))"
    aggregates = {
        "n_rows": "count(*)",
        "n_full_width": f"count_if(size(fields) = {n_expected_columns})",
        "n_with_gaps": "count_if(array_contains(fields, ''))",
        "n_yes": f"count_if({HAS_LEFT})",
        "n_no": f"count_if({HAS_STAYED})",
    }
    file_counts = (
        _split_lines(lines, files)
        .selectExpr("file_id", "fields", f"{target} AS {TARGET}")
        .groupBy("file_id")
        .agg(*to_aliased_columns(aggregates))
    )
    failed_check = case_when(
        [
            ("missing_columns <> ''", "'columns'"),
            (f"n_columns <> {n_expected_columns} OR n_full_width < n_rows", "'shape'"),
            ("n_rows <> expected_rows", "'shape'"),
            ("n_with_gaps > 0", "'nulls'"),
            ("n_yes = 0 OR n_no = 0 OR n_yes + n_no < n_rows", "'target'"),
        ]
    )
    return (
        with_header_layouts(files)
        .join(file_counts, "file_id", "left")
        .fillna(0, list(aggregates))
        .selectExpr(
            "file_id",
            "n_rows",
            "n_columns",
            "missing_columns",
            f"{failed_check} AS failed_check",
        )
        .selectExpr("*", "failed_check IS NULL AS passed")
    )
