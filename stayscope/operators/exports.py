"""Validate CSV exports from other HR systems and parse their records into typed columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, translate

from stayscope.functions.csv_text import parse_csv_fields
from stayscope.functions.features import HAS_LABEL, HAS_LEFT, HAS_STAYED
from stayscope.functions.sql import case_when, to_aliased_columns, once
from stayscope.operators.extracts import (
    HAS_BAD_NUMBER,
    with_header_layouts,
    with_typed_fields,
)
from stayscope.operators.joins import join_skewed
from stayscope.schema import EMPLOYEE_COLUMNS

_N_COLUMNS = len(EMPLOYEE_COLUMNS)

# Record-level checks in evaluation order: name -> (failure condition, error message).
_RECORD_CHECKS = {
    "shape": (f"NOT size(fields) <=> {_N_COLUMNS}", f"do not have {_N_COLUMNS} fields"),
    "nulls": ("array_contains(fields, '')", "have an empty field"),
    "target": (f"NOT {HAS_LABEL}", "have a label other than Yes and No"),
    "numbers": (HAS_BAD_NUMBER, "have a number that is no 64-bit integer"),
}


def parse_export_headers(records: DataFrame) -> DataFrame:
    """Parse each export's header, if any, into ``header_place`` and its layout, ignoring case."""
    first_records = records.groupBy("export_id", "ends_in_quotes").agg(
        F.min(struct("place", "record")).alias("header")
    )
    lowercase_header = translate("header.record", ascii_uppercase, ascii_lowercase)
    headers = first_records.withColumns(
        {"header_place": col("header.place"), "header_line": lowercase_header}
    )
    return with_header_layouts(headers.drop("header")).drop("header_line")


def parse_records(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse data records into employee columns, with the first failed check in ``fault``."""
    valid_layouts = layouts.filter("positions IS NOT NULL").select(
        "export_id", "header_place", "positions"
    )
    data_records = join_skewed(records, valid_layouts, "export_id").filter(
        "place <> header_place"
    )
    fields_df = data_records.withColumn("fields", parse_csv_fields(col("record")))
    failed_check = case_when(
        (condition, f"'{check}'") for check, (condition, _) in _RECORD_CHECKS.items()
    )
    validated_df = with_typed_fields(fields_df).selectExpr(
        "*", f"{once(failed_check)} AS fault"
    )
    return validated_df.select("export_id", "fault", *EMPLOYEE_COLUMNS)


def validate_exports(
    exports: DataFrame,
    layouts: DataFrame,
    parsed_df: DataFrame,
    expected_rows: int | None,
) -> DataFrame:
    """Return each export's ``n_rows``, first ``failed_check`` (if any) and error ``detail``."""
    aggregates = {
        "n_rows": "count(*)",
        "n_yes": f"count_if({HAS_LEFT})",
        "n_no": f"count_if({HAS_STAYED})",
        **{f"n_{check}": f"count_if(fault = '{check}')" for check in _RECORD_CHECKS},
    }

    def build_record_rule(check: str) -> tuple[str, str, str]:
        return (
            f"n_{check} > 0",
            check,
            f"n_{check} || ' records {_RECORD_CHECKS[check][1]}'",
        )

    expected = "NULL" if expected_rows is None else int(expected_rows)
    rules = [
        ("n_columns IS NULL", "columns", "'there is no header'"),
        ("missing_columns <> ''", "columns", "'missing columns: ' || missing_columns"),
        (
            f"n_columns <> {_N_COLUMNS}",
            "shape",
            "'the header has ' || n_columns || ' fields'",
        ),
        ("ends_in_quotes", "shape", "'a quote stays open'"),
        build_record_rule("shape"),
        (
            f"n_rows <> {expected}",
            "shape",
            f"n_rows || ' records, expected {expected}'",
        ),
        build_record_rule("nulls"),
        build_record_rule("target"),
        (
            "n_yes = 0 OR n_no = 0",
            "target",
            "n_yes || ' leavers and ' || n_no || ' stayers'",
        ),
        build_record_rule("numbers"),
    ]
    return (
        exports.join(layouts, "export_id", "left")
        .join(
            parsed_df.groupBy("export_id").agg(*to_aliased_columns(aggregates)),
            "export_id",
            "left",
        )
        .fillna(0, list(aggregates))
        .selectExpr(
            "export_id",
            "n_rows",
            f"{case_when((condition, repr(name)) for condition, name, _ in rules)} AS failed_check",
            f"{case_when((condition, detail) for condition, _, detail in rules)} AS detail",
        )
    )
