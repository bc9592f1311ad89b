"""Ingestion jobs that validate, load and merge the employee records delivered by each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import ValidationError
from stayscope.functions.sql import case_when
from stayscope.operators import csv_records, exports, extracts, validation
from stayscope.operators.deliveries import merge_deliveries
from stayscope.schema import EMPLOYEE_COLUMNS, EMPLOYEE_TYPES, ID, to_ddl
from stayscope.sources import files
from stayscope.sources.artifacts import read_csv, write_csv, write_table
from stayscope.sources.partitioned import RangePartitionedTable
from stayscope.sources.tables import (
    read_employees,
    read_extracts,
    read_table,
    read_unchecked,
    table_path,
)
from stayscope.sources.workspace import checkpoint, resolve_output_dir, scratch

EXPECTED_SHAPE = (10_000, len(EMPLOYEE_COLUMNS))

_RECORD_TYPES = {name: dtype for name, dtype in EMPLOYEE_TYPES.items() if name != ID}
# Each record is stored with its lineage: the source line and the snapshot row it replaced.
_STORED_EMPLOYEE_TYPES = {
    **EMPLOYEE_TYPES,
    "record_version": extracts.RECORD_VERSION_TYPE,
    "snapshot_record": f"struct<{to_ddl(_RECORD_TYPES)}>",
}


def validate_employee_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    expected_shape: tuple[int, int] = EXPECTED_SHAPE,
    strict: bool = False,
) -> DataFrame:
    """Validate the employee table's columns, shape, nulls and labels, and report each result.

    Writes row counts for labels other than 'Yes' and 'No' to ``unexpected_labels``.
    If ``strict`` is set, raises on the first failed check instead of reporting it.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "validate_employees")
    raw_df = read_unchecked(spark, data_dir, "employees")
    checks = validation.check_employees(
        raw_df, expected_shape, f"{job_dir}/unexpected_labels"
    )
    if strict:
        validation.raise_on_failure(checks)
    return validation.build_check_report(spark, checks)


def import_employee_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_path: str | None = None,
    expected_rows: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate CSV exports from an external HR system and store them as typed tables.

    Each export is accepted or rejected as a whole. Header names may be in any order and case, and
    any line endings are supported. The checks are columns, shape, nulls, target and numbers;
    ``verdicts`` records each export's first failed check and the error details. If ``strict`` is
    set, a rejected export fails the job before any records are written.

    By default, exports are read from the blocks in ``employee_exports`` and valid ones are written
    to ``exports/export_id=<id>``. If ``csv_path`` is set, only that file is imported. It is written
    as the ``employees`` table so the output can be used as a data directory. Returns the stored
    records, plus one row per rejected export with its ``failed_check``.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "imported")
    if csv_path is None:
        blocks_df = read_table(spark, data_dir, "employee_exports")
        chunk_size = csv_records.BLOCKS_PER_CHUNK
    else:
        blocks_df = csv_records.read_file_blocks(spark, csv_path, export_id=1)
        chunk_size = csv_records.LINES_PER_CHUNK
    with scratch(spark) as materialize:
        records_df = csv_records.split_records(blocks_df, materialize, chunk_size)
        headers_df = materialize(exports.parse_export_headers(records_df))
        parsed_df = materialize(exports.parse_records(records_df, headers_df))
        export_ids_df = (
            spark.range(1, 2) if csv_path else blocks_df.select("export_id").distinct()
        )
        validation_df = exports.validate_exports(
            export_ids_df.toDF("export_id"), headers_df, parsed_df, expected_rows
        )
        rejected_df = write_table(validation_df, f"{job_dir}/verdicts").filter(
            "failed_check IS NOT NULL"
        )
        failure = rejected_df.orderBy("export_id").first()
        if strict and failure:
            raise ValidationError(
                f"Export {failure.export_id} failed check '{failure.failed_check}': {failure.detail}"
            )
        valid_df = parsed_df.join(rejected_df, "export_id", "anti").select(
            "export_id", *EMPLOYEE_COLUMNS
        )
        if csv_path is None or failure:
            stored_df = write_table(
                valid_df, f"{job_dir}/exports", partition_by=["export_id"]
            )
        else:
            stored_df = write_table(
                valid_df.drop("export_id"), table_path(job_dir, "employees")
            )
            stored_df = stored_df.selectExpr("1L AS export_id", "*")
    failures_df = rejected_df.select("export_id", "failed_check")
    return failures_df.unionByName(stored_df, allowMissingColumns=True)


def employee_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the employee table to ``employees_csv`` and read it back without data loss."""
    path = f"{resolve_output_dir(spark, data_dir, output_dir, 'employee_csv')}/employees_csv"
    write_csv(read_employees(spark, data_dir), path)
    return read_csv(spark, path, to_ddl(EMPLOYEE_TYPES))


def load_employee_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each CSV extract line into a typed employee record or a rejection status.

    Writes typed records to ``lines/outcome=accepted`` and rejected lines, with raw text and status,
    to ``lines/outcome=quarantined`` in a single pass. A rerun overwrites both partitions.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "load_extracts")
    lines_df, manifest_df = read_extracts(spark, data_dir)
    parsed_df = extracts.parse_lines(lines_df, manifest_df).selectExpr(
        "*", f"{extracts.OUTCOME} AS outcome"
    )
    stored_df = write_table(parsed_df, f"{job_dir}/lines", partition_by=["outcome"])
    return stored_df.drop("line_text", "outcome")


def validate_extract_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate each extract file, accepting or rejecting it as a whole.

    Writes validation results to ``verdicts`` and the valid files' lines, with their header, to
    ``records``. If ``strict`` is set, any rejected file fails the job before records are written.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "validate_extracts")
    lines_df, manifest_df = read_extracts(spark, data_dir)
    validation_df = write_table(
        extracts.validate_files(lines_df, manifest_df), f"{job_dir}/verdicts"
    )
    if strict and (
        failure := validation_df.filter("NOT passed").orderBy("file_id").first()
    ):
        raise ValidationError(
            f"File {failure.file_id} failed check '{failure.failed_check}'"
        )
    valid_files_df = manifest_df.join(validation_df.filter("passed"), "file_id", "semi")
    headers_df = checkpoint(valid_files_df.select("file_id", "header_line"))
    records_df = extracts.join_manifest(
        extracts.filter_record_lines(lines_df), headers_df, "inner"
    )
    write_table(records_df, f"{job_dir}/records")
    return validation_df


def upsert_employee_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert extracts into the stored table, keeping the latest record for each employee.

    The first run creates ``employees`` from the snapshot. A run with new files parses only those
    and commits a new version, so files may arrive out of order, across runs, or more than once.
    Rejected lines are appended to ``quarantine``. ``change`` compares a record with the snapshot.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "employee_snapshot")
    table = RangePartitionedTable(spark, f"{job_dir}/employees", _STORED_EMPLOYEE_TYPES)
    lineage_cols = (name for name in table.types if name not in EMPLOYEE_TYPES)
    null_exprs = (
        f"CAST(NULL AS {table.types[name]}) AS {name}" for name in lineage_cols
    )
    table.create(read_employees(spark, data_dir).selectExpr("*", *null_exprs))

    def prepare_updates(parsed_df: DataFrame) -> DataFrame:
        _add_to_quarantine(
            extracts.get_rejected_lines(parsed_df), f"{job_dir}/quarantine"
        )
        return extracts.get_latest_records(parsed_df, list(_RECORD_TYPES))

    is_snapshot_row = f"stored.{ID} IS NOT NULL AND stored.record_version IS NULL"
    stored_record = f"struct({', '.join(f'stored.{name}' for name in _RECORD_TYPES)})"
    merge_exprs = {
        **{name: f"update.{name}" for name in (*_RECORD_TYPES, "record_version")},
        "snapshot_record": f"IF({is_snapshot_row}, {stored_record}, stored.snapshot_record)",
    }
    merge_deliveries(
        table, *read_extracts(spark, data_dir), prepare_updates, merge_exprs
    )
    change_expr = case_when(
        [
            ("record_version IS NULL", "'unchanged'"),
            ("snapshot_record IS NULL", "'inserted'"),
            (f"snapshot_record = struct({', '.join(_RECORD_TYPES)})", "'unchanged'"),
        ],
        otherwise="'updated'",
    )
    return table.read_latest().selectExpr(
        *EMPLOYEE_COLUMNS,
        "record_version.file_id AS source_file_id",
        f"{change_expr} AS change",
    )


def _add_to_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Append only lines that are not already quarantined, so reruns are idempotent."""
    spark = rejected_df.sparkSession
    if files.exists(spark, path):
        existing_df = spark.read.schema(rejected_df.schema).parquet(path)
        rejected_df = rejected_df.join(existing_df, ["file_id", "line_no"], "anti")
    rejected_df.write.mode("append").parquet(path)
