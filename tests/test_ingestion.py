"""Loading, validating and merging employee records."""

import csv
import re
from pathlib import Path

import pytest

from stayscope.errors import MissingInputError, SchemaError, ValidationError
from stayscope.operators import extracts
from stayscope.plans import ingestion
from stayscope.plans.ingestion_sql import UPSERT_EMPLOYEE_SNAPSHOT_SQL
from stayscope.schema import EMPLOYEE_COLUMNS, EMPLOYEE_TYPES
from stayscope.settings import RANGE_ROWS
from stayscope.sources import files
from stayscope.streaming.extracts import stream_department_attrition
from tests import sample_data
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    records,
    run_sql,
    get_job_sql,
    stop,
)
from tests.sample_data import make_employee, read_rows, write_tables


def reference_parse_line(header, text):
    """A line's status and values, by way of Python's own CSV reader."""
    names = next(csv.reader([header])) if header else []
    if not set(EMPLOYEE_COLUMNS) <= set(names):
        return "missing_columns", None
    # A quote that stays open swallows the line after it.
    fields, *after = csv.reader([text, "next"])
    if not after or len(fields) != len(names):
        return "bad_shape", None
    values = {name: fields[names.index(name)] for name in EMPLOYEE_COLUMNS}
    if "" in values.values():
        return "missing_value", None
    for name in (name for name, kind in EMPLOYEE_TYPES.items() if kind == "bigint"):
        if (
            not re.fullmatch("-?[0-9]+", values[name])
            or not -(2**63) <= int(values[name]) < 2**63
        ):
            return "bad_number", None
        values[name] = int(values[name])
    return (
        ("ok", values) if values["attrition"] in ("Yes", "No") else ("bad_target", None)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_lines_parse_as_with_pythons_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    headers = {
        row["file_id"]: row["header_line"]
        for row in read_rows(data_dir, "extract_files")
    }
    expected = []
    for line in read_rows(data_dir, "extract_lines"):
        if text := line.pop("line_text"):
            status, values = reference_parse_line(headers.get(line["file_id"]), text)
            expected.append(
                {
                    **line,
                    "status": status,
                    **(values or dict.fromkeys(EMPLOYEE_COLUMNS)),
                }
            )
    assert len({row["status"] for row in expected}) == 6
    assert_same_rows(
        records(ingestion.load_employee_extracts(spark, data_dir)), expected
    )


def test_loading_twice_stores_each_line_once(spark, odd_dir, out):
    source = Path(odd_dir, "extract_lines.parquet")
    before = source.read_bytes()
    ingestion.load_employee_extracts(spark, odd_dir, out)
    loaded = collect_by_key(
        ingestion.load_employee_extracts(spark, odd_dir, out), "file_id", "line_no"
    )

    raw = collect_by_key(spark.read.parquet(str(source)), "file_id", "line_no")
    accepted = collect_by_key(
        spark.read.parquet(f"{out}/lines/outcome=accepted"), "file_id", "line_no"
    )
    held = collect_by_key(
        spark.read.parquet(f"{out}/lines/outcome=quarantined"), "file_id", "line_no"
    )
    assert set(accepted) == {
        key for key, row in loaded.items() if row["status"] == "ok"
    }
    assert set(held) == set(loaded) - set(accepted)
    assert all(row["line_text"] == raw[key]["line_text"] for key, row in held.items())
    assert source.read_bytes() == before


def test_a_missing_input_is_named(spark, tmp_path):
    with pytest.raises(MissingInputError, match="extract_lines"):
        ingestion.load_employee_extracts(spark, str(tmp_path))


def test_only_passing_files_keep_their_records(spark, odd_dir, out):
    verdicts = collect_by_key(
        ingestion.validate_extract_files(spark, odd_dir, out), "file_id"
    )
    failures = {file_id: row["failed_check"] for file_id, row in verdicts.items()}
    assert [failures[i] for i in (1, 4, 6, 9, 10, 11, 12, 13, 14)] == [
        *(
            None,
            "shape",
            "columns",
            "target",
            "target",
            "shape",
            "nulls",
            "target",
            None,
        )
    ]
    lines = read_rows(odd_dir, "extract_lines")
    expected = [
        row
        for row in lines
        if row["line_text"] and not failures.get(row["file_id"], True)
    ]
    assert_same_rows(
        records(spark.read.parquet(f"{out}/records").drop("header_line")), expected
    )


def test_strict_file_validation_names_file_and_check(spark, odd_dir, out):
    with pytest.raises(ValidationError, match=r"File \d+ failed check '\w+'"):
        ingestion.validate_extract_files(spark, odd_dir, out, strict=True)
    assert not Path(out, "records").exists()


def test_table_validation_reports_every_check(spark, tmp_path):
    rows = [
        make_employee(1, attrition="No", age=None, department=""),
        make_employee(2, attrition="maybe"),
        make_employee(3, attrition=None),
    ]
    data_dir = write_tables(tmp_path, employees=rows)
    report = records(ingestion.validate_employee_table(spark, data_dir))
    assert [
        (r["check_name"], r["n_bad"], r["passed"], r["is_first_failure"])
        for r in report
    ] == [
        ("columns", 0, True, False),
        ("shape", 1, False, True),
        ("nulls", 2, False, False),
        ("target", 3, False, False),
    ]
    assert "'age': 1" in report[2]["detail"] and "maybe" in report[3]["detail"]
    with pytest.raises(ValidationError, match="'nulls' failed"):
        ingestion.validate_employee_table(
            spark, data_dir, expected_shape=(3, 26), strict=True
        )


def test_a_clean_table_passes_strict_validation(spark, tmp_path):
    data_dir = write_tables(tmp_path, employees=[make_employee(i) for i in range(30)])
    report = ingestion.validate_employee_table(
        spark, data_dir, expected_shape=(30, 26), strict=True
    )
    assert all(row["passed"] and not row["is_first_failure"] for row in records(report))


def test_missing_columns_are_reported_by_validation_and_stop_other_jobs(
    spark, small_dir, out
):
    narrow = spark.read.parquet(f"{small_dir}/employees.parquet").drop(
        "age", "attrition"
    )
    narrow.write.parquet(f"{out}/employees.parquet")
    report = collect_by_key(ingestion.validate_employee_table(spark, out), "check_name")
    assert [report[name]["n_bad"] for name in ("columns", "shape")] == [2, 2]
    assert report["target"]["n_bad"] == narrow.count() + 2
    with pytest.raises(SchemaError, match="age, attrition"):
        ingestion.employee_csv_round_trip(spark, out)


def test_every_unexpected_label_is_written_with_its_count(spark, tmp_path, out):
    rows = [make_employee(i, attrition=f"label {i % 50}") for i in range(100)]
    data_dir = write_tables(tmp_path / "data", employees=[*rows, make_employee(100)])
    report = collect_by_key(
        ingestion.validate_employee_table(spark, data_dir, out), "check_name"
    )
    assert f"{out}/unexpected_labels" in report["target"]["detail"]
    listed = dict(spark.read.parquet(f"{out}/unexpected_labels").collect())
    assert listed == {f"label {i}": 2 for i in range(50)}


def write_extract_batches(folder, *groups):
    """A data folder for each group of file ids, with the same snapshot and only those files."""
    tables = sample_data.make_edge_case_tables()
    for number, file_ids in enumerate(groups):
        lines = [line for line in tables["extract_lines"] if line[0] in file_ids]
        yield write_tables(
            folder / f"delivery{number}", **{**tables, "extract_lines": lines}
        )


def test_a_stopped_merge_leaves_a_readable_table_and_can_be_rerun(
    spark, odd_dir, tmp_path, out, monkeypatch
):
    (nothing_new,) = write_extract_batches(tmp_path, set())
    snapshot = records(ingestion.upsert_employee_snapshot(spark, nothing_new, out))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "touch", stop)
        ingestion.upsert_employee_snapshot(spark, odd_dir, out)
    assert_same_rows(
        records(ingestion.upsert_employee_snapshot(spark, nothing_new, out)), snapshot
    )

    merged = ingestion.upsert_employee_snapshot(spark, odd_dir, out)
    assert_same_rows(records(merged), run_sql(odd_dir, UPSERT_EMPLOYEE_SNAPSHOT_SQL))
    rejected = ingestion.load_employee_extracts(spark, odd_dir).filter("status <> 'ok'")
    quarantine = collect_by_key(
        spark.read.parquet(f"{out}/quarantine"), "file_id", "line_no"
    )
    assert set(quarantine) == set(collect_by_key(rejected, "file_id", "line_no"))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingestion.upsert_employee_snapshot, "employees"),
        (stream_department_attrition, "records"),
    ],
)
def test_a_small_delivery_parses_only_its_lines_and_rewrites_only_its_id_range(
    spark, tmp_path, out, set_limit, monkeypatch, job, table
):
    set_limit(RANGE_ROWS, 50)
    tables = sample_data.make_edge_case_tables()
    lines = tables.pop("extract_lines")
    tables["extract_files"].append(sample_data.make_manifest_row(20, day=9))
    data_dir = write_tables(tmp_path / "data", **tables)
    sample_data.append_file(data_dir, "extract_lines", lines)
    job(spark, data_dir, out)
    written = {
        path: path.stat().st_mtime_ns for path in Path(out, table).rglob("*.parquet")
    }

    parse_lines, n_parsed = extracts.parse_lines, []

    def watched(*arguments, **options):
        parsed = parse_lines(*arguments, **options)
        n_parsed.append(parsed.count())
        return parsed

    monkeypatch.setattr(extracts, "parse_lines", watched)
    moved = sample_data.csv_line(make_employee(70, department="Moved", overtime="Yes"))
    sample_data.append_file(data_dir, "extract_lines", [(20, 1, moved)])
    assert_same_rows(
        records(job(spark, data_dir, out)), run_sql(data_dir, get_job_sql(job.__name__))
    )
    assert n_parsed == [1]
    n_ranges = [
        len([*Path(out, table).glob(f"version={no}/rows/part=*")]) for no in (0, 2)
    ]
    assert n_ranges[0] > 5 and n_ranges[1] == 1
    assert {path: path.stat().st_mtime_ns for path in written} == written
