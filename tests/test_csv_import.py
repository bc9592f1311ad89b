"""Test importing external CSV exports against Python's CSV reader. Malformed inputs are synthetic."""

import csv
import io
import random
import re
from itertools import pairwise
from pathlib import Path

import pytest

from stayscope.errors import MissingInputError, ValidationError
from stayscope.functions.csv_text import parse_csv_fields
from stayscope.operators.csv_records import split_records
from stayscope.plans.ingestion import import_employee_csv
from stayscope.schema import EMPLOYEE_COLUMNS, EMPLOYEE_TYPES, TABLE_TYPES, to_ddl
from stayscope.sources.tables import read_employees, create_small_df
from stayscope.sources.workspace import scratch
from tests.helpers import assert_same_rows, collect_by_key, records
from tests.sample_data import HEADER, csv_line, make_employee, read_rows, write_tables

INTEGER_COLUMNS = [name for name, dtype in EMPLOYEE_TYPES.items() if dtype == "bigint"]
YES = make_employee(1, attrition="Yes")
NO = make_employee(2, attrition="No", department='Two\r\n"lines", é')


def read_by_hand(text):
    """Return the parsed records and whether the text ends inside an unclosed quote."""
    parsed, parsed_with_sentinel = (
        [
            record
            for record in csv.reader(io.StringIO(content.removeprefix("\ufeff"), ""))
            if record
        ]
        for content in (text, text + "\nnext")
    )
    return parsed, len(parsed) == len(parsed_with_sentinel)


def reference_import_csv(text):
    parsed, has_unclosed_quote = read_by_hand(text)
    columns = [name.encode().lower().decode() for name in parsed[0]] if parsed else []
    rows = [dict(zip(columns, record)) for record in parsed[1:]]
    if not set(EMPLOYEE_COLUMNS) <= set(columns):
        return "columns", [{}]
    if has_unclosed_quote or any(len(record) != 26 for record in parsed):
        return "shape", [{}]
    if any("" in record for record in parsed):
        return "nulls", [{}]
    if {row["attrition"] for row in rows} != {"Yes", "No"}:
        return "target", [{}]
    integer_fields = (row[name] for row in rows for name in INTEGER_COLUMNS)
    if not all(
        re.fullmatch("-?[0-9]+", n) and -(2**63) <= int(n) < 2**63
        for n in integer_fields
    ):
        return "numbers", [{}]
    return None, [
        row | {name: int(row[name]) for name in INTEGER_COLUMNS} for row in rows
    ]


def expected_rows(data_dir):
    texts, expected = {}, []
    blocks = (tuple(row.values()) for row in read_rows(data_dir, "employee_exports"))
    for export_id, _, text in sorted(blocks):
        texts[export_id] = texts.get(export_id, "") + text
    for export_id, text in texts.items():
        failed_check, rows = reference_import_csv(text)
        base_row = {
            "export_id": export_id,
            "failed_check": failed_check,
            **dict.fromkeys(EMPLOYEE_COLUMNS),
        }
        expected += [base_row | row for row in rows]
    return expected


def split_into_random_blocks(texts, n_split_points):
    """Split texts at random offsets, spacing the block numbers so each block is read separately."""
    rng = random.Random(0)
    for export_id, text in enumerate(texts):
        offsets = sorted(
            [0, len(text), *(rng.randint(0, len(text)) for _ in range(n_split_points))]
        )
        yield from (
            (export_id, 1000 * i, text[start:end])
            for i, (start, end) in enumerate(pairwise(offsets))
        )


def test_parses_random_records_across_block_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('aé,,"""\r\n\n\ufeff', k=rng.randrange(30)))
        for _ in range(600)
    ]
    blocks_df = create_small_df(
        spark,
        split_into_random_blocks(texts, 5),
        to_ddl(TABLE_TYPES["employee_exports"]),
    )
    with scratch(spark) as materialize:
        actual = split_records(blocks_df, materialize).orderBy("place")
        actual = records(actual.withColumn("fields", parse_csv_fields(actual.record)))
    for export_id, text in enumerate(texts):
        export_rows = [row for row in actual if row["export_id"] == export_id]
        has_unclosed_quote = any(row["ends_in_quotes"] for row in export_rows)
        assert (
            [row["fields"] for row in export_rows],
            has_unclosed_quote,
        ) == read_by_hand(text)


def test_importing_sample_exports_is_idempotent(spark, medium_dir, out):
    import_employee_csv(spark, medium_dir, out)
    expected = expected_rows(medium_dir)
    assert_same_rows(records(import_employee_csv(spark, medium_dir, out)), expected)
    valid_partitions = {
        f"export_id={row['export_id']}" for row in expected if not row["failed_check"]
    }
    assert {
        path.name for path in Path(out, "exports").glob("export_id=*")
    } == valid_partitions
    assert (
        dict(spark.read.parquet(f"{out}/exports/{valid_partitions.pop()}").dtypes)
        == EMPLOYEE_TYPES
    )


def test_reports_first_failed_check_per_export(spark, tmp_path, out):
    def make_csv(*rows, header=HEADER):
        return "\r".join([header, *map(csv_line, rows)])

    exports = {
        "\ufeff" + make_csv(YES, NO, YES, header="\n\n" + HEADER.upper()): None,
        make_csv(YES, NO | {"job_role": "?"}).replace("?", '"Night" Desk "B"'): None,
        "": "columns",
        make_csv(
            YES, NO, header=HEADER.replace("work", "wor\N{KELVIN SIGN}")
        ): "columns",
        f'{HEADER[:-9]}"{"x" * 5000}': "columns",
        f'{HEADER[:-9]}"attrition': "shape",
        make_csv(YES, NO, header=HEADER + ",age"): "shape",
        make_csv(YES, NO | {"age": ""}) + ",": "shape",
        make_csv(YES, NO) + '\n"' + make_csv(*[YES] * 50): "shape",
        make_csv(YES, NO | {"gender": "?", "attrition": "no"}).replace(
            "?", '""'
        ): "nulls",
        make_csv(): "target",
        make_csv(NO, NO | {"age": "old"}): "target",
        make_csv(YES, NO | {"age": "+5"}): "numbers",
        make_csv(YES, NO | {"age": 2**63}): "numbers",
    }
    data_dir = write_tables(
        tmp_path / "data", employee_exports=split_into_random_blocks(exports, 9)
    )
    assert_same_rows(
        records(import_employee_csv(spark, data_dir, out)), expected_rows(data_dir)
    )
    validation_results = collect_by_key(
        spark.read.parquet(f"{out}/verdicts"), "export_id"
    )
    assert [validation_results[i]["failed_check"] for i in range(len(exports))] == list(
        exports.values()
    )
    assert validation_results[9]["detail"] == "1 records have an empty field"


def test_imports_multi_split_file_into_data_directory(spark, tmp_path, out, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    path = tmp_path / "export" / "staff.csv"
    columns = EMPLOYEE_COLUMNS[::-1]

    def run_import(**options):
        return import_employee_csv(
            spark, str(path.parent), out, csv_path=str(path), **options
        )

    with pytest.raises(MissingInputError, match="staff.csv"):
        run_import()
    rows = [make_employee(i, department='R&D,\r\n"Labs"\n\n') for i in range(60)]
    lines = [",".join(columns).title(), *(csv_line(row, columns) for row in rows)]
    path.parent.mkdir()
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    with pytest.raises(ValidationError, match="'shape': 60 records, expected 61"):
        run_import(expected_rows=61, strict=True)
    assert not Path(out, "employees.parquet").exists()
    assert (
        run_import(expected_rows=60, strict=True).filter("failed_check IS NULL").count()
        == 60
    )
    assert_same_rows(records(read_employees(spark, out)), rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        records(import_employee_csv(spark, write_tables(tmp_path, employee_exports=[])))
        == []
    )
