"""Tests for feature, split and training matrix invariants that a single result cannot verify."""

import math

import pytest

from stayscope.errors import ConfigurationError
from stayscope.operators.splits import split_stratified
from stayscope.plans import preparation
from stayscope.plans.preparation_sql import STRATIFIED_FOLDS_SQL, STRATIFIED_SPLIT_SQL
from stayscope.schema import EMPLOYEE_COLUMNS
from stayscope.settings import PARAMETER_ROWS
from stayscope.sources.tables import read_employees
from tests.helpers import assert_same_rows, collect_by_key, records, run_sql
from tests.sample_data import (
    append_file,
    make_employee,
    make_edge_case_employees,
    read_rows,
    write_tables,
)


def test_build_feature_table_preserves_source_columns_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    preparation.build_feature_table(spark, odd_dir, first_run_dir)
    preparation.build_feature_table(spark, first_run_dir, second_run_dir)
    feature_rows = read_rows(first_run_dir, "employees")
    assert len(feature_rows[0]) == 31
    assert_same_rows(read_rows(second_run_dir, "employees"), feature_rows)
    projected_rows = [
        {name: row[name] for name in EMPLOYEE_COLUMNS} for row in feature_rows
    ]
    assert_same_rows(projected_rows, read_rows(odd_dir, "employees"))


def test_folds_are_independent_of_row_order_and_file_layout(spark, odd_dir, tmp_path):
    rows = make_edge_case_employees()[::-1]
    for part in range(3):
        append_file(tmp_path, "employees", rows[part::3])
    folds_df = preparation.stratified_folds(spark, str(tmp_path))
    assert_same_rows(records(folds_df), run_sql(odd_dir, STRATIFIED_FOLDS_SQL))


@pytest.mark.parametrize("collectable_rows", [1, 20_000])
def test_stratified_split_is_independent_of_collect_limit(
    spark, large_dir, set_limit, collectable_rows
):
    set_limit(PARAMETER_ROWS, collectable_rows)
    split_df = preparation.stratified_split(spark, large_dir)
    assert_same_rows(records(split_df), run_sql(large_dir, STRATIFIED_SPLIT_SQL))


@pytest.mark.parametrize(("share", "n_test"), [(0.0, 0), (0.2, 1), (0.5, 4), (1.0, 7)])
def test_stratified_split_handles_small_classes_and_custom_fractions(
    spark, tmp_path, share, n_test
):
    rows = [make_employee(i, attrition="No") for i in range(7)] + [
        make_employee(9, attrition="Yes")
    ]
    split = split_stratified(
        read_employees(spark, write_tables(tmp_path, employees=rows)), share
    )
    assert split.test.filter("label = 0").count() == split.test_sizes[0] == n_test
    assert split.test.filter("label = 1").count() == (share >= 0.5)


def test_stratified_split_reports_excluded_rows(spark, odd_dir, out):
    n_usable = preparation.stratified_split(spark, odd_dir, out).count()
    report = records(spark.read.parquet(f"{out}/unusable_rows"))
    assert n_usable + sum(row["n_rows"] for row in report) == len(
        make_edge_case_employees()
    )
    assert {row["unexpected_attrition"] for row in report} == {None, "", "yes"}


def test_stable_split_holds_out_about_20_percent_and_is_unaffected_by_deletes(
    spark, medium_dir, tmp_path
):
    full_split = collect_by_key(
        preparation.stable_split(spark, medium_dir), "employee_id"
    )
    ordered = [full_split[key] for key in sorted(full_split)]
    for segment in (
        ordered,
        ordered[: len(ordered) // 2],
        ordered[len(ordered) // 2 :],
    ):
        for label in (0, 1):
            splits = [row["split"] for row in segment if row["label"] == label]
            assert abs(splits.count("test") - len(splits) / 5) <= 1 + 2 * math.sqrt(
                len(splits)
            )

    subset_dir = write_tables(
        tmp_path, employees=read_rows(medium_dir, "employees")[::-3]
    )
    subset_rows = records(preparation.stable_split(spark, subset_dir))
    assert subset_rows and all(
        row == full_split[row["employee_id"]] for row in subset_rows
    )


def test_unknown_treatment_is_rejected(spark, odd_dir):
    with pytest.raises(ConfigurationError, match="Unknown treatment 'drop'"):
        preparation.anomaly_treatments(spark, odd_dir, treatments=["drop"])


def test_held_out_row_does_not_leak_into_other_rows(spark, odd_dir, tmp_path, out):
    before = collect_by_key(
        preparation.prepare_training_data(spark, odd_dir), "employee_id"
    )
    changed_id = next(key for key, row in before.items() if row["split"] == "test")
    overrides = {"age": 500, "department": "Seen only in test"}
    rows = [
        row | overrides if row["employee_id"] == changed_id else row
        for row in make_edge_case_employees()
    ]
    data_dir = write_tables(tmp_path / "data", employees=rows)
    after = collect_by_key(
        preparation.prepare_training_data(spark, data_dir, out), "employee_id"
    )
    assert [key for key in before if before[key] != after[key]] == [changed_id]

    feature_names_df = spark.read.parquet(f"{out}/feature_names").orderBy("term_no")
    encoded = dict(
        zip(
            (row["feature"] for row in records(feature_names_df)),
            after[changed_id]["features"],
        )
    )
    assert (
        len(encoded) == len(after[changed_id]["features"]) == feature_names_df.count()
    )
    assert not any(
        value for name, value in encoded.items() if name.startswith("department_")
    )
    quarantined = collect_by_key(spark.read.parquet(f"{out}/quarantine"), "employee_id")
    assert set(quarantined) == {row["employee_id"] for row in rows} - set(after)
    assert all(row["reason"] for row in quarantined.values())
    assert changed_id in collect_by_key(
        spark.read.parquet(f"{out}/matrices/split=test"), "employee_id"
    )
