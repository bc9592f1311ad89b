"""Test that approximate jobs stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from stayscope.plans import evaluation, profiling
from stayscope.plans.evaluation_sql import BEST_THRESHOLDS_SQL, VALID_SCORES
from stayscope.schema import EMPLOYEE_COLUMNS, NUMERIC_COLUMNS
from tests.helpers import collect_by_key, run_sql
from tests.sample_data import read_rows

SEGMENT_COLUMNS = ("department", "job_role", "job_level")


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quartiles(row, values, rank_error):
    values = np.array(values)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert row[name] in values
        assert (values < row[name]).sum() <= (p + rank_error) * len(values) + 1
        assert (values <= row[name]).sum() >= (p - rank_error) * len(values) - 1
    assert row["q1"] <= row["median"] <= row["q3"]


def test_approx_column_profile_within_tolerance(spark, data_dir):
    profile = collect_by_key(
        profiling.approx_column_profile(spark, data_dir), "column_name"
    )
    employees = read_rows(data_dir, "employees")
    assert set(profile) == set(EMPLOYEE_COLUMNS)
    for name, row in profile.items():
        values = [
            employee[name] for employee in employees if employee[name] is not None
        ]
        assert row["n_values"] == len(values)
        assert row["approx_distinct"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )
        if name in NUMERIC_COLUMNS and values:
            assert_quartiles(row, values, 0.01)
        else:
            assert row["q1"] is row["median"] is row["q3"] is None


def test_approx_income_quartiles_within_tolerance(spark, data_dir):
    incomes = defaultdict(list)
    for row in read_rows(data_dir, "employees"):
        segment = tuple(row[name] for name in SEGMENT_COLUMNS)
        if None not in (*segment, row["monthly_income"]):
            incomes[segment].append(row["monthly_income"])
    result = collect_by_key(
        profiling.approx_income_quartiles(spark, data_dir), *SEGMENT_COLUMNS
    )
    assert {key: row["n"] for key, row in result.items()} == {
        k: len(v) for k, v in incomes.items()
    }
    for segment, row in result.items():
        assert_quartiles(row, incomes[segment], 0.005)


def exact_results(data_dir):
    rows = run_sql(data_dir, BEST_THRESHOLDS_SQL)
    return {row["config_id"]: row for row in rows if row["metric"] == "f1"}


@pytest.mark.parametrize("tolerance", [0.005, 0.0001])
def test_approx_auc_within_tolerance(spark, data_dir, tolerance):
    estimates_df = evaluation.approx_ranking_metrics(
        spark, data_dir, tolerance=tolerance
    )
    estimates = collect_by_key(estimates_df, "config_id")
    exact = exact_results(data_dir)
    assert set(estimates) == set(exact)
    for key, row in estimates.items():
        assert row["n_positives"] == exact[key]["tp"] + exact[key]["fn"]
        assert row["n_rows"] == row["n_positives"] + exact[key]["fp"] + exact[key]["tn"]
        for metric in ("roc_auc", "pr_auc"):
            assert row[metric] == pytest.approx(exact[key][metric], abs=tolerance)


def test_approx_best_threshold_f1_within_tolerance(spark, data_dir):
    estimates = collect_by_key(
        evaluation.approx_best_threshold(spark, data_dir), "config_id"
    )
    exact = exact_results(data_dir)
    assert set(estimates) == set(exact)
    predictions_sql = (
        f"SELECT config_id, list([y_true, y_prob]) AS pairs FROM ({VALID_SCORES})"
    )
    for group in run_sql(data_dir, f"{predictions_sql} WHERE stage = 'cv' GROUP BY 1"):
        row, (labels, scores) = (
            estimates[group["config_id"]],
            np.array(group["pairs"]).T,
        )
        flagged_labels = labels[scores >= row["threshold"]]
        assert (row["tp"], row["fp"]) == (
            flagged_labels.sum(),
            len(flagged_labels) - flagged_labels.sum(),
        )
        assert (row["n_rows"], row["n_positives"]) == (len(labels), labels.sum())
        assert row["f1"] == pytest.approx(
            2 * row["tp"] / (len(flagged_labels) + labels.sum())
        )
        assert row["f1"] >= exact[group["config_id"]]["f1"] - 0.005
