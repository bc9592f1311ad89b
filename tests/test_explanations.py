"""Tests for explanations with no exact SQL equivalent and for explanation job artifacts."""

from inspect import signature
from pathlib import Path

import numpy as np
import pytest

from stayscope.errors import ConfigurationError, MissingInputError
from stayscope.jobs import JOBS
from stayscope.models import explainer, linear
from stayscope.plans import explanations, preparation
from stayscope.plans.explanations_sql import (
    EXPLAIN_PROFILE_REQUESTS_SQL,
    LINEAR_ATTRIBUTIONS_SQL,
    LOCAL_TOP_ATTRIBUTIONS_SQL,
    SCORE_AND_EXPLAIN_WORKFORCE_SQL,
)
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    read_csv_folder,
    records,
    run_sql,
    get_job_sql,
)
from tests.sample_data import make_edge_case_employees, read_rows


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_reports_include_score_base_value_and_top_terms(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reports = collect_by_key(
        explanations.explanation_reports(spark, data_dir), "employee_id"
    )
    expected_rows = run_sql(data_dir, LINEAR_ATTRIBUTIONS_SQL)
    assert set(reports) == {row["employee_id"] for row in expected_rows}
    for row in expected_rows:
        report = reports[row["employee_id"]]["report"]
        heading, score_line, base_line = report.split("\n")[:3]
        assert heading == f"Employee: {row['employee_id']}"
        assert (
            score_line
            == f"Predicted attrition probability: {1 / (1 + np.exp(-row['log_odds'])):.1%}"
        )
        assert base_line.endswith(f" {row['base_value']:.4f}")
        assert all(
            phrase in report for phrase in ("signal", "certain to leave", "causation")
        )
    for term in run_sql(data_dir, LOCAL_TOP_ATTRIBUTIONS_SQL):
        line = reports[term["employee_id"]]["report"].split("\n")[
            3 + term["feature_rank"]
        ]
        assert (
            line.split()
            == "{feature} {attribution:.4f} {direction}".format(**term).split()
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_sampled_importance_is_deterministic_and_approximates_full_importance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sampled = collect_by_key(
        explanations.sampled_attribution_importance(spark, data_dir), "feature"
    )
    rerun_rows = records(explanations.sampled_attribution_importance(spark, data_dir))
    assert_same_rows(rerun_rows, list(sampled.values()))

    train_ids = set(
        collect_by_key(preparation.stratified_folds(spark, data_dir), "employee_id")
    )
    all_rows = run_sql(data_dir, LINEAR_ATTRIBUTIONS_SQL)
    abs_attributions = np.abs(
        [row["attributions"] for row in all_rows if row["employee_id"] in train_ids]
    )
    features = [term.feature for term in linear.load_terms(spark, data_dir)]
    for feature, column in zip(features, abs_attributions.T, strict=True):
        assert sampled[feature]["n_sample"] == min(1000, len(train_ids))
        assert (
            abs(sampled[feature]["mean_abs_attribution"] - column.mean())
            <= 0.2 * column.std()
        )
    ranked = sorted(
        features, key=lambda feature: -sampled[feature]["mean_abs_attribution"]
    )
    assert [sampled[f]["importance_rank"] for f in ranked] == list(
        range(1, len(features) + 1)
    )


def test_attributions_are_additive(spark, odd_dir):
    (check,) = records(explanations.attribution_additivity(spark, odd_dir))
    assert check["n_rows"] == len(run_sql(odd_dir, LINEAR_ATTRIBUTIONS_SQL))
    assert check["largest_gap"] < 1e-12


def test_scoring_with_saved_explainer_quarantines_unscorable_rows(
    spark, odd_dir, tmp_path, out
):
    explainer_path = f"{tmp_path}/saved/explainer"
    with pytest.raises(MissingInputError, match="Saved explainer not found"):
        explanations.score_and_explain_workforce(
            spark, odd_dir, out, explainer_path=explainer_path
        )
    explanations.fit_linear_explainer(spark, odd_dir, f"{tmp_path}/saved")
    explanations.score_and_explain_workforce(spark, odd_dir, out)
    scores = records(
        explanations.score_and_explain_workforce(
            spark, odd_dir, out, explainer_path=explainer_path
        )
    )
    assert_same_rows(scores, run_sql(odd_dir, SCORE_AND_EXPLAIN_WORKFORCE_SQL))

    quarantined = records(spark.read.parquet(f"{out}/quarantine"))
    assert len(scores) + len(quarantined) == len(make_edge_case_employees())
    assert {"missing age", "zero divisor from job_level"} <= {
        row["reason"] for row in quarantined
    }


@pytest.mark.parametrize(
    "job",
    [
        explanations.score_and_explain_workforce,
        explanations.generate_explanation_artifacts,
        explanations.local_top_attributions,
    ],
)
def test_missing_model_raises_missing_input_error(spark, odd_dir, job):
    with pytest.raises(MissingInputError, match="'retired'"):
        job(spark, odd_dir, model_tag="retired")


def test_explanation_artifacts_are_written_in_rank_order(spark, odd_dir, out):
    samples = records(explanations.generate_explanation_artifacts(spark, odd_dir, out))
    assert_same_rows(
        read_csv_folder(f"{out}/local_explanations").to_dict("records"), samples
    )
    ranks = list(range(1, len(linear.load_terms(spark, odd_dir)) + 1))
    assert list(read_csv_folder(f"{out}/coefficient_importance").abs_rank) == ranks
    assert (
        list(read_csv_folder(f"{out}/attribution_importance").importance_rank) == ranks
    )
    assert (
        sorted(collect_by_key(spark.read.parquet(f"{out}/explainer"), "term_no"))
        == ranks
    )


def test_importance_reports_are_written_as_text(spark, odd_dir, out):
    result_df = explanations.importance_reports(spark, odd_dir, out)
    lines = collect_by_key(result_df, "model_tag", "method", "importance_rank")
    (part_file,) = Path(out, "reports/model_tag=live/method=coefficient").glob("*.txt")
    _, *body, note = part_file.read_text().splitlines()
    assert body == [
        lines["live", "coefficient", rank]["report_line"] for rank in range(1, 16)
    ]
    assert "causation" in note


def test_rejected_requests_preserve_payload(spark, odd_dir, out):
    results = collect_by_key(
        explanations.explain_profile_requests(spark, odd_dir, out), "request_id"
    )
    quarantined = collect_by_key(
        spark.read.parquet(f"{out}/requests/outcome=quarantined"), "request_id"
    )
    assert {key: row["payload"] for key, row in quarantined.items()} == {
        row["request_id"]: row["payload"]
        for row in read_rows(odd_dir, "profile_requests")
        if results[row["request_id"]]["status"] != "ok"
    }
    assert spark.read.parquet(f"{out}/top_coefficients").count() == 3 * 15


@pytest.mark.parametrize(
    ("job", "top_n", "threshold"),
    [
        (explanations.profile_request_reports, 10, None),
        (explanations.screening_reports, 5, 0.35),
    ],
)
def test_request_reports_use_job_specific_top_n_and_threshold(
    spark, odd_dir, out, job, top_n, threshold
):
    reports = collect_by_key(job(spark, odd_dir, out), "request_id")
    requests = run_sql(odd_dir, EXPLAIN_PROFILE_REQUESTS_SQL)
    quarantined = collect_by_key(
        spark.read.parquet(f"{out}/reports/outcome=quarantined"), "request_id"
    )
    assert set(quarantined) == {
        row["request_id"] for row in requests if row["status"] != "ok"
    }
    assert len(reports) + len(quarantined) == len(requests)
    for row in (row for row in requests if row["status"] == "ok"):
        actual = reports[row["request_id"]]
        probability = row["attrition_probability"]
        assert actual["top_features"] == row["top_features"][:top_n]
        is_high_risk = probability >= (threshold or row["threshold"])
        assert (actual["risk_label"] == "High Risk") == is_high_risk
        (
            employee_line,
            score_line,
            base_line,
            heading,
            *term_lines,
            signal_note,
            causation_note,
        ) = actual["report"].split("\n")
        assert employee_line == "Employee: [unspecified]" and base_line.endswith(
            f" {row['base_value']:.4f}"
        )
        assert score_line == f"Predicted attrition probability: {probability:.1%}"
        assert (
            heading.startswith(f"Top {top_n} contributing features")
            and len(term_lines) == top_n
        )
        assert "certain to leave" in signal_note and "causation" in causation_note
        for line, feature, attribution in zip(
            term_lines, row["top_features"], row["top_attributions"]
        ):
            expected = f"{feature} {attribution + 0:.4f}".split()
            assert line.split()[: len(expected)] == expected


def test_request_reports_reject_zero_top_n(spark, odd_dir):
    with pytest.raises(ConfigurationError):
        explanations.profile_request_reports(spark, odd_dir, top_n=0)


def test_all_attribution_jobs_accept_saved_explainer(spark, odd_dir, out, monkeypatch):
    explanations.fit_linear_explainer(spark, odd_dir, out)
    monkeypatch.delattr(explainer, "fit_explainers")
    job_names = [
        name
        for name, job in JOBS.items()
        if "explainer_path" in signature(job).parameters
    ]
    assert len(job_names) == 11
    for name in job_names:
        rows = records(JOBS[name](spark, odd_dir, explainer_path=f"{out}/explainer"))
        assert rows
        if get_job_sql(name):
            assert_same_rows(rows, run_sql(odd_dir, get_job_sql(name)))
