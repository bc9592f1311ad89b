"""Tests for model training: parity with an exact Newton solver, holdout metrics and persistence."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stayscope.errors import ConfigurationError, MissingInputError
from stayscope.jobs import JOBS
from stayscope.models import catalogue, linear
from stayscope.models.cross_validation import Folds, fit_on_all
from stayscope.models.fitting import Configuration, FittedModel
from stayscope.models.learners import Boosting, Forest
from stayscope.models.preprocessing import CLAMPED, PRIMARY, SENSITIVITY
from stayscope.operators.splits import split_stratified
from stayscope.plans import explanations, training
from stayscope.settings import PARAMETER_ROWS
from stayscope.sources import files
from stayscope.sources.tables import read_employees
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    read_csv_folder,
    records,
    stop,
)
from tests.sample_data import make_employee, write_tables

TOLERANCE = {"rel": 1e-4, "abs": 1e-6}
METRICS = ("pr_auc", "roc_auc", "f1", "precision", "recall")

# Small ensembles for job integration tests. The slow tests fit the full-size models.
SMALL_FOREST = replace(catalogue.RF, learner=Forest(n_trees=6, grove_trees=3))
SMALL_BOOSTING = replace(catalogue.GB, learner=Boosting(n_trees=3))


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_train_test_rows(data_dir):
    rows = brute_force.load_split_rows(data_dir)
    return rows[rows.split == "train"], rows[rows.split == "test"]


def collect_probabilities(df, column="y_prob"):
    return {key: row[column] for key, row in collect_by_key(df, "employee_id").items()}


def read_json_folder(path):
    parts = Path(path).glob("*.json")
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def test_logistic_models_converge_to_optimum(spark, data_dir):
    fitted = collect_by_key(
        training.fit_logistic_models(spark, data_dir), "model", "term_no"
    )
    train, _ = load_train_test_rows(data_dir)
    matrix = brute_force.encode(train, train, CLAMPED)
    assert len(fitted) == 2 * (matrix.shape[1] + 1)
    for model in ("LR", "LR_balanced"):
        beta, objective = brute_force.fit_logistic(
            matrix, train.label, model == "LR_balanced"
        )
        rows = [fitted[model, term_no] for term_no in range(len(beta))]
        assert [row["coefficient"] for row in rows] == pytest.approx(beta, abs=1e-4)
        assert rows[0]["objective"] == pytest.approx(objective, rel=1e-9)


@pytest.mark.parametrize("wild_value", [10**3, 10**5, 10**9])
def test_logistic_fit_converges_with_extreme_outliers(spark, tmp_path, wild_value):
    rows = [make_employee(i) for i in range(300)]
    rows[:3] = [row | {"job_involvement": wild_value} for row in rows[:3]]
    rows[0]["attrition"], rows[1]["attrition"], rows[2]["attrition"] = "Yes", "No", "No"
    data_dir = write_tables(tmp_path, employees=rows)
    train, _ = load_train_test_rows(data_dir)
    assert set(train[train.job_involvement == wild_value].label) == {0, 1}
    _, expected_objective = brute_force.fit_logistic(
        brute_force.encode(train, train, CLAMPED), train.label, False
    )
    fitted_df = training.fit_logistic_models(spark, data_dir).where("model = 'LR'")
    assert fitted_df.first().objective == pytest.approx(expected_objective, rel=1e-6)


def test_logistic_fit_handles_high_cardinality_categories(spark, tmp_path):
    rows = [make_employee(i, department=f"Unit {i % 600}") for i in range(1500)]
    data_dir = write_tables(tmp_path, employees=rows)
    train, test = load_train_test_rows(data_dir)
    expected = brute_force.logistic_scores(
        pd.concat([train, test]), train, CLAMPED, True
    )
    actual = collect_probabilities(training.model_save_and_reload(spark, data_dir))
    assert actual == pytest.approx(expected.to_dict(), **TOLERANCE)


def test_out_of_fold_scores_use_models_trained_on_other_folds(spark, data_dir):
    rows = brute_force.load_split_rows(data_dir)
    expected = pd.concat(
        scores for _, scores in brute_force.out_of_fold(rows, CLAMPED, True)
    )
    scored_df = training.out_of_fold_scores(spark, data_dir)
    assert collect_probabilities(scored_df) == pytest.approx(
        expected.to_dict(), **TOLERANCE
    )
    assert collect_probabilities(scored_df, "fold") == rows.fold.dropna().to_dict()


def test_each_treatment_is_cross_validated_on_its_own_rows_and_features(
    spark, small_dir
):
    result = collect_by_key(
        training.cross_validate_treatments(spark, small_dir),
        "model",
        "treatment",
        "fold",
    )
    rows = brute_force.load_split_rows(small_dir)
    assert len(result) == 30
    for treatment, features, fold_column in [
        ("flag_only", PRIMARY, "fold"),
        ("clamp_and_flag", CLAMPED, "fold"),
        ("exclude", PRIMARY, "exclude_fold"),
    ]:
        for model in ("LR", "LR_balanced"):
            folds = brute_force.out_of_fold(
                rows, features, model == "LR_balanced", fold_column
            )
            for fold, (labels, scores) in enumerate(folds):
                row = result[model, treatment, fold]
                assert (row["n_rows"], row["n_positives"]) == (
                    len(labels),
                    labels.sum(),
                )
                actual = {name: row[name] for name in METRICS}
                assert actual == pytest.approx(
                    brute_force.metrics(labels, scores), abs=1e-3
                )


def test_smote_improves_recall_without_degrading_roc_auc(spark, medium_dir):
    result = collect_by_key(training.cross_validate_smote(spark, medium_dir), "fold")
    train, _ = load_train_test_rows(medium_dir)
    for fold, (labels, scores) in enumerate(
        brute_force.out_of_fold(train, PRIMARY, False)
    ):
        row = result[fold]
        baseline = brute_force.metrics(labels, scores)
        fold_train = train[train.fold != fold]
        assert (row["n_rows"], row["n_fit"]) == (len(labels), len(fold_train))
        assert row["n_synthetic"] == len(fold_train) - 2 * fold_train.label.sum()
        assert row["roc_auc"] >= baseline["roc_auc"] - 0.02
        assert row["recall"] > baseline["recall"]


def test_leakage_sensitivity_detects_target_leakage(spark, tmp_path, out):
    rows = [make_employee(i) for i in range(400)]
    rows = [row | {"absenteeism": 15 * (row["attrition"] == "Yes")} for row in rows]
    data_dir = write_tables(tmp_path / "data", employees=rows)
    result = collect_by_key(
        training.leakage_sensitivity(spark, data_dir, out), "feature_set"
    )
    for features in (PRIMARY, SENSITIVITY):
        folds = brute_force.out_of_fold(
            brute_force.load_split_rows(data_dir), features, True
        )
        aucs = [brute_force.metrics(*fold)["pr_auc"] for fold in folds]
        assert result[features.name]["mean_pr_auc"] == pytest.approx(
            np.mean(aucs), abs=1e-3
        )
        assert result[features.name]["std_pr_auc"] == pytest.approx(
            np.std(aucs, ddof=1), abs=1e-3
        )
    assert [result[name]["n_features"] for name in ("primary", "sensitivity")] == [
        35,
        31,
    ]
    assert (
        result["primary"]["delta_pr_auc"] == result["sensitivity"]["delta_pr_auc"] > 0.2
    )
    assert (
        list(read_csv_folder(f"{out}/leakage_sensitivity").verdict)
        == ["meaningful"] * 2
    )


def test_feature_ablation_ranks_custom_groups_by_pr_auc_drop(spark, odd_dir, out):
    groups = {
        "mood": ["job_satisfaction", "satisfaction_composite"],
        "age": ["age"],
        "empty": [],
    }
    result = collect_by_key(
        training.feature_ablation(spark, odd_dir, out, groups=groups), "group_name"
    )
    for name, columns in {**groups, "none": []}.items():
        features = PRIMARY.without(columns, name)
        folds = brute_force.out_of_fold(
            brute_force.load_split_rows(odd_dir), features, True
        )
        mean = np.mean([brute_force.metrics(*fold)["pr_auc"] for fold in folds])
        assert result[name]["mean_pr_auc"] == pytest.approx(mean)
        assert result[name]["delta_pr_auc"] == pytest.approx(
            result["none"]["mean_pr_auc"] - mean
        )
        assert result[name]["n_features"] == result["none"]["n_features"] - len(columns)
    assert (result["mood"]["loss_rank"], result["mood"]["verdict"]) == (1, "meaningful")
    assert result["empty"]["loss_rank"] + 1 == result["none"]["loss_rank"]
    assert list(read_csv_folder(f"{out}/feature_ablation").loss_rank) == [1, 2, 3, 4]

    sensitivity = training.leakage_sensitivity(
        spark, odd_dir, suspects=groups["mood"]
    ).first()
    assert sensitivity.delta_pr_auc == pytest.approx(result["mood"]["delta_pr_auc"])


def test_split_robustness_respects_seed_test_size_and_fold_count(spark, small_dir, out):
    trials = [(42, 20, 5), (1, 35, 3)]
    result = collect_by_key(
        training.split_robustness(spark, small_dir, out, trials=trials), "seed"
    )
    _, default_test = load_train_test_rows(small_dir)
    for seed, test_pct, n_folds in trials:
        rows = brute_force.reassign_splits(
            brute_force.load_split_rows(small_dir), seed, test_pct, n_folds
        )
        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        folds = list(brute_force.out_of_fold(train, CLAMPED, True))
        aucs = [brute_force.metrics(*fold)["pr_auc"] for fold in folds]
        threshold = brute_force.best_f1_threshold(*map(pd.concat, zip(*folds)))
        scores = brute_force.logistic_scores(test, train, CLAMPED, True)
        test_metrics = brute_force.metrics(test.label, scores, threshold)
        assert result[seed].pop("fold_rows") == [len(labels) for labels, _ in folds]
        assert list(result[seed].values()) == pytest.approx(
            [
                seed,
                test_pct,
                n_folds,
                len(test),
                len(test.index.intersection(default_test.index)),
            ]
            + [np.mean(aucs), np.std(aucs, ddof=1), threshold]
            + [test_metrics[name] for name in ("f1", "pr_auc", "roc_auc")]
        )
    assert len(read_csv_folder(f"{out}/split_robustness")) == 2
    refit_df = training.refit_and_test(
        spark, small_dir, seed=1, test_share=0.35, n_folds=3
    )
    assert (
        collect_by_key(refit_df, "operating_point")["optimal"]["f1"]
        == result[1]["test_f1"]
    )


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (training.split_robustness, {"trials": [(1, 20, 1)]}),
        (training.split_robustness, {"trials": [(1, 100, 5)]}),
        (training.refit_and_test, {"test_share": 0}),
        (training.cv_experiment_grid, {"n_folds": 1}),
        (training.feature_ablation, {"groups": {"typo": ["agee"]}}),
    ],
)
def test_invalid_arguments_raise_configuration_error(spark, odd_dir, job, arguments):
    with pytest.raises(ConfigurationError):
        job(spark, odd_dir, **arguments)


def test_refit_model_is_evaluated_at_out_of_fold_threshold(spark, data_dir, out):
    result = collect_by_key(
        training.refit_and_test(spark, data_dir, out), "operating_point"
    )
    train, test = load_train_test_rows(data_dir)
    labels, scores = map(pd.concat, zip(*brute_force.out_of_fold(train, CLAMPED, True)))
    test_scores = brute_force.logistic_scores(test, train, CLAMPED, True)
    tuned_threshold = brute_force.best_f1_threshold(labels, scores)
    for point, threshold in (("default", 0.5), ("optimal", tuned_threshold)):
        row, expected = result[point], brute_force.metrics(
            test.label, test_scores, threshold
        )
        assert row["threshold"] == pytest.approx(threshold, **TOLERANCE)
        assert {name: row[name] for name in METRICS} == pytest.approx(
            expected, abs=1e-3
        )
        assert (
            row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_rows"] == len(test)
        )
    written = read_json_folder(f"{out}/test_results")
    assert [len(row["classification_report"]) for row in written] == [5, 5]
    assert len(read_csv_folder(f"{out}/test_thresholds")) == 17


@pytest.mark.parametrize(
    "spec", [catalogue.LR, SMALL_FOREST, SMALL_BOOSTING], ids=lambda s: s.name
)
def test_save_load_round_trip_preserves_probabilities(spark, odd_dir, out, spec):
    split = split_stratified(read_employees(spark, odd_dir))
    (model,) = fit_on_all(split.train, [Configuration(spec)])
    before = collect_probabilities(model.score(split.rows, ["employee_id"]))
    model.save(spark, out)
    assert (
        collect_probabilities(
            FittedModel.load(spark, out).score(split.rows, ["employee_id"])
        )
        == before
    )
    assert before[1] == before[900] == before[901]


def test_loading_missing_model_raises_missing_input_error(spark, out):
    with pytest.raises(MissingInputError, match="Saved model not found"):
        FittedModel.load(spark, out)


def test_explanation_job_uses_published_model(spark, odd_dir, out):
    terms = records(training.publish_linear_model(spark, odd_dir, out))
    assert sorted(row["term_no"] for row in terms) == list(range(1, len(terms) + 1))
    explained_df = explanations.score_and_explain_workforce(
        spark, odd_dir, model_dir=out
    )
    expected = collect_probabilities(training.model_save_and_reload(spark, odd_dir))
    assert collect_probabilities(
        explained_df, "attrition_probability"
    ) == pytest.approx(expected, **TOLERANCE)


def test_publish_is_atomic_and_preserves_other_tags(spark, odd_dir, out, monkeypatch):
    training.publish_linear_model(spark, odd_dir, out)
    live = linear.load_model(spark, out)
    train, _ = load_train_test_rows(odd_dir)
    labels, scores = map(pd.concat, zip(*brute_force.out_of_fold(train, CLAMPED, True)))
    assert live.threshold == pytest.approx(
        brute_force.best_f1_threshold(labels, scores), **TOLERANCE
    )

    pilot = replace(live, tag="pilot", intercept=1.0, terms=live.terms[:3])
    linear.save_model(spark, pilot, out)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "touch", stop)
        linear.save_model(spark, replace(pilot, tag="live"), out)
    assert set(linear.load_models(spark, out)) == {live, pilot}
    linear.save_model(spark, replace(pilot, tag="live"), out)
    assert set(linear.load_models(spark, out)) == {replace(pilot, tag="live"), pilot}


def test_parameter_limit_counts_each_category_once(spark, tmp_path, set_limit):
    data_dir = write_tables(tmp_path, employees=[make_employee(i) for i in range(100)])
    set_limit(PARAMETER_ROWS, 12)
    assert training.out_of_fold_scores(spark, data_dir).count() == 80


def test_all_negative_labels_predict_zero_probability(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, employees=[make_employee(i, attrition="No") for i in range(20)]
    )
    assert records(training.fit_logistic_models(spark, data_dir)) == []
    assert set(
        collect_probabilities(training.out_of_fold_scores(spark, data_dir)).values()
    ) == {0.0}
    assert set(
        collect_probabilities(
            training.gradient_boosting_scores(spark, data_dir)
        ).values()
    ) == {0.0}


def test_constant_features_fit_only_base_rate_intercept(spark, tmp_path):
    labels = ["Yes"] * 5 + ["No"] * 15
    rows = [
        make_employee(1) | {"employee_id": i, "attrition": label}
        for i, label in enumerate(labels)
    ]
    fitted_df = training.fit_logistic_models(
        spark, write_tables(tmp_path, employees=rows)
    )
    nonzero_df = fitted_df.where("abs(coefficient) > 1e-6").select(
        "model", "term_no", "coefficient"
    )
    assert nonzero_df.collect() == [("LR", 0, pytest.approx(np.log(1 / 3), abs=1e-6))]


@pytest.mark.parametrize(
    "name",
    [
        "fit_logistic_models",
        "random_forest_scores",
        "out_of_fold_scores",
        "cross_validate_smote",
        "model_save_and_reload",
        "minority_neighbours",
        "smote_oversample",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert records(JOBS[name](spark, empty_dir)) == []


def test_experiment_grid_resumes_and_tolerates_smote_failure(
    spark, odd_dir, small_dir, out, monkeypatch, caplog
):
    original_scores, scored_models, failing_model = Folds.scores, [], "GB"

    def mock_scores(self, configs):
        names = [config.model for config in configs.values()]
        if failing_model in names:
            raise OSError("stopped")
        scored_models.extend(names)
        return original_scores(self, configs)

    def run_grid(data_dir):
        scored_models.clear()
        models = (
            catalogue.LR,
            replace(SMALL_BOOSTING, learner=Boosting(1, learning_rate=0)),
        )
        grid_df = training.cv_experiment_grid(
            spark, data_dir, out, catalogue=models, n_folds=2
        )
        return records(grid_df)

    monkeypatch.setattr(Folds, "scores", mock_scores)
    with pytest.raises(OSError, match="stopped"):
        run_grid(odd_dir)
    failing_model = "LR_SMOTE"
    with caplog.at_level(logging.ERROR):
        assert len(run_grid(odd_dir)) == 6 and scored_models == ["GB"] * 3
    assert "oversampling run failed" in caplog.text

    failing_model = None
    full_results = run_grid(odd_dir)
    assert scored_models == ["LR_SMOTE"]
    assert [row["imbalance_strategy"] for row in full_results] == ["none"] * 6 + [
        "SMOTE"
    ]
    assert_same_rows(run_grid(odd_dir), full_results)
    assert scored_models == []
    assert_same_rows(
        read_csv_folder(f"{out}/model_comparison").to_dict("records"), full_results
    )

    run_grid(small_dir)
    assert len(scored_models) == 7


def test_tree_model_is_selected_saved_and_explained_on_nonlinear_data(
    spark, tmp_path, out
):
    rows = [make_employee(i) for i in range(600)]
    rows = [
        row | {"attrition": "Yes" if 35 <= row["age"] < 45 else "No"} for row in rows
    ]
    data_dir = write_tables(tmp_path / "data", employees=rows)
    settings = {"catalogue": (catalogue.LR, SMALL_BOOSTING), "n_folds": 2}
    (result,) = records(
        training.train_and_select_model(spark, data_dir, out, **settings)
    )
    assert result["model"].startswith("GB") and result["test_roc_auc"] > 0.95
    explained_df = training.explain_boosted_model(
        spark, data_dir, out, model_path=f"{out}/model"
    )
    _, test = load_train_test_rows(data_dir)
    scores = pd.Series(collect_probabilities(explained_df))[test.index]
    test_metrics = brute_force.metrics(test.label, scores)
    assert test_metrics["roc_auc"] == pytest.approx(result["test_roc_auc"])
    assert read_csv_folder(f"{out}/attribution_importance").feature.iloc[0] == "age"


def test_end_to_end_training_result_matches_artifacts(spark, small_dir, out):
    models = (SMALL_BOOSTING, catalogue.LR)
    (result,) = records(
        training.train_and_select_model(spark, small_dir, out, catalogue=models)
    )
    train, test = load_train_test_rows(small_dir)
    assert (result["train_rows"], result["test_rows"]) == (len(train), len(test))

    comparison = read_csv_folder(f"{out}/model_comparison")
    assert (
        list(comparison.config_no)
        == list(range(1, result["n_configs"] + 1))
        == [*range(1, 8)]
    )
    candidates = comparison[
        comparison.mean_pr_auc >= comparison.mean_pr_auc.max() - 0.01
    ]
    best = min(
        candidates.itertuples(),
        key=lambda row: (row.model[:2] != "LR", -row.mean_pr_auc),
    )
    assert (result["model"], result["treatment"]) == (best.model, best.treatment)
    (selection,) = read_json_folder(f"{out}/selection")
    assert selection["config_no"] == best.config_no
    assert selection["threshold"] == result["threshold"]
    grid = read_csv_folder(f"{out}/cv_thresholds")
    assert selection["out_of_fold"]["f1"] >= grid.f1.max() - 1e-12
    assert {selection["out_of_fold"]["tp"] + selection["out_of_fold"]["fn"]} == {
        *grid.tp + grid.fn
    }

    holdout_df = split_stratified(read_employees(spark, small_dir)).test
    scores = pd.DataFrame(
        records(FittedModel.load(spark, f"{out}/model").score(holdout_df, ["label"]))
    )
    flagged = scores[scores.y_prob >= result["threshold"]]
    assert (result["tp"], result["tp"] + result["fp"]) == (
        flagged.label.sum(),
        len(flagged),
    )
    assert result["tp"] + result["fn"] == result["test_positives"] == test.label.sum()
    sensitivity = read_csv_folder(f"{out}/leakage_sensitivity")
    assert set(sensitivity.feature_set) == {"primary", "sensitivity"}
    assert len(read_csv_folder(f"{out}/cv_thresholds")) == 17
    assert spark.read.parquet(f"{out}/quarantine").count() == 1000 - len(train) - len(
        test
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("job", "models"),
    [
        (training.random_forest_scores, ["RF", "RF_balanced"]),
        (training.gradient_boosting_scores, ["GB"]),
        (training.column_sampled_boosting_scores, ["XGB", "XGB_balanced"]),
    ],
)
def test_full_size_ensemble_roc_auc_is_comparable_to_logistic_baseline(
    spark, medium_dir, job, models
):
    train, test = load_train_test_rows(medium_dir)
    baseline = brute_force.metrics(
        test.label, brute_force.logistic_scores(test, train, CLAMPED, True)
    )
    scored = pd.DataFrame(
        [{"model": "GB", **row} for row in records(job(spark, medium_dir))]
    )
    distance_from_half = (scored.groupby("model").y_prob.mean() - 0.5).abs()
    assert list(distance_from_half.sort_values(ascending=False).index) == models
    for model, rows in scored.groupby("model"):
        assert sorted(rows.employee_id) == list(test.index)
        assert rows.y_prob.between(0, 1).all()
        assert (
            brute_force.metrics(rows.label, rows.y_prob)["roc_auc"]
            >= baseline["roc_auc"] - 0.04
        )
        bias = rows.y_prob.mean() - train.label.mean()
        assert bias > 0.05 if model.endswith("_balanced") else abs(bias) <= 0.03


@pytest.mark.slow
def test_experiment_grid_evaluates_full_catalogue_in_order(spark, medium_dir):
    rows = records(training.cv_experiment_grid(spark, medium_dir))
    models = ["LR", "LR_balanced", "RF", "RF_balanced", "GB", "XGB", "XGB_balanced"]
    treatments = ["flag_only", "clamp_and_flag", "exclude"]
    grid = [(model, treatment) for treatment in treatments for model in models]
    best = max(rows[:7], key=lambda row: row["mean_pr_auc"])["model"].removesuffix(
        "_balanced"
    )
    assert [row["config_no"] for row in rows] == list(range(1, 23))
    assert [(r["model"], r["treatment"]) for r in rows] == [
        *grid,
        (f"{best}_SMOTE", "flag_only"),
    ]
    baseline = {
        row["treatment"]: row["mean_roc_auc"] for row in rows if row["model"] == "LR"
    }
    assert all(row["mean_roc_auc"] >= baseline[row["treatment"]] - 0.05 for row in rows)
