"""Training, cross-validation, selection and evaluation of attrition models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from stayscope.errors import ConfigurationError, ValidationError
from stayscope.functions.sql import array_of, literal, inline_records
from stayscope.models import catalogue as models
from stayscope.models.cross_validation import Folds, fit_on_all, stage_training_rows
from stayscope.models.experiment import (
    Experiment,
    build_ablation_report,
    build_sensitivity_report,
)
from stayscope.models.explainer import ADDITIVITY_TOLERANCE
from stayscope.models.fitting import Configuration, FittedModel, score_models
from stayscope.models.linear import LIVE, read_model_table, save_model
from stayscope.models.preprocessing import (
    PRIMARY,
    SENSITIVITY,
    FeatureSet,
    Preprocessor,
    fit_train_preprocessor,
)
from stayscope.models.tree_explainer import TreeExplainer
from stayscope.operators.features import (
    CLAMP_AND_FLAG,
    FLAG_ONLY,
    TREATMENTS,
    scorable_rows,
    unusable_rows,
)
from stayscope.operators.metrics import (
    CONFUSION,
    DEFAULT_THRESHOLD,
    compute_metrics,
    with_class_report,
)
from stayscope.operators.oversampling import MinorityClass
from stayscope.operators.selection import FOLD_METRICS, pick_winner, summarise_folds
from stayscope.operators.splits import N_FOLDS, TEST_SHARE, Split, split_stratified
from stayscope.operators.thresholds import (
    best_threshold,
    evaluate_operating_points,
    evaluate_threshold_grid,
)
from stayscope.schema import ID, SUSPECTED_LEAKAGE_COLUMNS, SEED
from stayscope.sources.artifacts import write_csv, write_json, write_table
from stayscope.sources.tables import read_employees, create_small_df, spread
from stayscope.sources.workspace import checkpoint, resolve_output_dir
from stayscope.threads import run_in_parallel, parallel_map

# Production model configuration, used by jobs that do not select their own.
PRODUCTION = Configuration(models.LR_BALANCED, CLAMP_AND_FLAG)

# Default (seed, test percentage, number of folds) trials for the split robustness check.
SPLIT_TRIALS = ((42, 20, 5), (99, 20, 5), (1, 30, 3))

# Default feature groups for ablation, dropped one group at a time.
SUSPECT_GROUPS = {
    "absence": ("absenteeism",),
    "promotion": ("years_since_last_promotion", "tenure_promotion_ratio"),
    "role_tenure": ("years_in_current_role", "role_tenure_anomaly"),
    "pay_ratio": ("income_to_role_ratio",),
    "survey": (
        "satisfaction_composite",
        "job_satisfaction",
        "work_life_balance",
        "work_environment_satisfaction",
        "relationship_with_manager",
        "job_involvement",
    ),
}
NO_GROUP = "none"

_log = logging.getLogger(__name__)


def _load_train_test_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> Split:
    if not 0 < test_share < 1:
        raise ConfigurationError(
            f"The test share must lie between 0 and 1, not {test_share}"
        )
    return split_stratified(read_employees(spark, data_dir), test_share, seed)


def _fit_models(split: Split, *configs: Configuration) -> list[FittedModel]:
    return fit_on_all(stage_training_rows(split.train, split.n_train), configs)


def fit_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unweighted and class-balanced logistic regression; return coefficients and objective."""
    split = _load_train_test_split(spark, data_dir)
    has_both_classes = len(split.train_sizes) == 2
    specs = (models.LR, models.LR_BALANCED) if has_both_classes else ()
    rows = []
    for fitted in _fit_models(
        split, *(Configuration(spec, CLAMP_AND_FLAG) for spec in specs)
    ):
        rows.append(
            (fitted.model, 0, "(intercept)", fitted.intercept, fitted.objective)
        )
        for term_no, term in enumerate(fitted.terms, start=1):
            rows.append(
                (
                    fitted.model,
                    term_no,
                    term.feature,
                    term.coefficient,
                    fitted.objective,
                )
            )
    schema = "model string, term_no int, feature string, coefficient double, objective double"
    return create_small_df(spark, rows, schema)


def _score_test_set(
    spark: SparkSession, data_dir: str, specs: Sequence[models.ModelSpec]
) -> DataFrame:
    split = _load_train_test_split(spark, data_dir)
    fitted_models = _fit_models(split, *map(Configuration, specs))
    records = (
        {"model": literal(spec.name), "y_prob": f"scores[{i}]"}
        for i, spec in enumerate(specs)
    )
    scored = score_models(fitted_models, spread(split.test, ID), [ID, "label"])
    return scored.selectExpr("*", inline_records(records)).select(
        "model", ID, "label", "y_prob"
    )


def random_forest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_fit_rows: int = models.RF.learner.max_fit_rows,
) -> DataFrame:
    """Fit unweighted and class-balanced random forests and score the test set.

    Forest size grows with the row count, so training sets larger than ``max_fit_rows`` are
    downsampled to about that size with a fixed seed. The full test set is scored.
    """
    learner = replace(models.RF.learner, max_fit_rows=max_fit_rows)
    specs = [replace(spec, learner=learner) for spec in (models.RF, models.RF_BALANCED)]
    return _score_test_set(spark, data_dir, specs)


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and score the test set."""
    return _score_test_set(spark, data_dir, [models.GB]).drop("model")


def column_sampled_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with column subsampling and score the test set.

    One model is unweighted and the other gives the positive class a weight of 4.
    """
    return _score_test_set(spark, data_dir, [models.XGB, models.XGB_BALANCED])


def explain_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Compute exact Shapley values of a boosted model's log-odds for each scorable employee.

    Fits 'XGB' unless ``model_path`` points to a saved boosted model, such as one selected by
    ``train_and_select_model``. Writes ``explainer``, ``attributions`` and the CSV directory
    ``attribution_importance``. Validates additivity and logs the maximum absolute error.
    """
    output_path = resolve_output_dir(
        spark, data_dir, output_dir, "boosted_explanations"
    )
    employees = read_employees(spark, data_dir)
    split = split_stratified(employees)
    if len(split.train_sizes) < 2:
        raise ValidationError(
            "Boosted trees cannot be explained without leavers and stayers"
        )
    if model_path is None:
        (model,) = _fit_models(split, Configuration(models.XGB))
    else:
        model = FittedModel.load(spark, model_path)
    TreeExplainer.fit(model, split.train).save(spark, f"{output_path}/explainer")

    explainer = TreeExplainer.load(spark, f"{output_path}/explainer")
    scorable = scorable_rows(spread(employees, ID)).selectExpr(
        "*", f"{split.side_sql} AS split"
    )
    attributions = write_table(
        explainer.decompose(scorable, [ID, "split"]), f"{output_path}/attributions"
    )
    error_sql = "abs(aggregate(attributions, base_value, (total, part) -> total + part) - log_odds)"
    n_rows, max_error = attributions.selectExpr("count(*)", f"max({error_sql})").first()
    _log.info("Largest additivity gap over %d employees: %s", n_rows, max_error)
    if max_error > ADDITIVITY_TOLERANCE:
        raise ValidationError(f"Attributions miss the log-odds by up to {max_error}")
    feature_importance = explainer.importance(attributions.filter("split = 'train'"))
    write_csv(feature_importance, f"{output_path}/attribution_importance")
    return attributions.drop("split")


def model_save_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the production model, save it to ``model``, reload it and score scorable employees."""
    path = f"{resolve_output_dir(spark, data_dir, output_dir, 'saved_model')}/model"
    (model,) = _fit_models(_load_train_test_split(spark, data_dir), PRODUCTION)
    model.save(spark, path)
    return FittedModel.load(spark, path).score(
        scorable_rows(read_employees(spark, data_dir)), [ID]
    )


def publish_linear_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_tag: str = LIVE,
) -> DataFrame:
    """Retrain the production model, tune its threshold and publish it.

    Scoring and explanation jobs can use the output directory as their ``model_dir``. Models saved
    there under other tags are preserved. Returns the published terms with intercept and threshold.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "published_model")
    folds = Folds.deal(_load_train_test_split(spark, data_dir), [PRODUCTION.treatment])
    model, _ = _fit_with_threshold(folds, PRODUCTION)
    save_model(spark, model.as_linear(model_tag), output_path)
    saved_models = read_model_table(spark, output_path, "saved_models")
    terms = read_model_table(spark, output_path, "model_terms")
    published = saved_models.filter(saved_models.model_tag == model_tag).select(
        "model_tag", "intercept", "threshold"
    )
    return terms.join(published, "model_tag")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities for the training set using the production configuration."""
    folds = Folds.deal(_load_train_test_split(spark, data_dir), [PRODUCTION.treatment])
    return folds.out_of_fold(PRODUCTION).selectExpr(
        ID, "y_true AS label", "fold", "y_prob"
    )


def cross_validate_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate both logistic models under each anomaly treatment; return per-fold metrics."""
    folds = Folds.deal(_load_train_test_split(spark, data_dir), TREATMENTS.values())
    specs = (models.LR, models.LR_BALANCED)
    configs = [
        Configuration(spec, treatment)
        for treatment in TREATMENTS.values()
        for spec in specs
    ]
    fold_metrics = folds.metrics(configs)
    return fold_metrics.select(
        "model", "treatment", "fold", "n_rows", "n_positives", *FOLD_METRICS
    )


def cross_validate_smote(
    spark: SparkSession, data_dir: str, *, model: str = "LR"
) -> DataFrame:
    """Cross-validate a model with SMOTE applied only to each fold's training rows."""
    config = Configuration(models.get_model_spec(model), oversampled=True)
    folds = Folds.deal(_load_train_test_split(spark, data_dir), [config.treatment])
    class_counts = [
        fold_train.preprocessor.class_sizes
        for fold_train in folds.others[config.treatment.fold_column]
    ]
    n_fit = array_of(literal(sum(counts.values())) for counts in class_counts)
    n_synthetic = array_of(
        literal(MinorityClass.of(counts).n_synthetic) for counts in class_counts
    )
    return folds.metrics([config]).selectExpr(
        "fold",
        f"{n_fit}[fold] AS n_fit",
        f"{n_synthetic}[fold] AS n_synthetic",
        "n_rows",
        "n_positives",
        *FOLD_METRICS,
    )


def _compare_feature_sets(
    spark: SparkSession, data_dir: str, model: str, feature_sets: Sequence[FeatureSet]
) -> tuple[DataFrame, Preprocessor]:
    """Cross-validate each feature set on the same folds; return the summaries and preprocessor."""
    configs = [
        Configuration(models.get_model_spec(model), features=features)
        for features in feature_sets
    ]
    folds = Folds.deal(_load_train_test_split(spark, data_dir), [FLAG_ONLY])
    fold_metrics, preprocessor = run_in_parallel(
        spark,
        lambda: folds.metrics(configs),
        lambda: fit_train_preprocessor(folds.train),
    )
    return summarise_folds(fold_metrics, ["model", "feature_set"]), preprocessor


def leakage_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "LR_balanced",
    suspects: Sequence[str] = SUSPECTED_LEAKAGE_COLUMNS,
) -> DataFrame:
    """Compare model performance with and without the columns suspected of target leakage.

    The result is also written to the CSV directory ``leakage_sensitivity``.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "leakage_sensitivity")
    reduced_features = PRIMARY.without(suspects, SENSITIVITY.name)
    summaries, preprocessor = _compare_feature_sets(
        spark, data_dir, model, [PRIMARY, reduced_features]
    )
    report = checkpoint(
        build_sensitivity_report(summaries, preprocessor, reduced_features)
    )
    write_csv(report, f"{output_path}/leakage_sensitivity")
    return report


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "LR_balanced",
    groups: Mapping[str, Sequence[str]] = SUSPECT_GROUPS,
) -> DataFrame:
    """Rank groups of numeric or derived columns by the drop in CV performance when removed.

    The 'none' group is the baseline with all features. Derived columns are dropped only if listed
    explicitly. The result is also written to the CSV directory ``feature_ablation``.
    """
    if groups.get(NO_GROUP):
        raise ConfigurationError(
            f"The name {NO_GROUP!r} stands for the group without columns"
        )
    output_path = resolve_output_dir(spark, data_dir, output_dir, "feature_ablation")
    feature_sets = [
        PRIMARY.without(columns, name)
        for name, columns in {NO_GROUP: (), **groups}.items()
    ]
    ranked = build_ablation_report(
        *_compare_feature_sets(spark, data_dir, model, feature_sets), feature_sets
    )
    report = checkpoint(ranked).orderBy("loss_rank")
    write_csv(report, f"{output_path}/feature_ablation")
    return report


def split_robustness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trials: Sequence[Sequence[int]] = SPLIT_TRIALS,
) -> DataFrame:
    """Measure sensitivity to the train/test split by repeating CV, threshold tuning and testing.

    Each entry in ``trials`` is (seed, test percentage, number of folds). ``shared_test_rows``
    counts the overlap with the default test set. The result is also written to the CSV directory
    ``split_robustness``.
    """
    trials = list(dict.fromkeys(map(tuple, trials)))
    if not trials or any(
        not 0 < test_pct < 100 or n_folds < 2 for _, test_pct, n_folds in trials
    ):
        raise ConfigurationError(
            "Every trial needs 1 to 99 percent test rows and at least 2 folds"
        )
    output_path = resolve_output_dir(spark, data_dir, output_dir, "split_robustness")
    default_split = _load_train_test_split(spark, data_dir)
    results = parallel_map(
        spark,
        lambda trial: _evaluate_split_config(spark, data_dir, default_split, *trial),
        trials,
    )
    report = checkpoint(reduce(DataFrame.union, results).coalesce(1))
    write_csv(
        report.withColumn("fold_rows", to_json("fold_rows")),
        f"{output_path}/split_robustness",
    )
    return report


def _evaluate_split_config(
    spark: SparkSession,
    data_dir: str,
    usual: Split,
    seed: int,
    test_pct: int,
    n_folds: int,
) -> DataFrame:
    is_default = (seed, test_pct / 100) == (SEED, TEST_SHARE)
    split = (
        usual
        if is_default
        else _load_train_test_split(spark, data_dir, test_pct / 100, seed)
    )
    folds = Folds.deal(split, [PRODUCTION.treatment], n_folds)
    model, cv_scores = _fit_with_threshold(folds, PRODUCTION)
    summary = summarise_folds(compute_metrics(cv_scores, ["fold"]), []).first()
    fold_sizes = (
        split.n_train - sum(fold_train.preprocessor.class_sizes.values())
        for fold_train in folds.others[PRODUCTION.treatment.fold_column]
    )
    test = split.test.selectExpr("*", f"{usual.side_sql} = 'test' AS is_shared")
    scores = checkpoint(model.score(test, ["label AS y_true", "is_shared"]))
    n_shared = scores.filter("is_shared").count()
    return evaluate_operating_points(scores, {"optimal": model.threshold}).selectExpr(
        f"{literal(seed)} AS seed",
        f"{test_pct} AS test_pct",
        f"{n_folds} AS n_folds",
        f"{array_of(map(literal, fold_sizes))} AS fold_rows",
        "n_rows AS test_rows",
        f"{literal(n_shared)} AS shared_test_rows",
        f"DOUBLE({literal(summary.mean_pr_auc)}) AS mean_pr_auc",
        f"DOUBLE({literal(summary.std_pr_auc)}) AS std_pr_auc",
        "threshold",
        *(f"{metric} AS test_{metric}" for metric in ("f1", "pr_auc", "roc_auc")),
    )


def refit_and_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
    test_share: float = TEST_SHARE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Refit the production model on the full training set; test at default and tuned thresholds.

    Writes ``test_results`` as JSON and ``test_thresholds`` as CSV.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "refit")
    split = _load_train_test_split(spark, data_dir, test_share, seed)
    model, _ = _fit_with_threshold(
        Folds.deal(split, [PRODUCTION.treatment], n_folds), PRODUCTION
    )
    return _evaluate_on_test_set(model, split, output_path).select(
        "operating_point",
        "n_rows",
        "n_positives",
        "threshold",
        *CONFUSION,
        *FOLD_METRICS,
    )


def _fit_with_threshold(
    folds: Folds, config: Configuration
) -> tuple[FittedModel, DataFrame]:
    """Fit on the full training set and tune the threshold to maximise out-of-fold F1.

    Returns the model and the out-of-fold scores.
    """
    model, cv_scores = folds.fit_and_score(config)
    return replace(model, threshold=best_threshold(cv_scores)), cv_scores


def _evaluate_on_test_set(
    model: FittedModel, split: Split, output_path: str
) -> DataFrame:
    """Score the test set, write reports and return metrics at the default and tuned thresholds."""
    scores = checkpoint(
        model.score(split.test, ["label"]).withColumnRenamed("label", "y_true")
    )
    thresholds = {"default": DEFAULT_THRESHOLD, "optimal": model.threshold}
    operating_points = checkpoint(evaluate_operating_points(scores, thresholds))
    threshold_grid = evaluate_threshold_grid(scores, []).orderBy("threshold")
    run_in_parallel(
        scores.sparkSession,
        lambda: write_json(
            with_class_report(operating_points), f"{output_path}/test_results"
        ),
        lambda: write_csv(threshold_grid, f"{output_path}/test_thresholds"),
    )
    return operating_points


def cv_experiment_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalogue: tuple[models.ModelSpec, ...] = models.CATALOGUE,
    seed: int = SEED,
    test_share: float = TEST_SHARE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate every model and treatment combination, then the best one with oversampling.

    Each completed configuration is saved under ``experiment``, so a rerun with the same output
    directory resumes from there. Writes the comparison to the CSV directory ``model_comparison``.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "experiment")
    folds = Folds.deal(
        _load_train_test_split(spark, data_dir, test_share, seed),
        TREATMENTS.values(),
        n_folds,
    )
    return _compare_models(
        Experiment(folds, f"{output_path}/experiment", catalogue), output_path
    )


def _compare_models(experiment: Experiment, output_path: str) -> DataFrame:
    comparison = checkpoint(experiment.compare().orderBy("config_no"))
    write_csv(comparison, f"{output_path}/model_comparison")
    return comparison


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalogue: tuple[models.ModelSpec, ...] = models.CATALOGUE,
    seed: int = SEED,
    test_share: float = TEST_SHARE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Select the best model and threshold by CV, then refit, save and evaluate on the test set.

    The test set is used only once. Resumes like ``cv_experiment_grid``. Writes ``quarantine``; the
    CSV directories ``model_comparison``, ``leakage_sensitivity``, ``cv_thresholds`` and
    ``test_thresholds``; the JSON directories ``selection`` and ``test_results``; and ``model``.
    If the selected model is logistic, it is also published as in ``publish_linear_model``.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "training")
    split = _load_train_test_split(spark, data_dir, test_share, seed)
    write_table(
        unusable_rows(read_employees(spark, data_dir)), f"{output_path}/quarantine"
    )
    folds = Folds.deal(split, TREATMENTS.values(), n_folds)
    experiment = Experiment(folds, f"{output_path}/experiment", catalogue)
    comparison = _compare_models(experiment, output_path)

    selection = pick_winner(comparison, "config_no")
    best_config = selection.first()
    cv_scores = experiment.out_of_fold(best_config.config_no)
    (model,), threshold, sensitivity = run_in_parallel(
        spark,
        lambda: fit_on_all(
            folds.train, [experiment.configuration(best_config.config_no)]
        ),
        lambda: best_threshold(cv_scores),
        lambda: build_sensitivity_report(
            experiment.without_suspects(), fit_train_preprocessor(folds.train)
        ),
    )
    write_csv(sensitivity, f"{output_path}/leakage_sensitivity")
    write_csv(
        evaluate_threshold_grid(cv_scores, []).orderBy("threshold"),
        f"{output_path}/cv_thresholds",
    )
    cv_metrics = evaluate_operating_points(cv_scores, {"optimal": threshold})
    out_of_fold = cv_metrics.select(
        struct(*CONFUSION, *FOLD_METRICS, "flagged_rate")
    ).scalar()
    selection_report = selection.withColumns(
        {"threshold": lit(threshold), "out_of_fold": out_of_fold}
    )
    write_json(selection_report, f"{output_path}/selection")
    replace(model, threshold=threshold).save(spark, f"{output_path}/model")

    saved_model = FittedModel.load(spark, f"{output_path}/model")
    if saved_model.is_linear:
        save_model(spark, saved_model.as_linear(LIVE), output_path)
    test_metrics = _evaluate_on_test_set(saved_model, split, output_path).filter(
        "operating_point = 'optimal'"
    )
    return test_metrics.selectExpr(
        f"{comparison.count()} AS n_configs",
        f"{literal(split.n_train)} AS train_rows",
        "n_rows AS test_rows",
        "n_positives AS test_positives",
        f"{literal(best_config.model)} AS model",
        f"{literal(best_config.treatment)} AS treatment",
        f"{literal(best_config.mean_pr_auc)} AS cv_pr_auc",
        "threshold",
        "roc_auc AS test_roc_auc",
        "pr_auc AS test_pr_auc",
        *CONFUSION,
        "f1 AS test_f1",
    )
