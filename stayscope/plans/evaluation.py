"""Evaluate models from their logged predictions.

Rows without a 0/1 label or a valid probability are skipped; rows are not deduplicated. Stage 'cv'
holds the out-of-fold scores used for all model and threshold selection; stage 'test' holds the
holdout scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayscope.functions.sql import literal, to_aliased_columns, inline_records
from stayscope.operators import estimates, metrics, selection, thresholds
from stayscope.operators.joins import join_skewed
from stayscope.operators.metrics import (
    AUC_AGGREGATES,
    CONFUSION,
    DEFAULT_THRESHOLD,
    RATES,
)
from stayscope.operators.thresholds import THRESHOLD_GRID, ThresholdPolicy
from stayscope.schema import ID
from stayscope.sources.artifacts import read_csv, read_json, write_csv, write_json
from stayscope.sources.tables import read_employees, read_table
from stayscope.sources.workspace import checkpoint, resolve_output_dir
from stayscope.threads import run_in_parallel

MIN_RECALL = 0.8
MIN_PRECISION = 0.5
AUDITED_SEGMENTS = ("department", "gender", "job_level")

_CONFIG = ["config_id"]


def _scores(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    return metrics.filter_valid_scores(
        read_table(spark, data_dir, "predictions"), stage
    )


def holdout_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each configuration's confusion matrix, rates and exact AUCs on holdout scores."""
    metrics_df = metrics.compute_metrics(
        _scores(spark, data_dir, "test"), _CONFIG, threshold
    )
    ratio_cols = ("flagged_rate", "prevalence")
    return metrics_df.select(
        *_CONFIG, "n_rows", *CONFUSION, *RATES, *ratio_cols, *AUC_AGGREGATES
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall and F1 on holdout scores, with accuracy and averages."""
    counts = metrics.confusion_counts(
        _scores(spark, data_dir, "test"), _CONFIG, threshold
    )
    return metrics.class_report(counts, _CONFIG)


def segment_model_metrics(
    spark: SparkSession, data_dir: str, *, segments: Sequence[str] = AUDITED_SEGMENTS
) -> DataFrame:
    """Compute holdout metrics per segment to show where a model underperforms.

    Segments default to department, gender and job level.
    """
    employees = read_employees(spark, data_dir).select(ID, *segments)
    joined = join_skewed(_scores(spark, data_dir, "test"), employees, ID)
    segment_exprs = (
        {"column_name": literal(c), "column_value": f"STRING({c})"} for c in segments
    )
    scores = (
        checkpoint(joined.select(*_CONFIG, "y_true", "y_prob", *segments))
        .selectExpr("*", inline_records(segment_exprs))
        .filter("column_value IS NOT NULL")
    )
    keys = [*_CONFIG, "column_name", "column_value"]
    return metrics.compute_metrics(scores, keys).select(
        *keys,
        "n_rows",
        "prevalence",
        "flagged_rate",
        "precision",
        "recall",
        *AUC_AGGREGATES,
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ranking and classification metrics per configuration and fold."""
    keys = [*_CONFIG, "fold"]
    result = metrics.compute_metrics(
        _scores(spark, data_dir, "cv").filter("fold IS NOT NULL"), keys
    )
    return result.select(*keys, "n_rows", "n_positives", *RATES, *AUC_AGGREGATES)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank configurations by mean PR-AUC across folds, with lift over a random baseline."""
    configs = read_table(spark, data_dir, "model_configs")
    return selection.compare_configs(fold_metrics(spark, data_dir), configs)


def select_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the simplest configuration with near-best PR-AUC, and a candidate model for SMOTE."""
    return selection.pick_winner(model_comparison(spark, data_dir))


def threshold_table(
    spark: SparkSession, data_dir: str, *, grid: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Compute each configuration's out-of-fold precision and recall on a threshold grid."""
    return thresholds.evaluate_threshold_grid(
        _scores(spark, data_dir, "cv"), _CONFIG, grid
    )


def holdout_threshold_table(
    spark: SparkSession, data_dir: str, *, grid: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Evaluate the threshold grid on holdout scores to validate the precision-recall trade-off."""
    return thresholds.evaluate_threshold_grid(
        _scores(spark, data_dir, "test"), _CONFIG, grid
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each configuration's full out-of-fold PR curve, one point per distinct score."""
    curve = metrics.with_rates(
        metrics.score_curve(_scores(spark, data_dir, "cv"), _CONFIG)
    )
    return curve.select(*_CONFIG, "threshold", "tp", "fp", "precision", "recall")


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each configuration's best out-of-fold threshold for F1, precision and recall."""
    policies = {metric: ThresholdPolicy(metric) for metric in RATES}
    selected = thresholds.choose_thresholds(
        _scores(spark, data_dir, "cv"), _CONFIG, policies
    )
    metric_cols = (*RATES, "predicted_positive_rate", *CONFUSION, *AUC_AGGREGATES)
    return selected.selectExpr(*_CONFIG, "policy AS metric", "threshold", *metric_cols)


def constrained_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    min_recall: float = MIN_RECALL,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Select thresholds subject to a minimum recall, a minimum precision or both.

    ``constraints_met`` is false when no threshold qualifies.
    """
    policies = {
        "min_recall": ThresholdPolicy("f1", min_recall=min_recall),
        "min_precision": ThresholdPolicy("recall", min_precision=min_precision),
        "both": ThresholdPolicy("f1", min_recall, min_precision),
    }
    selected = thresholds.choose_thresholds(
        _scores(spark, data_dir, "cv"), _CONFIG, policies
    )
    return selected.select(
        *_CONFIG, "policy", "constraints_met", "threshold", *RATES, *CONFUSION
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, *, tolerance: float = estimates.TOLERANCE
) -> DataFrame:
    """Estimate out-of-fold ROC-AUC and PR-AUC within a tolerance, without sorting scores."""
    return estimates.estimate_areas(_scores(spark, data_dir, "cv"), _CONFIG, tolerance)


def approx_best_threshold(
    spark: SparkSession, data_dir: str, *, tolerance: float = estimates.TOLERANCE
) -> DataFrame:
    """Find a threshold within a tolerance of the best out-of-fold F1, without sorting scores."""
    return estimates.estimate_best_threshold(
        _scores(spark, data_dir, "cv"), _CONFIG, tolerance
    )


def model_performance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the selected model's holdout metrics at the default and optimal thresholds.

    The model and its optimal threshold are selected on out-of-fold scores. Writes the CSV
    directories ``model_comparison`` and ``classification_report``, and the result as the JSON
    directory ``performance``. The result is empty if no model is selected.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "performance_report")
    comparison = model_comparison(spark, data_dir)
    winner = checkpoint(selection.pick_winner(comparison))
    is_winner = col("config_id").isin([row.config_id for row in winner.take(1)])
    cv, test = (
        _scores(spark, data_dir, stage).filter(is_winner) for stage in ("cv", "test")
    )
    cv = checkpoint(cv.select("y_true", "y_prob"))

    operating_points = {
        "default": DEFAULT_THRESHOLD,
        "optimal": thresholds.best_threshold(cv),
    }
    flagged_rate_exprs = (
        {
            "operating_point": literal(name),
            "cv_flagged_rate": f"avg(INT(y_prob >= {literal(t)}))",
        }
        for name, t in operating_points.items()
    )
    winner_struct = winner.selectExpr(
        "struct(config_id, model, treatment, mean_pr_auc)"
    )
    metric_cols = ("threshold", "cv_flagged_rate", *CONFUSION, *RATES, *AUC_AGGREGATES)
    report = checkpoint(
        thresholds.evaluate_operating_points(test, operating_points)
        .join(cv.selectExpr(inline_records(flagged_rate_exprs)), "operating_point")
        .withColumn("winner", winner_struct.scalar())
        .filter("winner IS NOT NULL")
        .select("operating_point", "winner.*", *metric_cols)
    )
    per_class = metrics.class_report(report, [*_CONFIG, "operating_point"])
    run_in_parallel(
        spark,
        lambda: write_csv(
            comparison.orderBy("pr_auc_rank"), f"{output_path}/model_comparison"
        ),
        lambda: write_csv(per_class, f"{output_path}/classification_report"),
        lambda: write_json(report, f"{output_path}/performance"),
    )
    return report


def result_artifacts_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cross-validation results to files and read them back as a dashboard would.

    ``fold_results`` and ``winner`` are JSON directories; ``model_comparison`` is a CSV directory.
    """
    output_path = resolve_output_dir(spark, data_dir, output_dir, "cv_results")
    per_fold = checkpoint(fold_metrics(spark, data_dir))
    comparison = selection.compare_configs(
        per_fold, read_table(spark, data_dir, "model_configs")
    )
    winner = selection.pick_winner(comparison)
    folds_expr = (
        f"sort_array(collect_list(struct(fold, {', '.join(selection.FOLD_METRICS)})))"
    )
    fold_results = per_fold.groupBy(*_CONFIG).agg(
        *to_aliased_columns({"results": folds_expr})
    )
    run_in_parallel(
        spark,
        lambda: write_json(fold_results, f"{output_path}/fold_results"),
        lambda: write_json(winner, f"{output_path}/winner"),
        lambda: write_csv(comparison, f"{output_path}/model_comparison"),
    )

    reloaded_winner = read_json(spark, f"{output_path}/winner", winner.schema)
    return (
        read_csv(spark, f"{output_path}/model_comparison", comparison.schema)
        .join(
            read_json(spark, f"{output_path}/fold_results", fold_results.schema),
            _CONFIG,
        )
        .join(reloaded_winner.selectExpr(*_CONFIG, "TRUE AS won"), _CONFIG, "left")
        .selectExpr(
            *_CONFIG,
            "model",
            "treatment",
            "mean_pr_auc",
            "won IS NOT NULL AS is_winner",
            "results.fold AS folds",
            *(
                f"results.{metric} AS fold_{metric}"
                for metric in selection.FOLD_METRICS
            ),
        )
    )
