"""Model selection from cross-validation results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from stayscope.functions.sql import case_when, literal, to_aliased_columns
from stayscope.operators.features import FLAG_ONLY
from stayscope.operators.ordering import with_row_number

FOLD_METRICS = ("pr_auc", "roc_auc", "f1", "precision", "recall")
# Average as decimals so that means are independent of summation order and ties are preserved.
FOLD_SUMMARY = {
    name: aggregate
    for metric in FOLD_METRICS
    for name, aggregate in (
        (f"mean_{metric}", f"DOUBLE(avg(CAST({metric} AS DECIMAL(26, 24))))"),
        (f"std_{metric}", f"stddev_samp({metric})"),
    )
}

SMOTE_SUFFIX = "_SMOTE"
BALANCED_SUFFIX = "_balanced"

# A simpler model is preferred if its mean PR-AUC is within this margin of the best.
WINNER_MARGIN = 0.01
# How hard each model is to explain and run; lower is simpler.
COMPLEXITY_RANKS = {
    "LR": 1,
    "LR_balanced": 1,
    "RF": 2,
    "RF_balanced": 2,
    "GB": 3,
    "XGB": 4,
    "XGB_balanced": 4,
}
UNKNOWN_COMPLEXITY_RANK = 99

# A configuration's class imbalance strategy, inferred from its ``model`` name.
IMBALANCE_STRATEGY = case_when(
    [
        (f"endswith(model, '{SMOTE_SUFFIX}')", "'SMOTE'"),
        (
            "startswith(model, 'XGB') AND contains(model, 'balanced')",
            "'scale_pos_weight'",
        ),
        ("contains(model, 'balanced')", "'class_weight=balanced'"),
    ],
    otherwise="'none'",
)


def summarise_folds(fold_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each metric's mean and sample std across a group's folds, ignoring nulls."""
    size_aggregates = {
        "n_folds": "INT(count(*))",
        "prevalence": "try_divide(sum(n_positives), sum(n_rows))",
    }
    return fold_metrics.groupBy(*keys).agg(
        *to_aliased_columns({**FOLD_SUMMARY, **size_aggregates})
    )


def compare_configs(fold_metrics: DataFrame, configs: DataFrame) -> DataFrame:
    """Rank each ``config_id`` by mean PR-AUC; ``lift`` is its gain over the random baseline."""
    summary = summarise_folds(fold_metrics, ["config_id"]).join(configs, "config_id")
    order = [desc_nulls_last("mean_pr_auc"), col("config_id")]
    return with_row_number(summary, [], order, "pr_auc_rank").selectExpr(
        "config_id",
        "model",
        "treatment",
        "concat(model, ' / ', treatment) AS display_name",
        f"{IMBALANCE_STRATEGY} AS imbalance_strategy",
        "n_folds",
        *FOLD_SUMMARY,
        "prevalence",
        "mean_pr_auc - prevalence AS lift",
        "pr_auc_rank",
    )


def best_flag_only_model(key: str) -> str:
    """Build a SQL aggregate that selects a comparison's best non-SMOTE 'flag_only' model."""
    is_eligible = (
        f"treatment = {literal(FLAG_ONLY.name)} AND mean_pr_auc IS NOT NULL"
        f" AND NOT contains(model, '{SMOTE_SUFFIX}')"
    )
    return f"min_by(model, struct(-mean_pr_auc, {key})) FILTER (WHERE {is_eligible})"


def pick_winner(comparison: DataFrame, key: str = "config_id") -> DataFrame:
    """Select the simplest configuration within ``WINNER_MARGIN`` of the best mean PR-AUC.

    Returns at most one row. ``smote_candidate`` names the model to try with oversampling.
    """
    top_pr_auc, smote_candidate = comparison.selectExpr(
        "max(mean_pr_auc)", f"replace({best_flag_only_model(key)}, '{BALANCED_SUFFIX}')"
    ).first()
    top_pr_auc = f"DOUBLE({literal(top_pr_auc)})"
    base_name = f"substring_index(model, '{SMOTE_SUFFIX}', 1)"
    complexity_rank = case_when(
        (
            (f"{base_name} = {literal(name)}", str(rank))
            for name, rank in COMPLEXITY_RANKS.items()
        ),
        otherwise=str(UNKNOWN_COMPLEXITY_RANK),
    )
    config_struct = f"struct({key}, model, treatment, mean_pr_auc, simplicity)"
    return (
        comparison.filter(f"mean_pr_auc >= {top_pr_auc} - {literal(WINNER_MARGIN)}")
        .selectExpr("*", f"{complexity_rank} AS simplicity")
        .selectExpr(
            f"min_by({config_struct}, struct(simplicity, -mean_pr_auc, {key})) AS winner",
            "INT(count(*)) AS n_candidates",
        )
        .filter("n_candidates > 0")
        .selectExpr(
            "winner.*",
            f"{top_pr_auc} AS top_pr_auc",
            "n_candidates",
            f"STRING({literal(smote_candidate)}) AS smote_candidate",
        )
    )
