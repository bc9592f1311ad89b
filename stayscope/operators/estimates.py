"""Approximate ranking metrics and thresholds from a score histogram, with guaranteed error bounds.

A single scan aggregates each group's scores into a few thousand bins, so raw scores are not sorted
and very little data is shuffled. Only the ordering within a bin is lost, and the resulting error
bound is computed with each estimate. Groups whose scores are too tightly clustered to meet the
tolerance fall back to exact computation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from stayscope.functions.fractions import ratio_or_zero
from stayscope.functions.sql import to_aliased_columns
from stayscope.operators.joins import KEY_ROW_BYTES, broadcast_if_small
from stayscope.operators.metrics import (
    AUC_AGGREGATES,
    CLASS_COUNT_AGGREGATES,
    N_PAIRS,
    RATES,
    compute_metrics,
    with_confusion,
)
from stayscope.operators.ordering import window_totals
from stayscope.operators.thresholds import ThresholdPolicy, choose_thresholds
from stayscope.sources.workspace import checkpoint

TOLERANCE = 0.005
N_BINS = 4096

_COUNT_EXPRS = ("tp + fp + fn + tn AS n_rows", "tp + fn AS n_positives")


def _binned_score_curve(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the score curve at each bin's minimum score.

    ``mixed`` flags bins with more than one distinct score.
    """
    range_aggregates = {
        "threshold": "min(y_prob)",
        "mixed": "min(y_prob) < max(y_prob)",
    }
    score_bin = expr(f"floor(y_prob * {N_BINS}) AS cell")
    bins_df = scores_df.groupBy(*keys, score_bin).agg(
        *to_aliased_columns({**CLASS_COUNT_AGGREGATES, **range_aggregates})
    )
    return with_confusion(
        window_totals(bins_df, keys, [desc("cell")], list(CLASS_COUNT_AGGREGATES))
    )


def _fall_back_to_exact(
    estimates_df: DataFrame,
    scores_df: DataFrame,
    keys: Sequence[str],
    tolerance: float,
    compute_exact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace estimates whose ``error`` bound exceeds ``tolerance`` with exact results."""
    estimates_df = checkpoint(estimates_df)
    exceeds_tolerance = coalesce(col("error") > tolerance, lit(False))
    accepted_df = estimates_df.filter(~exceeds_tolerance).drop("error")
    fallback_keys_df = estimates_df.filter(exceeds_tolerance).select(*keys)
    n_fallback = fallback_keys_df.count()
    if n_fallback == 0:
        return accepted_df
    fallback_df = scores_df.join(
        broadcast_if_small(fallback_keys_df, n_fallback * KEY_ROW_BYTES),
        list(keys),
        "semi",
    )
    return accepted_df.unionByName(
        compute_exact(fallback_df).select(*accepted_df.columns)
    )


def estimate_areas(
    scores_df: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate ROC-AUC and PR-AUC within ``tolerance`` per non-null group. Row counts are exact."""
    # Precision at a positive is lowest if it ranks after all negatives in its bin and before the
    # other positives, and highest in the reverse order.
    first_tp = "(tp - positives + 1)"
    min_precision = f"IF(mixed, {first_tp} / ({first_tp} + fp), tp / (tp + fp))"
    max_precision = (
        f"IF(mixed, {ratio_or_zero('tp', 'tp + fp - negatives')}, tp / (tp + fp))"
    )
    pr_error = f"try_divide(sum(positives * ({max_precision} - {min_precision}) / 2), sum(positives))"
    roc_error = f"try_divide(sum(IF(mixed, positives / 2 * negatives, 0D)), {N_PAIRS})"
    aggregates = {
        "n_rows": "sum(positives + negatives)",
        "n_positives": "sum(positives)",
        "roc_auc": AUC_AGGREGATES["roc_auc"],
        "pr_auc": f"try_divide(sum(positives * ({max_precision} + {min_precision}) / 2), sum(positives))",
        "error": f"greatest({roc_error}, {pr_error})",
    }
    estimates_df = (
        _binned_score_curve(scores_df, keys)
        .groupBy(*keys)
        .agg(*to_aliased_columns(aggregates))
    )
    return _fall_back_to_exact(
        estimates_df, scores_df, keys, tolerance, lambda df: compute_metrics(df, keys)
    )


def estimate_best_threshold(
    scores_df: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Find a threshold whose F1 is within ``tolerance`` of the optimum for each non-null group.

    The counts at that threshold are exact.
    """
    columns = [*keys, *_COUNT_EXPRS, "threshold", "tp", "fp", f"{RATES['f1']} AS f1"]
    # F1 at any threshold in a bin is bounded by including all its positives and none of its negatives.
    f1_upper_bound = ratio_or_zero(
        "2 * tp", "2 * tp + fp - IF(mixed, negatives, 0) + fn"
    )
    estimates_df = (
        _binned_score_curve(scores_df, keys)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                {
                    "best": ThresholdPolicy("f1").best_point(),
                    "ceiling": f"max({f1_upper_bound})",
                }
            )
        )
        .select(*keys, "best.*", "ceiling")
        .selectExpr(*columns, f"ceiling - {RATES['f1']} AS error")
    )

    def compute_exact(df: DataFrame) -> DataFrame:
        return choose_thresholds(df, keys, {"f1": ThresholdPolicy("f1")}).selectExpr(
            *columns
        )

    return _fall_back_to_exact(estimates_df, scores_df, keys, tolerance, compute_exact)
