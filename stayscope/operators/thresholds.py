"""Select and evaluate decision thresholds for flagging at-risk employees."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscope.errors import ConfigurationError
from stayscope.functions.fractions import ratio_at_least, ratio_sort_key
from stayscope.functions.sql import (
    array_of,
    case_when,
    literal,
    to_aliased_columns,
    inline_records,
    struct_of,
)
from stayscope.operators.metrics import (
    AUC_AGGREGATES,
    CLASS_COUNT_AGGREGATES,
    CONFUSION,
    DEFAULT_THRESHOLD,
    RATE_FRACTIONS,
    RATES,
    SIZE_METRICS,
    score_curve,
    confusion_aggregates_from_counts,
    with_rates,
)

THRESHOLD_GRID = tuple(percent / 100 for percent in range(10, 95, 5))


@dataclass(frozen=True)
class ThresholdPolicy:
    """Maximise ``metric`` over thresholds that meet the constraints, or over all if none does."""

    metric: str = "f1"
    min_recall: float | None = None
    min_precision: float | None = None

    def __post_init__(self) -> None:
        if self.metric not in RATES:
            raise ConfigurationError(
                f"Unknown metric {self.metric!r}; choose from {list(RATES)}"
            )

    def best_point(self) -> str:
        """Build a SQL aggregate for a score curve's best point; ties go to the lowest threshold."""
        constraints = {"recall": self.min_recall, "precision": self.min_precision}
        conditions = [
            ratio_at_least(*RATE_FRACTIONS[rate], minimum)
            for rate, minimum in constraints.items()
            if minimum is not None
        ]
        candidate = {
            "constraints_met": " AND ".join(conditions) or "TRUE",
            "merit": ratio_sort_key(*RATE_FRACTIONS[self.metric]),
            "lowness": "-threshold",
            **{name: name for name in ("threshold", *CONFUSION)},
        }
        return f"max({struct_of(candidate)})"


def choose_thresholds(
    scores: DataFrame, keys: Sequence[str], policies: Mapping[str, ThresholdPolicy]
) -> DataFrame:
    """Return the best threshold, its confusion counts and rates, and AUCs per group and ``policy``.

    Every distinct score is a candidate. All policies share one pass over the curve.
    """
    best_points = {
        f"pick_{i}": policy.best_point() for i, policy in enumerate(policies.values())
    }
    fields = ("constraints_met", "threshold", *CONFUSION)
    records = (
        {"policy": literal(name), **{field: f"{point_col}.{field}" for field in fields}}
        for name, point_col in zip(policies, best_points, strict=True)
    )
    selected = (
        score_curve(scores, keys)
        .groupBy(*keys)
        .agg(*to_aliased_columns({**best_points, **AUC_AGGREGATES}))
    )
    return with_rates(
        selected.selectExpr(*keys, inline_records(records), *AUC_AGGREGATES),
        "predicted_positive_rate",
    )


def compare_to_best_threshold(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's metrics at its current ``threshold``, plus the F1-optimal threshold."""
    curve = score_curve(
        scores.withColumnRenamed("threshold", "in_use"), [*keys, "in_use"]
    )
    aggregates = {
        **confusion_aggregates_from_counts("threshold >= in_use"),
        **AUC_AGGREGATES,
        "best": ThresholdPolicy().best_point(),
    }
    metrics = with_rates(
        curve.groupBy(*keys, "in_use").agg(*to_aliased_columns(aggregates))
    )
    return metrics.select("*", *to_aliased_columns(SIZE_METRICS)).selectExpr(
        *keys,
        "n_rows",
        "in_use AS threshold",
        *CONFUSION,
        *RATES,
        "flagged_rate",
        "prevalence",
        *AUC_AGGREGATES,
        "best.threshold AS best_threshold",
        "2 * best.tp / (2 * best.tp + best.fp + best.fn) AS best_f1",
    )


def best_threshold(
    scores: DataFrame, policy: ThresholdPolicy = ThresholdPolicy()
) -> float:
    """Return the best threshold under ``policy``, or the default if there are no scores."""
    threshold = (
        score_curve(scores, [])
        .selectExpr(f"{policy.best_point()}.threshold")
        .first()[0]
    )
    return DEFAULT_THRESHOLD if threshold is None else threshold


def evaluate_operating_points(
    scores: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return confusion counts, rates, PR-AUC and ROC-AUC for each named ``operating_point``."""
    records = (
        {
            "operating_point": literal(name),
            "threshold": literal(threshold),
            **confusion_aggregates_from_counts(f"threshold >= {literal(threshold)}"),
            **AUC_AGGREGATES,
        }
        for name, threshold in thresholds.items()
    )
    counts = score_curve(scores, []).selectExpr(inline_records(records))
    return with_rates(counts).select("*", *to_aliased_columns(SIZE_METRICS))


def evaluate_threshold_grid(
    scores: DataFrame, keys: Sequence[str], grid: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Return each group's confusion counts and rates at every threshold in ``grid``.

    Scores are first bucketed by the highest threshold they meet, so only the bucket counts are
    exploded across thresholds.
    """
    threshold_literals = [
        literal(float(threshold)) for threshold in sorted(set(grid), reverse=True)
    ]
    bucket_expr = case_when(
        (f"y_prob >= {threshold}", threshold) for threshold in threshold_literals
    )
    counts = (
        scores.groupBy(*keys, expr(f"{bucket_expr} AS reached"))
        .agg(*to_aliased_columns(CLASS_COUNT_AGGREGATES))
        .selectExpr("*", f"explode({array_of(threshold_literals)}) AS threshold")
        .groupBy(*keys, "threshold")
        .agg(
            *to_aliased_columns(
                confusion_aggregates_from_counts("reached >= threshold")
            )
        )
    )
    flagged_rate_col = "predicted_positive_rate"
    return with_rates(counts, flagged_rate_col).select(
        *keys, "threshold", *RATES, flagged_rate_col, *CONFUSION
    )
