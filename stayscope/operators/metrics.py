"""Compute exact binary classification metrics for any number of groups at once.

The input is a table of *scores*: group ``keys``, ``y_true`` (0 or 1) and ``y_prob``. A row is
flagged (predicted positive) when its ``y_prob`` is at or above the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from stayscope.functions.fractions import ratio_or_zero
from stayscope.functions.sql import array_of, literal, to_aliased_columns, struct_of
from stayscope.operators.ordering import (
    bucketed_totals,
    measure_bucket_count,
    window_totals,
)
from stayscope.schema import SEED
from stayscope.settings import GROUP_ROWS

DEFAULT_THRESHOLD = 0.5
CONFUSION = ("tp", "fp", "fn", "tn")

# Numerator and denominator of each rate, in terms of the confusion counts.
RATE_FRACTIONS = {
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
RATES = {name: ratio_or_zero(*fraction) for name, fraction in RATE_FRACTIONS.items()}
FLAGGED_RATE = ratio_or_zero("tp + fp", "tp + fp + fn + tn")
SIZE_METRICS = {
    "n_rows": "tp + fp + fn + tn",
    "n_positives": "tp + fn",
    "prevalence": "try_divide(tp + fn, tp + fp + fn + tn)",
}

CLASS_COUNT_AGGREGATES = {
    "positives": "count_if(y_true = 1)",
    "negatives": "count_if(y_true = 0)",
}
N_PAIRS = "DOUBLE(sum(positives)) * sum(negatives)"

# Aggregates over a score curve. ROC-AUC gives tied pairs half weight. PR-AUC is average precision,
# a step function, whereas Spark's built-in evaluator interpolates.
AUC_AGGREGATES = {
    "roc_auc": f"try_divide(sum(negatives * (tp - positives / 2)), {N_PAIRS})",
    "pr_auc": "try_divide(sum(positives * (tp / (tp + fp))), sum(positives))",
}

_SAMPLED_SCORES_PER_SLICE = 1_000


def filter_valid_scores(predictions: DataFrame, stage: str | None = None) -> DataFrame:
    """Keep predictions with a 0/1 label and a probability in [0, 1], optionally for one stage."""
    valid_df = predictions.filter("y_true IN (0, 1) AND y_prob >= 0 AND y_prob <= 1")
    return valid_df if stage is None else valid_df.filter(f"stage = {literal(stage)}")


def confusion_aggregates(threshold: str) -> dict[str, str]:
    """Build SQL aggregates for the four cells of the confusion matrix."""
    is_flagged = f"y_prob >= {threshold}"
    return {
        "tp": f"count_if({is_flagged} AND y_true = 1)",
        "fp": f"count_if({is_flagged} AND y_true = 0)",
        "fn": f"count_if(NOT {is_flagged} AND y_true = 1)",
        "tn": f"count_if(NOT {is_flagged} AND y_true = 0)",
    }


def confusion_aggregates_from_counts(is_flagged: str) -> dict[str, str]:
    """Build ``confusion_aggregates`` for pre-aggregated ``positives`` and ``negatives``."""
    return {
        "tp": f"coalesce(sum(IF({is_flagged}, positives, 0)), 0)",
        "fp": f"coalesce(sum(IF({is_flagged}, negatives, 0)), 0)",
        "fn": f"coalesce(sum(IF({is_flagged}, 0, positives)), 0)",
        "tn": f"coalesce(sum(IF({is_flagged}, 0, negatives)), 0)",
    }


def confusion_counts(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each group's confusion matrix from a batch or streaming DataFrame."""
    return scores.groupBy(*keys).agg(
        *to_aliased_columns(confusion_aggregates(literal(threshold)))
    )


def with_rates(
    counts: DataFrame, flagged_rate_column: str = "flagged_rate"
) -> DataFrame:
    """Add precision, recall, F1 and the flagged rate; each is 0 if its denominator is 0."""
    return counts.select(
        "*", *to_aliased_columns({**RATES, flagged_rate_column: FLAGGED_RATE})
    )


def with_confusion(cumulative_df: DataFrame) -> DataFrame:
    """Derive confusion counts from running totals in descending score order."""
    return cumulative_df.selectExpr(
        *(
            name
            for name in cumulative_df.columns
            if not name.startswith(("running_", "total_"))
        ),
        "running_positives AS tp",
        "running_negatives AS fp",
        "total_positives - running_positives AS fn",
        "total_negatives - running_negatives AS tn",
    )


def score_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group, using each distinct score as a ``threshold``.

    ``positives`` and ``negatives`` count the rows with exactly that score. Tied scores are
    aggregated before the shuffle. Large groups are then summed in buckets bounded by sampled score
    quantiles, so clustered scores do not cause skew. Sampling never affects the result.
    """
    counts = scores.groupBy(*keys, col("y_prob").alias("threshold")).agg(
        *to_aliased_columns(CLASS_COUNT_AGGREGATES)
    )
    order_by = [desc("threshold")]
    measures = list(CLASS_COUNT_AGGREGATES)
    n_buckets = measure_bucket_count(scores, keys)
    if n_buckets == 1:
        return with_confusion(window_totals(counts, keys, order_by, measures))
    boundaries = _bucket_boundaries(scores, n_buckets)
    bucketed_df = Bucketizer(
        splits=boundaries, inputCol="threshold", outputCol="band"
    ).transform(counts)
    return with_confusion(
        bucketed_totals(bucketed_df, keys, -col("band"), order_by, measures).drop(
            "band"
        )
    )


def _bucket_boundaries(scores: DataFrame, n_buckets: int) -> list[float]:
    fraction = min(1.0, _SAMPLED_SCORES_PER_SLICE / GROUP_ROWS.of(scores.sparkSession))
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    sample = scores.select("y_prob").sample(fraction, SEED)
    quantiles = sample.approxQuantile(
        "y_prob", probabilities, relativeError=0.25 / n_buckets
    )
    return sorted({-math.inf, 0.0, *quantiles, math.inf})


def compute_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-group row counts, AUCs, and confusion counts and rates at ``threshold``."""
    confusion_exprs = confusion_aggregates_from_counts(
        f"threshold >= {literal(threshold)}"
    )
    metrics_df = (
        score_curve(scores, keys)
        .groupBy(*keys)
        .agg(*to_aliased_columns({**confusion_exprs, **AUC_AGGREGATES}))
    )
    return with_rates(metrics_df).select("*", *to_aliased_columns(SIZE_METRICS))


def class_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five rows per confusion matrix: each class, accuracy, macro and weighted averages."""
    return with_class_report(counts).selectExpr(*keys, "inline(classification_report)")


def with_class_report(counts: DataFrame) -> DataFrame:
    """Add the rows of ``class_report`` as the array ``classification_report``."""
    negative_class_rates = {
        "precision": ratio_or_zero("tn", "tn + fn"),
        "recall": ratio_or_zero("tn", "tn + fp"),
        "f1": ratio_or_zero("2 * tn", "2 * tn + fn + fp"),
    }
    n_negatives = "(tn + fp)"
    n_positives = "(tp + fn)"
    n_rows = "(tp + fp + fn + tn)"
    accuracy = {
        "precision": "NULL",
        "recall": "NULL",
        "f1": ratio_or_zero("tp + tn", n_rows),
    }
    macro = {
        name: f"({negative_class_rates[name]} + {RATES[name]}) / 2" for name in RATES
    }
    weighted = {
        name: ratio_or_zero(
            f"{negative_class_rates[name]} * {n_negatives} + {RATES[name]} * {n_positives}",
            n_rows,
        )
        for name in RATES
    }
    report_rows = [
        ("No Attrition", negative_class_rates, n_negatives),
        ("Attrition", RATES, n_positives),
        ("accuracy", accuracy, n_rows),
        ("macro avg", macro, n_rows),
        ("weighted avg", weighted, n_rows),
    ]
    records = (
        {"report_row": literal(name), **rates, "support": n}
        for name, rates, n in report_rows
    )
    return counts.selectExpr(
        "*", f"{array_of(map(struct_of, records))} AS classification_report"
    )
