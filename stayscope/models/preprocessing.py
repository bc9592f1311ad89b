"""Fit category encodings and feature scaling on a model's training rows only."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct

from stayscope.errors import ConfigurationError
from stayscope.functions.features import (
    ANOMALY_FLAG,
    CLAMPED_TENURE,
    ENGINEERED_FEATURES,
)
from stayscope.functions.sql import (
    array_of,
    literal,
    to_aliased_columns,
    inline_records,
    struct_of,
)
from stayscope.models.terms import BINARY, INDICATOR, NUMBER, Term
from stayscope.operators.features import Treatment
from stayscope.operators.frequencies import value_counts
from stayscope.operators.splits import N_FOLDS
from stayscope.schema import (
    BINARY_VALUES,
    CONTINUOUS_COLUMNS,
    SUSPECTED_LEAKAGE_COLUMNS,
    NOMINAL_COLUMNS,
    ORDINAL_COLUMNS,
)
from stayscope.sources.tables import collect_parameters
from stayscope.threads import run_in_parallel

FOLD_KEYS = ("fold_column", "held_out")


@dataclass(frozen=True)
class FeatureSet:
    """A model's unscaled and scaled input columns, which follow the nominal and binary ones."""

    name: str
    plain: tuple[str, ...]
    scaled: tuple[str, ...]

    def without(self, columns: Sequence[str], name: str) -> FeatureSet:
        if unknown := [
            column for column in columns if column not in self.plain + self.scaled
        ]:
            raise ConfigurationError(
                f"Not numeric or derived features of {self.name!r}: {unknown}"
            )
        return FeatureSet(
            name,
            tuple(column for column in self.plain if column not in columns),
            tuple(column for column in self.scaled if column not in columns),
        )


PRIMARY = FeatureSet(
    "primary",
    plain=(*ORDINAL_COLUMNS, ANOMALY_FLAG),
    scaled=(
        *CONTINUOUS_COLUMNS,
        *(name for name in ENGINEERED_FEATURES if name != ANOMALY_FLAG),
    ),
)
CLAMPED = FeatureSet("clamped", PRIMARY.plain, (*PRIMARY.scaled, CLAMPED_TENURE))
SENSITIVITY = PRIMARY.without(SUSPECTED_LEAKAGE_COLUMNS, name="sensitivity")
FEATURE_SETS = (PRIMARY, CLAMPED, SENSITIVITY)


def get_feature_set(treatment: Treatment) -> FeatureSet:
    return CLAMPED if treatment.clamps else PRIMARY


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing statistics fitted on one training set and shared by all feature sets."""

    categories: dict[str, set[str]] = field(default_factory=dict)
    scaling: dict[str, tuple[float, float]] = field(default_factory=dict)
    class_sizes: dict[int, int] = field(default_factory=dict)

    def terms(self, features: FeatureSet) -> tuple[Term, ...]:
        """Return the terms in order. Each nominal column's first category is the baseline."""
        return (
            *(
                Term(f"{column}_{category}", column, INDICATOR, category)
                for column in NOMINAL_COLUMNS
                for category in sorted(self.categories.get(column, ()))[1:]
            ),
            *(Term(column, column, BINARY) for column in BINARY_VALUES),
            *(Term(column, column, NUMBER) for column in features.plain),
            *(
                Term(
                    column, column, NUMBER, None, *self.scaling.get(column, (0.0, 1.0))
                )
                for column in features.scaled
            ),
        )


def compute_partial_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute partial aggregates per group and scaled column that can be merged exactly."""
    moments = {"total": "sum", "variance": "var_pop", "low": "min", "high": "max"}
    records = (
        {
            "column_name": literal(name),
            "n_rows": "count(*)",
            **{
                moment: f"{function}(DOUBLE({name}))"
                for moment, function in moments.items()
            },
        }
        for name in CLAMPED.scaled
    )
    wide_df = df.groupBy(*by).agg(
        *to_aliased_columns({"moments": array_of(map(struct_of, records))})
    )
    return wide_df.select(*by, inline("moments")).filter("n_rows > 0")


def compute_scaling_statistics(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments into ``n_fit``, the mean and the population std (1 if constant).

    ``moments`` is the output of ``compute_partial_moments``.
    """
    keys = [*by, "column_name"]
    window = Window.partitionBy(*keys)
    sum_of_squares = "sum(n_rows * (variance + power(total / n_rows - center, 2)))"
    stddev = f"IF(min(low) = max(high), 1D, sqrt({sum_of_squares} / sum(n_rows)))"
    return (
        moments.withColumn(
            "center", F.sum("total").over(window) / F.sum("n_rows").over(window)
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                {"n_fit": "sum(n_rows)", "center": "max(center)", "spread": stddev}
            )
        )
        .withColumnRenamed("column_name", "feature")
    )


def expand_to_training_folds(
    summaries: DataFrame, fold_columns: Sequence[str], n_folds: int
) -> DataFrame:
    """Replicate per-fold summaries for each ``fold_column`` and ``held_out`` fold except their own."""
    fold_records = (
        {"fold_column": literal(column), "held_out": str(fold), "own_fold": column}
        for column in fold_columns
        for fold in range(n_folds)
    )
    return summaries.selectExpr("*", inline_records(fold_records)).filter(
        "held_out <> own_fold"
    )


def compute_fold_scaling(
    train: DataFrame, fold_columns: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute scaling statistics per ``fold_column`` and ``held_out`` fold in a single scan."""
    moments = expand_to_training_folds(
        compute_partial_moments(train, fold_columns), fold_columns, n_folds
    )
    return compute_scaling_statistics(moments, FOLD_KEYS)


def _collect_preprocessors(
    scaling: DataFrame, counts: DataFrame, by: Sequence[str]
) -> dict[tuple, Preprocessor]:
    # Aggregate to one row per distinct category, so the parameter row limit counts categories.
    group_counts = collect_list(struct(*by, "label", "n_rows")).alias("uses")
    counts = counts.groupBy("column_name", "value").agg(group_counts)
    statistics, categories = run_in_parallel(
        scaling.sparkSession,
        scaling.collect,
        lambda: collect_parameters(counts, "categories"),
    )
    fitted: dict[tuple, Preprocessor] = defaultdict(Preprocessor)
    for row in statistics:
        fitted[tuple(row[key] for key in by)].scaling[row.feature] = (
            row.center,
            row.spread,
        )
    for column_name, value, rows in categories:
        for row in rows:
            preprocessor = fitted[tuple(row[key] for key in by)]
            preprocessor.categories.setdefault(column_name, set()).add(value)
            if column_name == NOMINAL_COLUMNS[0]:
                preprocessor.class_sizes[row.label] = (
                    preprocessor.class_sizes.get(row.label, 0) + row.n_rows
                )
    return fitted


def fit_train_preprocessor(train: DataFrame) -> Preprocessor:
    """Fit a preprocessor on all of ``train``, which must contain only usable rows."""
    scaling = compute_scaling_statistics(compute_partial_moments(train, []), [])
    return _collect_preprocessors(
        scaling, value_counts(train, NOMINAL_COLUMNS, ["label"]), []
    )[()]


def fit_fold_preprocessors(
    train: DataFrame, fold_columns: Sequence[str], n_folds: int = N_FOLDS
) -> dict[str, list[Preprocessor]]:
    """Fit one preprocessor per fold column and held-out fold, using only the remaining folds."""
    fold_counts = value_counts(train, NOMINAL_COLUMNS, ["label", *fold_columns])
    counts = (
        expand_to_training_folds(fold_counts, fold_columns, n_folds)
        .groupBy(*FOLD_KEYS, "column_name", "value", "label")
        .agg(*to_aliased_columns({"n_rows": "sum(n_rows)"}))
    )
    fitted = _collect_preprocessors(
        compute_fold_scaling(train, fold_columns, n_folds), counts, FOLD_KEYS
    )
    return {
        column: [fitted[column, fold] for fold in range(n_folds)]
        for column in fold_columns
    }
