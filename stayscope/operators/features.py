"""Add derived features and handle rows with inconsistent tenure values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscope.errors import ConfigurationError
from stayscope.functions.features import (
    ANOMALY_FLAG,
    CLAMPED_TENURE,
    DERIVED_FEATURES,
    IS_SCORABLE,
    IS_TRAINABLE,
    LABEL,
    UNSCORABLE_REASON,
    UNTRAINABLE_REASON,
)
from stayscope.functions.sql import literal, inline_records
from stayscope.schema import PROFILE_COLUMNS
from stayscope.sources.tables import require_columns


def with_features(
    df: DataFrame, features: Mapping[str, str] = DERIVED_FEATURES
) -> DataFrame:
    """Add or recompute the feature columns, leaving other columns unchanged."""
    require_columns(df, PROFILE_COLUMNS, "Feature input")
    return df.withColumns({name: expr(sql) for name, sql in features.items()})


def scorable_rows(employees: DataFrame) -> DataFrame:
    """Return employees eligible for scoring, with their derived features."""
    return with_features(employees.filter(IS_SCORABLE))


def unscorable_rows(employees: DataFrame) -> DataFrame:
    """Return employees ineligible for scoring, with a ``reason``."""
    rejected_df = employees.filter(f"NOT ({IS_SCORABLE})")
    return rejected_df.selectExpr("*", f"{UNSCORABLE_REASON} AS reason")


def usable_rows(employees: DataFrame) -> DataFrame:
    """Return employees eligible for training, with derived features and a 0/1 ``label``."""
    return with_features(
        employees.filter(IS_TRAINABLE), {**DERIVED_FEATURES, "label": LABEL}
    )


def unusable_rows(employees: DataFrame) -> DataFrame:
    """Return employees ineligible for training, with a ``reason``."""
    rejected_df = employees.filter(f"({IS_TRAINABLE}) IS NOT TRUE")
    return rejected_df.selectExpr("*", f"{UNTRAINABLE_REASON} AS reason")


@dataclass(frozen=True)
class Treatment:
    """A strategy for handling rows with more years in the role than at the company.

    Every treatment flags these rows. Test rows are never dropped, so all treatments are evaluated
    on the same test set.
    """

    name: str
    clamps: bool = False
    excludes: bool = False

    @property
    def trains_on(self) -> str:
        """The SQL predicate that selects which training rows to keep."""
        return f"{ANOMALY_FLAG} = 0" if self.excludes else "TRUE"

    @property
    def fold_column(self) -> str:
        """The fold assignment column that covers exactly the retained rows."""
        return "exclude_fold" if self.excludes else "fold"


FLAG_ONLY = Treatment("flag_only")
CLAMP_AND_FLAG = Treatment("clamp_and_flag", clamps=True)
EXCLUDE = Treatment("exclude", excludes=True)
TREATMENTS = {
    treatment.name: treatment for treatment in (FLAG_ONLY, CLAMP_AND_FLAG, EXCLUDE)
}


def get_treatment(name: str) -> Treatment:
    if name not in TREATMENTS:
        raise ConfigurationError(
            f"Unknown treatment {name!r}; choose from {list(TREATMENTS)}"
        )
    return TREATMENTS[name]


def get_fold_columns(treatments: Iterable[Treatment]) -> list[str]:
    """Return the distinct fold columns used by the treatments."""
    return sorted({treatment.fold_column for treatment in treatments})


def apply_treatments(split_df: DataFrame, treatments: Sequence[Treatment]) -> DataFrame:
    """Return one row per ``treatment`` and retained employee. Requires a ``split`` column."""
    variants = (
        {
            "treatment": literal(treatment.name),
            "_kept": f"split = 'test' OR {treatment.trains_on}",
            "_clamped": literal(treatment.clamps),
        }
        for treatment in treatments
    )
    return (
        split_df.selectExpr("*", inline_records(variants))
        .filter("_kept")
        .withColumn(CLAMPED_TENURE, expr(f"IF(_clamped, {CLAMPED_TENURE}, NULL)"))
        .drop("_kept", "_clamped")
    )
