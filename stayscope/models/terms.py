"""Model terms, which define how each feature is encoded from an employee record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscope.errors import ValidationError
from stayscope.functions.sql import array_of, case_when, quote_identifier, literal
from stayscope.schema import BINARY_VALUES

INDICATOR = "indicator"
BINARY = "binary"
NUMBER = "number"


@dataclass(frozen=True)
class Term:
    """An encoded feature. Terms of a linear model also store their ``coefficient``.

    An indicator is 1 where the source equals ``category``, so an unseen category encodes as all
    zeros. A binary term is 0 or 1, or -1 for an unknown value. Numeric terms are centered and scaled.
    """

    feature: str
    source_column: str
    kind: str
    category: str | None = None
    center: float = 0.0
    spread: float = 1.0
    coefficient: float | None = None

    def __post_init__(self) -> None:
        if self.kind not in (INDICATOR, BINARY, NUMBER):
            raise ValidationError(
                f"Term {self.feature!r} has unknown kind {self.kind!r}"
            )

    @property
    def scaling(self) -> tuple[float, float]:
        """The effective (center, spread). Only numeric terms are scaled."""
        return (self.center, self.spread) if self.kind == NUMBER else (0.0, 1.0)

    @property
    def slope(self) -> float:
        """The change in log-odds per unit of the unscaled input."""
        _, spread = self.scaling
        return self.coefficient / spread

    @property
    def input_sql(self) -> str:
        """The SQL expression for the unscaled value, often shared by terms of different models."""
        source = quote_identifier(self.source_column)
        if self.kind == INDICATOR:
            return f"IF({source} = {literal(self.category)}, 1D, 0D)"
        if self.kind == BINARY:
            codes = enumerate(BINARY_VALUES.get(self.source_column, ()))
            return case_when(
                ((f"{source} = {literal(v)}", f"{i}D") for i, v in codes), "-1D"
            )
        return f"DOUBLE({source})"

    @property
    def value_sql(self) -> str:
        center, spread = self.scaling
        if (center, spread) == (0.0, 1.0):
            return self.input_sql
        return f"(({self.input_sql} - {literal(center)}) / {literal(spread)})"

    def value_of(self, unscaled: float) -> float:
        center, spread = self.scaling
        return (unscaled - center) / spread


def values_sql(terms: Sequence[Term]) -> str:
    """Return a SQL array expression of the encoded values, in term order."""
    return array_of(term.value_sql for term in terms)


def encode(rows: DataFrame, terms: Sequence[Term], keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and an encoded ``features`` array.

    ``rows`` must already contain the derived feature columns.
    """
    return rows.selectExpr(*keep, f"{values_sql(terms)} AS features")


def encode_per_fit(
    rows: DataFrame, terms: Sequence[Term], keep: Sequence[str]
) -> DataFrame:
    """Like ``encode``, but pass the scaling parameters as data to keep them out of generated code.

    Each fold has its own terms, and the codegen overhead of a class per fold outweighs the speedup.
    """
    scalings_sql = array_of(
        f"array({literal(t.scaling[0])}, {literal(t.scaling[1])})" for t in terms
    )
    inputs_sql = array_of(term.input_sql for term in terms)
    scaled_sql = f"zip_with({inputs_sql}, {scalings_sql}, (input, by) -> (input - by[0]) / by[1])"
    return rows.selectExpr(*keep, f"{scaled_sql} AS features")
