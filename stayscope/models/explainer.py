"""Additive feature attributions for linear models.

A term's *attribution* is its coefficient times its value's deviation from the training mean.
The attributions sum to the log-odds minus a *base value*, and they are the model's exact
Shapley values assuming feature independence (Lundberg and Lee, 2017).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import MissingInputError
from stayscope.functions.risk import local_direction
from stayscope.functions.sql import (
    array_of,
    isolate_codegen,
    literal,
    once,
    struct_of,
    sum_of,
)
from stayscope.models.linear import LinearModel, lookup_by_requested_model
from stayscope.models.terms import Term
from stayscope.schema import ID
from stayscope.sources.artifacts import read_parquet, write_table
from stayscope.sources.tables import collect_parameters, create_small_df

# Maximum allowed difference between the log-odds and the base value plus attributions.
ADDITIVITY_TOLERANCE = 1e-4

_SAVED_SCHEMA = (
    "model_tag string, term_no int, feature string, coefficient double, input_mean double, "
    "background_mean double, base_value double, n_background bigint"
)


@dataclass(frozen=True)
class Explainer:
    """A model's terms and the means of their unscaled inputs over the background dataset.

    If the background dataset is empty, the means and therefore all attributions are null.
    """

    terms: tuple[Term, ...]
    input_means: tuple[float | None, ...]
    n_background: int

    @property
    def means(self) -> list[float | None]:
        pairs = zip(self.terms, self.input_means, strict=True)
        return [
            term.value_of(mean) if self.n_background else None for term, mean in pairs
        ]

    def base_value(self, intercept: float) -> float | None:
        """Return the mean log-odds over the background dataset."""
        if not self.n_background:
            return None
        pairs = zip(self.terms, self.means, strict=True)
        return intercept + math.fsum(term.coefficient * mean for term, mean in pairs)

    @property
    def attributions_sql(self) -> list[str]:
        return [
            f"{literal(term.slope)} * ({term.input_sql} - {literal(mean)})"
            for term, mean in zip(self.terms, self.input_means, strict=True)
        ]

    @property
    def features_sql(self) -> str:
        return array_of(literal(term.feature) for term in self.terms)


def fit_explainers(
    df: DataFrame, terms: Mapping[str, Sequence[Term]]
) -> dict[str, Explainer]:
    """Fit an explainer per model tag in one training data scan, averaging shared inputs once."""
    inputs = list(
        dict.fromkeys(term.input_sql for group in terms.values() for term in group)
    )
    n_rows, sums = df.selectExpr(
        "count(*)", array_of(f"sum({sql})" for sql in inputs)
    ).first()
    means = dict(
        zip(inputs, (total / n_rows if n_rows else None for total in sums), strict=True)
    )
    return {
        tag: Explainer(
            tuple(group), tuple(means[term.input_sql] for term in group), n_rows
        )
        for tag, group in terms.items()
    }


def save_explainers(
    spark: SparkSession,
    models: Sequence[LinearModel],
    explainers: Mapping[str, Explainer],
    path: str,
) -> None:
    """Write one row per model and term."""
    rows = []
    for model in models:
        explainer = explainers[model.tag]
        model_stats = (explainer.base_value(model.intercept), explainer.n_background)
        term_stats = zip(
            explainer.terms, explainer.input_means, explainer.means, strict=True
        )
        for term_no, (term, *means) in enumerate(term_stats, start=1):
            rows.append(
                (
                    model.tag,
                    term_no,
                    term.feature,
                    term.coefficient,
                    *means,
                    *model_stats,
                )
            )
    write_table(create_small_df(spark, rows, _SAVED_SCHEMA).coalesce(1), path)


def read_explainers(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``save_explainers``."""
    return read_parquet(spark, path, _SAVED_SCHEMA, "Saved explainer")


def load_explainers(
    spark: SparkSession, path: str, terms: Mapping[str, Sequence[Term]]
) -> dict[str, Explainer]:
    """Load an explainer per model tag from a saved table, without scanning the training data."""
    saved = collect_parameters(read_explainers(spark, path), "explainer terms")
    explainers = {}
    for tag, model_terms in terms.items():
        rows = sorted(
            (row for row in saved if row.model_tag == tag), key=lambda row: row.term_no
        )
        saved_terms = [(row.feature, row.coefficient) for row in rows]
        if saved_terms != [(term.feature, term.coefficient) for term in model_terms]:
            raise MissingInputError(
                f"No explainer for this version of model {tag!r} at {path}"
            )
        means = tuple(row.input_mean for row in rows)
        explainers[tag] = Explainer(tuple(model_terms), means, rows[0].n_background)
    return explainers


def with_top_attributions(
    rows: DataFrame, explainer: Explainer, n_terms: int
) -> DataFrame:
    """Add ``top_positions`` and ``top_attributions`` for the top terms by absolute attribution.

    Ties are broken by term order. Ranking happens within each row, which avoids a shuffle and
    exploding to one row per feature.
    """
    exprs = explainer.attributions_sql
    keys = array_of(f"-abs({sql})" for sql in exprs)
    positions = f"sequence(0, {len(exprs) - 1})"
    # arrays_zip names the fields of its structs 0, 1 and 2.
    top = f"slice(sort_array(arrays_zip({keys}, {positions}, {array_of(exprs)})), 1, {n_terms})"
    return rows.selectExpr(
        "*", f"{top}.`1` AS top_positions", f"{top}.`2` AS top_attributions"
    )


def select_top_terms(
    rows: DataFrame, explainer: Explainer, n_terms: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` plus the top terms' names and attributions in wide format."""
    indices = range(n_terms)
    names = explainer.features_sql
    return with_top_attributions(rows, explainer, n_terms).selectExpr(
        *keep_cols,
        *(
            f"get({names}, get(top_positions, {i})) AS top_feature_{i + 1}"
            for i in indices
        ),
        *(f"get(top_attributions, {i}) AS top_attribution_{i + 1}" for i in indices),
    )


def explode_top_terms(
    rows: DataFrame, explainer: Explainer, n_terms: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and ``feature_rank``, with each attribution's components."""
    constants = array_of(
        struct_of(
            {
                "feature": literal(term.feature),
                "coefficient": literal(term.coefficient),
                "center": literal(term.scaling[0]),
                "spread": literal(term.scaling[1]),
                "mean": literal(mean),
            }
        )
        for term, mean in zip(explainer.terms, explainer.means, strict=True)
    )
    inputs = array_of(term.input_sql for term in explainer.terms)
    scaled_value = "(inputs[position] - term.center) / term.spread"
    attribution = "top_attributions[place]"
    return (
        with_top_attributions(rows, explainer, n_terms)
        .selectExpr(
            *keep_cols, "top_positions", "top_attributions", f"{inputs} AS inputs"
        )
        .selectExpr("*", "posexplode_outer(top_positions) AS (place, position)")
        .selectExpr("*", f"{constants}[position] AS term")
        .selectExpr(
            *keep_cols,
            "place + 1 AS feature_rank",
            "term.feature",
            "term.coefficient",
            f"{scaled_value} AS transformed_value",
            f"{scaled_value} - term.mean AS deviation",
            f"{attribution} AS attribution",
            f"{local_direction(attribution)} AS direction",
        )
    )


def explain_requests(
    scored_df: DataFrame,
    models: Sequence[LinearModel],
    explainers: Mapping[str, Explainer],
    n_terms: int,
) -> DataFrame:
    """Add ``base_value``, ``top_features`` and ``top_attributions`` to scored requests.

    A request's inputs are computed once and its model's constants are looked up, so the cost per
    request does not grow with the number of models.
    """
    input_indices: dict[str, int] = {}

    def build_term_structs(model: LinearModel) -> str:
        explainer = explainers[model.tag]
        return array_of(
            struct_of(
                {
                    "feature": literal(term.feature),
                    "slot": str(
                        input_indices.setdefault(term.input_sql, len(input_indices))
                    ),
                    "slope": literal(term.slope),
                    "mean": literal(mean),
                }
            )
            for term, mean in zip(explainer.terms, explainer.input_means, strict=True)
        )

    terms = lookup_by_requested_model([build_term_structs(model) for model in models])
    base_values = (
        literal(explainers[model.tag].base_value(model.intercept)) for model in models
    )
    attribution = "term.slope * (inputs[term.slot] - term.mean)"
    entry = f"struct(-abs({attribution}), position, term.feature, {attribution} AS attribution)"
    ranked = f"sort_array(transform({terms}, (term, position) -> {entry}))"
    return (
        scored_df.selectExpr("*", f"{once(array_of(input_indices))} AS inputs")
        .selectExpr("*", f"slice({ranked}, 1, {n_terms}) AS strongest")
        .selectExpr(
            *scored_df.columns,
            f"DOUBLE({lookup_by_requested_model(base_values)}) AS base_value",
            "strongest.feature AS top_features",
            "strongest.attribution AS top_attributions",
        )
    )


def decompose(rows: DataFrame, model: LinearModel, explainer: Explainer) -> DataFrame:
    """Return each scorable row's ID, ``attributions`` in term order, base value and log-odds."""
    return rows.selectExpr(
        ID,
        f"{array_of(explainer.attributions_sql)} AS attributions",
        f"DOUBLE({literal(explainer.base_value(model.intercept))}) AS base_value",
        f"{model.log_odds_sql} AS log_odds",
    )


def compute_max_additivity_error(
    rows: DataFrame, model: LinearModel, explainer: Explainer
) -> DataFrame:
    """Return one row with the maximum error between base value plus attributions and log-odds."""
    total = sum_of(
        [literal(explainer.base_value(model.intercept)), *explainer.attributions_sql]
    )
    return rows.selectExpr(
        f"{literal(model.tag)} AS model_tag",
        "count(*) AS n_rows",
        f"max(abs({isolate_codegen(total)} - {model.log_odds_sql})) AS largest_gap",
    )
