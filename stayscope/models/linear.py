"""Persistence and scoring for logistic regression models.

A model has only a few dozen parameters, so it is compiled into a column expression. Scoring is
then a projection on the scan, with no join, shuffle or Python UDF.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import MissingInputError
from stayscope.functions.features import IS_SCORABLE
from stayscope.functions.risk import (
    DEFAULT_HIGH_RISK_THRESHOLD,
    probability,
    risk_label,
)
from stayscope.functions.sql import (
    isolate_codegen,
    case_when,
    literal,
    inline_records,
    sum_of,
)
from stayscope.models.terms import INDICATOR, Term
from stayscope.operators.features import with_features
from stayscope.operators.frequencies import value_counts
from stayscope.operators.requests import with_profiles
from stayscope.schema import BINARY_VALUES, TABLE_TYPES, to_ddl
from stayscope.sources import files
from stayscope.sources.artifacts import write_table
from stayscope.sources.tables import (
    collect_parameters,
    read_table,
    create_small_df,
    table_path,
)
from stayscope.sources.versioned import VersionStore
from stayscope.threads import run_in_parallel

LIVE = "live"

# Reference category of each nominal column, which saved models encode as all-zero indicators.
BASELINE_CATEGORIES = {
    "department": "Finance",
    "job_role": "Analyst",
    "marital_status": "Divorced",
}


@dataclass(frozen=True)
class LinearModel:
    """A logistic model, stored as one ``saved_models`` row and its ``model_terms`` rows."""

    tag: str
    model: str
    treatment: str
    intercept: float
    threshold: float | None
    terms: tuple[Term, ...]

    @property
    def high_risk_from(self) -> float:
        return DEFAULT_HIGH_RISK_THRESHOLD if self.threshold is None else self.threshold

    @property
    def log_odds_sql(self) -> str:
        return self.log_odds_where("TRUE")

    def log_odds_where(self, condition: str) -> str:
        """Return SQL that evaluates the log-odds only where ``condition`` holds, else null."""

        def contribution_sql(term: Term) -> str:
            center, _ = term.scaling
            centered = (
                f"({term.input_sql} - {literal(center)})" if center else term.input_sql
            )
            return f"{literal(term.slope)} * {centered}"

        total = sum_of([literal(self.intercept), *map(contribution_sql, self.terms)])
        return isolate_codegen(f"IF({condition}, {total}, NULL)")

    @property
    def probability_sql(self) -> str:
        return probability(self.log_odds_sql)

    def risk_label_sql(self, score: str) -> str:
        return risk_label(score, literal(self.high_risk_from))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``attrition_probability`` and ``risk_label``. Requires the derived features."""
        return df.selectExpr(
            "*", f"{self.probability_sql} AS attrition_probability"
        ).selectExpr(
            "*", f"{self.risk_label_sql('attrition_probability')} AS risk_label"
        )


def _get_published_versions(spark: SparkSession, model_dir: str) -> VersionStore:
    return VersionStore(spark, f"{model_dir}/published")


def _resolve_current_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the directory of the latest published model tables, falling back to ``model_dir``."""
    store = _get_published_versions(spark, model_dir)
    version = store.latest_version()
    return model_dir if version is None else store.folder(version)


def read_model_table(spark: SparkSession, model_dir: str, name: str) -> DataFrame:
    """Read the current version of ``saved_models`` or ``model_terms`` from ``model_dir``."""
    return read_table(spark, _resolve_current_dir(spark, model_dir), name)


def _read_terms(
    spark: SparkSession, model_dir: str, predicate: str
) -> dict[str, list[Term]]:
    terms_df = read_model_table(spark, model_dir, "model_terms").filter(predicate)
    terms = defaultdict(list)
    for row in sorted(
        collect_parameters(terms_df, "model terms"), key=lambda row: row.term_no
    ):
        terms[row.model_tag].append(Term(*(row[field.name] for field in fields(Term))))
    return terms


def _read_models(
    spark: SparkSession, model_dir: str, predicate: str
) -> list[LinearModel]:
    model_dir = _resolve_current_dir(spark, model_dir)
    models_df = read_table(spark, model_dir, "saved_models").filter(predicate)
    model_rows, terms = run_in_parallel(
        spark,
        lambda: collect_parameters(models_df, "saved models"),
        lambda: _read_terms(spark, model_dir, predicate),
    )
    if tags_without_terms := [
        row.model_tag for row in model_rows if row.model_tag not in terms
    ]:
        raise MissingInputError(
            f"Saved models {tags_without_terms} have no terms in {model_dir}"
        )
    return [LinearModel(*row, terms=tuple(terms[row.model_tag])) for row in model_rows]


def load_models(spark: SparkSession, model_dir: str) -> list[LinearModel]:
    """Load all saved models."""
    if models := _read_models(spark, model_dir, "TRUE"):
        return models
    raise MissingInputError(f"There is no saved model in {model_dir}")


def load_model(spark: SparkSession, model_dir: str, tag: str = LIVE) -> LinearModel:
    if models := _read_models(spark, model_dir, f"model_tag = {literal(tag)}"):
        return models[0]
    raise MissingInputError(f"Saved model {tag!r} not found in {model_dir}")


def load_terms(
    spark: SparkSession, model_dir: str, tag: str = LIVE
) -> tuple[Term, ...]:
    """Load only a saved model's terms, for callers that need no intercept or threshold."""
    if terms := _read_terms(spark, model_dir, f"model_tag = {literal(tag)}")[tag]:
        return tuple(terms)
    raise MissingInputError(f"Saved model {tag!r} has no terms in {model_dir}")


def save_model(spark: SparkSession, model: LinearModel, model_dir: str) -> None:
    """Upsert a model by tag, preserving the other models in ``model_dir``.

    Both tables are published as one new version, so an interrupted write leaves readers on the
    previous version.
    """
    model_row = (
        model.tag,
        model.model,
        model.treatment,
        model.intercept,
        model.threshold,
    )
    rows_by_table = {
        "model_terms": [
            (model.tag, i, *astuple(term)) for i, term in enumerate(model.terms, 1)
        ],
        "saved_models": [model_row],
    }
    store = _get_published_versions(spark, model_dir)
    current_dir = _resolve_current_dir(spark, model_dir)
    version = store.next_version()
    for name, rows in rows_by_table.items():
        table = create_small_df(spark, rows, to_ddl(TABLE_TYPES[name]))
        if files.exists(spark, table_path(current_dir, name)):
            other_models = read_table(spark, current_dir, name).filter(
                f"model_tag <> {literal(model.tag)}"
            )
            table = table.unionByName(other_models)
        write_table(table.coalesce(1), table_path(store.folder(version), name))
    store.seal(version)


def score_with_all_models(
    df: DataFrame, models: Sequence[LinearModel], keep_columns: Sequence[str]
) -> DataFrame:
    """Score in a single scan, returning one row per model and scorable row with ``keep_columns``."""
    models_by_column = {f"log_odds_{i}": model for i, model in enumerate(models)}
    records = (
        {
            "model_tag": literal(model.tag),
            **{column: column for column in keep_columns},
            "log_odds": name,
            "threshold": literal(model.high_risk_from),
        }
        for name, model in models_by_column.items()
    )
    return (
        df.selectExpr(
            *keep_columns,
            *(f"{m.log_odds_sql} AS {name}" for name, m in models_by_column.items()),
        )
        .selectExpr(inline_records(records))
        .selectExpr("*", f"{probability('log_odds')} AS attrition_probability")
        .selectExpr(
            "*", f"{risk_label('attrition_probability', 'threshold')} AS risk_label"
        )
    )


def lookup_by_requested_model(values: Iterable[str]) -> str:
    """Return SQL selecting the requested model's entry in ``values``; null unless status is 'ok'."""
    return case_when(
        (f"model_no = {model_no}", value) for model_no, value in enumerate(values)
    )


def score_requests(requests: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Add the profile, ``status``, probability, ``threshold`` and risk label (batch or streaming)."""
    model_index = case_when(
        (f"model_tag = {literal(m.tag)}", str(i)) for i, m in enumerate(models)
    )
    status = case_when(
        [(f"{model_index} IS NULL", "'unknown_model'"), (IS_SCORABLE, "'ok'")],
        "'bad_profile'",
    )
    # Only the requested model's sum is computed. A CASE would inline all sums into one
    # generated method.
    log_odds = ", ".join(
        m.log_odds_where(f"model_no = {i}") for i, m in enumerate(models)
    )
    return (
        with_features(with_profiles(requests))
        .selectExpr("*", f"{status} AS status")
        .selectExpr("*", f"IF(status = 'ok', {model_index}, NULL) AS model_no")
        .selectExpr(
            "*",
            f"{probability(f'greatest(NULL, {log_odds})')} AS attrition_probability",
            f"{lookup_by_requested_model(literal(m.high_risk_from) for m in models)} AS threshold",
        )
        .selectExpr(
            "*", f"{risk_label('attrition_probability', 'threshold')} AS risk_label"
        )
    )


def find_unseen_categories(employees: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Find unseen category values that the terms silently encode as the baseline or as unknown."""
    known_categories = [
        *(
            (term.source_column, term.category)
            for term in terms
            if term.kind == INDICATOR
        ),
        *BASELINE_CATEGORIES.items(),
        *(
            (column, value)
            for column, values in BINARY_VALUES.items()
            for value in values
        ),
    ]
    is_known = " OR ".join(
        f"(column_name = {literal(c)} AND value <=> {literal(v)})"
        for c, v in known_categories
    )
    is_binary = f"column_name IN ({', '.join(map(literal, BINARY_VALUES))})"
    return (
        value_counts(employees, [*BASELINE_CATEGORIES, *BINARY_VALUES])
        .filter(f"NOT ({is_known})")
        .withColumn("n_employees", employees.selectExpr("count(*)").scalar())
        .selectExpr(
            "column_name",
            "value AS column_value",
            "n_rows",
            "n_rows / n_employees AS share",
            f"IF({is_binary}, 'unknown', 'baseline') AS encoded_as",
        )
    )
