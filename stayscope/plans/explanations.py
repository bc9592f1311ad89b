"""Jobs that compute global and per-employee feature importance for saved linear models.

Attributions use the training rows of the stratified split as background data. The split is rebuilt
from the snapshot; no model is refitted and no test rows enter the background. Models are loaded
from ``model_dir``, which defaults to the data directory. If ``explainer_path`` points to the output
of ``fit_linear_explainer``, jobs reuse its background means instead of recomputing them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import ConfigurationError, ValidationError
from stayscope.functions.risk import global_direction
from stayscope.functions.sql import literal
from stayscope.models import explainer as explain
from stayscope.models import importance, linear, reports
from stayscope.models.explainer import ADDITIVITY_TOLERANCE, Explainer
from stayscope.models.linear import LIVE, LinearModel
from stayscope.models.terms import Term
from stayscope.operators.features import scorable_rows, unscorable_rows
from stayscope.operators.requests import QUARANTINE_COLUMNS
from stayscope.operators.splits import split_stratified
from stayscope.schema import ID
from stayscope.sources.artifacts import write_csv, write_table, write_text
from stayscope.sources.tables import read_employees, read_table, create_small_df, spread
from stayscope.sources.workspace import checkpoint, resolve_output_dir
from stayscope.threads import run_in_parallel

# Number of top features included in each type of output.
SCORE_TABLE_TERMS = 3
SAMPLE_TERMS = 5
LOCAL_TERMS = 10
REQUEST_TERMS = 15
REPORT_TERMS = 15
SCREENING_TERMS = 5

SCREENING_THRESHOLD = 0.35
REPRESENTATIVE_PERCENTILES = (10, 30, 50, 70, 90)
SAMPLE_ROWS = 1_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ExplanationInputs:
    """Loader for a job's employee data, saved models and explainers."""

    spark: SparkSession
    data_dir: str
    model_dir: str | None
    explainer_path: str | None = None

    @cached_property
    def employees(self) -> DataFrame:
        return read_employees(self.spark, self.data_dir)

    @cached_property
    def train(self) -> DataFrame:
        return split_stratified(self.employees).train

    def model(self, tag: str) -> tuple[LinearModel, Explainer]:
        model = self._load(partial(linear.load_model, tag=tag))
        return model, self._explainers({tag: model.terms})[tag]

    def explainer(self, tag: str) -> Explainer:
        """Return only the explainer, for jobs that need no intercept or threshold."""
        return self._explainers({tag: self._load(partial(linear.load_terms, tag=tag))})[
            tag
        ]

    def all_models(self) -> tuple[list[LinearModel], dict[str, Explainer]]:
        models = self._load(linear.load_models)
        return models, self._explainers({model.tag: model.terms for model in models})

    def _load(self, loader: Callable[[SparkSession, str], Any]) -> Any:
        """Load from the model directory, rebuilding the split in parallel if it is needed."""
        loaded, _ = run_in_parallel(
            self.spark,
            lambda: loader(self.spark, self.model_dir or self.data_dir),
            lambda: self.explainer_path or self.train,
        )
        return loaded

    def _explainers(self, terms: Mapping[str, Sequence[Term]]) -> dict[str, Explainer]:
        if self.explainer_path is None:
            return explain.fit_explainers(self.train, terms)
        return explain.load_explainers(self.spark, self.explainer_path, terms)


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by coefficient magnitude."""
    return importance.rank_coefficients(
        linear.read_model_table(spark, data_dir, "model_terms")
    )


def _load_coefficients(
    spark: SparkSession, model_dir: str, models: Sequence[LinearModel]
) -> DataFrame:
    tags = ", ".join(literal(model.tag) for model in models)
    return coefficient_importance(spark, model_dir).filter(f"model_tag IN ({tags})")


def fit_linear_explainer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each saved model's background means and base value, and save to ``explainer``."""
    path = f"{resolve_output_dir(spark, data_dir, output_dir, 'explainer')}/explainer"
    models, explainers = _ExplanationInputs(spark, data_dir, model_dir).all_models()
    explain.save_explainers(spark, models, explainers, path)
    return explain.read_explainers(spark, path).drop("term_no", "input_mean")


def global_attribution_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    explainer_path: str | None = None,
) -> DataFrame:
    """Rank each saved model's features by mean absolute attribution over the training set."""
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    _, explainers = inputs.all_models()
    return _rank_attributions(inputs.train, explainers)


def _rank_attributions(
    train_df: DataFrame, explainers: dict[str, Explainer]
) -> DataFrame:
    ranked_df = importance.compute_mean_attributions(train_df, explainers)
    return ranked_df.selectExpr(
        "model_tag", "feature", "mean_abs_attribution", "rank AS importance_rank"
    )


def sampled_attribution_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
    explainer_path: str | None = None,
    n_sample: int = SAMPLE_ROWS,
) -> DataFrame:
    """Estimate feature importance from a reproducible random sample of the training set.

    Signed means are 0 over the full training set, so ``direction`` reflects only sampling noise.
    """
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    explainer = inputs.explainer(model_tag)
    sample_df = importance.draw_sample(inputs.train, n_sample)
    return importance.compute_mean_attributions(
        sample_df, {model_tag: explainer}
    ).selectExpr(
        "feature",
        "n_rows AS n_sample",
        "mean_abs_attribution",
        "rank AS importance_rank",
        f"{global_direction('mean_attribution')} AS direction",
    )


def department_risk_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
    explainer_path: str | None = None,
) -> DataFrame:
    """Rank the features that drive each department's risk relative to the company baseline."""
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    explainer = inputs.explainer(model_tag)
    df = scorable_rows(inputs.employees)
    means_df = importance.compute_mean_attributions(
        df, {model_tag: explainer}, ["department"]
    )
    return means_df.selectExpr(
        "department",
        "feature",
        "n_rows AS n_employees",
        "mean_attribution",
        "mean_abs_attribution",
        "rank AS driver_rank",
    )


def importance_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    explainer_path: str | None = None,
) -> DataFrame:
    """Return each saved model's coefficient and attribution rankings as report lines.

    Also writes the rankings as text to ``reports``.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "importance_reports")
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    models, explainers = inputs.all_models()
    coefficients_df = _load_coefficients(spark, model_dir or data_dir, models)
    rankings = coefficients_df, _rank_attributions(inputs.train, explainers)
    lines_df = checkpoint(reports.build_importance_lines(*rankings, REPORT_TERMS))
    write_text(
        reports.build_importance_texts(lines_df),
        f"{job_dir}/reports",
        ["model_tag", "method"],
    )
    return lines_df


def linear_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
    explainer_path: str | None = None,
) -> DataFrame:
    """Decompose each scorable employee's log-odds into additive feature attributions.

    Validates additivity over all rows first and logs the maximum error.
    """
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    model, explainer = inputs.model(model_tag)
    df = scorable_rows(inputs.employees)
    check = explain.compute_max_additivity_error(df, model, explainer).first()
    _log.info(
        "Largest additivity gap over %d employees: %s", check.n_rows, check.largest_gap
    )
    if (check.largest_gap or 0) > ADDITIVITY_TOLERANCE:
        raise ValidationError(
            f"Attributions miss the log-odds by up to {check.largest_gap}"
        )
    return explain.decompose(df, model, explainer)


def attribution_additivity(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
    explainer_path: str | None = None,
) -> DataFrame:
    """Compute the maximum additivity error of the log-odds attributions across employees."""
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    model, explainer = inputs.model(model_tag)
    return explain.compute_max_additivity_error(
        scorable_rows(inputs.employees), model, explainer
    )


def local_top_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
    explainer_path: str | None = None,
    n_terms: int = LOCAL_TERMS,
) -> DataFrame:
    """Return each scorable employee's top attributions and the values used to compute them."""
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    explainer = inputs.explainer(model_tag)
    df = scorable_rows(spread(inputs.employees, ID))
    return explain.explode_top_terms(df, explainer, n_terms, [ID])


def explanation_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
    explainer_path: str | None = None,
) -> DataFrame:
    """Build a human-readable explanation of each scorable employee's risk score."""
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    model, explainer = inputs.model(model_tag)
    df = scorable_rows(spread(inputs.employees, ID))
    return reports.build_employee_reports(df, model, explainer, LOCAL_TERMS)


def score_and_explain_workforce(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
    explainer_path: str | None = None,
) -> DataFrame:
    """Write each employee's score, risk tier and top three features to ``scores``.

    Unscorable employees are written to ``quarantine`` with a rejection reason.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "workforce_scores")
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    model, explainer = inputs.model(model_tag)
    passthrough_cols = [ID, "attrition_probability", "risk_label"]
    scored_df = model.score(scorable_rows(spread(inputs.employees, ID)))
    explained_df = explain.select_top_terms(
        scored_df, explainer, SCORE_TABLE_TERMS, passthrough_cols
    )
    stored_df, _ = run_in_parallel(
        spark,
        lambda: write_table(explained_df, f"{job_dir}/scores"),
        lambda: write_table(unscorable_rows(inputs.employees), f"{job_dir}/quarantine"),
    )
    return stored_df


def explain_profile_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    explainer_path: str | None = None,
) -> DataFrame:
    """Parse, score and explain each hypothetical profile using the requested saved model.

    Writes ``requests/outcome=accepted`` and ``requests/outcome=quarantined`` in a single pass;
    quarantined requests retain their payload. The models' ``top_coefficients`` are written once.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "request_explanations")
    model_dir = model_dir or data_dir
    inputs = _ExplanationInputs(spark, data_dir, model_dir, explainer_path)
    models, explainers = inputs.all_models()
    scored_df = linear.score_requests(_load_requests(spark, data_dir), models)
    explained_df = explain.explain_requests(
        scored_df, models, explainers, REQUEST_TERMS
    ).selectExpr(
        "request_id",
        "status",
        "attrition_probability",
        "threshold",
        "risk_label",
        "base_value",
        "top_features",
        "top_attributions",
        *QUARANTINE_COLUMNS,
    )
    top_coefs_df = _load_coefficients(spark, model_dir, models).filter(
        f"abs_rank <= {REQUEST_TERMS}"
    )
    stored_df, _ = run_in_parallel(
        spark,
        lambda: write_table(
            explained_df, f"{job_dir}/requests", partition_by=["outcome"]
        ),
        lambda: write_table(top_coefs_df, f"{job_dir}/top_coefficients"),
    )
    return stored_df.drop("payload", "outcome")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = spread(read_table(spark, data_dir, "profile_requests"), "request_id")
    return requests_df.dropDuplicates(["request_id"])


def profile_request_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    explainer_path: str | None = None,
    top_n: int = LOCAL_TERMS,
    threshold: float | None = None,
) -> DataFrame:
    """Write a human-readable report of each hypothetical profile's ``top_n`` risk drivers.

    If set, ``threshold`` overrides each model's threshold. Writes ``reports/outcome=accepted`` and
    ``reports/outcome=quarantined`` in a single pass; quarantined requests retain their payload.
    """
    if top_n < 1 or not 0 <= (threshold or 0) <= 1:
        raise ConfigurationError(
            "top_n must be at least 1, and a threshold between 0 and 1"
        )
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "request_reports")
    models, explainers = _ExplanationInputs(
        spark, data_dir, model_dir, explainer_path
    ).all_models()
    if threshold is not None:
        models = [replace(model, threshold=float(threshold)) for model in models]
    scored_df = linear.score_requests(_load_requests(spark, data_dir), models)
    explained_df = explain.explain_requests(scored_df, models, explainers, top_n)
    output_cols = [
        "request_id",
        "model_tag",
        "attrition_probability",
        "risk_label",
        "top_features",
    ]
    reports_df = reports.with_request_reports(explained_df, top_n).selectExpr(
        *output_cols,
        "IF(status = 'ok', report, NULL) AS report",
        "status",
        *QUARANTINE_COLUMNS,
    )
    stored_df = write_table(reports_df, f"{job_dir}/reports", partition_by=["outcome"])
    return stored_df.filter("outcome = 'accepted'").select(*output_cols, "report")


def screening_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write short ``profile_request_reports`` using the same risk threshold for all models."""
    return profile_request_reports(
        spark,
        data_dir,
        output_dir,
        top_n=SCREENING_TERMS,
        threshold=SCREENING_THRESHOLD,
    )


def generate_explanation_artifacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    model_tag: str = LIVE,
) -> DataFrame:
    """Explain five training rows at representative score percentiles and save all artifacts.

    Writes ``explainer`` and the CSV directories ``coefficient_importance``,
    ``attribution_importance`` and ``local_explanations``.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "explanation_artifacts")
    model_dir = model_dir or data_dir
    inputs = _ExplanationInputs(spark, data_dir, model_dir)
    model, explainer = inputs.model(model_tag)
    train_df = inputs.train
    explainers = {model.tag: explainer}
    coefficients_df = _load_coefficients(spark, model_dir, [model]).orderBy("abs_rank")
    attributions_df = _rank_attributions(train_df, explainers).orderBy(
        "importance_rank"
    )

    def write_samples() -> DataFrame:
        explained_df = _representative_explanations(train_df, model, explainer)
        samples_df = checkpoint(explained_df).orderBy("employee_sample", "feature_rank")
        write_csv(samples_df, f"{job_dir}/local_explanations")
        return samples_df

    samples_df, *_ = run_in_parallel(
        spark,
        write_samples,
        lambda: explain.save_explainers(
            spark, [model], explainers, f"{job_dir}/explainer"
        ),
        lambda: write_csv(coefficients_df, f"{job_dir}/coefficient_importance"),
        lambda: write_csv(attributions_df, f"{job_dir}/attribution_importance"),
    )
    return samples_df


def _representative_explanations(
    train_df: DataFrame, model: LinearModel, explainer: Explainer
) -> DataFrame:
    scored_df = model.score(train_df).withColumnRenamed(
        "attrition_probability", "probability"
    )
    ids_by_pct = importance.find_ids_at_percentiles(
        scored_df, "probability", REPRESENTATIVE_PERCENTILES
    )
    rows = [
        (f"sample_{i}_pct{q}", ids_by_pct[q]) for i, q in enumerate(ids_by_pct, start=1)
    ]
    samples_df = create_small_df(
        train_df.sparkSession, rows, f"employee_sample string, {ID} bigint"
    )
    selected_df = scored_df.filter(scored_df[ID].isin(list(ids_by_pct.values()))).join(
        samples_df, ID
    )
    passthrough_cols = ["employee_sample", ID, "probability", "risk_label"]
    return explain.explode_top_terms(
        selected_df, explainer, SAMPLE_TERMS, passthrough_cols
    ).select(
        "employee_sample",
        "feature_rank",
        *passthrough_cols[1:],
        "feature",
        "transformed_value",
        "attribution",
        "direction",
    )
