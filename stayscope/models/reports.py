"""Format model explanations as human-readable text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscope.functions.risk import global_direction, local_direction
from stayscope.functions.sql import array_of, literal, to_aliased_columns, once
from stayscope.functions.text import fixed_point
from stayscope.models.explainer import Explainer, with_top_attributions
from stayscope.models.linear import LinearModel
from stayscope.schema import ID

CAUSATION_NOTE = (
    "Association is not causation: changing a feature need not change the outcome."
)
SIGNAL_NOTE = "This score is an analytical signal; nobody is certain to leave."

_NAME_WIDTH = 38


def _report_sql(
    employee: str, base_value: str, heading: str, terms: str, label: str
) -> str:
    """Return SQL for the report text. ``label`` is the padded name of a ``term`` in ``terms``."""
    term_line = (
        f"concat('  ', {label}, IF(attribution < 0, ' ', '  '), "
        f"{fixed_point('attribution', 4)}, '  ', {local_direction('attribution')})"
    )
    percent = fixed_point("100 * attrition_probability", 1)
    base_text = f"IF({base_value} IS NULL, 'unknown', {fixed_point(base_value, 4)})"
    lines = [
        f"concat('Employee: ', {employee})",
        f"concat('Predicted attrition probability: ', {percent}, '%')",
        f"concat('Base value (average log-odds): ', {base_text})",
        literal(heading),
        f"zip_with({terms}, top_attributions, (term, attribution) -> {term_line})",
        literal(SIGNAL_NOTE),
        literal(CAUSATION_NOTE),
    ]
    return f"concat_ws(chr(10), {', '.join(lines)}) AS report"


def build_employee_reports(
    df: DataFrame, model: LinearModel, explainer: Explainer, n_terms: int
) -> DataFrame:
    """Return each scorable row's ID, probability and a ``report`` of its top contributing terms."""
    base_value = f"DOUBLE({literal(explainer.base_value(model.intercept))})"
    labels = array_of(
        literal(term.feature.ljust(_NAME_WIDTH)) for term in explainer.terms
    )
    report = _report_sql(
        ID, base_value, _format_heading(n_terms), "top_positions", f"{labels}[term]"
    )
    report_inputs = once(
        f"struct({ID}, attrition_probability, top_positions, top_attributions)"
    )
    ranked = with_top_attributions(model.score(df), explainer, n_terms).selectExpr(
        f"{report_inputs} AS row"
    )
    return ranked.select("row.*").selectExpr(ID, "attrition_probability", report)


def with_request_reports(explained: DataFrame, n_terms: int) -> DataFrame:
    """Add a ``report`` in the employee report format to the output of ``explain_requests``."""
    label = f"rpad(term, greatest(length(term), {_NAME_WIDTH}))"
    placeholder_id = literal("[unspecified]")
    report = _report_sql(
        placeholder_id, "base_value", _format_heading(n_terms), "top_features", label
    )
    return explained.selectExpr("*", report)


def _format_heading(n_terms: int) -> str:
    return f"Top {n_terms} contributing features, in log-odds:"


def build_importance_lines(
    coefficients: DataFrame, attributions: DataFrame, n_terms: int
) -> DataFrame:
    """Return one ``report_line`` per model, ranking ``method`` and rank, up to ``n_terms``."""
    by_coefficient = coefficients.selectExpr(
        "model_tag",
        "'coefficient' AS method",
        "abs_rank AS importance_rank",
        "feature",
        "coefficient AS score",
        "format_string('%-5d %-38s %11.4f  %s', abs_rank, feature, coefficient, "
        f"{global_direction('coefficient')}) AS report_line",
    )
    by_attribution = attributions.selectExpr(
        "model_tag",
        "'attribution' AS method",
        "importance_rank",
        "feature",
        "mean_abs_attribution AS score",
        "format_string('%-5d %-38s %10.4f', importance_rank, feature, mean_abs_attribution)"
        " AS report_line",
    )
    return by_coefficient.unionByName(by_attribution).filter(
        f"importance_rank <= {n_terms}"
    )


def build_importance_texts(lines: DataFrame) -> DataFrame:
    """Build one ``text`` per model and method: a title, the ranked lines and a disclaimer."""
    title = "concat('Feature importance of model ', model_tag, ' by ', method)"
    body = "sort_array(collect_list(struct(importance_rank, report_line))).report_line"
    text = f"concat_ws(chr(10), {title}, {body}, {literal(CAUSATION_NOTE)})"
    return lines.groupBy("model_tag", "method").agg(*to_aliased_columns({"text": text}))
