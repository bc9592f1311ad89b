"""Global feature importance from model coefficients and attributions averaged over employees."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from stayscope.functions.draws import uniform
from stayscope.functions.risk import global_direction
from stayscope.functions.sql import (
    array_of,
    literal,
    to_aliased_columns,
    inline_records,
)
from stayscope.models.explainer import Explainer
from stayscope.operators.ordering import running_totals
from stayscope.schema import ID, SEED


def _term_rank(order_column: str, by: Sequence[str] = ()) -> Column:
    """Rank each model's terms in descending order. A window partition has one row per term."""
    window = Window.partitionBy(*by, "model_tag").orderBy(desc(order_column), "term_no")
    return row_number().over(window)


def rank_coefficients(model_terms: DataFrame) -> DataFrame:
    """Rank each model's features by absolute and signed coefficient."""
    return model_terms.withColumn("abs_coef", F.abs("coefficient")).select(
        "model_tag",
        "feature",
        "coefficient",
        "abs_coef",
        _term_rank("abs_coef").alias("abs_rank"),
        _term_rank("coefficient").alias("signed_rank"),
        expr(global_direction("coefficient")).alias("direction"),
    )


def compute_mean_attributions(
    df: DataFrame, explainers: Mapping[str, Explainer], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean signed and absolute attribution and ``rank`` per group, model and feature.

    An attribution is a constant times its input's deviation from the background mean. The scan
    therefore only sums deviations, once per distinct input, and the aggregates are then exploded
    into one row per model and feature.
    """
    deviations: dict[str, int] = {}
    records = []
    for tag, explainer in explainers.items():
        term_means = zip(explainer.terms, explainer.input_means, strict=True)
        for term_no, (term, mean) in enumerate(term_means):
            slot = deviations.setdefault(
                f"{term.input_sql} - {literal(mean)}", len(deviations)
            )
            records.append(
                {
                    "model_tag": literal(tag),
                    "term_no": str(term_no),
                    "feature": literal(term.feature),
                    "slot": str(slot),
                    "slope": literal(term.slope),
                }
            )
    aggregations = {
        "n_rows": "count(*)",
        "signed": array_of(f"sum({sql})" for sql in deviations),
        "absolute": array_of(f"sum(abs({sql}))" for sql in deviations),
    }
    return (
        df.groupBy(*by)
        .agg(*to_aliased_columns(aggregations))
        .filter("n_rows > 0")
        .selectExpr("*", inline_records(records))
        .selectExpr(
            *by,
            "model_tag",
            "term_no",
            "feature",
            "n_rows",
            "slope * signed[slot] / n_rows AS mean_attribution",
            "abs(slope) * absolute[slot] / n_rows AS mean_abs_attribution",
        )
        .withColumn("rank", _term_rank("mean_abs_attribution", by))
        .drop("term_no")
    )


def draw_sample(df: DataFrame, n_rows: int, seed: int = SEED) -> DataFrame:
    """Sample uniformly without replacement. The result depends only on the IDs and the seed."""
    return df.orderBy(expr(uniform(ID, seed, "sample")), ID).limit(n_rows)


def find_ids_at_percentiles(
    scored: DataFrame, score_column: str, percentiles: Sequence[int]
) -> dict[int, int]:
    """Return the ID whose score is nearest to each percentile, breaking ties by smallest ID.

    The nearest score belongs to a row within half a rank of the percentile's position, so the
    comparison uses integer ranks and is unaffected by floating-point rounding.
    """
    score_counts = scored.groupBy(score_column).agg(
        *to_aliased_columns({"n_rows": "count(*)", ID: f"min({ID})"})
    )
    cumulative = running_totals(score_counts, [], [col(score_column)], ["n_rows"])
    lower = "100 * (running_n_rows - n_rows) - 50"
    upper = "100 * (running_n_rows - 1) + 50"
    id_exprs = (
        f"min(IF({q} * (total_n_rows - 1) BETWEEN {lower} AND {upper}, {ID}, NULL))"
        for q in percentiles
    )
    matches = zip(percentiles, cumulative.selectExpr(*id_exprs).first(), strict=True)
    return {percentile: row_id for percentile, row_id in matches if row_id is not None}
