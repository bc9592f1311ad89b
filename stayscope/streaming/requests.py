"""Streaming jobs that score hypothetical employee profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.dates import to_utc_date
from stayscope.functions.sql import to_aliased_columns
from stayscope.models.linear import load_models, score_requests
from stayscope.operators.requests import QUARANTINE_COLUMNS
from stayscope.sources.workspace import resolve_output_dir
from stayscope.streaming.runner import (
    StreamOptions,
    maintain_daily_table,
    deduplicate_by_key,
    read_stream,
    run,
    state_on_disk,
)

_RESULT = (
    "request_id",
    "requested_at",
    "model_tag",
    "status",
    "attrition_probability",
    "risk_label",
)


def _score_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None, pace: StreamOptions
) -> DataFrame:
    """Score requests before deduplication, so that it shuffles scores rather than payloads."""
    models = load_models(spark, model_dir or data_dir)
    return score_requests(
        read_stream(spark, data_dir, "profile_requests", pace), models
    )


def stream_score_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score incoming requests and deduplicate by request ID, including late redeliveries.

    Results are appended to ``requests/outcome=accepted``. Rejected requests are written with their
    payload to ``requests/outcome=quarantined``.
    """
    folder = resolve_output_dir(spark, data_dir, output_dir, "request_scores")
    scored_df = _score_requests(spark, data_dir, model_dir, pace)
    results_df = deduplicate_by_key(
        scored_df.selectExpr(*_RESULT, *QUARANTINE_COLUMNS), "request_id", pace
    )
    path = f"{folder}/requests"
    writer = (
        results_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )
    with state_on_disk(spark):
        run(writer, folder, pace)
    return spark.read.schema(results_df.schema).parquet(path).select(*_RESULT)


def stream_daily_risk_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``daily_risk_tiers``: scored requests per UTC day, model and risk tier."""
    folder = resolve_output_dir(spark, data_dir, output_dir, "daily_risk_tiers")
    accepted_df = _score_requests(spark, data_dir, model_dir, pace).filter(
        "status = 'ok'"
    )
    keys = ["model_tag", "risk_label"]
    daily_df = (
        deduplicate_by_key(accepted_df.select(*_RESULT), "request_id", pace)
        .groupBy(to_utc_date("requested_at").alias("request_day"), *keys)
        .agg(
            *to_aliased_columns(
                {
                    "n_requests": "count(*)",
                    "mean_probability": "avg(attrition_probability)",
                }
            )
        )
    )
    with state_on_disk(spark):
        return maintain_daily_table(
            daily_df, "request_day", keys, folder, "daily_risk_tiers", pace
        )
