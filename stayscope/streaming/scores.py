"""Streaming job that monitors model quality from logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.dates import to_utc_date
from stayscope.operators.metrics import (
    confusion_counts,
    filter_valid_scores,
    with_rates,
)
from stayscope.sources.workspace import resolve_output_dir
from stayscope.streaming.runner import StreamOptions, maintain_daily_table, read_stream


def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain ``daily_confusion``: confusion counts and rates per configuration and UTC day."""
    folder = resolve_output_dir(spark, data_dir, output_dir, "daily_confusion")
    scores_df = filter_valid_scores(read_stream(spark, data_dir, "predictions", pace))
    with_day_df = scores_df.withColumn("score_day", to_utc_date("scored_at"))
    daily_df = with_rates(confusion_counts(with_day_df, ["config_id", "score_day"]))
    return maintain_daily_table(
        daily_df, "score_day", ["config_id"], folder, "daily_confusion", pace
    )
