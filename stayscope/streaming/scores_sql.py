"""DuckDB reference query for the final output of the ``scores`` streaming job."""

from stayscope.plans.evaluation_sql import (
    FLAGGED_RATE,
    RATE_COLUMNS,
    VALID_SCORES,
    confusion_columns,
)

STREAM_DAILY_CONFUSION_SQL = f"""
SELECT *, {RATE_COLUMNS}, {FLAGGED_RATE} AS flagged_rate
FROM (
    SELECT config_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
        {confusion_columns("0.5")}
    FROM ({VALID_SCORES}) GROUP BY 1, 2
)"""
