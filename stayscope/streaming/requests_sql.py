"""DuckDB reference queries for the final output of the ``requests`` streaming jobs."""

from stayscope.plans.explanations_sql import SCORED_REQUESTS

STREAM_SCORE_PROFILES_SQL = SCORED_REQUESTS

STREAM_DAILY_RISK_TIERS_SQL = f"""
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, model_tag, risk_label,
    count(*) AS n_requests, avg(attrition_probability) AS mean_probability
FROM ({SCORED_REQUESTS}) WHERE status = 'ok' GROUP BY ALL"""
