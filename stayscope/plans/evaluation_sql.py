"""DuckDB SQL equivalents of the ``evaluation`` plans, run against the input tables."""

from stayscope.plans.profiling_sql import union_per_column

# Filter NaN explicitly: Parquet statistics omit it, so DuckDB may skip the upper-bound check.
VALID_SCORES = """
SELECT * FROM predictions WHERE y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob)"""
_CV = f"{VALID_SCORES} AND stage = 'cv'"
_TEST = f"{VALID_SCORES} AND stage = 'test'"
_FOLD_METRICS = ("pr_auc", "roc_auc", "f1", "precision", "recall")

RATE_COLUMNS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""
FLAGGED_RATE = "(tp + fp) / (tp + fp + fn + tn)"


def confusion_columns(threshold: str) -> str:
    return f"""
    count(*) FILTER (y_prob >= {threshold} AND y_true = 1) AS tp,
    count(*) FILTER (y_prob >= {threshold} AND y_true = 0) AS fp,
    count(*) FILTER (y_prob < {threshold} AND y_true = 1) AS fn,
    count(*) FILTER (y_prob < {threshold} AND y_true = 0) AS tn"""


def metric_columns(scores_sql: str, keys: str, threshold: str = "0.5") -> str:
    """Build a query for classification and ranking metrics grouped by ``keys``.

    ROC-AUC is computed from mid-ranks, and PR-AUC as the mean precision over positive rows.
    """
    return f"""
    SELECT *, {RATE_COLUMNS}, {FLAGGED_RATE} AS flagged_rate, n_positives / n_rows AS prevalence
    FROM (
        SELECT {keys}, count(*) AS n_rows, count(*) FILTER (y_true = 1) AS n_positives,
            {confusion_columns(threshold)},
            (sum(mid_rank) FILTER (y_true = 1) - n_positives * (n_positives + 1) / 2)
                / nullif(n_positives * (n_rows - n_positives), 0) AS roc_auc,
            avg(precision_here) FILTER (y_true = 1) AS pr_auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                avg(y_true) OVER (PARTITION BY {keys} ORDER BY y_prob DESC) AS precision_here
            FROM ({scores_sql}) WINDOW rising AS (PARTITION BY {keys} ORDER BY y_prob)
        ) GROUP BY {keys}
    )"""


HOLDOUT_METRICS_SQL = f"""
SELECT config_id, n_rows, tp, fp, fn, tn, "precision", recall, f1, flagged_rate, prevalence,
    roc_auc, pr_auc
FROM ({metric_columns(_TEST, "config_id")})"""

FOLD_METRICS_SQL = f"""
SELECT config_id, fold, n_rows, n_positives, "precision", recall, f1, roc_auc, pr_auc
FROM ({metric_columns(f"{_CV} AND fold IS NOT NULL", "config_id, fold")})"""

_SEGMENT_SCORES = union_per_column(
    ("department", "gender", "job_level"),
    f"""
    SELECT config_id, y_true, y_prob, '{{c}}' AS column_name, {{c}}::VARCHAR AS column_value
    FROM ({_TEST}) JOIN employees USING (employee_id) WHERE {{c}} IS NOT NULL""",
)

SEGMENT_MODEL_METRICS_SQL = f"""
SELECT config_id, column_name, column_value, n_rows, prevalence, flagged_rate, "precision", recall,
    roc_auc, pr_auc
FROM ({metric_columns(_SEGMENT_SCORES, "config_id, column_name, column_value")})"""

CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS (SELECT config_id, {confusion_columns("0.5")} FROM ({_TEST}) GROUP BY 1),
classes AS (
    SELECT config_id, report_row, {RATE_COLUMNS}, tp + fn AS support
    FROM (
        SELECT config_id, 'Attrition' AS report_row, tp, fp, fn FROM counts
        UNION ALL SELECT config_id, 'No Attrition', tn, fn, fp FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT config_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY config_id
UNION ALL
SELECT config_id, 'weighted avg', sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY config_id
UNION ALL
SELECT config_id, 'accuracy', NULL, NULL, (tp + tn) / (tp + fp + fn + tn), tp + fp + fn + tn
FROM counts"""

_FOLD_SUMMARY = ", ".join(
    f'avg("{name}") AS mean_{name}, stddev_samp("{name}") AS std_{name}'
    for name in _FOLD_METRICS
)

MODEL_COMPARISON_SQL = f"""
SELECT *, mean_pr_auc - prevalence AS lift,
    row_number() OVER (ORDER BY mean_pr_auc DESC NULLS LAST, config_id)::INT AS pr_auc_rank
FROM (
    SELECT config_id, model, treatment, model || ' / ' || treatment AS display_name,
        CASE WHEN ends_with(model, '_SMOTE') THEN 'SMOTE'
             WHEN model LIKE 'XGB%balanced%' THEN 'scale_pos_weight'
             WHEN model LIKE '%balanced%' THEN 'class_weight=balanced'
             ELSE 'none' END AS imbalance_strategy,
        count(*)::INT AS n_folds, {_FOLD_SUMMARY}, sum(n_positives) / sum(n_rows) AS prevalence
    FROM ({FOLD_METRICS_SQL}) JOIN model_configs USING (config_id)
    GROUP BY config_id, model, treatment
)"""

SELECT_WINNER_SQL = f"""
WITH compared AS (SELECT * FROM ({MODEL_COMPARISON_SQL}) WHERE mean_pr_auc IS NOT NULL)
SELECT config_id, model, treatment, mean_pr_auc,
    CASE split_part(model, '_SMOTE', 1)
        WHEN 'LR' THEN 1 WHEN 'LR_balanced' THEN 1 WHEN 'RF' THEN 2 WHEN 'RF_balanced' THEN 2
        WHEN 'GB' THEN 3 WHEN 'XGB' THEN 4 WHEN 'XGB_balanced' THEN 4 ELSE 99 END AS simplicity,
    max(mean_pr_auc) OVER () AS top_pr_auc, count(*) OVER ()::INT AS n_candidates,
    (
        SELECT replace(model, '_balanced', '') FROM compared
        WHERE treatment = 'flag_only' AND NOT contains(model, '_SMOTE')
        ORDER BY pr_auc_rank LIMIT 1
    ) AS smote_candidate
FROM compared WHERE mean_pr_auc >= (SELECT max(mean_pr_auc) FROM compared) - 0.01
ORDER BY simplicity, pr_auc_rank LIMIT 1"""

RESULT_ARTIFACTS_ROUND_TRIP_SQL = f"""
SELECT config_id, model, treatment, avg(pr_auc) AS mean_pr_auc,
    config_id IN (SELECT config_id FROM ({SELECT_WINNER_SQL})) AS is_winner,
    list(fold ORDER BY fold) AS folds,
    {", ".join(f"list(per_fold.{name} ORDER BY fold) AS fold_{name}" for name in _FOLD_METRICS)}
FROM ({FOLD_METRICS_SQL}) per_fold JOIN model_configs USING (config_id)
GROUP BY config_id, model, treatment"""


def _grid(scores: str) -> str:
    return f"""
    SELECT config_id, threshold, {RATE_COLUMNS}, {FLAGGED_RATE} AS predicted_positive_rate,
        tp, fp, fn, tn
    FROM (
        SELECT config_id, threshold, {confusion_columns("threshold")}
        FROM (SELECT *, unnest(range(10, 95, 5)) / 100 AS threshold FROM ({scores})) GROUP BY 1, 2
    )"""


THRESHOLD_TABLE_SQL = _grid(_CV)

HOLDOUT_THRESHOLD_TABLE_SQL = _grid(_TEST)

_CURVE = f"""
SELECT *, {RATE_COLUMNS}
FROM (
    SELECT DISTINCT config_id, y_prob AS threshold,
        sum(y_true) OVER falling::BIGINT AS tp, sum(1 - y_true) OVER falling::BIGINT AS fp,
        (sum(y_true) OVER whole - sum(y_true) OVER falling)::BIGINT AS fn,
        (sum(1 - y_true) OVER whole - sum(1 - y_true) OVER falling)::BIGINT AS tn
    FROM ({_CV})
    WINDOW whole AS (PARTITION BY config_id),
        falling AS (PARTITION BY config_id ORDER BY y_prob DESC)
)"""

PRECISION_RECALL_CURVE_SQL = f"""
SELECT config_id, threshold, tp, fp, "precision", recall FROM ({_CURVE})"""

BEST_THRESHOLDS_SQL = f"""
SELECT config_id, metric, threshold, "precision", recall, f1,
    {FLAGGED_RATE} AS predicted_positive_rate, tp, fp, fn, tn, roc_auc, pr_auc
FROM (
    SELECT *, unnest(['f1', 'precision', 'recall']) AS metric,
        unnest([f1, "precision", recall]) AS merit
    FROM ({_CURVE})
) JOIN (
    SELECT config_id, roc_auc, pr_auc FROM ({metric_columns(_CV, "config_id")})
) USING (config_id)
QUALIFY row_number() OVER (PARTITION BY config_id, metric ORDER BY merit DESC, threshold) = 1"""

CONSTRAINED_THRESHOLDS_SQL = f"""
SELECT config_id, policy, constraints_met, threshold, "precision", recall, f1, tp, fp, fn, tn
FROM (
    SELECT *, unnest(['min_recall', 'min_precision', 'both']) AS policy,
        unnest([f1, recall, f1]) AS merit,
        unnest([recall >= 0.8, "precision" >= 0.5, recall >= 0.8 AND "precision" >= 0.5])
            AS constraints_met
    FROM ({_CURVE})
)
QUALIFY row_number() OVER (
    PARTITION BY config_id, policy ORDER BY constraints_met DESC, merit DESC, threshold) = 1"""

MODEL_PERFORMANCE_REPORT_SQL = f"""
WITH points AS (
    SELECT unnest(['default', 'optimal']) AS operating_point, config_id, model, treatment,
        mean_pr_auc, unnest([0.5, best.threshold]) AS threshold
    FROM ({SELECT_WINNER_SQL}) JOIN ({BEST_THRESHOLDS_SQL}) best USING (config_id)
    WHERE metric = 'f1'
),
flagged AS (
    SELECT operating_point, avg((y_prob >= threshold)::INT) AS cv_flagged_rate
    FROM points JOIN ({_CV}) USING (config_id) GROUP BY 1
),
counts AS (
    SELECT operating_point, {confusion_columns("threshold")}
    FROM points LEFT JOIN ({_TEST}) USING (config_id) GROUP BY 1
)
SELECT points.*, cv_flagged_rate, tp, fp, fn, tn, {RATE_COLUMNS}, roc_auc, pr_auc
FROM points JOIN flagged USING (operating_point) JOIN counts USING (operating_point)
LEFT JOIN (SELECT config_id, roc_auc, pr_auc FROM ({HOLDOUT_METRICS_SQL})) USING (config_id)"""
