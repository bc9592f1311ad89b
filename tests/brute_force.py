"""Brute-force NumPy reference implementations of the library's distributed computations."""

from hashlib import md5

import numpy as np
import pandas as pd

from stayscope.plans.preparation_sql import SPLIT_ROWS, STRATIFIED_FOLDS_SQL
from stayscope.schema import NOMINAL_COLUMNS
from tests.helpers import run_sql


def load_split_rows(data_dir):
    """Load usable employees with derived features, label, split and folds, indexed by ID."""
    folds_sql = f"SELECT * EXCLUDE (label) FROM ({STRATIFIED_FOLDS_SQL})"
    rows = run_sql(
        data_dir, f"FROM ({SPLIT_ROWS}) LEFT JOIN ({folds_sql}) USING (employee_id)"
    )
    return pd.DataFrame(rows).set_index("employee_id").sort_index()


def reassign_splits(df, seed, test_pct, n_folds):
    """Recompute ``split`` and ``fold`` for ``load_split_rows`` output with the given settings."""
    digests = pd.Series(
        {key: md5(f"{key}:{seed}".encode()).hexdigest() for key in df.index}
    )
    by_label = df.loc[digests.sort_values().index].groupby("label")
    train_rank = (
        by_label.cumcount() - (by_label.label.transform("size") * test_pct + 50) // 100
    )
    splits = (train_rank < 0).map({True: "test", False: "train"})
    return df.assign(split=splits, fold=(train_rank % n_folds).where(train_rank >= 0))


def encode(df, train_df, feature_set):
    columns = [
        df[name] == value
        for name in NOMINAL_COLUMNS
        for value in sorted(set(train_df[name]))[1:]
    ]
    columns.append(df.gender.map({"Female": 0, "Male": 1}).fillna(-1))
    columns.append(df.overtime.map({"No": 0, "Yes": 1}).fillna(-1))
    columns += [df[name] for name in feature_set.plain]
    for name in feature_set.scaled:
        columns.append(
            (df[name] - train_df[name].mean()) / (train_df[name].std(ddof=0) or 1)
        )
    return np.column_stack(columns).astype(float)


def fit_logistic(matrix, labels, balanced):
    """Fit L2-regularized logistic regression using Newton's method.

    Return the coefficients (intercept first) and the final objective value.
    """
    labels = np.asarray(labels)
    weights = (
        len(labels) / (2 * np.bincount(labels)[labels])
        if balanced
        else np.ones(len(labels))
    )
    design = np.column_stack([np.ones(len(matrix)), matrix])
    penalty = np.diag([0.0] + [1.0] * matrix.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * (weights * p * (1 - p))) @ design + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalty @ beta
        )
    z = design @ beta
    return beta, weights @ (np.logaddexp(0, z) - labels * z) + beta @ penalty @ beta / 2


def logistic_scores(df, train_df, feature_set, balanced):
    beta, _ = fit_logistic(
        encode(train_df, train_df, feature_set), train_df.label, balanced
    )
    log_odds = beta[0] + encode(df, train_df, feature_set) @ beta[1:]
    return pd.Series(1 / (1 + np.exp(-log_odds)), df.index)


def out_of_fold(df, feature_set, balanced, fold_column="fold"):
    """Yield each fold's labels and its scores from a model fitted on the other folds."""
    df = df[df[fold_column].notna()]
    for fold in sorted(set(df[fold_column])):
        validation_df = df[df[fold_column] == fold]
        train_df = df[df[fold_column] != fold]
        yield validation_df.label, logistic_scores(
            validation_df, train_df, feature_set, balanced
        )


def metrics(labels, scores, threshold=0.5):
    labels, scores = np.asarray(labels) == 1, np.asarray(scores)
    flagged = scores >= threshold
    tp = (flagged & labels).sum()
    return {
        "roc_auc": (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2,
        "pr_auc": np.mean([labels[scores >= score].mean() for score in scores[labels]]),
        "precision": tp / max(flagged.sum(), 1),
        "recall": tp / labels.sum(),
        "f1": 2 * tp / (flagged.sum() + labels.sum()),
    }


def best_f1_threshold(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    candidates = np.unique(scores)
    f1 = [
        2 * labels[scores >= t].sum() / ((scores >= t).sum() + labels.sum())
        for t in candidates
    ]
    return candidates[np.argmax(f1)]


def nearest_distances(matrix, k):
    """Return each row's distances to its ``k`` nearest neighbours, excluding itself."""
    return np.array(
        [np.sort(np.linalg.norm(matrix - row, axis=1))[1 : k + 1] for row in matrix]
    )
