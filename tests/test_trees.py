"""Tests for random forests, boosting and SHAP values against brute-force per-node calculations."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from stayscope.models import blocks, catalogue
from stayscope.models.blocks import TrainingSet, FitSpec
from stayscope.models.boosting import fit_boosting
from stayscope.models.cross_validation import fit_on_all
from stayscope.models.fitting import Configuration
from stayscope.models.forest import fit_forests
from stayscope.models.learners import Boosting, Forest
from stayscope.models.terms import encode
from stayscope.models.tree_explainer import TreeExplainer
from stayscope.models.trees import sum_leaf_values
from stayscope.operators.features import scorable_rows
from stayscope.operators.splits import split_stratified
from stayscope.plans import training
from stayscope.sources.tables import read_employees, create_small_df
from tests import brute_force
from tests.helpers import collect_by_key, read_csv_folder, records


def make_synthetic_data(n_rows, seed=0):
    """Generate four features with six levels each and labels that depend on the first two."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 6, (n_rows, 4)).astype(float)
    return matrix, (rng.random(n_rows) < (matrix[:, 0] * matrix[:, 1] + 2) / 40).astype(
        int
    )


def examples(spark, matrix, labels, n_partitions=1):
    rows = zip(range(len(labels)), labels.tolist(), matrix.tolist(), strict=True)
    df = create_small_df(
        spark, rows, "employee_id bigint, label int, features array<double>"
    )
    class_counts = dict(enumerate(np.bincount(labels).tolist()))
    return TrainingSet(df.repartition(n_partitions), matrix.shape[1], class_counts)


def walk_nodes(tree_arrays, node, matrix, rows):
    """Yield each node in the subtree rooted at ``node`` with the indices of rows that reach it."""
    _, feature, value, left = tree_arrays
    yield node, rows
    if left[node] >= 0:
        left_mask = matrix[rows, feature[node]] <= value[node]
        yield from walk_nodes(tree_arrays, left[node], matrix, rows[left_mask])
        yield from walk_nodes(tree_arrays, left[node] + 1, matrix, rows[~left_mask])


def test_boosting_uses_optimal_splits_and_newton_step_leaf_values(spark):
    matrix, labels = make_synthetic_data(900)
    learner = Boosting(
        n_trees=30, learning_rate=0.3, max_depth=3, row_share=1, min_leaf_rows=20
    )
    (model,) = fit_boosting(
        [examples(spark, matrix, labels, 3)], [FitSpec(0, learner, (1, 4))]
    )
    (tree_arrays,), weight = model.groves, 1 + 3 * labels
    _, _, value, left = tree_arrays
    assert model.base == pytest.approx(
        math.log(4 * labels.sum() / (1 - labels).sum()), abs=1e-6
    )
    margin = np.full(len(labels), model.base)
    for tree in range(30):
        prob = 1 / (1 + np.exp(-margin))
        gradient, hessian = weight * (prob - labels), weight * prob * (1 - prob)

        def score_split(*leaves):
            return sum(
                gradient[rows].sum() ** 2 / (hessian[rows].sum() + 1) for rows in leaves
            )

        rows_by_node = dict(
            walk_nodes(tree_arrays, tree, matrix, np.arange(len(labels)))
        )
        for node, rows in rows_by_node.items():
            if left[node] < 0:
                step = -0.3 * gradient[rows].sum() / (hessian[rows].sum() + 1)
                assert (
                    value[node] == pytest.approx(step, abs=1e-4)
                    and not 0 < len(rows) < 20
                )
                margin[rows] += value[node]
            elif left[left[node]] < 0:
                masks = (
                    matrix[rows, feature] <= threshold
                    for feature in range(4)
                    for threshold in range(5)
                )
                valid_masks = (
                    mask for mask in masks if 20 <= mask.sum() <= len(mask) - 20
                )
                splits = [(rows[mask], rows[~mask]) for mask in valid_masks]
                best_score = max(
                    [score_split(rows), *(score_split(*split) for split in splits)]
                )
                actual_score = score_split(
                    rows_by_node[left[node]], rows_by_node[left[node] + 1]
                )
                assert actual_score == pytest.approx(best_score, abs=1e-2)


@pytest.mark.parametrize(
    ("fit", "learner"),
    [
        (fit_boosting, Boosting(n_trees=4, max_depth=2, feature_share=0.5)),
        (fit_forests, Forest(4)),
    ],
)
def test_fit_is_independent_of_block_size_and_other_fits_in_batch(
    spark, monkeypatch, fit, learner
):
    matrix, labels = make_synthetic_data(800)
    (baseline,) = fit([examples(spark, matrix, labels)], [FitSpec(0, learner, (1, 2))])
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150)
    datasets = [
        examples(spark, *make_synthetic_data(300, seed=1)),
        examples(spark, matrix, labels, 3),
    ]
    specs = [
        FitSpec(1, learner, (1, 1)),
        FitSpec(0, learner, (1, 2)),
        FitSpec(1, learner, (1, 2)),
    ]
    unweighted, _, weighted = (
        sum_leaf_values(model.groves, matrix.T) for model in fit(datasets, specs)
    )
    assert weighted == pytest.approx(
        sum_leaf_values(baseline.groves, matrix.T), abs=1e-5
    )
    assert weighted != pytest.approx(unweighted, abs=1e-5)


@pytest.mark.parametrize("n_rows", [500, 200_000])
def test_forest_min_leaf_size_is_five_regardless_of_row_count(spark, n_rows):
    rng = np.random.default_rng(0)
    matrix = rng.random((n_rows, 9))
    labels = rng.integers(0, 2, n_rows)
    learner = replace(catalogue.RF.learner, n_trees=1 if n_rows > 500 else 20)
    (model,) = fit_forests(
        [examples(spark, matrix, labels)], [FitSpec(0, learner, (1, 1))]
    )
    (tree_arrays,) = model.groves
    traversals = (
        walk_nodes(tree_arrays, tree, matrix, np.arange(n_rows))
        for tree in range(learner.n_trees)
    )
    assert (
        min(
            len(rows)
            for nodes in traversals
            for node, rows in nodes
            if tree_arrays[3][node] < 0
        )
        == 5
    )


def test_forest_leaf_count_is_bounded_by_max_fit_rows(spark):
    rng = np.random.default_rng(0)
    dataset = examples(spark, rng.random((5000, 4)), rng.integers(0, 2, 5000))
    (model,) = fit_forests(
        [dataset], [FitSpec(0, Forest(n_trees=1, max_fit_rows=500), (1, 1))]
    )
    assert 20 < (model.groves[0][3] < 0).sum() < 500 / 5


def test_attributions_match_brute_force_shapley_values(spark, odd_dir, out):
    split = split_stratified(read_employees(spark, odd_dir))
    spec = replace(
        catalogue.XGB, learner=Boosting(n_trees=5, max_depth=3, min_leaf_rows=15)
    )
    (model,) = fit_on_all(split.train, [Configuration(spec)])
    TreeExplainer.fit(model, split.train).save(spark, out)
    explained_df = TreeExplainer.load(spark, out).decompose(split.test, ["employee_id"])
    train = np.array(
        [row["features"] for row in records(encode(split.train, model.terms, []))]
    )
    features = collect_by_key(
        encode(split.test, model.terms, ["employee_id"]), "employee_id"
    )
    (tree_arrays,) = model.trees.groves
    _, feature, value, left = tree_arrays

    def compute_shapley_values(tree, row):
        traversal = walk_nodes(tree_arrays, tree, train, np.arange(len(train)))
        cover = {node: len(rows) for node, rows in traversal}
        split_features = {feature[node] for node in cover if left[node] >= 0}

        def evaluate_coalition(subset, node=tree):
            if left[node] < 0:
                return value[node]
            if feature[node] in subset:
                return evaluate_coalition(
                    subset, left[node] + (row[feature[node]] > value[node])
                )
            children = (child for child in (left[node], left[node] + 1) if cover[child])
            return sum(
                evaluate_coalition(subset, child) * cover[child] / cover[node]
                for child in children
            )

        values = np.zeros(len(row))
        for feature_idx in split_features:
            for size in range(len(split_features)):
                coalitions = combinations(split_features - {feature_idx}, size)
                gains = [
                    evaluate_coalition({*subset, feature_idx})
                    - evaluate_coalition(subset)
                    for subset in coalitions
                ]
                values[feature_idx] += np.mean(gains) / len(split_features)
        return values

    for row in records(explained_df)[:8]:
        feature_vector = features[row["employee_id"]]["features"]
        expected = sum(
            compute_shapley_values(tree, feature_vector) for tree in range(5)
        )
        assert row["attributions"] == pytest.approx(expected, abs=1e-12)
        assert row["base_value"] + sum(expected) == pytest.approx(row["log_odds"])


@pytest.mark.slow
def test_full_size_boosted_model_explanations_cover_all_scorable_employees(
    spark, odd_dir, out
):
    explained = collect_by_key(
        training.explain_boosted_model(spark, odd_dir, out), "employee_id"
    )
    assert len(explained) == scorable_rows(read_employees(spark, odd_dir)).count()
    assert explained[1]["attributions"] == explained[900]["attributions"]
    train_ids = brute_force.load_split_rows(odd_dir).query("split == 'train'").index
    train = [explained[key] for key in train_ids]
    assert train[0]["base_value"] == pytest.approx(
        np.mean([row["log_odds"] for row in train])
    )
    importances = np.abs([row["attributions"] for row in train]).mean(axis=0)
    ranking = read_csv_folder(f"{out}/attribution_importance")
    assert list(ranking.mean_abs_attribution) == pytest.approx(
        sorted(importances, reverse=True)
    )
