"""Test the per-branch lookup tables used for feature attribution."""

import numpy as np
import pytest

from stayscope.models.boosting import traverse_trees
from stayscope.models.tree_explainer import _build_branch_tables


@pytest.mark.parametrize(("depth", "n_branches"), [(1, 1), (3, 1), (4, 2), (6, 16)])
def test_branch_attributions_sum_to_centered_tree_output(depth, n_branches):
    rng, n_leaves = np.random.default_rng(0), 2**depth
    leaf_values = rng.normal(size=n_leaves)
    leaf_counts = rng.integers(1, 50, n_leaves)
    tables = _build_branch_tables(
        rng.integers(0, 5, n_leaves - 1), leaf_values, leaf_counts
    )
    assert len(tables) == n_branches
    goes_left = rng.random((n_leaves - 1, 100)) < 0.5
    total_attribution = sum(
        attributions[2 ** np.arange(len(nodes)) @ goes_left[nodes]]
        for nodes, attributions_by_feature in tables
        for attributions in attributions_by_feature.values()
    )
    mean = np.average(leaf_values, weights=leaf_counts)
    assert total_attribution == pytest.approx(
        leaf_values[traverse_trees(goes_left)] - mean
    )
