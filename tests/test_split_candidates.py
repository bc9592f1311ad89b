"""Tests for candidate split thresholds in tree models."""

from dataclasses import replace

import numpy as np
import pytest

from stayscope.models.blocks import FitSpec
from stayscope.models.boosting import fit_boosting
from stayscope.models.forest import fit_forests
from stayscope.models.learners import Boosting, Forest
from stayscope.models.trees import sum_leaf_values, find_split_candidates
from tests.test_trees import examples


def test_split_candidates_separate_rows_and_match_for_binary_flags(spark):
    row_ids = np.arange(640)
    matrix = np.array(
        [row_ids % 2, row_ids < 5, row_ids >= 5, row_ids % 4, row_ids * 0], float
    ).T
    dataset = examples(spark, matrix, row_ids % 2, 3)
    expected = [[0], [0], [], [0, 1, 2], []]
    assert list(map(list, find_split_candidates([dataset])[0])) == expected
    assert (
        list(map(list, find_split_candidates([replace(dataset, flags={0, 1, 2})])[0]))
        == expected
    )


@pytest.mark.parametrize(
    ("fit", "learner", "output"),
    [
        (fit_boosting, Boosting(n_trees=2, row_share=1), 0),
        (fit_forests, Forest(20), 0.5),
    ],
)
def test_trees_without_split_candidates_predict_base_rate(spark, fit, learner, output):
    matrix = np.ones((400, 3))
    labels = np.arange(400) % 2
    (model,) = fit([examples(spark, matrix, labels)], [FitSpec(0, learner, (1, 1))])
    assert sum_leaf_values(model.groves, matrix.T) == pytest.approx(output, abs=0.02)
