"""Tests that groves (tree batches) fitted in separate tasks match those fitted in shared passes."""

import numpy as np

from stayscope.models import blocks, forest
from stayscope.models.blocks import FitSpec
from stayscope.models.learners import Forest
from tests.test_trees import examples, make_synthetic_data


def test_per_task_training_matches_shared_pass_training(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 300)
    monkeypatch.setattr(forest, "_ROWS_AT_ONCE", 1600)
    learner = Forest(n_trees=6 * spark.sparkContext.defaultParallelism, grove_trees=3)
    fit_args = [examples(spark, *make_synthetic_data(800))], [
        FitSpec(0, learner, (1, 3))
    ]
    with monkeypatch.context() as patch:
        patch.setattr(forest, "_grow_in_passes", None)
        (per_task_model,) = forest.fit_forests(*fit_args)
    monkeypatch.setattr(forest, "_TASK_ROWS", 0)
    (shared_pass_model,) = forest.fit_forests(*fit_args)
    np.testing.assert_equal(per_task_model.groves, shared_pass_model.groves)


def test_one_grove_per_core_skips_shared_passes(spark, monkeypatch):
    monkeypatch.setattr(forest, "_grow_in_passes", None)
    learner = Forest(n_trees=spark.sparkContext.defaultParallelism, grove_trees=1)
    (model,) = forest.fit_forests(
        [examples(spark, *make_synthetic_data(200))], [FitSpec(0, learner, (1, 1))]
    )
    assert len(model.groves) == learner.n_trees
