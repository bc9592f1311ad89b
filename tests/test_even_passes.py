"""Test that training passes are balanced across cores regardless of input partitioning."""

import numpy as np
import pytest

from stayscope.models import blocks, boosting, logistic
from stayscope.models.blocks import FitSpec
from stayscope.models.learners import Boosting, Logistic
from tests.test_trees import examples, make_synthetic_data


def test_single_large_partition_is_balanced_across_cores(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    blocks_per_partition = []
    fit_args = [examples(spark, *make_synthetic_data(40_000 * n_cores))], [
        FitSpec(0, Logistic(), (1, 2))
    ]
    with monkeypatch.context() as patch:
        patch.setattr(blocks, "BLOCK_ROWS", 40_000 * n_cores)
        (baseline_model,) = logistic.fit_logistic(*fit_args)

    def record_block_counts(blocks_rdd):
        blocks_per_partition.extend(blocks_rdd.glom().map(len).collect())
        return blocks.held(blocks_rdd)

    monkeypatch.setattr(logistic, "held", record_block_counts)
    (distributed_model,) = logistic.fit_logistic(*fit_args)
    # A block is one Arrow batch of 10,000 rows.
    assert blocks_per_partition == [4] * n_cores
    assert distributed_model.point == pytest.approx(baseline_model.point, rel=1e-9)


def test_boosting_with_large_blocks_and_cached_updates_matches_baseline(
    spark, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    block_sizes = []
    fit_args = [examples(spark, *make_synthetic_data(300 * n_cores))], [
        FitSpec(0, Boosting(n_trees=8), (1, 4))
    ]
    monkeypatch.setattr(boosting, "_ROUNDS_PER_UPDATE", 25)
    (baseline_model,) = boosting.fit_boosting(*fit_args)

    def record_block_sizes(session, blocks_rdd):
        block_sizes.extend(
            blocks_rdd.map(lambda indexed_block: len(indexed_block[1][0]))
            .glom()
            .collect()
        )
        return blocks.stored(session, blocks_rdd)

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_UPDATE", 3)
    monkeypatch.setattr(boosting, "stored", record_block_sizes)
    (distributed_model,) = boosting.fit_boosting(*fit_args)
    assert block_sizes == [[199, 101]] * n_cores
    np.testing.assert_equal(distributed_model.groves, baseline_model.groves)
