"""Tests that linear fits share one compact training data cache across folds and feature sets."""

import pickle

import pytest

from stayscope.models import catalogue, logistic
from stayscope.models.cross_validation import Folds, fit_on_all
from stayscope.models.fitting import Configuration
from stayscope.models.preprocessing import PRIMARY, SENSITIVITY
from stayscope.operators.features import TREATMENTS
from stayscope.operators.splits import split_stratified
from stayscope.plans import training
from stayscope.sources.tables import read_employees

# Cache budget per row. Storing the features as doubles would take nearly three times as much.
ROW_BYTES = 100


@pytest.fixture(scope="module")
def folds(spark, small_dir):
    return Folds.deal(
        split_stratified(read_employees(spark, small_dir)), TREATMENTS.values()
    )


@pytest.fixture
def cached_bytes(monkeypatch):
    """Record the serialized block sizes of each RDD cached for logistic regression."""
    block_sizes, original_held = [], logistic.held

    def cache_spy(blocks_rdd):
        block_sizes.append(blocks_rdd.map(pickle.dumps).map(len).collect())
        return original_held(blocks_rdd)

    monkeypatch.setattr(logistic, "held", cache_spy)
    return block_sizes


def test_feature_sets_and_folds_share_cached_training_data(folds, cached_bytes):
    configs = [
        Configuration(catalogue.LR, features=feature_set)
        for feature_set in (PRIMARY, SENSITIVITY)
    ]
    n_rows = folds.train.count()
    assert folds.scores(dict(enumerate(configs))).count() == 2 * n_rows
    assert sum(map(sum, cached_bytes)) < ROW_BYTES * n_rows


def test_large_partition_is_cached_in_small_blocks(spark, large_dir, cached_bytes):
    train_df = split_stratified(read_employees(spark, large_dir)).train.coalesce(1)
    fit_on_all(train_df, [Configuration(catalogue.LR)])
    assert max(cached_bytes[0]) < 1_000_000


def test_published_model_and_folds_share_cached_training_data(
    spark, odd_dir, cached_bytes
):
    assert training.publish_linear_model(spark, odd_dir).count() > 0
    assert len(cached_bytes) == 1
