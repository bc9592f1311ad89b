"""Tests that splitting and fold assignment avoid redundant full scans and shuffles."""

from unittest.mock import Mock

from stayscope.models import cross_validation
from stayscope.operators.features import FLAG_ONLY
from stayscope.operators.splits import split_stratified, with_folds
from stayscope.plans import training
from stayscope.settings import GROUP_ROWS
from stayscope.sources.tables import read_employees


def test_trial_with_default_settings_reuses_default_split(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        training, "split_stratified", split_spy := Mock(wraps=split_stratified)
    )
    trial = training.split_robustness(spark, odd_dir, trials=[(42, 20, 2)]).first()
    assert split_spy.call_count == 1
    assert trial.shared_test_rows == trial.test_rows > 0


def test_partitioned_fold_assignment_avoids_second_shuffle(
    spark, odd_dir, monkeypatch, set_limit
):
    split = split_stratified(read_employees(spark, odd_dir))
    expected = sorted(with_folds(split).collect())
    set_limit(GROUP_ROWS, 20)
    monkeypatch.setattr(cross_validation, "stage_training_rows", None)
    assert (
        sorted(cross_validation.Folds.deal(split, [FLAG_ONLY]).train.collect())
        == expected
    )
