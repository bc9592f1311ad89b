"""Leakage-free cross-validation: each fold is scored by a model trained on the other folds."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.functions.risk import probability
from stayscope.functions.sql import case_when, literal, inline_records, struct_of
from stayscope.models.fitting import (
    Configuration,
    FittedModel,
    TrainingRows,
    fit_models,
    score_models,
)
from stayscope.models.learners import Forest
from stayscope.models.preprocessing import (
    fit_fold_preprocessors,
    fit_train_preprocessor,
)
from stayscope.models.selections import Selection, iter_input_batches, build_shared_scan
from stayscope.operators.features import Treatment, get_fold_columns
from stayscope.operators.metrics import compute_metrics
from stayscope.operators.splits import N_FOLDS, Split, with_folds
from stayscope.schema import ID
from stayscope.settings import GROUP_ROWS
from stayscope.sources.workspace import stage

# A fit makes hundreds of passes, so partitions must be large enough to justify the task overhead.
# When the data is too small to saturate the cluster, one shuffle is a cheap way to use every core.
_MIN_PARTITION_ROWS = 20_000
_FULL_PARTITION_ROWS = 2_000_000

_FOREST_ROWS_AT_ONCE = 1_000_000

_FitGroups = dict[tuple, dict[int, tuple[TrainingRows, Configuration]]]
# (fold column, held-out fold, models by config number). The models share one feature encoding.
_FittedGroup = tuple[str, int, dict[int, FittedModel]]


def stage_training_rows(train_df: DataFrame, n_rows: int) -> DataFrame:
    """Materialize training rows so fits do not recompute validation, splitting and folds."""
    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    if n_rows < n_cores * _FULL_PARTITION_ROWS:
        n_partitions = max(1, min(n_cores, math.ceil(n_rows / _MIN_PARTITION_ROWS)))
        train_df = train_df.repartition(n_partitions, ID).sortWithinPartitions(ID)
    return stage(train_df, "train")


def fit_on_all(
    train_df: DataFrame, configs: Sequence[Configuration]
) -> list[FittedModel]:
    """Fit each configuration on all training rows that pass its treatment's filter."""
    prepared = {
        condition: _prepare_training_rows(train_df, condition)
        for condition in dict.fromkeys(config.treatment.trains_on for config in configs)
    }
    return fit_models(
        [(prepared[config.treatment.trains_on], config) for config in configs]
    )


def _prepare_training_rows(train_df: DataFrame, kept: str) -> TrainingRows:
    return TrainingRows(train_df, fit_train_preprocessor(train_df.filter(kept)), kept)


@dataclass(frozen=True)
class Folds:
    """The staged training data and the training subset for each fold column and held-out fold.

    Both are computed once and shared by every configuration that is cross-validated.
    """

    train: DataFrame
    others: dict[str, list[TrainingRows]]

    @classmethod
    def deal(
        cls, split: Split, treatments: Collection[Treatment], n_folds: int = N_FOLDS
    ) -> Folds:
        df = with_folds(split, n_folds)
        # Large classes are assigned to folds in slices, so their rows are already distributed.
        is_distributed = max(split.train_sizes.values(), default=0) > GROUP_ROWS.of(
            df.sparkSession
        )
        train_df = (
            stage(df, "train")
            if is_distributed
            else stage_training_rows(df, split.n_train)
        )
        fold_preprocessors = fit_fold_preprocessors(
            train_df, get_fold_columns(treatments), n_folds
        )
        train_subsets = {
            column: [
                TrainingRows(train_df, preprocessor, f"{column} <> {fold}")
                for fold, preprocessor in enumerate(preprocessors)
            ]
            for column, preprocessors in fold_preprocessors.items()
        }
        return cls(train_df, train_subsets)

    def scores(self, configs: Mapping[int, Configuration]) -> DataFrame:
        """Return ID, ``fold``, ``y_true`` and ``y_prob`` for the rows each ``config_no`` uses."""
        # Group configurations that can be fitted and scored on the same encoded rows.
        groups = defaultdict(dict)
        for config_no, config in configs.items():
            column = config.treatment.fold_column
            cohort = config.spec.learner.cohort
            for fold, train in enumerate(self.others[column]):
                groups[column, fold, config.feature_set, cohort][config_no] = (
                    train,
                    config,
                )
        return reduce(DataFrame.union, map(self._score_wave, _batch_fit_groups(groups)))

    def _score_wave(self, groups: _FitGroups) -> DataFrame:
        models = iter(
            fit_models([task for group in groups.values() for task in group.values()])
        )
        return self._score_held_out(
            [
                (*key[:2], {no: next(models) for no in group})
                for key, group in groups.items()
            ]
        )

    def _score_held_out(self, groups: Sequence[_FittedGroup]) -> DataFrame:
        dfs, linear_groups = [], []
        for column, fold, models in groups:
            if all(model.is_linear for model in models.values()):
                linear_groups.append((column, fold, models))
                continue
            held_out_df = self.train.filter(f"{column} = {fold}")
            scored_df = score_models(list(models.values()), held_out_df, [ID, "label"])
            records = (
                {"config_no": str(no), "y_prob": f"scores[{i}]"}
                for i, no in enumerate(models)
            )
            dfs.append(
                scored_df.selectExpr(
                    ID, f"{fold} AS fold", "label AS y_true", inline_records(records)
                )
            )
        if linear_groups:
            dfs.append(_score_linear_out_of_fold(self.train, linear_groups))
        # Materialize eagerly so the models can be released from memory.
        return stage(reduce(DataFrame.union, dfs), "scores")

    def out_of_fold(self, config: Configuration) -> DataFrame:
        """Return the out-of-fold scores for a single configuration."""
        return self.scores({0: config}).drop("config_no")

    def fit_and_score(self, config: Configuration) -> tuple[FittedModel, DataFrame]:
        """Compute the results of ``fit_on_all`` and ``out_of_fold`` from one copy of the data."""
        column = config.treatment.fold_column
        subsets = [
            _prepare_training_rows(self.train, config.treatment.trains_on),
            *self.others[column],
        ]
        full_model, *fold_models = fit_models([(train, config) for train in subsets])
        groups = [(column, fold, {0: model}) for fold, model in enumerate(fold_models)]
        return full_model, self._score_held_out(groups).drop("config_no")

    def metrics(self, configs: Sequence[Configuration]) -> DataFrame:
        """Compute metrics per ``model``, ``treatment``, ``feature_set`` and ``fold``."""
        configs_by_no = dict(enumerate(configs))
        metrics_df = compute_metrics(self.scores(configs_by_no), ["config_no", "fold"])
        return with_config_columns(metrics_df, configs_by_no).drop("config_no")


def _score_linear_out_of_fold(
    train_df: DataFrame, groups: Sequence[_FittedGroup]
) -> DataFrame:
    """Score all linear models on their held-out folds in a single scan."""
    selections, scorers = [], []
    for column, fold, models in groups:
        terms = next(iter(models.values())).terms
        selections.append(Selection.of_terms(train_df, f"{column} = {fold}", terms))
        params = {
            no: [m.intercept, *(t.coefficient for t in m.terms)]
            for no, m in models.items()
        }
        scorers.append((fold, params))
    scan_df, layouts = build_shared_scan(selections, [ID, "label"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, inputs in iter_input_batches(batches):
            for layout, (fold, params) in zip(layouts, scorers, strict=True):
                indices, matrix = layout.pick(inputs)
                ones = np.ones(len(indices), np.int32)
                arrays = [
                    batch[ID].take(indices),
                    fold * ones,
                    batch["label"].take(indices),
                ]
                for config_no, coefficients in params.items():
                    # Sum term by term: a matrix product may round identical rows differently.
                    log_odds = sum(map(np.multiply, matrix, coefficients))
                    yield pa.record_batch(
                        [*arrays, config_no * ones, log_odds], [*keys, "log_odds"]
                    )

    keys = [ID, "fold", "y_true", "config_no"]
    schema = f"{ID} bigint, fold int, y_true int, config_no int, log_odds double"
    return scan_df.mapInArrow(score, schema).selectExpr(
        *keys, f"{probability('log_odds')} AS y_prob"
    )


def with_config_columns(
    rows: DataFrame, configs: Mapping[int, Configuration]
) -> DataFrame:
    """Add ``model``, ``treatment`` and ``feature_set`` columns, looked up by ``config_no``."""
    config_sql = case_when(
        (
            f"config_no = {config_no}",
            struct_of(
                {
                    "model": literal(config.model),
                    "treatment": literal(config.treatment.name),
                    "feature_set": literal(config.feature_set.name),
                }
            ),
        )
        for config_no, config in configs.items()
    )
    return rows.selectExpr(f"{config_sql} AS described", "*").select(
        "described.*", *rows.columns
    )


def _batch_fit_groups(groups: _FitGroups) -> Iterator[_FitGroups]:
    """Batch fit groups to limit memory use, since forests grow with their training row count."""
    batch, n_batch_rows = {}, 0
    for key, group in groups.items():
        n_rows = sum(
            min(
                sum(train.preprocessor.class_sizes.values()),
                config.spec.learner.max_fit_rows,
            )
            for train, config in group.values()
            if isinstance(config.spec.learner, Forest)
        )
        if batch and n_batch_rows + n_rows > _FOREST_ROWS_AT_ONCE:
            yield batch
            batch, n_batch_rows = {}, 0
        batch[key], n_batch_rows = group, n_batch_rows + n_rows
    yield batch
