"""L2-regularised logistic regression by Newton's method, training multiple fits in shared passes.

Each pass sums every fit's loss, gradient and Hessian over the blocks. Newton's method is robust to
nearly collinear or poorly scaled features, so it converges in about eight passes. The blocks store
each row once, regardless of how many folds and feature sets use it.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from stayscope.errors import TooLargeError
from stayscope.models.blocks import (
    TrainingSet,
    FitSpec,
    rebalance_blocks,
    held,
    sum_block_statistics,
)
from stayscope.models.selections import (
    SelectionLayout,
    Selection,
    iter_input_batches,
    build_shared_scan,
)

# The Hessian of this many features takes 128 MiB.
MAX_FEATURES = 4096
# A fit has converged when a full step's expected decrease is below this fraction of the objective.
_TOLERANCE = 1e-13


@dataclass
class Solution:
    """Optimiser state: best coefficients so far (intercept first), objective and next step."""

    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    promise: float = np.inf

    @property
    def is_final(self) -> bool:
        return self.promise < _TOLERANCE * self.objective

    def advance(self, stats: np.ndarray) -> None:
        """Accept the step if the trial point's ``stats`` give a lower objective; else halve it."""
        trial = self.point + self.step
        size = len(self.point)
        penalty_mask = np.arange(size) > 0
        objective = stats[0] + (trial[1:] ** 2).sum() / 2
        if not objective < self.objective:
            self.step, self.promise = self.step / 2, self.promise / 2
            return
        gradient = stats[1 : size + 1] + trial * penalty_mask
        hessian = stats[size + 1 :].reshape(size, size) + np.diag(penalty_mask)
        scale = 1 / np.sqrt(hessian.diagonal())
        # Diagonal jitter keeps the matrix nonsingular when extreme values dominate the penalty.
        scaled_hessian = hessian * np.outer(scale, scale) + 1e-15 * np.eye(size)
        self.point, self.objective = trial, float(objective)
        self.step = -scale * np.linalg.solve(scaled_hessian, scale * gradient)
        self.promise = abs(gradient @ self.step)


def fit_logistic(
    sets: Sequence[TrainingSet], fits: Sequence[FitSpec]
) -> list[Solution]:
    """Train one logistic regression per fit and return the solutions."""
    if (n_features := max(training_set.width for training_set in sets)) > MAX_FEATURES:
        raise TooLargeError(
            f"{n_features} features are more than {MAX_FEATURES}; merge rare categories"
        )
    solutions = [Solution(*np.zeros((2, sets[fit.set_no].width + 1))) for fit in fits]
    blocks, layouts = _build_shared_blocks(sets)
    with held(blocks):
        for _ in range(fits[0].learner.max_iterations):
            trials = [
                (fit_no, fit.set_no, fit.weights, solution.point + solution.step)
                for fit_no, (fit, solution) in enumerate(
                    zip(fits, solutions, strict=True)
                )
                if not solution.is_final
            ]
            if not trials:
                break
            for fit_no, stats in sum_block_statistics(
                blocks, partial(_compute_loss_and_derivatives, layouts, trials)
            ).items():
                solutions[fit_no].advance(stats)
    return solutions


def _build_shared_blocks(
    sets: Sequence[TrainingSet],
) -> tuple[RDD, list[dict[int, SelectionLayout]]]:
    """Return an RDD of (table index, block) pairs and each table's training set layouts."""
    selections_by_table = defaultdict(dict)
    for set_no, training_set in enumerate(sets):
        for selection in training_set.parts or [
            Selection.of_features(training_set.rows, training_set.width)
        ]:
            selections_by_table[id(selection.table)][set_no] = selection
    block_dfs, layouts, row_counts = [], [], []
    for table_no, selections in enumerate(selections_by_table.values()):
        df, table_layouts = build_shared_scan(list(selections.values()), ["label"])
        block_dfs.append(
            df.mapInArrow(partial(_serialize_blocks, table_no), "block binary")
        )
        layouts.append(dict(zip(selections, table_layouts, strict=True)))
        row_counts.append(max(sets[set_no].n_rows for set_no in selections))
    return rebalance_blocks(reduce(DataFrame.union, block_dfs), row_counts), layouts


def _serialize_blocks(
    table_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, inputs in iter_input_batches(batches):
        block = batch["label"].to_numpy().astype(np.uint8), inputs
        yield pa.record_batch({"block": [pickle.dumps((table_no, block))]})


def _compute_loss_and_derivatives(
    layouts: list[dict[int, SelectionLayout]], trials: list, table_no: int, block: tuple
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the weighted log loss, gradient and Hessian for each fit on this block's table."""
    for set_no, layout in layouts[table_no].items():
        if not (set_trials := [trial for trial in trials if trial[1] == set_no]):
            continue
        row_indices, inputs = layout.pick(block[1])
        labels = block[0].take(row_indices)
        sign = 2.0 * labels - 1
        for fit_no, _, weights, coefficients in set_trials:
            weight = np.take(weights, labels)
            margin = sign * (coefficients @ inputs)
            odds = np.exp(-np.abs(margin))
            loss = np.log1p(odds) - np.minimum(margin, 0)
            error_prob = np.exp(-np.maximum(margin, 0)) / (1 + odds)
            gradient = inputs @ (-weight * sign * error_prob)
            scaled = inputs * (np.sqrt(weight * odds) / (1 + odds))
            yield fit_no, np.concatenate(
                [[weight @ loss], gradient, (scaled @ scaled.T).ravel()]
            )
