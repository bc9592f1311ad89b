"""Gradient boosting for many fits at once, with one pass over the data per round.

Each pass sums gradients, Hessians and row counts to the left of every candidate split, for the
active nodes of all fits, and selects the best splits from those sums. Growing a tree takes one pass
per level, so trees are pipelined: each pass starts one tree, deepens those in progress, and
finishes the oldest. A tree's upper splits are thus chosen a few rounds early, but its final splits
and its leaf values, which are Newton steps, account for every earlier tree.

Trees are complete binary trees stored as arrays. Split 0 sends every row left and means "no split".
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from stayscope.models.blocks import (
    TrainingSet,
    FitSpec,
    gather,
    sigmoid,
    build_merged_block_rdd,
    draw_row_uniforms,
    stored,
    sum_block_statistics,
)
from stayscope.models.bundles import FeatureBundles
from stayscope.models.learners import Boosting
from stayscope.models.trees import Ensemble, find_split_candidates

# L2 regularization on leaf values.
LEAF_PENALTY = 1.0

# Number of rounds between full recomputations of the row margins from all trees.
_ROUNDS_PER_CACHE = 25
# In between, the output of recent trees is cached at this interval; tasks add only uncached trees.
_ROUNDS_PER_UPDATE = 9
# Statistics are quantized to integers and packed into complex numbers to sum them in one operation.
# The real part holds the gradient, the imaginary part the count and the Hessian; units are relative
# to the larger class weight. Sums of under 65,536 rows are exact, so equivalent splits tie.
_GRADIENT_UNIT = 2.0**-28
_CURVATURE_UNIT = 2.0**-23
_ONE_ROW = 2.0**37


class _BoostingState:
    """The partially built trees of all fits on one training set."""

    def __init__(
        self,
        training_set: TrainingSet,
        thresholds: list[np.ndarray],
        fits: Sequence[FitSpec],
    ):
        self.learners = [fit.learner for fit in fits]
        self.weights = np.array([fit.weights for fit in fits], np.float32)
        self.sampling = [(learner.seed, learner.row_share) for learner in self.learners]
        self.bundles = FeatureBundles(thresholds)
        self.feature = self.bundles.feature
        self.threshold = np.concatenate([[np.inf], *thresholds])
        self.n_trees, self.depth = self.learners[0].n_trees, self.learners[0].max_depth
        self.offered = np.array(
            [self._offered(learner, training_set.width) for learner in self.learners]
        )
        self.cuts = np.zeros((len(fits), self.n_trees, 2**self.depth - 1), np.int32)
        self.leaves = np.zeros((len(fits), self.n_trees, 2**self.depth), np.float32)
        negative_weight, positive_weight = (
            self.weights * [training_set.class_sizes[0], training_set.class_sizes[1]]
        ).T
        self.base = np.log(positive_weight / negative_weight)

    def n_finished(self, pass_no: int) -> int:
        return max(pass_no - self.depth + 1, 0)

    def finished(self, start_pass: int, end_pass: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the splits and leaves of trees completed in passes ``[start_pass, end_pass)``."""
        trees = slice(self.n_finished(start_pass), self.n_finished(end_pass))
        return self.cuts[:, trees], self.leaves[:, trees]

    def growing(self, pass_no: int) -> list[tuple[int, int]]:
        """Return the (tree index, level) pairs to split in this pass."""
        levels = range(self.depth)
        return [
            (pass_no - level, level)
            for level in levels
            if 0 <= pass_no - level < self.n_trees
        ]

    def standing(self, passes: Sequence[int]) -> tuple:
        """Return the state that tasks need to prepare their blocks for these consecutive passes."""
        trees = {tree for pass_no in passes for tree, _ in self.growing(pass_no)}
        sample_keys = {
            (*sampling, tree) for sampling in self.sampling for tree in trees
        }
        return self.bundles, self.base, self.finished(0, passes[0]), sample_keys

    def orders(self, cached_pass: int, pass_no: int) -> tuple:
        """Return the task inputs for computing split statistics in one pass."""
        partial_trees = {
            tree: self.cuts[:, tree, : 2**level - 1]
            for tree, level in self.growing(pass_no)
        }
        return (
            self.bundles,
            self.weights,
            self.sampling,
            self.finished(cached_pass, pass_no),
            partial_trees,
        )

    def decide(self, pass_no: int, sums: np.ndarray) -> None:
        """Select each active node's best split; ``sums`` has axes (statistic, fit, node, split)."""
        left = sums.astype(float)
        right = left[..., :1] - left
        split_scores = sum(
            side[0] ** 2 / (side[1] + LEAF_PENALTY) for side in (left, right)
        )
        min_leaf_rows = np.array([learner.min_leaf_rows for learner in self.learners])[
            :, None, None
        ]
        split_scores[..., 1:][
            (np.minimum(left[2], right[2]) < min_leaf_rows)[..., 1:]
        ] = -np.inf
        start = 0
        for tree, level in self.growing(pass_no):
            nodes = slice(start, start := start + 2**level)
            best_splits = np.where(
                self.offered[:, tree, None], split_scores[:, nodes], -np.inf
            ).argmax(axis=-1)
            self.cuts[:, tree, 2**level - 1 : 2 ** (level + 1) - 1] = best_splits
            if level == self.depth - 1:
                take_best = partial(
                    np.take_along_axis, indices=best_splits[None, ..., None], axis=-1
                )
                child_stats = [take_best(side[:2, :, nodes]) for side in (left, right)]
                gradient, hessian = np.concatenate(child_stats, axis=-1).reshape(
                    2, len(best_splits), -1
                )
                learning_rates = np.array(
                    [learner.learning_rate for learner in self.learners]
                )[:, None]
                self.leaves[:, tree] = (
                    -learning_rates * gradient / (hessian + LEAF_PENALTY)
                )

    def _offered(self, learner: Boosting, n_features: int) -> np.ndarray:
        """Return a per-tree mask of the splits allowed by feature subsampling."""
        permutations = (
            np.random.default_rng(learner.seed)
            .random((self.n_trees, n_features))
            .argsort(axis=1)
        )
        split_mask = permutations[:, self.feature] < math.ceil(
            learner.feature_share * n_features
        )
        split_mask[:, 0] = True
        return split_mask

    def ensembles(self) -> Iterator[Ensemble]:
        for splits, leaves, base_margin in zip(
            self.cuts, self.leaves, self.base, strict=True
        ):
            levels = (
                splits[:, 2**level - 1 : 2 ** (level + 1) - 1]
                for level in range(self.depth)
            )
            node_splits = np.concatenate([*levels], axis=None)
            leaf_markers = np.full(leaves.size, -1)
            feature = np.concatenate(
                [self.feature[node_splits], leaf_markers], dtype=np.int32
            )
            value = np.concatenate([self.threshold[node_splits], leaves.ravel()])
            left_child = np.concatenate(
                [self.n_trees + 2 * np.arange(len(node_splits)), leaf_markers],
                dtype=np.int32,
            )
            yield Ensemble(
                ((self.n_trees, feature, value, left_child),), float(base_margin)
            )


def fit_boosting(
    sets: Sequence[TrainingSet], fits: Sequence[FitSpec]
) -> list[Ensemble]:
    """Train one ensemble per fit. All fits must have the same number of trees and depth."""
    thresholds = find_split_candidates(sets)
    states = [
        _BoostingState(
            training_set,
            thresholds[set_no],
            [fit for fit in fits if fit.set_no == set_no],
        )
        for set_no, training_set in enumerate(sets)
    ]
    prepare = partial(_bin_and_bundle, thresholds, [state.bundles for state in states])
    n_passes = states[0].n_trees + states[0].depth - 1
    with stored(
        sets[0].rows.sparkSession, build_merged_block_rdd(sets, prepare)
    ) as blocks:
        for passes in batched(range(n_passes), _ROUNDS_PER_CACHE):
            _grow_trees(blocks, states, passes)
    ensembles = [state.ensembles() for state in states]
    return [next(ensembles[fit.set_no]) for fit in fits]


def _grow_trees(
    blocks: RDD, states: list[_BoostingState], passes: Sequence[int]
) -> None:
    """Run the given passes, recomputing margins from ``blocks`` to keep recovery lineage short."""
    broadcast_state = blocks.context.broadcast(
        [state.standing(passes) for state in states]
    )
    scored_rdd = blocks.map(partial(_with_margins, broadcast_state))
    stale_rdds = []
    try:
        for pass_batch in batched(passes, _ROUNDS_PER_UPDATE):
            scored_rdd.persist(StorageLevel.MEMORY_AND_DISK)
            for pass_no in pass_batch:
                task_inputs = [state.orders(pass_batch[0], pass_no) for state in states]
                for set_no, sums in sum_block_statistics(
                    scored_rdd, partial(_compute_split_statistics, task_inputs)
                ).items():
                    states[set_no].decide(pass_no, sums)
                if stale_rdds:
                    stale_rdds.pop().unpersist()
            new_trees = [
                (state.bundles, state.finished(pass_batch[0], pass_batch[-1] + 1))
                for state in states
            ]
            scored_rdd, stale_rdds = scored_rdd.map(
                partial(_update_margins, new_trees)
            ), [scored_rdd]
    finally:
        for cached_rdd in (scored_rdd, *stale_rdds):
            cached_rdd.unpersist()
    broadcast_state.destroy()


def _bin_and_bundle(
    thresholds: list,
    bundles: list[FeatureBundles],
    set_no: int,
    keys: np.ndarray,
    labels: np.ndarray,
    features: np.ndarray,
) -> tuple:
    bins = list(map(np.searchsorted, thresholds[set_no], features))
    return keys, labels, bundles[set_no].pack(bins)


def traverse_trees(goes_left: np.ndarray) -> np.ndarray:
    """Return each row's leaf index per tree, given a go-left mask with axes (*trees, node, row)."""
    return _traverse_bit_packed(np.packbits(goes_left, axis=-1), goes_left.shape[-1])


def _traverse_bit_packed(left_masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Like ``traverse_trees``, but for masks bit-packed with eight rows per byte."""
    leaf_indices = np.zeros(
        (*left_masks.shape[:-2], n_rows), np.min_scalar_type(left_masks.shape[-2] + 1)
    )
    path_masks = []
    while (level_start := 2 ** len(path_masks) - 1) < left_masks.shape[-2]:
        level = left_masks[..., level_start : 2 * level_start + 1, :]
        for went_left in path_masks:
            half = level.shape[-2] // 2
            level = level[..., :half, :] & went_left | level[..., half:, :] & ~went_left
        path_masks.append(level)
        leaf_indices += leaf_indices
        leaf_indices += np.unpackbits(~level[..., 0, :], axis=-1, count=n_rows)
    return leaf_indices


def _accumulate_tree_outputs(
    initial_outputs: np.ndarray,
    bundles: FeatureBundles,
    bins: np.ndarray,
    splits: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return ``initial_outputs`` plus the outputs of the given trees, per fit and row."""
    outputs = initial_outputs.copy()
    unique_splits, splits = np.unique(splits, return_inverse=True)
    conditions = zip(
        bundles.feature[unique_splits], bundles.last_bin[unique_splits], strict=True
    )
    left_masks = np.array(
        [np.packbits(bins[feature] <= last_bin) for feature, last_bin in conditions]
    )
    for output, fit_splits, fit_leaves in zip(outputs, splits, leaves, strict=True):
        for start in range(0, len(fit_splits), _ROUNDS_PER_CACHE):
            trees = slice(start, start + _ROUNDS_PER_CACHE)
            leaf_indices = _traverse_bit_packed(
                left_masks[fit_splits[trees]], len(output)
            )
            for values, indices in zip(fit_leaves[trees], leaf_indices, strict=True):
                output += gather(values, indices)
    return outputs


def _with_margins(so_far: Broadcast, numbered: tuple) -> tuple:
    set_no, (keys, labels, codes) = numbered
    bundles, base_margins, trees, sample_keys = so_far.value[set_no]
    zeros = np.zeros((len(base_margins), len(keys)), np.float32)
    margins = _accumulate_tree_outputs(zeros, bundles, bundles.unpack(codes), *trees)
    margins += base_margins[:, None].astype(np.float32)
    sample_masks = {
        (seed, fraction, tree): np.packbits(
            draw_row_uniforms(keys, seed, [tree])[0] < fraction
        )
        for seed, fraction, tree in sample_keys
    }
    return set_no, (sample_masks, labels, codes, margins, zeros)


def _update_margins(newer: list[tuple], numbered: tuple) -> tuple:
    set_no, (sample_masks, labels, codes, margins, margin_deltas) = numbered
    bundles, trees = newer[set_no]
    margin_deltas = _accumulate_tree_outputs(
        margin_deltas, bundles, bundles.unpack(codes), *trees
    )
    return set_no, (sample_masks, labels, codes, margins, margin_deltas)


def _compute_split_statistics(
    orders: list[tuple], set_no: int, block: tuple
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum gradients, Hessians and counts of sampled rows left of each split, per fit and node."""
    bundles, weights, sampling, new_trees, partial_trees = orders[set_no]
    sample_masks, labels, codes, margins, margin_deltas = block
    bins = bundles.unpack(codes)
    probs_by_fit = sigmoid(
        margins + _accumulate_tree_outputs(margin_deltas, bundles, bins, *new_trees)
    )
    sums = []
    for fit_no, (probs, max_weight) in enumerate(
        zip(probs_by_fit, weights.max(axis=1), strict=True)
    ):
        row_weights = gather(weights[fit_no] / max_weight, labels)
        packed = np.empty(len(labels), complex)
        packed.real = np.rint(row_weights * (probs - labels) / _GRADIENT_UNIT)
        packed.imag = np.rint(row_weights * probs * (1 - probs) / _CURVATURE_UNIT)
        packed.imag += _ONE_ROW
        groups = []
        for tree, splits in partial_trees.items():
            in_sample = np.unpackbits(
                sample_masks[*sampling[fit_no], tree], count=len(labels)
            )
            nodes = traverse_trees(bundles.goes_left(bins, splits[fit_no]))
            groups.append(((nodes + 1) * in_sample, splits.shape[1] + 1))
        left = bundles.left_sums(codes, groups, packed)
        count = np.floor(left.imag / _ONE_ROW)
        hessian = (left.imag - count * _ONE_ROW) * _CURVATURE_UNIT
        sums.append(
            [left.real * _GRADIENT_UNIT * max_weight, hessian * max_weight, count]
        )
    yield set_no, np.stack(sums, axis=1)
