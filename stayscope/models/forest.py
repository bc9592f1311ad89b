"""Random forest training for multiple fits, grown level by level in shared passes.

Features are binned once. For each block and tree group, the executors track the active node of
every bootstrapped row. Each pass builds histograms by node, candidate feature and bin; a tree
group's histograms are summed across blocks, and the reduce task selects the splits. Only the
splits are collected and broadcast, so that rows can be routed to the next level.

At deep levels the histograms are larger than the data. So when there is at least one tree group
per core, each group is trained in a single task instead: the task receives the blocks of its
size-limited sample, and no histograms are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from stayscope.functions.draws import uniform
from stayscope.models import blocks
from stayscope.models.blocks import (
    TrainingSet,
    FitSpec,
    build_block_rdd,
    tune_worker_for_short_tasks,
    gather,
    draw_row_uniforms,
)
from stayscope.models.learners import Forest
from stayscope.models.trees import Ensemble, TreeGroup, find_split_candidates
from stayscope.schema import ID

# Poisson(1) CDF, used to draw how many times each row appears in a bootstrap sample.
_POISSON_BOUNDS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
# Width of each bit field. A block's three counts per bin are packed into a long and summed at once.
_COUNT_BITS = 21
# Maximum sample size for a single task, and the number of rows per histogram batch at each level.
_TASK_ROWS = 300_000
_ROWS_AT_ONCE = 50_000

# (fit index, index of the group's first tree)
_TreeGroupKey = tuple[int, int]


def fit_forests(sets: Sequence[TrainingSet], fits: Sequence[FitSpec]) -> list[Ensemble]:
    """Train one random forest per fit. All fits must use the same hyperparameters."""
    forest = fits[0].learner
    sets = [_downsample(training_set, forest) for training_set in sets]
    thresholds = find_split_candidates(sets)
    n_bins = [
        np.array([len(edges) + 1 for edges in thresholds[fit.set_no]]) for fit in fits
    ]
    group_starts = range(0, forest.n_trees, forest.grove_trees)
    keys = [(fit_no, start) for fit_no in range(len(fits)) for start in group_starts]
    set_nos = [fit.set_no for fit in fits]
    weights = [fit.weights for fit in fits]

    binned = build_block_rdd(sets, partial(_bin_features, thresholds))
    n_rows = min(max(training_set.n_rows for training_set in sets), forest.max_fit_rows)
    use_separate_tasks = (
        n_rows <= _TASK_ROWS and len(keys) >= binned.context.defaultParallelism
    )
    grow = _grow_in_separate_tasks if use_separate_tasks else _grow_in_passes
    groups = grow(binned, forest, keys, set_nos, n_bins, weights, thresholds)
    return [
        Ensemble(tuple(groups[i, start] for start in group_starts))
        for i in range(len(fits))
    ]


def _grow_in_separate_tasks(
    binned: RDD,
    forest: Forest,
    keys: list[_TreeGroupKey],
    set_nos: list[int],
    n_bins: list[np.ndarray],
    weights: list[tuple],
    thresholds: list,
) -> dict[_TreeGroupKey, TreeGroup]:
    """Grow each tree group in its own task, with the same result as ``_grow_in_passes``."""

    def replicate_block(numbered: tuple) -> list[tuple]:
        return [
            (i, numbered[1])
            for i, key in enumerate(keys)
            if set_nos[key[0]] == numbered[0]
        ]

    def grow_group(numbered: tuple) -> tuple:
        fit_no, first_tree = key = keys[numbered[0]]
        sample = [
            np.concatenate(arrays, axis=-1) for arrays in zip(*numbered[1], strict=True)
        ]
        levels = list(
            _grow_levels(forest, n_bins[fit_no], weights[fit_no], first_tree, *sample)
        )
        return key, _build_tree_group(levels, thresholds[set_nos[fit_no]], forest)

    return (
        binned.flatMap(replicate_block)
        .groupByKey(len(keys), int)
        .map(grow_group)
        .collectAsMap()
    )


def _grow_levels(
    forest: Forest,
    n_bins: np.ndarray,
    weights: tuple,
    first_tree: int,
    row_keys: np.ndarray,
    labels: np.ndarray,
    bins: np.ndarray,
) -> Iterator[tuple]:
    """Yield a tree group's splits level by level, batching trees to fit in the CPU cache."""
    tune_worker_for_short_tasks()
    trees, states = (
        range(first_tree, min(first_tree + forest.grove_trees, forest.n_trees)),
        [],
    )
    for tree_batch in batched(trees, max(1, _ROWS_AT_ONCE // len(labels))):
        repeats = np.searchsorted(
            _POISSON_BOUNDS, draw_row_uniforms(row_keys, forest.seed, tree_batch)
        )
        node, row = np.nonzero(repeats)
        sample = (
            node.astype(np.int32),
            row.astype(np.int32),
            repeats[node, row].astype(np.uint8),
        )
        states.append((labels, bins, len(tree_batch), *sample))
    for depth in range(forest.max_depth):
        if not states:
            return
        ends = np.cumsum([state[2] for state in states])
        candidates = np.split(
            _sample_candidate_features(forest, n_bins, first_tree, depth, ends[-1]),
            ends[:-1],
            axis=1,
        )
        splits = []
        for batch_no, (state, features) in enumerate(
            zip(states, candidates, strict=True)
        ):
            counts = _build_histogram(n_bins, features, state)
            splits.append(
                _find_best_splits(forest, n_bins, weights, depth, features, counts)
            )
            states[batch_no] = _route_to_children(state, *splits[-1][:3])
        states = [state for state in states if state[2]]
        yield tuple(map(np.concatenate, zip(*splits, strict=True)))


def _grow_in_passes(
    binned: RDD,
    forest: Forest,
    keys: list[_TreeGroupKey],
    set_nos: list[int],
    n_bins: list[np.ndarray],
    weights: list[tuple],
    thresholds: list,
) -> dict[_TreeGroupKey, TreeGroup]:
    """Grow all tree groups with one pass over the blocks per level."""
    binned = binned.zipWithUniqueId()
    n_tasks = binned.context.defaultParallelism
    partitioned = binned.flatMap(
        partial(_replicate_per_tree_group, keys, set_nos)
    ).partitionBy(n_tasks, int)
    state_rdd = partitioned.values().map(partial(_bootstrap, forest))
    previous_rdd = partitioned
    levels: dict[_TreeGroupKey, list[tuple]] = {key: [] for key in keys}
    try:
        for depth in range(forest.max_depth):
            state_rdd.persist(StorageLevel.MEMORY_AND_DISK)
            counts = state_rdd.map(
                partial(_build_keyed_histogram, forest, n_bins, depth)
            ).reduceByKey(
                partial(np.add, dtype=np.uint32),
                n_tasks,
                lambda key: keys.index(key[:2]),
            )
            splits = counts.map(
                partial(_choose_level_splits, forest, n_bins, weights, depth)
            ).collectAsMap()
            previous_rdd.unpersist()
            if not splits:
                break
            for key, level in splits.items():
                levels[key].append(level)
            splits_bc = binned.context.broadcast(
                {key: level[:3] for key, level in splits.items()}
            )
            state_rdd, previous_rdd = (
                state_rdd.flatMap(partial(_apply_splits, splits_bc)),
                state_rdd,
            )
    finally:
        state_rdd.unpersist()
        previous_rdd.unpersist()
    return {
        key: _build_tree_group(levels[key], thresholds[set_nos[key[0]]], forest)
        for key in keys
    }


def _downsample(training_set: TrainingSet, forest: Forest) -> TrainingSet:
    """Sample up to roughly ``max_fit_rows`` rows, with about one block per partition."""
    n_rows = min(training_set.n_rows, forest.max_fit_rows)
    sampled = training_set.rows.filter(
        f"{uniform(ID, forest.seed, 'fit')} < {n_rows / training_set.n_rows}D"
    )
    n_blocks = math.ceil(1.1 * n_rows / blocks.BLOCK_ROWS)
    # Sort so that recomputing a lost partition produces identical blocks.
    partitioned = sampled.repartition(n_blocks, ID).sortWithinPartitions(ID, "features")
    return replace(training_set, rows=partitioned)


def _bin_features(
    thresholds: list,
    set_no: int,
    keys: np.ndarray,
    labels: np.ndarray,
    features: np.ndarray,
) -> tuple:
    bins = list(map(np.searchsorted, thresholds[set_no], features))
    return keys, labels, np.array(bins, np.uint8)


def _replicate_per_tree_group(
    keys: list[_TreeGroupKey], set_nos: list[int], numbered: tuple
) -> Iterator[tuple]:
    """Emit a block once per tree group that uses it, keyed to spread copies across partitions."""
    (set_no, block), block_no = numbered
    for group_no, key in enumerate(keys):
        if set_nos[key[0]] == set_no:
            yield block_no + group_no, (key, block)


def _bootstrap(forest: Forest, keyed: tuple) -> tuple:
    """Draw each tree's bootstrap sample from a block and assign the rows to its root node."""
    key, (row_keys, labels, bins) = keyed
    trees = range(key[1], min(key[1] + forest.grove_trees, forest.n_trees))
    repeats = np.searchsorted(
        _POISSON_BOUNDS, draw_row_uniforms(row_keys, forest.seed, trees)
    )
    node, row = np.nonzero(repeats)
    sample = (
        node.astype(np.int32),
        row.astype(np.uint16),
        repeats[node, row].astype(np.uint8),
    )
    return key, (labels, bins, len(trees), *sample)


def _sample_candidate_features(
    forest: Forest, n_bins: np.ndarray, first_tree: int, depth: int, n_nodes: int
) -> np.ndarray:
    """Sample candidate features without replacement for each active node.

    Uses Floyd's algorithm with a deterministic seed, so all tasks draw the same features.
    """
    rng = np.random.default_rng([forest.seed, first_tree, depth])
    n_features = len(n_bins)
    features = np.empty((round(math.sqrt(n_features)), n_nodes), np.intp)
    for slot, max_index in enumerate(range(n_features - len(features), n_features)):
        sampled = rng.integers(0, max_index + 1, n_nodes)
        features[slot] = np.where(
            (features[:slot] == sampled).any(axis=0), max_index, sampled
        )
    return features


def _histogram_offsets(n_bins: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the histogram start offset of each (node, candidate feature) pair."""
    return np.append(0, np.cumsum(n_bins[features.T]))


def _build_keyed_histogram(
    forest: Forest, n_bins: list[np.ndarray], depth: int, keyed: tuple
) -> tuple:
    tune_worker_for_short_tasks()
    key, state = keyed
    features = _sample_candidate_features(
        forest, n_bins[key[0]], key[1], depth, state[2]
    )
    counts = _unpack_counts(_build_histogram(n_bins[key[0]], features, state))
    return (*key, state[2]), counts.astype(np.min_scalar_type(counts.max()))


def _build_histogram(
    n_bins: np.ndarray, features: np.ndarray, state: tuple
) -> np.ndarray:
    """Return packed negative, positive and distinct row counts per node, candidate feature and bin.

    The negative and positive class counts include bootstrap repeats.
    """
    labels, bins, n_nodes, node, row, repeats = state
    node = node.astype(np.intp)
    row = row.astype(np.intp)
    starts = _histogram_offsets(n_bins, features)
    increments = (
        repeats.astype(np.int64) << _COUNT_BITS * gather(labels, row)
    ) + 4**_COUNT_BITS
    packed = np.zeros(starts[-1], np.int64)
    for feature, start in zip(
        features, starts[:-1].reshape(n_nodes, -1).T, strict=True
    ):
        flat_index = gather(feature * len(labels), node)
        cell = gather(start, node)
        flat_index += row
        cell += gather(bins.ravel(), flat_index)
        np.add.at(packed, cell, increments)
    return packed


def _unpack_counts(packed: np.ndarray) -> np.ndarray:
    return packed >> _COUNT_BITS * np.arange(3)[:, None] & 2**_COUNT_BITS - 1


def _choose_level_splits(
    forest: Forest,
    n_bins: list[np.ndarray],
    weights: list[tuple],
    depth: int,
    keyed: tuple,
) -> tuple:
    (fit_no, first_tree, n_nodes), counts = keyed
    features = _sample_candidate_features(
        forest, n_bins[fit_no], first_tree, depth, n_nodes
    )
    level = _find_best_splits(
        forest, n_bins[fit_no], weights[fit_no], depth, features, counts
    )
    return (fit_no, first_tree), level


def _find_best_splits(
    forest: Forest,
    n_bins: np.ndarray,
    weights: tuple,
    depth: int,
    features: np.ndarray,
    counts: np.ndarray,
) -> tuple:
    """Find the split with the largest decrease in weighted Gini impurity for each active node.

    ``counts`` is either bit-packed or unpacked into three rows.

    Returns, per node, the split feature (-1 for a leaf), the last bin of the left child, whether
    each child can be split further, and the weighted positive rate of each child and of the node.
    """
    n_nodes = features.shape[1]
    starts = _histogram_offsets(n_bins, features)
    class_weights = np.array(weights)[:, None]
    min_rows = forest.min_leaf_rows

    def positive_rate(node_counts: np.ndarray) -> np.ndarray:
        neg, pos = node_counts[:2] * class_weights
        return np.divide(
            pos, neg + pos, out=np.full(len(pos), 0.5), where=node_counts[2] > 0
        )

    def impurity(node_counts: np.ndarray) -> np.ndarray:
        return node_counts[0] * positive_rate(node_counts)

    # Packed cumulative sums overflow their bit fields, but their differences within a node do not.
    unpack = _unpack_counts if counts.ndim == 1 else np.asarray
    cumulative = np.zeros((*counts.shape[:-1], counts.shape[-1] + 1), np.int64)
    np.cumsum(counts, axis=-1, out=cumulative[..., 1:])
    start_sums = gather(cumulative, starts)
    totals = unpack(np.diff(start_sums)[..., :: len(features)])
    cell = np.flatnonzero(np.atleast_2d(counts)[-1] != 0)
    candidate = gather(np.repeat(np.arange(len(starts) - 1), np.diff(starts)), cell)
    left = gather(cumulative, cell + 1) - gather(start_sums, candidate)
    n_left = left >> 2 * _COUNT_BITS if counts.ndim == 1 else left[2]
    valid = (n_left >= min_rows) & (
        gather(totals[2], candidate // len(features)) - n_left >= min_rows
    )
    valid = np.flatnonzero(valid)
    cell = gather(cell, valid)
    candidate = gather(candidate, valid)
    left = unpack(gather(left, valid))
    node = candidate // len(features)
    gain = (
        gather(impurity(totals), node)
        - impurity(left)
        - impurity(gather(totals, node) - left)
    )
    max_gain = np.full(n_nodes, 1e-9)
    np.maximum.at(max_gain, node, gain)
    best = np.flatnonzero(gain == max_gain.take(node))
    best = best[np.diff(node[best], prepend=-1) > 0]

    feature = np.full(n_nodes, -1, np.int32)
    last_bin = np.zeros(n_nodes, np.uint8)
    is_active = np.zeros((n_nodes, 2), bool)
    child_rates = np.zeros((n_nodes, 2), np.float32)
    feature[node[best]] = features.T.ravel()[candidate[best]]
    last_bin[node[best]] = cell[best] - starts[candidate[best]]
    for child, child_counts in enumerate(
        (left[:, best], totals[:, node[best]] - left[:, best])
    ):
        is_impure = (child_counts[0] > 0) & (child_counts[1] > 0)
        can_split = (child_counts[2] >= 2 * min_rows) & (depth + 1 < forest.max_depth)
        is_active[node[best], child] = is_impure & can_split
        child_rates[node[best], child] = positive_rate(child_counts)
    return (
        feature,
        last_bin,
        is_active,
        child_rates,
        positive_rate(totals).astype(np.float32),
    )


def _apply_splits(moves: Broadcast, keyed: tuple) -> Iterator[tuple]:
    key, state = keyed
    if moves.value[key][2].any():
        yield key, _route_to_children(state, *moves.value[key])


def _route_to_children(
    state: tuple, feature: np.ndarray, last_bin: np.ndarray, is_active: np.ndarray
) -> tuple:
    """Route rows to their child nodes and drop the rows that have reached a leaf."""
    labels, bins, _, node, row, repeats = state
    child_ids = np.where(
        is_active.ravel(), np.cumsum(is_active, dtype=np.int32) - 1, -1
    )
    node = node.astype(np.intp)
    offset = np.maximum(feature, 0).astype(np.intp) * len(labels)
    goes_right = gather(bins.ravel(), gather(offset, node) + row) > gather(
        last_bin, node
    )
    child = gather(child_ids, 2 * node + goes_right)
    active = np.flatnonzero(child >= 0)
    return (
        labels,
        bins,
        int(is_active.sum()),
        *(gather(array, active) for array in (child, row, repeats)),
    )


def _build_tree_group(
    levels: list[tuple], thresholds: list[np.ndarray], forest: Forest
) -> TreeGroup:
    """Assemble per-level splits into trees, scaled so their outputs sum to the forest's mean."""
    flat_thresholds = np.concatenate(thresholds)
    offsets = np.cumsum([0, *map(len, thresholds)])
    n_trees = len(levels[0][0])
    n_nodes = n_trees + 2 * sum(int((level[0] >= 0).sum()) for level in levels)
    features, left_children = np.full((2, n_nodes), -1, np.int32)
    values = np.zeros(n_nodes)
    active_nodes, n_used = np.arange(n_trees), n_trees
    for feature, last_bin, is_active, child_rates, node_rates in levels:
        is_split = feature >= 0
        children = n_used + np.arange(2 * is_split.sum()).reshape(-1, 2)
        values[active_nodes] = node_rates.astype(float) / forest.n_trees
        values[children] = child_rates[is_split].astype(float) / forest.n_trees
        parents = active_nodes[is_split]
        features[parents], left_children[parents] = feature[is_split], children[:, 0]
        values[parents] = flat_thresholds[
            offsets[feature[is_split]] + last_bin[is_split]
        ]
        active_nodes = children[is_active[is_split]]
        n_used = n_used + children.size
    return n_trees, features, values, left_children
