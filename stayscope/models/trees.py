"""Split candidates, scoring and persistence for tree ensembles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stayscope.functions.sql import array_of, literal
from stayscope.models.blocks import TrainingSet, gather, sigmoid
from stayscope.sources.artifacts import read_parquet, write_table
from stayscope.threads import parallel_map

MAX_BINS = 32

_TREE_GROUP_SCHEMA = (
    "grove_no long, base double, n_trees long, feature array<int>, value array<double>, "
    "left array<int>"
)
# Maximum (tree, row) pairs to traverse at once; more would not fit in the CPU cache.
_MAX_PATHS_PER_CHUNK = 20_000

# A group of trees as ``(n_trees, feature, value, left)``, with nodes in level order. A row goes
# to node ``left`` if its feature is at most ``value``, and to ``left + 1`` otherwise. At
# a leaf, ``left`` is -1 and ``value`` is the output.
TreeGroup = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble.

    The summed outputs plus ``base`` are log-odds. If ``base`` is None, the sum is a probability.
    """

    groves: tuple[TreeGroup, ...]
    base: float | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (group_no, self.base, *group) for group_no, group in enumerate(self.groves)
        ]
        names = [field.split()[0] for field in _TREE_GROUP_SCHEMA.split(", ")]
        table = pa.table(
            [pa.array(column) for column in zip(*rows, strict=True)], names
        )
        write_table(spark.createDataFrame(table, _TREE_GROUP_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        trees_df = read_parquet(spark, path, _TREE_GROUP_SCHEMA, "Saved trees")
        table = trees_df.toArrow().sort_by("grove_no")
        arrays = (table[name].to_numpy() for name in ("feature", "value", "left"))
        tree_groups = zip(table["n_trees"].to_pylist(), *arrays, strict=True)
        return cls(tuple(tree_groups), table["base"][0].as_py())


def find_split_candidates(
    training_sets: Sequence[TrainingSet],
) -> list[list[np.ndarray]]:
    """Return candidate split thresholds, in ascending order, per training set and feature.

    Candidates are the feature's distinct quantiles, excluding its maximum, which separates no rows.
    """
    return parallel_map(
        training_sets[0].rows.sparkSession, _candidate_thresholds, training_sets
    )


def _candidate_thresholds(examples: TrainingSet) -> list[np.ndarray]:
    percentiles = array_of(literal(i / MAX_BINS) for i in range(1, MAX_BINS))

    def build_thresholds_sql(feature: int) -> str:
        value = f"features[{feature}]"
        if feature in examples.flags:
            # Check whether 0 is a quantile with a count, which is much cheaper than a sketch.
            zero_is_quantile = f"count_if({value} = 0) * {MAX_BINS} >= count(*)"
            return f"IF({zero_is_quantile}, array(0D), array())"
        return f"array_remove(percentile_approx({value}, {percentiles}, 1000), max({value}))"

    ((candidates,),) = examples.rows.selectExpr(
        array_of(map(build_thresholds_sql, range(examples.width)))
    ).collect()
    return [np.unique(thresholds or []) for thresholds in candidates]


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a batch of feature arrays to a matrix of shape ``(n_features, n_rows)``."""
    return features.flatten().to_numpy().reshape(len(features), -1).T


def sum_leaf_values(
    tree_groups: Sequence[TreeGroup], features: np.ndarray
) -> np.ndarray:
    """Sum the predicted leaf values across all trees for each sample (column of ``features``)."""
    sums = np.zeros(features.shape[1])
    flat_features = features.ravel()
    n_rows = len(sums)
    for n_trees, feature, value, left in tree_groups:
        for trees in batched(
            range(n_trees), max(1, _MAX_PATHS_PER_CHUNK // max(n_rows, 1))
        ):
            nodes = np.repeat(trees, n_rows)
            rows = np.tile(np.arange(n_rows), len(trees))
            active_paths = np.arange(len(nodes))
            current_nodes = nodes
            while len(current_nodes):
                children = gather(left, current_nodes)
                if children.min() < 0:
                    nodes[active_paths] = current_nodes
                    drop_leaves = partial(gather, at=np.flatnonzero(children >= 0))
                    active_paths, current_nodes, rows, children = map(
                        drop_leaves, (active_paths, current_nodes, rows, children)
                    )
                feature_values = gather(
                    flat_features,
                    np.multiply(gather(feature, current_nodes), n_rows, dtype=np.intp)
                    + rows,
                )
                current_nodes = np.add(
                    children,
                    feature_values > gather(value, current_nodes),
                    dtype=np.intp,
                )
            for outputs in gather(value, nodes).reshape(len(trees), n_rows):
                sums += outputs
    return sums


def predict_probabilities(spark: SparkSession, ensembles: Sequence[Ensemble]) -> Column:
    """Return an array column with each ensemble's predicted probability for ``features``.

    The trees are broadcast once to each executor; their size is bounded by the hyperparameters.
    """
    broadcast_trees = spark.sparkContext.broadcast(
        [(e.groves, e.base) for e in ensembles]
    )

    @arrow_udf("array<double>")
    def predict(features: pa.Array) -> pa.Array:
        matrix, scores = feature_matrix(features), []
        for tree_groups, base in broadcast_trees.value:
            sums = sum_leaf_values(tree_groups, matrix)
            scores.append(sums.clip(0, 1) if base is None else sigmoid(base + sums))
        offsets = np.arange(len(features) + 1, dtype=np.int32) * len(scores)
        return pa.ListArray.from_arrays(offsets, np.stack(scores, axis=1).ravel())

    return predict("features")
