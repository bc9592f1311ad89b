"""Exact SHAP values for boosted trees (path-dependent TreeSHAP; Lundberg et al., 2020).

A split on a feature outside the coalition averages its branches, weighted by their cover (training
row count). A leaf's contribution depends only on which of the few conditions on its path a row
satisfies, so attributions are precomputed for every bitmask of conditions and looked up per row.
The leaves of a branch have most conditions in common, so they share their lookup tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayscope.errors import ConfigurationError
from stayscope.functions.risk import probability
from stayscope.functions.sql import literal
from stayscope.models.blocks import gather
from stayscope.models.boosting import traverse_trees
from stayscope.models.fitting import FittedModel
from stayscope.models.terms import encode
from stayscope.models.trees import feature_matrix
from stayscope.sources.artifacts import read_parquet, write_table
from stayscope.sources.tables import collect_parameters, create_small_df

_COVER_SCHEMA = "tree_no int, leaf_rows array<bigint>, base_value double"
# Maximum split nodes in a branch, including its ancestors, so a row's bitmask fits in one byte.
_BRANCH_NODES = 8


@dataclass(frozen=True)
class TreeExplainer:
    """A SHAP explainer holding a boosted model and the training row count per tree and leaf."""

    model: FittedModel
    leaf_rows: np.ndarray

    @classmethod
    def fit(cls, model: FittedModel, train_df: DataFrame) -> TreeExplainer:
        feature, threshold, leaves = _to_heap_arrays(model)
        count_fn = partial(_count_leaf_rows, feature, threshold)
        counts_df = encode(train_df, model.terms, []).mapInArrow(
            count_fn, "leaf long, n_rows long"
        )
        table = counts_df.groupBy("leaf").sum("n_rows").toArrow().sort_by("leaf")
        return cls(model, table[1].to_numpy().reshape(leaves.shape))

    @property
    def base_value(self) -> float:
        """The mean log-odds over the training set."""
        *_, leaves = _to_heap_arrays(self.model)
        tree_means = np.average(leaves, axis=1, weights=self.leaf_rows)
        return self.model.trees.base + float(tree_means.sum())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, and write the per-leaf row counts to ``cover``.

        A branch's cover is the sum over its leaves, so it is not stored.
        """
        self.model.save(spark, path)
        base_value = self.base_value
        rows = [
            (i, counts, base_value) for i, counts in enumerate(self.leaf_rows.tolist())
        ]
        write_table(
            create_small_df(spark, rows, _COVER_SCHEMA).coalesce(1), f"{path}/cover"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeExplainer:
        cover_df = read_parquet(
            spark, f"{path}/cover", _COVER_SCHEMA, "Saved explainer"
        )
        trees = sorted(collect_parameters(cover_df, "trees"))
        return cls(
            FittedModel.load(spark, path), np.array([tree.leaf_rows for tree in trees])
        )

    def decompose(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute SHAP values for each row.

        Return the ``keep`` columns, probability, log-odds, base value and per-term ``attributions``.
        """
        heaps = _to_heap_arrays(self.model)
        trees = self.model.trees
        explain_fn = partial(_explain_batches, trees.base, heaps, self.leaf_rows)
        encoded_df = encode(df, self.model.terms, keep)
        output_exprs = "0D AS log_odds", "features AS attributions"
        schema = encoded_df.selectExpr(*keep, *output_exprs).schema.toNullable()
        explained_df = encoded_df.mapInArrow(explain_fn, schema)
        return explained_df.selectExpr(
            *keep,
            f"{probability('log_odds')} AS y_prob",
            "log_odds",
            f"{literal(self.base_value)} AS base_value",
            "attributions",
        )

    def importance(self, explained_df: DataFrame) -> DataFrame:
        """Rank features by their mean absolute attribution in the output of ``decompose``."""
        names = [term.feature for term in self.model.terms]
        means_df = explained_df.selectExpr(
            *(f"avg(abs(attributions[{i}]))" for i in range(len(names)))
        )
        ranked = sorted(
            zip(names, means_df.first(), strict=True), key=lambda pair: -pair[1]
        )
        rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
        schema = "feature string, mean_abs_attribution double, importance_rank int"
        return create_small_df(explained_df.sparkSession, rows, schema).coalesce(1)


def _to_heap_arrays(model: FittedModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return split features, thresholds and leaf values in heap order, with one row per tree."""
    if model.is_linear or model.trees.base is None:
        raise ConfigurationError(f"Model {model.model} has no boosted trees")
    ((n_trees, feature, value, _),) = model.trees.groves
    depth = (len(feature) // n_trees).bit_length() - 1
    level_offsets = [n_trees * (2**level - 1) for level in range(1, depth + 1)]
    features, values = (
        [level.reshape(n_trees, -1) for level in np.split(nodes, level_offsets)]
        for nodes in (feature, value)
    )
    return np.hstack(features[:-1]), np.hstack(values[:-1]), values[-1]


def _count_leaf_rows(
    feature: np.ndarray, threshold: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(feature), feature.shape[1] + 1), np.int64)
    for batch in batches:
        matrix = np.ascontiguousarray(feature_matrix(batch["features"]))
        for tree_counts, features, thresholds in zip(
            counts, feature, threshold, strict=True
        ):
            leaf_indices = traverse_trees(matrix[features] <= thresholds[:, None])
            tree_counts += np.bincount(leaf_indices, minlength=len(tree_counts))
    yield pa.record_batch({"leaf": np.arange(counts.size), "n_rows": counts.ravel()})


def _compute_leaf_attributions(
    feature: np.ndarray, leaves: np.ndarray, leaf_rows: np.ndarray
) -> np.ndarray:
    """Compute one tree's attributions, indexed by leaf, condition bitmask and path step.

    ``feature`` holds the split feature at each step of each leaf's path.
    """
    n_leaves, depth = feature.shape
    level_counts = [
        leaf_rows.reshape(2**level, -1).sum(axis=1) for level in range(depth + 1)
    ]
    cover = np.stack(
        [np.repeat(counts, n_leaves // len(counts)) for counts in level_counts], axis=1
    )
    # Each step's factor in the leaf weight, with its feature absent from or present in the coalition.
    absent = np.repeat(
        (cover[:, 1:] / np.maximum(cover[:, :-1], 1))[:, None], 2**depth, axis=1
    )
    present = np.tile(
        np.arange(2**depth)[:, None] >> np.arange(depth) & 1, (n_leaves, 1, 1)
    )
    for later_step in range(depth):
        for earlier_step in range(later_step):
            same_feature = feature[:, earlier_step] == feature[:, later_step]
            for factors in (absent, present):
                factors[same_feature, :, earlier_step] *= factors[
                    same_feature, :, later_step
                ]
                factors[same_feature, :, later_step] = 1
    # Shapley weights are polynomial integrals, so Gauss-Legendre quadrature computes them exactly.
    integrals = np.zeros(absent.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss(depth), strict=True):
        interpolated = absent + (present - absent) * (point + 1) / 2
        for step in range(depth):
            integrals[..., step] += (
                weight / 2 * np.delete(interpolated, step, axis=2).prod(axis=2)
            )
    return integrals * (present - absent) * leaves[:, None, None]


def _build_branch_tables(
    feature: np.ndarray, leaves: np.ndarray, leaf_rows: np.ndarray
) -> list[tuple[np.ndarray, dict[int, np.ndarray]]]:
    """Return the split nodes and per-feature attribution lookup tables for each branch of a tree.

    Each table is indexed by a bitmask of the nodes at which a row goes left.
    """
    depth = len(leaves).bit_length() - 1
    levels = np.arange(depth)
    leaf_ids = np.arange(2**depth)[:, None]
    path = (leaf_ids >> depth - levels) + 2**levels - 1
    directions = leaf_ids >> depth - levels - 1 & 1
    leaf_shap = _compute_leaf_attributions(feature[path], leaves, leaf_rows)
    height = max(
        (h for h in range(depth + 1) if depth - h + 2**h - 1 <= _BRANCH_NODES),
        default=0,
    )
    tables = []
    for branch in leaf_ids.reshape(-1, 2**height):
        nodes, bits = np.unique(path[branch], return_inverse=True)
        satisfied = (
            np.arange(2 ** len(nodes))[:, None, None] >> bits & 1
        ) ^ directions[branch]
        branch_shap, path_features = (
            leaf_shap[branch, satisfied @ (1 << levels)],
            feature[path[branch]],
        )
        lookups = {
            f: branch_shap[:, path_features == f].sum(axis=1)
            for f in np.unique(path_features)
        }
        tables.append((nodes, lookups))
    return tables


def _explain_batches(
    base: float,
    heaps: tuple[np.ndarray, np.ndarray, np.ndarray],
    leaf_rows: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tables = list(map(_build_branch_tables, heaps[0], heaps[2], leaf_rows))
    for batch in batches:
        matrix = np.ascontiguousarray(feature_matrix(batch["features"]))
        attributions = np.zeros(matrix.shape)
        outputs = np.zeros(len(batch))
        for feature, threshold, leaves, branches in zip(*heaps, tables, strict=True):
            goes_left = matrix[feature] <= threshold[:, None]
            outputs += gather(leaves, traverse_trees(goes_left))
            for nodes, lookups in branches:
                bitmask = np.zeros(len(batch), np.min_scalar_type(2 ** len(nodes) - 1))
                for node in nodes[::-1]:
                    bitmask += bitmask
                    bitmask += goes_left[node].view(np.uint8)
                bitmask = bitmask.astype(np.intp)
                for feature_index, lookup in lookups.items():
                    attributions[feature_index] += gather(lookup, bitmask)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(matrix)
        yield (
            batch.drop_columns("features")
            .append_column("log_odds", pa.array(base + outputs))
            .append_column(
                "attributions",
                pa.ListArray.from_arrays(offsets, attributions.T.ravel()),
            )
        )
