"""Hyperparameters for the three classifier types.

Fits whose learners have the same ``cohort`` are trained together and share passes over the data.
"""

from __future__ import annotations

from collections.abc import Hashable
from dataclasses import dataclass

from stayscope.schema import SEED


@dataclass(frozen=True)
class Logistic:
    """L2 logistic regression: minimises weighted log loss plus half the squared coefficient norm."""

    max_iterations: int = 2000

    @property
    def cohort(self) -> Hashable:
        return self


@dataclass(frozen=True)
class Forest:
    """Random forest on bootstrap samples, with sqrt(n_features) candidate features per split.

    The trees grow by about 300 bytes per training row and must fit in memory. Training sets larger
    than ``max_fit_rows`` are therefore downsampled to roughly that size using a seeded hash of the
    ID, at the same rate for each label. All other hyperparameters apply at any data size.
    """

    n_trees: int = 300
    max_depth: int = 30
    min_leaf_rows: int = 5
    max_fit_rows: int = 250_000
    # Number of trees a task grows at a time; does not affect the model's statistical distribution.
    grove_trees: int = 50
    seed: int = SEED

    @property
    def cohort(self) -> Hashable:
        return self


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss and per-tree row and feature subsampling."""

    n_trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 4
    row_share: float = 0.8
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    seed: int = SEED

    @property
    def cohort(self) -> Hashable:
        return Boosting, self.n_trees, self.max_depth


Learner = Logistic | Forest | Boosting
