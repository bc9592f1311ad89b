"""Catalogue of the available model specifications."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from stayscope.errors import ConfigurationError
from stayscope.models.learners import Boosting, Forest, Logistic

LEAVER_WEIGHT_MULTIPLIER = 4.0

# Maps row counts per label to sample weights per label.
Weighting = Callable[[Mapping[int, int]], Mapping[int, float]]


def equal_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    return dict.fromkeys(class_sizes, 1.0)


def balanced_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Give both classes the same total weight."""
    return {
        label: sum(class_sizes.values()) / (2 * n) for label, n in class_sizes.items()
    }


def boosted_leaver_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Weight leavers 4x, which balances the classes at a 20% attrition rate."""
    return {
        label: LEAVER_WEIGHT_MULTIPLIER if label == 1 else 1.0 for label in class_sizes
    }


@dataclass(frozen=True)
class ModelSpec:
    """A named learner and its class weighting strategy."""

    name: str
    learner: Logistic | Forest | Boosting
    weighting: Weighting = equal_weights


LR = ModelSpec("LR", Logistic())
LR_BALANCED = ModelSpec("LR_balanced", Logistic(), balanced_weights)
RF = ModelSpec("RF", Forest())
RF_BALANCED = ModelSpec("RF_balanced", Forest(), balanced_weights)
GB = ModelSpec("GB", Boosting(min_leaf_rows=10))
# "XGB" is the score log's name for boosting with feature subsampling.
XGB = ModelSpec("XGB", Boosting(feature_share=0.8))
XGB_BALANCED = ModelSpec(
    "XGB_balanced", Boosting(feature_share=0.8), boosted_leaver_weights
)

CATALOGUE = (LR, LR_BALANCED, RF, RF_BALANCED, GB, XGB, XGB_BALANCED)


def get_model_spec(
    name: str, catalogue: tuple[ModelSpec, ...] = CATALOGUE
) -> ModelSpec:
    specs_by_name = {spec.name: spec for spec in catalogue}
    if name not in specs_by_name:
        raise ConfigurationError(
            f"Unknown model {name!r}; choose from {list(specs_by_name)}"
        )
    return specs_by_name[name]
