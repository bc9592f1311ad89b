"""Bundle several binned features into one byte and compute left-child sums for candidate splits.

Rows are aggregated once per bundle instead of once per split. Each feature's histogram is a
marginal of its bundle's joint histogram, and its cumulative sums are the left-child sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

_MAX_CODES = 256


class FeatureBundles:
    """Bundles and candidate splits for per-feature ``thresholds``. Split 0 sends every row left."""

    def __init__(self, thresholds: Sequence[np.ndarray]):
        self.n_bins = [len(edges) + 1 for edges in thresholds]
        splits = [
            (feature, i) for feature, n in enumerate(self.n_bins) for i in range(n - 1)
        ]
        feature, last_bin = zip((0, _MAX_CODES - 1), *splits, strict=True)
        self.feature = np.array(feature, np.int32)
        self.last_bin = np.array(last_bin, np.uint8)
        self.members: list[list[int]] = []
        for feature in sorted(range(len(thresholds)), key=lambda i: -self.n_bins[i]):
            candidates = (
                b for b in self.members if self._size([*b, feature]) <= _MAX_CODES
            )
            if (bundle := next(candidates, None)) is None:
                self.members.append([feature])
            else:
                bundle.append(feature)

    def _size(self, bundle: list[int]) -> int:
        return math.prod(self.n_bins[feature] for feature in bundle)

    def pack(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Pack one row of bin indices per feature into one row of codes per bundle."""
        codes = np.empty((len(self.members), len(bins[0])), np.uint8)
        for code, bundle in zip(codes, self.members, strict=True):
            shape = [self.n_bins[feature] for feature in bundle]
            code[:] = np.ravel_multi_index([bins[feature] for feature in bundle], shape)
        return codes

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        bins = np.empty((len(self.n_bins), codes.shape[1]), np.uint8)
        for code, bundle in zip(codes, self.members, strict=True):
            for feature in bundle[:0:-1]:
                quotient = code // self.n_bins[feature]
                bins[feature], code = code - quotient * self.n_bins[feature], quotient
            bins[bundle[0]] = code
        return bins

    def goes_left(self, bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return a boolean mask per split of the rows that go to the left child."""
        return bins[self.feature[splits]] <= self.last_bin[splits][..., None]

    def left_sums(
        self,
        codes: np.ndarray,
        groupings: Sequence[tuple[np.ndarray, int]],
        values: np.ndarray,
    ) -> np.ndarray:
        """Sum ``values`` over the left child's rows for each group and split.

        Each grouping is a ``(group_ids, n_groups)`` pair. IDs start at 1, and 0 excludes the row.
        """
        starts = np.cumsum([0, *(n_groups for _, n_groups in groupings)])
        histograms = np.empty((starts[-1], len(codes), _MAX_CODES), values.dtype)
        # Cross-tabulate groupings in pairs (first with last, etc.) to halve the aggregation passes.
        for first in range((len(groupings) + 1) // 2):
            last = len(groupings) - 1 - first
            (first_ids, n_first), (last_ids, n_last) = groupings[first], groupings[last]
            offsets = (first_ids.astype(np.intp) * (n_last + 1) + last_ids) * _MAX_CODES
            for bundle_no, code in enumerate(codes):
                cells = np.zeros((n_first + 1, n_last + 1, _MAX_CODES), values.dtype)
                np.add.at(cells.reshape(-1), offsets + code, values)
                histograms[starts[first] : starts[first + 1], bundle_no] = cells[
                    1:
                ].sum(axis=1)
                histograms[starts[last] : starts[last + 1], bundle_no] = cells[
                    :, 1:
                ].sum(axis=0)
        cumulative = {}
        for joint, bundle in zip(
            histograms.transpose(1, 2, 0).copy(), self.members, strict=True
        ):
            joint = joint[: self._size(bundle)]
            for feature in bundle:
                joint = joint.reshape(self.n_bins[feature], -1, len(histograms))
                cumulative[feature], joint = joint.sum(axis=1).cumsum(
                    axis=0
                ), joint.sum(axis=0)
        split_sums = (cumulative[feature][:-1] for feature in range(len(cumulative)))
        return np.concatenate([cumulative[0][-1:], *split_sums]).T
