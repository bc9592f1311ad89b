"""Test bundled feature sums against a brute-force comparison of every row with every threshold."""

import numpy as np
import pytest

from stayscope.models.bundles import FeatureBundles


@pytest.mark.parametrize("sizes", [[1], [1, 2, 4], [1, 2, 4, 8]])
def test_bundled_left_sums_match_brute_force(sizes):
    rng = np.random.default_rng(0)
    n_thresholds = [1, 31, 0, 7, 2, 31, 3]
    bundles = FeatureBundles([np.arange(n) for n in n_thresholds])
    bins = np.array([rng.integers(0, n + 1, 500) for n in n_thresholds])
    codes = bundles.pack(bins)
    values = rng.normal(size=500)
    assert len(codes) == 3 and (bundles.unpack(codes) == bins).all()
    groups = [(rng.integers(0, n + 1, 500), n) for n in sizes]
    group_masks = np.array(
        [group_ids == i + 1 for group_ids, n in groups for i in range(n)]
    )
    left_masks = [
        bins[0] >= 0,
        *(
            bins[i] <= threshold
            for i, n in enumerate(n_thresholds)
            for threshold in range(n)
        ),
    ]
    expected = group_masks * values @ np.array(left_masks).T
    assert bundles.left_sums(codes, groups, values) == pytest.approx(expected)
