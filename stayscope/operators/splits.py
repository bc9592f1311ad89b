"""Deterministic train/test splits and folds keyed on employee id, independent of partitioning."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stayscope.errors import ConfigurationError
from stayscope.functions.draws import shuffle_key, uniform
from stayscope.functions.features import ANOMALY_FLAG, HAS_LABEL, IS_TRAINABLE, LABEL
from stayscope.functions.sql import case_when, literal, to_aliased_columns, struct_of
from stayscope.operators.features import usable_rows
from stayscope.operators.ordering import (
    compute_bucket_count,
    bucketed_totals,
    window_totals,
)
from stayscope.schema import ID, SEED
from stayscope.settings import PARAMETER_ROWS
from stayscope.sources.workspace import checkpoint

TEST_SHARE = 0.2
N_FOLDS = 5

# Hex digits added to the digest prefix at each step of the search for the test cutoff.
_DIGITS_PER_STEP = 2
_N_BUCKETS = 16**_DIGITS_PER_STEP
_DIGEST_LENGTH = 32

# Maps each label to its (bucket key, row count) pairs, in ascending key order.
_Histograms = Mapping[int, Sequence[tuple[tuple, int]]]


class _RankLocation(NamedTuple):
    """A histogram bucket's key, its row count, and the target row's rank within it."""

    cell: tuple
    n_rows: int
    rank: int


@dataclass(frozen=True)
class Split:
    """Usable employees with ``label`` and ``split``, plus train and test row counts per label.

    ``side_sql`` evaluates to 'train' or 'test' for any employee row, or null if it is unusable.
    """

    rows: DataFrame
    side_sql: str
    train_sizes: Mapping[int, int]
    test_sizes: Mapping[int, int]
    seed: int

    @property
    def n_train(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def split_stratified(
    employees: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Assign the first ``test_share`` of each label, in seeded hash order, to the test set.

    Avoids a global sort by using histograms to find each label's cutoff (its last test row). Rows
    are then assigned by comparison with that constant, which downstream plans evaluate as they scan.
    """
    # Use a Fraction for exact rounding: 0.35 * 90 is just under 31.5 in floating point.
    test_share = Fraction(str(test_share))
    usable = usable_rows(employees)
    digest = shuffle_key(ID, seed)
    keyed = usable.selectExpr("label", f"{digest} AS digest", ID, "1L AS n_rows")

    # Digests are uniform, so in a large table the cutoff almost certainly falls in one of three
    # buckets. The scan keeps row-level detail for those buckets and only counts for the rest.
    expected_bucket = int(test_share * _N_BUCKETS)
    candidate_prefixes = [
        f"{bucket % _N_BUCKETS:0{_DIGITS_PER_STEP}x}"
        for bucket in range(expected_bucket - 1, expected_bucket + 2)
    ]
    prefix = f"left(digest, {_DIGITS_PER_STEP})"
    is_candidate = f"{prefix} IN ({', '.join(map(literal, candidate_prefixes))})"
    group_keys = to_aliased_columns(
        {
            "digest": f"IF({is_candidate}, digest, {prefix})",
            ID: f"IF({is_candidate}, {ID}, 0)",
        }
    )
    digest_counts = checkpoint(
        keyed.groupBy("label", *group_keys).agg(
            *to_aliased_columns({"n_rows": "count(*)"})
        )
    )

    histograms = _count_by(digest_counts, prefix)
    class_sizes = {
        label: sum(n for _, n in buckets) for label, buckets in histograms.items()
    }
    test_sizes = {
        label: int(n * test_share + Fraction(1, 2)) for label, n in class_sizes.items()
    }
    locations = _locate_ranks(
        histograms, {label: n for label, n in test_sizes.items() if n}
    )
    all_in_candidates = all(
        location.cell[0] in candidate_prefixes for location in locations.values()
    )
    cutoffs = (
        _find_rows_at(digest_counts if all_in_candidates else keyed, locations)
        if locations
        else {}
    )

    cutoff_expr = case_when(
        (
            f"{LABEL} = {label}",
            struct_of({"digest": literal(cutoff_digest), ID: literal(cutoff_id)}),
        )
        for label, (cutoff_digest, cutoff_id) in cutoffs.items()
    )
    is_test = f"{struct_of({'digest': digest, ID: ID})} <= {cutoff_expr}"
    split_expr = f"IF({is_test}, 'test', 'train')"
    return Split(
        rows=usable.selectExpr("*", f"{split_expr} AS split"),
        side_sql=f"IF({IS_TRAINABLE}, {split_expr}, NULL)",
        train_sizes={label: n - test_sizes[label] for label, n in class_sizes.items()},
        test_sizes=test_sizes,
        seed=seed,
    )


def _count_by(keyed: DataFrame, *key_exprs: str) -> _Histograms:
    histograms = defaultdict(list)
    counts = keyed.groupBy("label", *map(expr, key_exprs)).sum("n_rows")
    for label, *bucket, n_rows in sorted(counts.collect()):
        histograms[label].append((tuple(bucket), n_rows))
    return histograms


def _locate_ranks(
    histograms: _Histograms, ranks: Mapping[int, int]
) -> dict[int, _RankLocation]:
    """Locate each label's 1-based rank within its histogram."""
    locations = {}
    for label, rank in ranks.items():
        cumulative_counts = list(accumulate(n_rows for _, n_rows in histograms[label]))
        index = bisect_left(cumulative_counts, rank)
        bucket, n_rows = histograms[label][index]
        locations[label] = _RankLocation(
            bucket, n_rows, rank - (cumulative_counts[index] - n_rows)
        )
    return locations


def _find_rows_at(
    keyed: DataFrame, locations: Mapping[int, _RankLocation]
) -> dict[int, tuple]:
    """Return the digest and id at each location, refining buckets until small enough to collect."""
    prefixes = {label: location.cell[0] for label, location in locations.items()}
    ranks = {label: location.rank for label, location in locations.items()}
    prefix_expr = case_when(
        (f"label = {label}", literal(prefix)) for label, prefix in prefixes.items()
    )
    bucket_rows = keyed.filter(f"startswith(digest, {prefix_expr})")
    prefix_length = max(map(len, prefixes.values()))
    max_bucket_size = max(location.n_rows for location in locations.values())
    if (
        max_bucket_size <= PARAMETER_ROWS.of(keyed.sparkSession)
        or prefix_length == _DIGEST_LENGTH
    ):
        row_locations = _locate_ranks(_count_by(bucket_rows, "digest", ID), ranks)
        return {label: location.cell for label, location in row_locations.items()}
    bucket_rows = checkpoint(bucket_rows)
    refined_histograms = _count_by(
        bucket_rows, f"left(digest, {prefix_length + _DIGITS_PER_STEP})"
    )
    return _find_rows_at(bucket_rows, _locate_ranks(refined_histograms, ranks))


def number_in_shuffled_order(
    rows: DataFrame,
    class_sizes: Mapping[int, int],
    conditions: Mapping[str, str],
    seed: int,
) -> DataFrame:
    """Add 0-based row numbers within each ``label``, in seeded hash order.

    ``conditions`` maps each new column to a predicate for the rows to number; other rows get null.
    Digests are uniform, so their prefixes divide each label into even buckets without sampling.
    """
    flags = {
        f"_{name}": expr(f"INT({condition})") for name, condition in conditions.items()
    }
    keyed = rows.withColumns({"_digest": expr(shuffle_key(ID, seed)), **flags})
    order = [col("_digest"), col(ID)]
    sizes = class_sizes.values()
    n_buckets = compute_bucket_count(
        rows.sparkSession, max(sizes, default=0), sum(sizes)
    )
    if n_buckets == 1:
        running_totals = window_totals(keyed, ["label"], order, list(flags))
    else:
        bucket_id = expr(
            f"shiftright(BIGINT(conv(left(_digest, 8), 16, 10)) * {n_buckets}, 32)"
        )
        running_totals = bucketed_totals(
            keyed, ["label"], bucket_id, order, list(flags)
        )
    row_numbers = (
        f"IF(_{name} = 1, running__{name} - 1, NULL) AS {name}" for name in conditions
    )
    return running_totals.selectExpr(*rows.columns, *row_numbers)


def with_folds(split: Split, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign training rows round-robin to ``fold`` and, skipping anomalies, ``exclude_fold``."""
    if n_folds < 2:
        raise ConfigurationError(
            f"Cross-validation takes at least two folds, not {n_folds}"
        )
    conditions = {"fold": "TRUE", "exclude_fold": f"{ANOMALY_FLAG} = 0"}
    numbered = number_in_shuffled_order(
        split.train, split.train_sizes, conditions, split.seed
    )
    return numbered.withColumns(
        {name: expr(f"INT({name} % {n_folds})") for name in conditions}
    )


def split_by_hash(
    employees: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split by id hash: proportions are approximate, but assignments are stable as data changes."""
    is_test = f"{uniform(ID, seed, 'split')} < {literal(test_share)}"
    return employees.filter(HAS_LABEL).selectExpr(
        "*", f"{LABEL} AS label", f"IF({is_test}, 'test', 'train') AS split"
    )
