"""Bottom-k document sketches: the ``k`` smallest hashes of a text's distinct word shingles.

A bottom-k sketch is a consistent uniform sample of the shingle set, so sketches can be compared,
and partial sketches can be merged into the sketch of their union. Estimates are exact for sets with
fewer than ``k`` shingles; for larger sets the error is about ``1 / sqrt(k)``. This module uses only
built-in Spark SQL functions.

A sketch is a sorted ``array<bigint>``. Sketches must use the same ``k`` to be compared or merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stayscope.llm.corpus import WORD_PATTERN, let, unique_column_name

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of the full text, ignoring case and spacing.

    Text shorter than one shingle counts as one. Text that is null or has no words has no shingles.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(shingle_words))
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return _bottom_k(let(words, hash_shingles), k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return _bottom_k(concat(a, b), k)


def _estimate_size_ratio(
    subset: Column, superset: Column, a: Column, b: Column, k: int
) -> Column:
    """Estimate ``|subset| / |superset|`` using only hashes in the range both sketches cover."""
    threshold = least(get(a, k - 1), get(b, k - 1), lit(_MAX_HASH))
    return try_divide(
        *(
            size(F.filter(hashes, lambda h: h <= threshold))
            for hashes in (subset, superset)
        )
    )


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    estimate = _estimate_size_ratio(array_intersect(a, b), array_union(a, b), a, b, k)
    return when(size(a) + size(b) == 0, 1.0).otherwise(estimate)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``a``'s shingles contained in ``b``, returning 1 if ``a`` is empty.

    Returns null if ``b`` is so much larger that no hash of ``a`` falls within its sketch's range.
    """
    return when(size(a) == 0, 1.0).otherwise(
        _estimate_size_ratio(array_intersect(a, b), a, a, b, k)
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the shingle set from its k-th smallest hash."""
    hash_space_fraction = get(sketch, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), hash_space_fraction), size(sketch).cast("double")
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Format a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def with_sketches(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of ``text`` and its estimated ``n_shingles``, without a shuffle.

    Null and empty texts produce an empty sketch, and texts are never truncated. Duplicate rows are
    kept, and identical texts get identical sketches. Other columns are preserved, including nulls;
    empty input produces empty output.
    """
    sketched = docs.withColumn("sketch", compute_sketch(col("text"), k, shingle_words))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per group of ``keys``, such as pages by book or source.

    Shingles spanning two input rows are not included. Null keys form a group, and null sketches
    are treated as empty. Each task limits a group to ``k`` hashes before the shuffle.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "place")
    hashes = df.select(*keys, explode_outer("sketch").alias(hash_col)).distinct()
    rank_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
    smallest_hashes = hashes.withColumn(
        rank_col, row_number().over(rank_window)
    ).filter(col(rank_col) <= k)
    return smallest_hashes.groupBy(*keys).agg(
        sort_array(collect_list(hash_col)).alias("sketch")
    )
