"""Line deduplication by edit distance, using a segment-partition join (Pass-Join, Li et al. 2011).

Each line is split into ``max_edits + 1`` segments, so any line within ``max_edits`` of it contains
one segment unchanged at a nearby offset. Segments are indexed by segment number and line length,
and each line probes the indexes for its own and slightly shorter lengths. This step shuffles only
hashes. Text is then fetched and verified for the few candidate lines that share a join key.

Templated lines all share the segment containing the fixed text, which creates a hot key. The
guarantee above holds for any segment boundaries, so lines under a hot key are re-segmented at the
positions where they differ.
"""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import pairwise
from math import comb
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    udf,
    when,
)

from stayscope.errors import ConfigurationError
from stayscope.functions.sql import array_of
from stayscope.llm.batches import to_code_points, iter_texts
from stayscope.llm.cells import iter_candidate_pairs, assign_cells, map_cells
from stayscope.llm.corpus import document_key, let, apply_decisions
from stayscope.llm.edit_distance import banded_edit_distance
from stayscope.operators.joins import KEY_ROW_BYTES, broadcast_if_small, join_skewed
from stayscope.sources.workspace import Materializer, scratch, stage

MAX_EDITS = 2
MIN_CHARS = 10
BLOCK_ROWS = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Re-segmenting emits several postings per line, so it only pays off for keys above this many blocks.
_HOT_KEY_BLOCKS = 8
# Approximate lines sampled per hot key to choose segment boundaries; does not affect the result.
_SAMPLE_LINES = 128


def remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    priority: Column | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` edits of an earlier line.

    The earlier line may itself be removed, so no two remaining lines are near duplicates. Lines
    are ordered by document ``priority``, ``doc_id`` (nulls last) and line number, and compared by
    code point after trimming whitespace. Lines shorter than ``min_chars`` match only exact
    duplicates, and blank lines are always kept. Adds ``removed_lines`` and ``removed``, which lists
    each zero-based ``line_no`` with its ``match_doc_id``, ``match_line_no`` and ``distance``. The
    match is the line's first occurrence or, for a first occurrence, its earliest near duplicate.

    All rows are returned. Null and empty texts are unchanged, and lines of any length are compared
    in full. Rows with the same id and text are treated as one document and get the same result.
    Other columns pass through; empty input produces empty output.
    """
    if not 0 <= max_edits < min_chars:
        raise ConfigurationError("max_edits must be at least 0 and less than min_chars")
    doc_key = document_key(priority)
    lines_df = _explode_lines(docs, doc_key)
    with scratch(docs.sparkSession) as materialize:
        keyed_df = materialize(_with_join_keys(lines_df, max_edits, min_chars))
        first_occurrence = F.min(struct("place", "keys")).alias("first")
        grouped_df = keyed_df.groupBy("digest").agg(
            first_occurrence, count("*").alias("n_copies")
        )
        distinct_df = materialize(grouped_df.select("digest", "first.*", "n_copies"))

        originals_df = distinct_df.filter("n_copies > 1").selectExpr(
            "digest", "place AS match"
        )
        exact_matches_df = join_skewed(
            keyed_df.drop("keys"), originals_df, "digest"
        ).filter("place != match")
        near_matches_df = _find_near_matches(
            lines_df, distinct_df, max_edits, block_rows, materialize
        )
        matches_df = near_matches_df.unionByName(
            exact_matches_df.selectExpr("place", "match", "0 AS distance")
        )
        removal = expr(
            "struct(place.line_no, match.doc.doc_id AS match_doc_id, "
            "match.line_no AS match_line_no, distance)"
        )
        removed = sort_array(collect_set(removal)).alias("removed")
        removals_df = stage(
            matches_df.groupBy("place.doc").agg(removed), "duplicate-lines"
        )
    return apply_decisions(docs, doc_key, removals_df, _build_line_removal_columns)


def _explode_lines(docs: DataFrame, doc_key: Column) -> DataFrame:
    """Return each non-blank line with its corpus position (``place``) and a 128-bit ``digest``."""
    keyed_df = docs.select(doc_key.alias("doc"), "text")
    exploded_df = keyed_df.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line = btrim("line", lit(" \t\r")).alias("line")
    trimmed_df = exploded_df.select(
        struct("doc", "line_no").alias("place"), line
    ).filter("line != ''")
    digest = expr("struct(xxhash64(line) AS high, xxhash64(1, line) AS low)")
    return trimmed_df.withColumn("digest", digest)


def _build_substring_specs(max_edits: int) -> list[tuple[int, int, int]]:
    """Return (length difference, segment, shift) for a line's indexed segments, then its probes.

    The length difference is how much shorter the probed line is. Segment ``i`` only needs probing
    at shifts with at most ``i`` edits before it and at most ``max_edits - i`` after it.
    """
    segments = range(max_edits + 1)
    probes = [
        (shorter_by, segment, shift)
        for shorter_by in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(shorter_by - shift) <= max_edits - segment and (shorter_by or shift)
    ]
    return [(0, segment, 0) for segment in segments] + probes


def _with_join_keys(lines_df: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Replace each line with its join ``keys``, one per entry of ``_build_substring_specs``.

    A key is null if the line length it targets is below ``min_chars``.
    """
    n_segments = max_edits + 1

    def build_key_expr(shorter_by: int, segment: int, shift: int) -> str:
        length = f"(length - {shorter_by})"
        start, end = (f"cut_{shorter_by}_{i}" for i in (segment, segment + 1))
        segment_expr = f"substring(wide, {start} + {4 * shift + 1}, {end} - {start})"
        return f"IF({length} >= {min_chars}, xxhash64({length}, {segment}, {segment_expr}), NULL)"

    bound_exprs = (
        f"INT((length - {shorter_by}) * {i}L div {n_segments}) << 2 AS cut_{shorter_by}_{i}"
        for shorter_by in range(n_segments)
        for i in range(n_segments + 1)
    )
    # UTF-32 uses four bytes per code point, so slicing avoids a scan from the start of the line.
    encoded_df = lines_df.selectExpr(
        "*", "encode(line, 'UTF-32') AS wide", "length(wide) >> 2 AS length"
    )
    keys_expr = f"{array_of(build_key_expr(*spec) for spec in _build_substring_specs(max_edits))} AS keys"
    return encoded_df.selectExpr("*", *bound_exprs).selectExpr(
        "place", "digest", keys_expr
    )


def _find_near_matches(
    lines_df: DataFrame,
    distinct_df: DataFrame,
    max_edits: int,
    block_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Match each distinct line to the earliest preceding line within ``max_edits``, if any."""
    keys_df = distinct_df.select(
        "place", "digest", posexplode("keys").alias("key_no", "key")
    )
    is_indexed = (col("key_no") <= max_edits).alias("indexed")
    postings_df, key_counts_df = _filter_to_shared_keys(
        keys_df.filter("key IS NOT NULL").select("*", is_indexed), materialize
    )
    hits = collect_list(struct("key", "key_no")).alias("hits")
    candidates_df = materialize(postings_df.groupBy("place", "digest.high").agg(hits))

    candidate_hashes_df = broadcast_if_small(
        candidates_df.select("high"), candidates_df.count() * KEY_ROW_BYTES
    )
    texts_df = lines_df.selectExpr("place", "digest.high", "line").join(
        candidate_hashes_df, "high", "semi"
    )
    text_postings_df = texts_df.join(candidates_df, "place").select(
        "place", "line", inline("hits")
    )
    shorter_by = lit([spec[0] for spec in _build_substring_specs(max_edits)])[
        col("key_no")
    ]
    length = (F.length("line") - shorter_by).alias("length")
    text_postings_df = text_postings_df.select(
        "place", "line", "key", is_indexed, length
    )
    text_postings_df, key_counts_df = split_hot_keys(
        text_postings_df, key_counts_df, max_edits, block_rows, materialize
    )
    cells_df = assign_cells(
        text_postings_df.drop("length"), "place", key_counts_df, block_rows, materialize
    )
    schema = cells_df.selectExpr(
        "place", "place AS match", "0 AS distance"
    ).schema.toNullable()
    matches_df = map_cells(
        cells_df, ["place"], partial(_find_earliest_matches, max_edits), schema
    )
    earliest_match = F.min(struct("match", "distance")).alias("earliest")
    return matches_df.groupBy("place").agg(earliest_match).select("place", "earliest.*")


def _filter_to_shared_keys(
    postings_df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the postings and ``n_rows`` of keys with multiple postings, at least one indexed."""
    key_counts_df = postings_df.groupBy("key").agg(
        count("*").alias("n_rows"), F.max("indexed").alias("hit")
    )
    key_counts_df = materialize(key_counts_df.filter("n_rows > 1 AND hit").drop("hit"))
    shared_keys_df = broadcast_if_small(
        key_counts_df.select("key"), key_counts_df.count() * KEY_ROW_BYTES
    )
    return postings_df.join(shared_keys_df, "key"), key_counts_df


def split_hot_keys(
    postings_df: DataFrame,
    key_counts_df: DataFrame,
    max_edits: int,
    block_rows: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Re-segment lines under hot keys for as long as doing so halves the candidate pairs.

    ``postings_df`` has ``place``, ``line``, ``key``, ``indexed`` and the ``length`` of the key's
    indexed lines; ``key_counts_df`` has ``n_rows`` per key. Returns updated versions of both. Near
    duplicates that shared a key before the split still share one afterwards.
    """
    choose_bounds = partial(_choose_segment_bounds, max_edits + 1)
    specs_expr = array_of(
        f"struct({shorter_by} AS shorter_by, {segment} AS segment, {shift} AS shift)"
        for shorter_by, segment, shift in _build_substring_specs(max_edits)
    )
    probes_expr = f"inline_outer(filter({specs_expr}, s -> cuts IS NOT NULL AND s.shorter_by = excess))"
    segment_expr = (
        "substring(line, cuts[segment] + shift + 1, cuts[segment + 1] - cuts[segment])"
    )
    is_hot_key = col("n_rows") > _HOT_KEY_BLOCKS * block_rows
    while n_hot_keys := key_counts_df.filter(is_hot_key).count():
        postings_df = materialize(postings_df)
        hot_keys_df = broadcast_if_small(
            key_counts_df.filter(is_hot_key), n_hot_keys * KEY_ROW_BYTES
        )
        sample_filter = f"pmod(xxhash64(key, place), n_rows) < {_SAMPLE_LINES}"
        sample = (
            postings_df.join(hot_keys_df, "key")
            .filter(sample_filter)
            .groupBy("key", "length")
        )
        bounds = udf(choose_bounds, "array<int>", useArrow=True)(
            collect_set("line"), "length"
        )
        bounds_df = materialize(sample.agg(bounds.alias("cuts"))).filter(
            "cuts IS NOT NULL"
        )
        if not (n_split_keys := bounds_df.count()):
            break
        bounds_df = broadcast_if_small(
            bounds_df, n_split_keys * (max_edits + 2) * KEY_ROW_BYTES
        )
        joined_df = postings_df.join(bounds_df, ["key", "length"], "left")
        probes_df = joined_df.selectExpr(
            "*", "length(line) - length AS excess"
        ).selectExpr("*", probes_expr)
        updated_columns = {
            "key": expr(
                f"IF(cuts IS NULL, key, xxhash64(key, segment, {segment_expr}))"
            ),
            "indexed": expr("indexed AND nvl(shift, 0) = 0"),
        }
        postings_df, key_counts_df = _filter_to_shared_keys(
            probes_df.withColumns(updated_columns)[postings_df.columns], materialize
        )
    return postings_df, key_counts_df


def _choose_segment_bounds(
    n_segments: int, sample: list[str], length: int
) -> list[int] | None:
    """Return boundaries from 0 to ``length`` that balance the sample's entropy across segments.

    Returns None if over half of the sampled pairs would still share a segment, as happens with
    near duplicates of a single line.
    """
    modal_length = mode(sorted(map(len, sample)))
    lines = [line for line in sample if len(line) == modal_length]
    if len(lines) < 2:
        return None
    code_points = np.stack([to_code_points(line) for line in lines])
    collision_probs = sum(
        (code_points == row).mean(axis=0) for row in code_points
    ) / len(code_points)
    cum_entropy = np.cumsum(-np.log(collision_probs))
    inner_bounds = np.searchsorted(
        cum_entropy, cum_entropy[-1] * np.arange(1, n_segments) / n_segments, "right"
    )
    bounds = [0, *np.minimum(inner_bounds, length).tolist(), length]
    segment_counts = Counter(
        (start, line[start:end]) for line in lines for start, end in pairwise(bounds)
    )
    n_candidate_pairs = sum(comb(n, 2) for n in segment_counts.values())
    return bounds if 2 * n_candidate_pairs <= comb(len(lines), 2) else None


def _bigram_parity_signature(line: str) -> np.uint64:
    """Return one bit per bigram hash bucket, set if its count is odd. An edit flips up to 4 bits."""
    code_points = to_code_points(line).astype(np.uint64)
    buckets = ((code_points[:-1] << 21) + code_points[1:]) * _HASH_MULTIPLIER >> 58
    return np.bitwise_xor.reduce(np.uint64(1) << buckets)


def _find_earliest_matches(max_edits: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Match each line to the earliest preceding line in its cell that is within ``max_edits``."""
    lines = list(iter_texts(batch["line"]))
    is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
    signatures = np.fromiter(map(_bigram_parity_signature, lines), np.uint64)
    is_matched = np.zeros(len(lines), bool)
    matches = []
    for later, earlier in iter_candidate_pairs(batch, is_matched):
        is_candidate = (
            np.bitwise_count(signatures[later] ^ signatures[earlier]) <= 4 * max_edits
        )
        is_candidate &= is_indexed[later] | is_indexed[earlier]
        for row, match_row in zip(
            later[is_candidate].tolist(), earlier[is_candidate].tolist(), strict=True
        ):
            # Skip self-matches (distance 0): two substrings of one line can produce the same key.
            if (
                0
                < (
                    distance := banded_edit_distance(
                        lines[row], lines[match_row], max_edits
                    )
                )
                <= max_edits
            ):
                is_matched[row] = True
                matches.append((row, match_row, distance))
    rows, match_rows, distances = np.array(matches, np.int32).reshape(-1, 3).T
    positions = batch["place"]
    return pa.record_batch(
        {
            "place": positions.take(rows),
            "match": positions.take(match_rows),
            "distance": distances,
        }
    )


def _build_line_removal_columns(decision: Column) -> dict[str, Column]:
    text = col("text")
    removed = coalesce(decision["removed"], array())

    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed["line_no"]
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return {
        "text": when(decision.isNull(), text).otherwise(
            let(split(text, "\n"), join_retained_lines)
        ),
        "removed_lines": size(removed),
        "removed": removed,
    }
