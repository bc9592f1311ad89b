"""Near-duplicate document detection using SimHash and deletion-variant signatures.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs in at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard, so every such pair shares a key. Candidate pairs are joined on that key and verified.
Identical fingerprints are deduplicated first, and each task emits only enough edges to connect its
verified pairs, which avoids quadratic output for large duplicate groups.

A key has only about 20 bits of entropy, so with billions of documents, thousands collide on each
key by chance. These hot keys are split using the remaining fingerprint bits.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from stayscope.errors import ConfigurationError
from stayscope.functions.sql import array_of
from stayscope.llm.batches import map_texts
from stayscope.llm.cells import iter_candidate_pairs, assign_cells, map_cells
from stayscope.llm.components import find_connected_components
from stayscope.llm.corpus import document_key, unique_column_name
from stayscope.operators.joins import KEY_ROW_BYTES, broadcast_if_small, join_skewed
from stayscope.sources.workspace import Materializer, scratch, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 512

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Text shorter than ``shingle_words`` words
    is treated as one shingle, and text with no words hashes to 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each
    component's id is its smallest ``doc_id``, or null if all its ids are null. Null and empty texts
    have fingerprint zero and are matched normally; texts are never truncated. Duplicate rows are
    kept and get identical results. Other columns are ignored; empty input produces empty output.
    """
    return _with_group_representative(docs, shingle_words, max_distance).selectExpr(
        "doc.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` (nulls last) is kept once, even if it has exact duplicates.
    """
    key_col = unique_column_name(docs, "doc")
    groups = _with_group_representative(docs, shingle_words, max_distance)
    representatives = groups.filter("doc = first").select(col("doc").alias(key_col))
    deduplicated = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduplicated.join(representatives, key_col, "semi").drop(key_col)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = map_texts(partial(simhash, shingle_words=shingle_words), "bigint")
    with scratch(docs.sparkSession) as materialize:
        hashed_docs = materialize(
            docs.select(document_key().alias("doc"), fingerprint.alias("fingerprint"))
        )
        distinct_fingerprints = materialize(
            hashed_docs.groupBy("fingerprint").agg(F.min("doc").alias("first"))
        )
        roots = find_fingerprint_roots(
            distinct_fingerprints.select("fingerprint"), max_distance, materialize
        )
        with_roots = distinct_fingerprints.join(
            roots, col("fingerprint") == col("node"), "left"
        )
        with_roots = materialize(
            with_roots.selectExpr(
                "fingerprint", "first", "nvl(root, fingerprint) AS root"
            )
        )
        representatives = materialize(
            with_roots.groupBy("root").agg(F.min("first").alias("first"))
        )
        fingerprint_groups = join_skewed(
            with_roots.drop("first"), representatives, "root"
        ).drop("root")
        return stage(
            join_skewed(hashed_docs, fingerprint_groups, "fingerprint"),
            "near-duplicates",
        )


def find_fingerprint_roots(
    fingerprints: DataFrame,
    max_distance: int,
    materialize: Materializer,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Map each non-root ``fingerprint`` (as ``node``) to the smallest in its connected component."""
    if not 0 <= max_distance < 64:
        raise ConfigurationError(
            f"max_distance must lie between 0 and 63, not {max_distance}"
        )
    n_segments = max_distance // 2 + 1
    bounds = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    segments_sql = ", ".join(
        f"struct({low} AS low, {high} AS high, "
        f"fingerprint & shiftleft(shiftrightunsigned(-1L, {64 - high + low}), {low}) AS bits)"
        for low, high in bounds
    )
    segments = fingerprints.selectExpr("fingerprint", f"inline(array({segments_sql}))")
    # Each key covers two segment values, so only frequent values can produce a hot key.
    frequent_segments = (
        segments.groupBy("low", "high", "bits")
        .count()
        .filter(col("count") > block_rows // 8)
    )
    key_sizes = (
        _explode_variant_keys(frequent_segments, "count")
        .groupBy("key")
        .agg(F.sum("count").alias("n_rows"))
    )
    postings = _explode_variant_keys(segments, "fingerprint")
    postings, key_sizes = split_hot_keys(
        postings, key_sizes, max_distance, block_rows, materialize
    )
    cells = assign_cells(postings, "fingerprint", key_sizes, block_rows, materialize)
    edges = map_cells(
        cells, [], partial(_link_fingerprints, max_distance), "a bigint, b bigint"
    )
    return find_connected_components(edges, materialize)


def _explode_variant_keys(segments: DataFrame, passthrough_col: str) -> DataFrame:
    """Generate one ``key`` per segment bit by hashing its position and the remaining bits."""
    variants = segments.selectExpr(
        passthrough_col, "bits", "explode(sequence(low, high - 1)) AS wildcard"
    )
    return variants.selectExpr(
        "xxhash64(wildcard, bits | shiftleft(1L, wildcard)) AS key", passthrough_col
    )


def split_hot_keys(
    postings: DataFrame,
    key_sizes: DataFrame,
    max_distance: int,
    block_rows: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Split hot keys into subkeys where doing so at least halves the candidate pairs.

    The bits are assigned round-robin to ``max_distance + 1`` bands, so matching fingerprints agree
    on at least one band. Near-duplicates agree on most bands, so their keys are not split. Returns
    the updated postings and key sizes.
    """
    n_bands = max_distance + 1
    hot_keys = materialize(key_sizes.filter(col("n_rows") > block_rows))
    split_candidates = hot_keys.filter(col("n_rows") > n_bands * block_rows)
    if not (n_bytes := split_candidates.count() * KEY_ROW_BYTES):
        return postings, hot_keys
    first_band_mask = np.uint64(sum(1 << bit for bit in range(0, 64, n_bands))).view(
        np.int64
    )
    subkeys_sql = array_of(
        f"xxhash64(key, {band}, fingerprint & shiftleft({first_band_mask}L, {band}))"
        for band in range(n_bands)
    )
    candidate_postings = postings.join(
        broadcast_if_small(split_candidates, n_bytes), "key"
    )
    subkey_counts = (
        candidate_postings.selectExpr("key", f"explode({subkeys_sql}) AS finer")
        .groupBy("key", "finer")
        .count()
    )
    hot_subkeys = materialize(subkey_counts.filter(col("count") > block_rows))
    remaining_pairs = hot_subkeys.groupBy("key").agg(
        expr("sum(pow(count, 2)) AS pairs")
    )
    keys_to_split = split_candidates.join(remaining_pairs, "key", "left").filter(
        "2 * nvl(pairs, 0) <= pow(n_rows, 2)"
    )
    split_flags = broadcast_if_small(
        materialize(keys_to_split.selectExpr("key", "true AS split")), n_bytes
    )
    key_sql = f"explode(IF(split, {subkeys_sql}, array(key))) AS key"
    updated_sizes = hot_keys.union(hot_subkeys.select("finer", "count"))
    return (
        postings.join(split_flags, "key", "left").selectExpr(key_sql, "fingerprint"),
        updated_sizes,
    )


def _link_fingerprints(max_distance: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Verify the batch's candidate pairs and link each fingerprint to its component's minimum."""
    fingerprints = batch["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    distinct_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct_fingerprints))
    for left_rows, right_rows in iter_candidate_pairs(batch):
        is_match = np.bitwise_count(bits[left_rows] ^ bits[right_rows]) <= max_distance
        roots = _union_sets(
            roots, node_ids[left_rows[is_match]], node_ids[right_rows[is_match]]
        )
    is_non_root = roots != np.arange(len(distinct_fingerprints))
    return pa.record_batch(
        {
            "a": distinct_fingerprints[is_non_root],
            "b": distinct_fingerprints[roots[is_non_root]],
        }
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each ``a``, ``b`` pair; ``roots`` maps each node to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        roots[np.maximum(a, b)] = np.minimum(a, b)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
