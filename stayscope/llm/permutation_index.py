"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots, so similar vectors have similar
permutations (Amato and Savino 2008). The index is partitioned into shards of bounded size, each
with an inverted index from pivots to vectors. A query reads only the posting lists of its own
pivots, ranks the shard by Spearman's footrule distance, and reranks the top candidates by exact
cosine similarity. The candidate fraction is increased until a sample of the queries reaches the
target recall against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, row_number, xxhash64

from stayscope.schema import SEED
from stayscope.sources.workspace import scratch, stage

N_PIVOTS = 1024
DEPTH = 64
SHARD_ROWS = 4096
MIN_RECALL = 0.95
AUDIT_QUERIES = 256

_INITIAL_CANDIDATE_FRACTION = 1 / 16
_ROWS_AT_ONCE = 512
_MATCH_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length ``pivots``, and ``entries`` with ``vec_id``, ``vector`` and ``permutation``."""

    pivots: np.ndarray
    depth: int
    entries: DataFrame
    shard_rows: int


def build_index(
    vectors: DataFrame,
    n_pivots: int = N_PIVOTS,
    depth: int = DEPTH,
    shard_rows: int = SHARD_ROWS,
    seed: int = SEED,
) -> PermutationIndex:
    """Sample ``n_pivots`` pivots and index each valid ``embedding`` by the ``depth`` nearest.

    Rows are dropped if ``vec_id`` is null, or the vector is null, empty, all zeros, or contains a
    null or non-finite component. Duplicate ids keep the lexicographically smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored; empty input produces an empty index.
    """
    with scratch(vectors.sparkSession) as materialize:
        valid_vectors = materialize(_select_valid_vectors(vectors))
        sample = _sample(valid_vectors, n_pivots, seed).toArrow().sort_by("vec_id")
        pivots = _to_scaled_matrix(sample["vector"])
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        depth = min(depth, len(pivots))
        entries = stage(
            _with_permutation(valid_vectors, pivots, depth), "permutation-index"
        )
    return PermutationIndex(pivots, depth, entries, shard_rows)


def find_nearest_neighbors(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    min_recall: float = MIN_RECALL,
    audit_queries: int = AUDIT_QUERIES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each valid query.

    The output has ``query_id``, ``rank``, ``vec_id``, ``score`` and ``audited_recall``. ``score``
    is the exact cosine similarity, with ties broken by the smaller id. A query's own id is
    excluded. ``audited_recall`` is the recall measured on ``audit_queries`` sampled queries and is
    at least ``min_recall``.
    """
    queries = stage(
        _with_permutation(_select_valid_vectors(queries), index.pivots, index.depth),
        "queries",
    )
    with scratch(queries.sparkSession) as materialize:
        audit_sample = materialize(_sample(queries, audit_queries, SEED + 1))
        ground_truth = materialize(_search(index, audit_sample, k, None))
        n_expected, candidate_fraction = (
            ground_truth.count(),
            _INITIAL_CANDIDATE_FRACTION,
        )
        while True:
            hits = _search(index, audit_sample, k, candidate_fraction).join(
                ground_truth, ["query_id", "vec_id"], "semi"
            )
            recall = hits.count() / n_expected if n_expected else 1.0
            _log.info(
                "Reranking %.1f%% of each shard gives recall %.3f",
                100 * candidate_fraction,
                recall,
            )
            if recall >= min_recall or candidate_fraction >= 1:
                break
            candidate_fraction *= 2
    return _search(index, queries, k, candidate_fraction).withColumn(
        "audited_recall", lit(recall)
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "BIGINT(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS v"
    )
    is_finite = "forall(v, x -> nvl(abs(x) < double('inf'), false))"
    valid_vectors = typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(v, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("v").alias("vector"))


def _sample(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    return df.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(n_rows)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded matrix rows, scaled to avoid overflow when squared.

    Scaling by a power of two preserves cosine similarities exactly.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponent)


def _with_permutation(df: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    @arrow_udf("array<int>")
    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ROWS_AT_ONCE):
                matrix = _to_scaled_matrix(vectors[start : start + _ROWS_AT_ONCE])[
                    :, : pivots.shape[1]
                ]
                similarities = matrix @ pivots[:, : matrix.shape[1]].T
                pivot_ids = np.argsort(-similarities, axis=1)[:, :depth].astype(
                    np.int32
                )
                offsets = np.arange(len(pivot_ids) + 1, dtype=np.int32) * depth
                yield pa.ListArray.from_arrays(offsets, pivot_ids.ravel())

    return df.withColumn("permutation", find_nearest_pivots("vector"))


def _search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    candidate_fraction: float | None,
) -> DataFrame:
    """Search every shard with each query block, by brute force if ``candidate_fraction`` is None."""
    n_pivots = len(index.pivots)
    n_shards, n_blocks = (
        max(1, math.ceil(df.count() / index.shard_rows))
        for df in (index.entries, queries)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        partition_expr = (
            f"INT(pmod(xxhash64(vec_id), {n_partitions})) AS {partition_col}"
        )
        replica_expr = f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"
        return df.selectExpr("*", partition_expr, replica_expr).groupBy(
            "shard", "block"
        )

    def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = list(
            _search_shard(
                shard.sort_by("vec_id"), query_block, n_pivots, k, candidate_fraction
            )
        )
        return pa.Table.from_struct_array(pa.array(matches, _MATCH_TYPE))

    shards = partition_and_replicate(
        index.entries, "shard", n_shards, "block", n_blocks
    )
    query_blocks = partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    )
    matches = shards.cogroup(query_blocks).applyInArrow(
        search_cogroup, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    n_pivots: int,
    k: int,
    candidate_fraction: float | None,
) -> Iterator[tuple[int, int, float]]:
    if not shard.num_rows or not query_block.num_rows:
        return
    ids = shard["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(shard["vector"])
    queries = _to_scaled_matrix(query_block["vector"])
    norms, query_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (vectors, queries)
    )
    n_dims = min(vectors.shape[1], queries.shape[1])
    if candidate_fraction is None:
        candidate_lists = repeat(np.arange(len(ids)))
    else:
        n_candidates = max(math.ceil(candidate_fraction * len(ids)), 4 * k)
        distances = footrule_distances(
            _to_permutation_matrix(shard), _to_permutation_matrix(query_block), n_pivots
        )
        candidate_lists = (
            np.argsort(distance, kind="stable")[:n_candidates] for distance in distances
        )
    query_candidates = zip(
        query_block["vec_id"].to_pylist(),
        queries,
        query_norms,
        candidate_lists,
        strict=False,
    )
    for query_id, query, query_norm, rows in query_candidates:
        rows = rows[ids[rows] != query_id]
        scores = (vectors[rows, :n_dims] * query[:n_dims]).sum(axis=1) / (
            norms[rows] * query_norm
        )
        top_k = np.lexsort((rows, -scores))[:k]
        yield from zip(
            repeat(query_id), ids[rows[top_k]].tolist(), scores[top_k].tolist()
        )


def _to_permutation_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["permutation"]).to_numpy().reshape(table.num_rows, -1)


def _distance_dtype(depth: int) -> np.dtype:
    """Return the smallest dtype for footrule distances; NumPy sorts 16-bit ints in linear time."""
    return np.min_scalar_type(depth * (depth + 1))


def _build_inverted_index(
    permutations: np.ndarray, n_pivots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each pivot's posting list of row indices and weights (depth minus pivot position)."""
    depth = permutations.shape[1]
    permutations = permutations.astype(np.min_scalar_type(n_pivots))
    postings = np.argsort(permutations, axis=None, kind="stable")
    split_points = np.searchsorted(
        permutations.ravel()[postings], np.arange(1, n_pivots)
    )
    rows = postings // depth
    weights = (depth - postings % depth).astype(_distance_dtype(depth))
    return list(
        zip(np.split(rows, split_points), np.split(weights, split_points), strict=True)
    )


def footrule_distances(
    index_permutations: np.ndarray, query_permutations: np.ndarray, n_pivots: int
) -> Iterator[np.ndarray]:
    """Yield the footrule distances from each query permutation to all indexed permutations.

    A missing pivot is ranked one past the end of the permutation. Permutations with no common
    pivot therefore have a fixed distance, and only postings of the query's pivots can reduce it.
    """
    depth = index_permutations.shape[1]
    postings = _build_inverted_index(index_permutations, n_pivots)
    for start in range(0, len(query_permutations), _ROWS_AT_ONCE):
        query_batch = query_permutations[start : start + _ROWS_AT_ONCE]
        overlap = np.zeros(
            (len(query_batch), len(index_permutations)), _distance_dtype(depth)
        )
        query_postings = _build_inverted_index(query_batch, n_pivots)
        for (query_rows, query_weights), (rows, weights) in zip(
            query_postings, postings, strict=True
        ):
            overlap[query_rows[:, None], rows] += np.minimum.outer(
                query_weights, weights
            )
        yield from depth * (depth + 1) - 2 * overlap
