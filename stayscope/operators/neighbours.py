"""Approximate nearest neighbour search using locality-sensitive hashing (LSH).

Random hyperplanes hash the points into buckets of bounded size, and each task runs an exact search
within its bucket. Candidates from several independent hash tables are combined and validated
against the exact neighbours of a small sample. Tables are added until the accuracy target is met.
Cost scales with point count times bucket size; only ``k`` pairs per point and table are emitted.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    posexplode_outer,
    row_number,
    xxhash64,
)

from stayscope.errors import ConfigurationError
from stayscope.functions.draws import uniform
from stayscope.operators.joins import KEY_ROW_BYTES, broadcast_if_small
from stayscope.schema import ID, SEED
from stayscope.settings import NEIGHBOUR_CELL_ROWS
from stayscope.sources.tables import create_small_df
from stayscope.sources.workspace import checkpoint

N_NEIGHBOURS = 5
# Stop once the audit sample's total neighbour distance is within this factor of the exact total.
MAX_DISTANCE_RATIO = 1.03
AUDIT_POINTS = 512
MAX_TABLES = 300

_PAIR_SCHEMA = f"{ID} bigint, neighbour_id bigint, distance double"
_QUERY_BLOCK_SIZE = 64
# Approximate workload per task: feature values to group into buckets, and pairs to rank.
_TASK_VALUES = 8_000_000
_TASK_PAIRS = 1_000_000
# Maximum jitter of a hyperplane from the sample median, in ranks.
_MEDIAN_LEEWAY = 25

# An ID array and a feature matrix with one row per ID.
_Points = tuple[np.ndarray, np.ndarray]

_log = logging.getLogger(__name__)

# Pickle the NumPy helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_neighbours(
    points: DataFrame, n_points: int, k: int = N_NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours, numbered by ``neighbour_rank``.

    ``distance`` is the exact Euclidean distance. ``points`` holds ``n_points`` IDs with their
    ``features``. It is read several times, so it should be materialised or cheap to compute.
    """
    points = points.select(ID, "features")
    bucket_size = NEIGHBOUR_CELL_ROWS.of(points.sparkSession)
    if n_points < 2:
        return _top_k_candidates(
            create_small_df(points.sparkSession, [], _PAIR_SCHEMA), k
        )

    random_key = expr(uniform(ID, seed, "audit"))
    sample = _unpack_points(
        points.orderBy(random_key, ID).limit(AUDIT_POINTS).toArrow()
    )
    exact_pairs = points.mapInArrow(partial(_search_partition, sample, k), _PAIR_SCHEMA)
    exact_total = _top_k_candidates(exact_pairs, k).agg(F.sum("distance")).first()[0]
    in_sample = f"{ID} IN ({', '.join(map(str, sample[0]))})"

    n_planes = max(1, math.ceil(math.log2(n_points / bucket_size)))
    rng = np.random.default_rng(seed)
    neighbours, n_tables = None, 0
    while n_tables < MAX_TABLES:
        n_new_tables = 1 + n_tables // 2 if n_tables else max(2, n_planes - 1)
        bucketed_df = _hash_to_buckets(points, sample[1], (n_new_tables, n_planes), rng)
        bucketed_df = _split_oversized_buckets(bucketed_df, bucket_size, salt=n_tables)
        pairs = _search_buckets(bucketed_df, n_new_tables * n_points, k, sample)
        if neighbours is not None:
            pairs = pairs.unionByName(neighbours.drop("neighbour_rank"))
        neighbours = checkpoint(
            _top_k_candidates(pairs, k, n_pairs=(n_new_tables + 1) * n_points * k)
        )
        n_tables += n_new_tables
        approx_total = neighbours.where(in_sample).agg(F.sum("distance")).first()[0]
        _log.info(
            "%d tables: distance %.4g, exact %.4g", n_tables, approx_total, exact_total
        )
        if approx_total <= MAX_DISTANCE_RATIO * exact_total:
            return neighbours
    raise ConfigurationError(
        f"No good neighbours in {n_tables} tables; raise {NEIGHBOUR_CELL_ROWS.key}"
    )


def _random_normals(
    sample: np.ndarray, n_planes: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw hyperplane normals that follow the sample's covariance, with uncorrelated projections.

    Placed near the sample median, these hyperplanes produce buckets of similar size.
    """
    centred = sample - sample.mean(axis=0)
    directions = centred.T @ rng.standard_normal((len(sample), n_planes))
    orthonormal_basis, _ = np.linalg.qr(centred @ directions)
    return np.linalg.lstsq(centred, orthonormal_basis, rcond=1e-9)[0]


def _hash_to_buckets(
    points: DataFrame,
    sample: np.ndarray,
    shape: tuple[int, int],
    rng: np.random.Generator,
) -> DataFrame:
    """Return one row per point and hash table, with the bucket ID in ``cell``."""
    n_tables, n_planes = shape
    normals = np.hstack(
        [_random_normals(sample, n_planes, rng) for _ in range(n_tables)]
    )
    # Jitter the offsets, or points on opposite sides of the median would never share a bucket.
    median_rank = len(sample) // 2
    jitter = min(_MEDIAN_LEEWAY, len(sample) // 2)
    ranks = rng.integers(
        median_rank - jitter, median_rank + jitter, normals.shape[1], endpoint=True
    )
    ranks = np.minimum(ranks, len(sample) - 1)
    offsets = np.sort(sample @ normals, axis=0)[ranks, np.arange(len(ranks))]

    @arrow_udf("array<bigint>")
    def hash_features(features: pa.Array) -> pa.Array:
        hash_bits = (_to_matrix(features) @ normals > offsets).reshape(-1, n_planes)
        list_offsets = np.arange(0, len(hash_bits) + 1, n_tables, dtype=np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, hash_bits @ (1 << np.arange(n_planes))
        )

    hashed_df = points.select(
        "*", posexplode_outer(hash_features("features")).alias("table_no", "code")
    )
    return hashed_df.select(ID, "features", xxhash64("table_no", "code").alias("cell"))


def _split_oversized_buckets(
    bucketed_df: DataFrame, bucket_size: int, salt: int
) -> DataFrame:
    """Split oversized buckets, such as those with many duplicate points, by salting."""
    oversized_df = checkpoint(
        bucketed_df.groupBy("cell").count().where(f"count > {2 * bucket_size}")
    )
    n_oversized = oversized_df.count()
    if n_oversized == 0:
        return bucketed_df
    sub_bucket = f"pmod(xxhash64({ID}, cell, {salt}), ceil(count / {bucket_size}))"
    joined_df = bucketed_df.join(
        broadcast_if_small(oversized_df, n_oversized * KEY_ROW_BYTES), "cell", "left"
    )
    return joined_df.selectExpr(ID, "features", f"xxhash64(cell, {sub_bucket}) AS cell")


def _search_buckets(
    bucketed_df: DataFrame, n_rows: int, k: int, fallback: _Points
) -> DataFrame:
    """Run exact k-NN per bucket, also searching ``fallback`` if it has at most ``k`` points."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        points = _unpack_points(bucket.sort_by(ID))
        pairs = _exact_knn(points, points, k)
        if len(bucket) <= k:
            return pa.concat_tables([pairs, _exact_knn(points, fallback, k)])
        return pairs

    # Buckets are small in bytes but expensive to search, so the partitions must not be coalesced.
    n_partitions = max(
        _get_shuffle_partitions(bucketed_df),
        math.ceil(n_rows * fallback[1].shape[1] / _TASK_VALUES),
    )
    return (
        bucketed_df.repartition(n_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(search_bucket, _PAIR_SCHEMA)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _top_k_candidates(pairs: DataFrame, k: int, n_pairs: int = 0) -> DataFrame:
    """Deduplicate each point's candidates, rank them by distance and keep the nearest ``k``."""
    distance_window = Window.partitionBy(ID).orderBy("distance", "neighbour_id")
    n_partitions = math.ceil(n_pairs / _TASK_PAIRS)
    is_large = n_partitions > _get_shuffle_partitions(pairs)
    return (
        (pairs.repartition(n_partitions, ID) if is_large else pairs.repartition(ID))
        .groupBy(ID, "neighbour_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("neighbour_rank", row_number().over(distance_window))
        .where(f"neighbour_rank <= {k}")
        .select(ID, "neighbour_rank", "neighbour_id", "distance")
    )


def _search_partition(
    queries: _Points, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query point's exact ``k`` nearest neighbours within one partition."""
    top_k = None
    for batch in batches:
        batch_pairs = _exact_knn(queries, _unpack_points(batch), k)
        candidates_pdf = (
            batch_pairs if top_k is None else pa.concat_tables([top_k, batch_pairs])
        ).to_pandas()
        top_k_pdf = candidates_pdf.sort_values("distance").groupby(ID).head(k)
        top_k = pa.Table.from_pandas(
            top_k_pdf, batch_pairs.schema, preserve_index=False
        )
    if top_k is not None:
        yield from top_k.to_batches()


def _to_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy().reshape(len(features), -1)


def _unpack_points(table: pa.Table | pa.RecordBatch) -> _Points:
    return table[ID].to_numpy(), _to_matrix(table["features"])


def _exact_knn(queries: _Points, candidates: _Points, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates, excluding self-matches."""
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = queries, candidates
    origin = np.median(candidate_vectors, axis=0)
    centred = candidate_vectors - origin
    half_squared_norms = (centred**2).sum(axis=1) / 2
    # Select one extra candidate, since a query may match itself.
    matches = np.empty((len(query_ids), min(k + 1, len(candidate_ids))), dtype=np.intp)
    for start in range(0, len(query_ids), _QUERY_BLOCK_SIZE):
        block = slice(start, start + _QUERY_BLOCK_SIZE)
        # Half the squared distance, minus a per-query constant that does not affect the ranking.
        partial_distances = (origin - query_vectors[block]) @ centred.T
        partial_distances += half_squared_norms
        for rank in range(matches.shape[1]):
            matches[block, rank] = partial_distances.argmin(axis=1)
            partial_distances[
                np.arange(len(partial_distances)), matches[block, rank]
            ] = np.inf
    is_not_self = candidate_ids[matches] != query_ids[:, None]
    query_idx, rank = np.nonzero(is_not_self & (is_not_self.cumsum(axis=1) <= k))
    match_idx = matches[query_idx, rank]
    distance = np.linalg.norm(
        query_vectors[query_idx] - candidate_vectors[match_idx], axis=1
    )
    return pa.table(
        {
            ID: query_ids[query_idx],
            "neighbour_id": candidate_ids[match_idx],
            "distance": distance,
        }
    )
