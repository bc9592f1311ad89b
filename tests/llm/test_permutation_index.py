"""Test the permutation index against brute-force nearest neighbor search."""

import math

import numpy as np
import pytest

from stayscope.llm.jobs import search_embeddings
from stayscope.llm.permutation_index import (
    build_index,
    footrule_distances,
    find_nearest_neighbors,
)
from stayscope.sources.tables import create_small_df
from tests.helpers import collect_by_key
from tests.llm.samples import with_clashing_columns
from tests.sample_data import read_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbors, matrix, query_ids):
    """Return recall@5 and assert that scores are exact cosine similarities in descending order.

    Vector IDs are row indices into `matrix`.
    """
    neighbors = collect_by_key(neighbors, "query_id", "rank")
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    assert set(neighbors) == {
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    }
    n_hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        ids, scores = (
            [neighbors[query_id, r][name] for r in range(1, 6)]
            for name in ("vec_id", "score")
        )
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids], abs=1e-12)
        )
        n_hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return n_hits / len(neighbors)


def test_inverted_index_footrule_distances_are_exact():
    pivot_lists = np.random.default_rng(0).permuted(
        np.tile(np.arange(12), (40, 1)), axis=1
    )[:, :5]
    pivot_ranks = np.full((40, 12), 5)
    np.put_along_axis(pivot_ranks, pivot_lists, np.arange(5), axis=1)
    expected = np.abs(pivot_ranks[:7, None] - pivot_ranks).sum(axis=2)
    assert np.array_equal(
        list(footrule_distances(pivot_lists, pivot_lists[:7], 12)), expected
    )


def test_meets_recall_target_on_dataset(spark, large_dir):
    rows = sorted(read_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            search_embeddings(spark, large_dir), matrix, range(0, len(rows), 50)
        )
        >= 0.9
    )


def test_reranking_meets_recall_target_with_coarse_sharded_index(spark):
    matrix = np.random.default_rng(1).normal(size=(1500, 16))
    vectors_df = create_small_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, n_pivots=16, depth=4, shard_rows=400)
    neighbors_df = find_nearest_neighbors(index, vectors_df.filter("vec_id < 500"), 5)
    assert compute_recall(neighbors_df, matrix, range(500)) >= 0.93


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [2.0]),
        (2, [0.0, 1e-300]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = with_clashing_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    actual = sorted(
        row[:4]
        for row in find_nearest_neighbors(
            build_index(vectors_df), vectors_df, 5
        ).collect()
    )
    assert len(actual) == 12
    assert actual[:3] == [(1, 1, 3, 1.0), (1, 2, 4, 1.0), (1, 3, 2, 0.0)]


def test_breaks_ties_by_smallest_id(spark):
    vectors_df = create_small_df(
        spark, [(i, [0.1, 0.7, 0.3]) for i in range(600)], VECTOR_SCHEMA
    )
    neighbors_df = find_nearest_neighbors(
        build_index(vectors_df, shard_rows=200), vectors_df.filter("vec_id = 2"), 5
    )
    assert [row.vec_id for row in neighbors_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_empty_index_returns_no_neighbors(spark):
    index = build_index(create_small_df(spark, [], VECTOR_SCHEMA))
    assert (
        find_nearest_neighbors(
            index, create_small_df(spark, [(0, [1.0])], VECTOR_SCHEMA), 5
        ).collect()
        == []
    )
