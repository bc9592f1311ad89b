"""Tests for nearest-neighbour search and SMOTE oversampling against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from stayscope.models.preprocessing import PRIMARY
from stayscope.operators.neighbours import find_nearest_neighbours
from stayscope.operators.oversampling import generate_synthetic_rows
from stayscope.plans import preparation
from stayscope.settings import BROADCAST_BYTES, NEIGHBOUR_CELL_ROWS
from stayscope.sources.tables import create_small_df
from tests import brute_force
from tests.helpers import collect_by_key, records

POINT_SCHEMA = "employee_id bigint, label int, features array<double>"


def load_minority_points(data_dir):
    train_pdf = brute_force.load_split_rows(data_dir).query("split == 'train'")
    minority_pdf = train_pdf.query("label == 1")
    points = dict(
        zip(
            minority_pdf.index,
            brute_force.encode(minority_pdf, train_pdf, PRIMARY),
            strict=True,
        )
    )
    return points, len(train_pdf) - 2 * len(minority_pdf)


def assert_near_neighbours(neighbours, points, max_distance_ratio):
    neighbours = collect_by_key(neighbours, "employee_id", "neighbour_rank")
    k = min(5, len(points) - 1)
    assert set(neighbours) == {
        (key, rank) for key in points for rank in range(1, k + 1)
    }
    for key, point in points.items():
        rows = [neighbours[key, rank] for rank in range(1, k + 1)]
        assert len({key, *(row["neighbour_id"] for row in rows)}) == k + 1
        distances = [row["distance"] for row in rows]
        assert distances == sorted(distances)
        expected_distances = [
            np.linalg.norm(point - points[row["neighbour_id"]]) for row in rows
        ]
        assert distances == pytest.approx(expected_distances)
    exact_distances = brute_force.nearest_distances(np.array(list(points.values())), k)
    assert (
        sum(row["distance"] for row in neighbours.values())
        <= max_distance_ratio * exact_distances.sum() + 1e-9
    )


@pytest.mark.parametrize("cell_rows", [NEIGHBOUR_CELL_ROWS.default, 64])
def test_minority_neighbours(spark, medium_dir, set_limit, cell_rows):
    set_limit(NEIGHBOUR_CELL_ROWS, cell_rows)
    points, _ = load_minority_points(medium_dir)
    assert_near_neighbours(
        preparation.minority_neighbours(spark, medium_dir), points, 1.05
    )


@pytest.mark.parametrize("n_copies", [400, 1200])
def test_neighbour_search_handles_duplicates_and_outliers(spark, set_limit, n_copies):
    set_limit(NEIGHBOUR_CELL_ROWS, 32)
    set_limit(BROADCAST_BYTES, 0)
    matrix = np.random.default_rng(0).normal(size=(1200, 4))
    matrix[-3:] *= 100
    matrix[:n_copies] = matrix[0]
    points_df = create_small_df(
        spark, [(i, 1, row.tolist()) for i, row in enumerate(matrix)], POINT_SCHEMA
    )
    assert_near_neighbours(
        find_nearest_neighbours(points_df, len(matrix)), dict(enumerate(matrix)), 1.05
    )


@pytest.mark.parametrize("n_points", [1, 2, 4])
def test_fewer_points_than_neighbours(spark, n_points):
    rows = [(i, 1, [float(i * i)]) for i in range(n_points)]
    neighbours_df = find_nearest_neighbours(
        create_small_df(spark, rows, POINT_SCHEMA), n_points
    )
    assert_near_neighbours(
        neighbours_df, {key: np.array(point) for key, _, point in rows}, 1.0
    )


def test_synthetic_rows_interpolate_neighbours_and_balance_classes(
    spark, medium_dir, set_limit
):
    set_limit(NEIGHBOUR_CELL_ROWS, 256)
    points, n_needed = load_minority_points(medium_dir)
    neighbours = collect_by_key(
        preparation.minority_neighbours(spark, medium_dir),
        "employee_id",
        "neighbour_id",
    )
    samples = collect_by_key(
        preparation.smote_oversample(spark, medium_dir), "sample_no"
    )
    assert sorted(samples) == list(range(1, n_needed + 1))

    rank_counts = Counter()
    for row in samples.values():
        base_point = points[row["employee_id"]]
        neighbour_point = points[row["neighbour_id"]]
        assert row["label"] == 1 and 0 <= row["gap"] <= 1
        assert np.allclose(
            row["features"], base_point + row["gap"] * (neighbour_point - base_point)
        )
        rank_counts[
            neighbours[row["employee_id"], row["neighbour_id"]]["neighbour_rank"]
        ] += 1
    assert 0.45 <= np.mean([row["gap"] for row in samples.values()]) <= 0.55
    assert all(0.15 <= rank_counts[rank] / n_needed <= 0.25 for rank in range(1, 6))


@pytest.mark.parametrize(
    ("n_stayed", "n_left", "labels"),
    [(2, 9, [0] * 7), (9, 1, []), (4, 4, []), (5, 0, [])],
)
def test_oversampling_targets_minority_class(spark, n_stayed, n_left, labels):
    rows = [(i, int(i >= n_stayed), [float(i)]) for i in range(n_stayed + n_left)]
    synthetic_df = generate_synthetic_rows(
        create_small_df(spark, rows, POINT_SCHEMA), Counter(row[1] for row in rows)
    )
    assert [row["label"] for row in records(synthetic_df)] == labels


def test_oversampling_avoids_broadcast_regardless_of_size_estimate(
    spark, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1g")
    matrix = np.random.default_rng(0).normal(size=(40, 3))
    points_df = create_small_df(
        spark, [(i, 1, row.tolist()) for i, row in enumerate(matrix)], POINT_SCHEMA
    )
    synthetic_df = generate_synthetic_rows(points_df, {0: 100, 1: 40})
    assert len(synthetic_df.collect()) == 60
    synthetic_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_neighbour_search_partition_count_scales_with_input_size(spark, monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(200, 3))
    points_df = create_small_df(
        spark, [(i, 1, row.tolist()) for i, row in enumerate(matrix)], POINT_SCHEMA
    )
    baseline_df = find_nearest_neighbours(points_df, 200)
    monkeypatch.setattr("stayscope.operators.neighbours._TASK_VALUES", 100)
    monkeypatch.setattr("stayscope.operators.neighbours._TASK_PAIRS", 250)
    small_tasks_df = find_nearest_neighbours(points_df, 200)
    assert small_tasks_df.rdd.getNumPartitions() >= 12 and sorted(
        small_tasks_df.collect()
    ) == sorted(baseline_df.collect())
