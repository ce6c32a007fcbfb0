"""Tests for nearest-neighbour search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from seektrail.llm import jobs
from seektrail.llm.frames import map_groups, store
from seektrail.llm.neighbours import (
    NUM_CURVES,
    CurveIndex,
    hilbert_keys,
    nearest_neighbours,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import frame


def vectors(spark, rows):
    return frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def recall(neighbours_df, matrix, query_ids):
    matrix = matrix.astype(np.float64)
    rows = collect_tuples(neighbours_df)
    ground_truth = set()
    for query_id in query_ids:
        order = np.argsort(
            np.linalg.norm(matrix - matrix[query_id], axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, int(vec_id)) for vec_id in order[order != query_id][:10]
        }
    assert len(rows) == len(ground_truth)
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            np.linalg.norm(matrix[query_id] - matrix[vec_id]), rel=1e-12
        )
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
    ) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("dimensions", "largest_share"), [(4, 0.01), (64, 0.2)])
def test_window_tuned_on_query_sample_meets_overall_recall_target(
    spark, dimensions, largest_share
):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(8000, dimensions)) @ rng.normal(size=(dimensions, 64))
    ).astype("f4")
    vectors_df = vectors(spark, enumerate(matrix))
    index = CurveIndex(vectors_df, vectors_df.filter("vec_id % 20 = 0"), fit_rows=500)
    window = index.window_for(10, trial_queries=50)
    assert window < largest_share * len(matrix)
    assert (
        recall(index.search(10, window, block_rows=128), matrix, range(0, 8000, 20))
        >= 0.9
    )


@pytest.mark.parametrize(("dimensions", "largest_share"), [(4, 0.02), (64, 0.9)])
def test_job_reranks_only_candidates_from_merged_windows(
    spark, tmp_path, monkeypatch, dimensions, largest_share
):
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(64, dimensions))).Q
    matrix = (rng.normal(size=(20_000, dimensions)) @ basis.T).astype("f4")
    vectors(spark, enumerate(matrix)).write.parquet(f"{tmp_path}/embeddings.parquet")
    search_calls = []
    original_search = CurveIndex.search

    def search_spy(index, k, window):
        search_calls.append((index, window))
        return original_search(index, k, window)

    monkeypatch.setattr(CurveIndex, "search", search_spy)
    neighbours_df = store(jobs.nearest_vectors(spark, str(tmp_path)))
    query_ids, ((index, window),) = range(0, len(matrix), 100), search_calls
    assert recall(neighbours_df, matrix, query_ids) >= 0.9

    point_rows = index.points.orderBy("indexed", "vec_id").select("places").collect()
    query_positions, indexed_positions = np.split(
        np.array([row.places for row in point_rows]), [len(query_ids)]
    )
    matrix = matrix.astype(np.float64)
    expected = []
    num_candidates = 0
    for query_id, positions in zip(query_ids, query_positions):
        candidates = np.flatnonzero(
            (np.abs(indexed_positions - positions) <= window).any(axis=1)
        )
        candidates = candidates[candidates != query_id]
        nearest = candidates[
            np.argsort(np.linalg.norm(matrix[candidates] - matrix[query_id], axis=1))
        ]
        expected += [
            (query_id, rank, int(vec_id)) for rank, vec_id in enumerate(nearest[:10], 1)
        ]
        num_candidates += len(candidates)
    assert_same_rows(neighbours_df.drop("score"), expected)
    assert indexed_positions.shape[
        1
    ] == NUM_CURVES and num_candidates < largest_share * len(query_ids) * len(matrix)


def test_heavily_duplicated_vector_returns_smallest_ids(spark):
    matrix = np.random.default_rng(1).normal(size=(3000, 8)).astype("f4")
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix))
    index = CurveIndex(vectors_df, vectors_df.filter("vec_id % 30 = 0"))
    assert (
        recall(index.search(10, window=11, block_rows=16), matrix, range(0, 3000, 30))
        == 1
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        *[
            (0, [1, 0]),
            (7, [1, 2]),
            (7, [1, 2]),
            (5, [1, -2]),
            (9, [4]),
            (9, [9]),
            (None, [1, 0]),
        ],
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    neighbours_df = nearest_neighbours(
        vectors(spark, rows), vectors(spark, rows).filter("vec_id % 100 = 0")
    )
    assert_same_rows(neighbours_df, [(0, 1, 5, 2.0), (0, 2, 7, 2.0), (0, 3, 9, 3.0)])


def test_job_meets_recall_target_on_sample_data(spark, small_dir):
    rows = jobs.read(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert (
        recall(
            jobs.nearest_vectors(spark, small_dir), matrix, range(0, len(matrix), 100)
        )
        >= 0.9
    )


def test_tile_size_is_bounded_and_does_not_affect_results(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(900, 4))
    points[:300] = points[0]
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "vec_id long, embedding array<float>"
    )
    index = CurveIndex(vectors_df, vectors_df.filter("vec_id % 3 = 0"), curves=4)
    single_tile_rows = sorted(index.search(5, window=12, block_rows=1000).collect())
    block_sizes = []

    def map_groups_spy(assignments_df, *args):
        block_sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("tile", "indexed").count().collect()
        )
        return map_groups(assignments_df, *args)

    monkeypatch.setattr("seektrail.llm.neighbours.map_groups", map_groups_spy)
    assert (
        sorted(index.search(5, window=12, block_rows=16).collect()) == single_tile_rows
    )
    assert len(single_tile_rows) == 300 * 5
    assert max(block_sizes) == 16
