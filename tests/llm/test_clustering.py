"""Tests for the vantage-point tree and centroid clustering against brute-force integer versions."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from seektrail.definitions import load_definition
from seektrail.llm import jobs
from seektrail.llm.clustering import cluster_vectors
from seektrail.llm.vantage_tree import VantageTree
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.llm.corpora import frame


def embeddings(spark, rows):
    return frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and that centroid's index."""
    distances = (
        sum((x - y) ** 2 for x, y in zip(vector, centroid)) for centroid in centroids
    )
    return min((distance, index) for index, distance in enumerate(distances))


def brute_force(rows: list[tuple], num_clusters: int, iterations: int, seed: int):
    def sampling_key(row: tuple) -> tuple:
        return row[0] is None, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest()

    points = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    centroids = [
        vector for _, vector in sorted(points, key=sampling_key)[:num_clusters]
    ]
    for _ in range(iterations):
        members_by_cluster = [[] for _ in centroids]
        for _, vector in points:
            members_by_cluster[find_nearest_centroid(vector, centroids)[1]].append(
                vector
            )
        centroids = [
            [sum(components) // len(members) for components in zip(*members)]
            or centroid
            for members, centroid in zip(members_by_cluster, centroids)
        ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector, centroids)[::-1])
        for vec_id, vector in points
    ]


@settings(deadline=None)
@given(
    st.integers(1, 40),
    st.integers(1, 4),
    st.integers(2, 5),
    st.sampled_from([1, 7, 240_000_001]),
    st.integers(0, 999),
)
def test_tree_matches_linear_scan_on_grid_with_ties(
    num_points, dimensions, leaf_size, scale, seed
):
    rng = np.random.default_rng(seed)
    points, vectors = (
        scale * rng.integers(-3, 4, (count, dimensions)) for count in (num_points, 60)
    )
    vectors[::2, 0] += 1
    nearest = VantageTree(points, leaf_size).nearest(vectors)
    expected = [
        find_nearest_centroid(vector, points.tolist()) for vector in vectors.tolist()
    ]
    assert list(zip(nearest.distance.tolist(), nearest.point.tolist())) == expected


def test_distances_are_exact_beyond_double_precision():
    points = np.array([[2**30, 1], [2**30, -1], [2**30, 0], [-(2**30), 1], [1, 2**30]])
    nearest = VantageTree(points).nearest(np.zeros((1, 2), np.int64))
    assert (nearest.point[0], nearest.distance[0]) == (2, 2**60)


def test_tree_prunes_most_centroids_for_low_rank_data():
    rng = np.random.default_rng(0)
    basis = rng.integers(-9, 10, (3, 64))
    points, vectors = (
        rng.integers(-999, 1000, (count, 3)) @ basis for count in (2000, 300)
    )
    nearest = VantageTree(points).nearest(vectors)
    assert (
        nearest.point == ((vectors[:, None] - points) ** 2).sum(axis=2).argmin(axis=1)
    ).all()
    assert nearest.measured.mean() < 0.03 * len(points)


@pytest.mark.parametrize(("clusters", "iterations"), [(1, 1), (12, 4), (500, 0)])
def test_clustering_matches_integer_brute_force(spark, clusters, iterations):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.uniform(-2, 2) for _ in range(3)]) for vec_id in range(-50, 100)
    ]
    rows += [(vec_id, [-1e-9, 0.5, 1 / 1024]) for vec_id in range(100, 300)]
    rows += [(300, [0.0] * 3), (None, [1.0] * 3), *[(301, [900_000.0, 0.0, -3.0])] * 2]
    invalid_vectors = [None, [], [1.0] * 2, [1.0] * 4]
    invalid_vectors += [
        [1.0, component, 1.0] for component in (None, math.nan, math.inf)
    ]
    vectors = embeddings(spark, [*rows, *enumerate(invalid_vectors, 400)])
    centroids, assignments = brute_force(rows, clusters, iterations, seed=3)

    result = cluster_vectors(vectors, clusters, 3, iterations, seed=3)
    assert result.centroids.tolist() == centroids
    assert_same_rows(result.assignments, assignments)
    summaries = []
    for cluster_id, centroid in enumerate(centroids):
        distances = [
            distance for _, cluster, distance in assignments if cluster == cluster_id
        ]
        digest = hashlib.sha256(
            str(centroid)[1:-1].replace(" ", "").encode()
        ).hexdigest()
        inertia = sum(distance for *_, distance in assignments)
        summaries.append(
            (cluster_id, centroid, digest, len(distances), sum(distances), inertia)
        )
    assert_same_rows(result.clusters(), summaries)
    assert clusters == 1 or any(summary[3] == 0 for summary in summaries)


def test_returns_no_clusters_when_all_vectors_are_invalid(spark):
    result = cluster_vectors(embeddings(spark, [(1, None), (2, [math.nan])]), 8, 1)
    assert result.assignments.collect() == result.clusters().collect() == []


def test_sums_and_distances_do_not_overflow_silently(spark):
    distant_vectors = embeddings(
        spark, [(vec_id, [1.4e6 * (-1) ** vec_id]) for vec_id in range(10)]
    )
    summary = cluster_vectors(distant_vectors, 1, 1, iterations=1).clusters()
    assert collect_tuples(summary.select("centroid", "inertia")) == [([0], None)]
    with pytest.raises(PySparkException, match="smaller scale"):
        cluster_vectors(distant_vectors, 1, 1, scale=2048)
    with pytest.raises(ValueError, match="clusters times dimensions"):
        cluster_vectors(distant_vectors, 10**6, 768)


def test_job_matches_sql_definition(spark, medium_dir):
    clusters = jobs.vector_clusters(spark, medium_dir)
    assert_matches_sql(clusters, medium_dir, load_definition("vector_clusters"))
