"""K-means clustering of embeddings using exact integer arithmetic.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks look up each
vector's nearest centroid and emit one partial sum per centroid, so vectors are never shuffled and
cluster skew adds no cost. Integer sums are order-independent, so partitioning doesn't affect the result.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seektrail.llm.frames import create_lookup_table, store
from seektrail.llm.texts import Texts
from seektrail.llm.vantage_tree import MAX_NORM, VantageTree
from seektrail.sources.files import create_empty_df
from seektrail.workspace import release_materialized

# Limits the centroid data collected and broadcast in each iteration to 128 MB.
MAX_COMPONENTS = 1 << 24

_COMPONENT = np.dtype("<i4")
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


class ClusteringResult(NamedTuple):
    """The final `centroids`, and each vector's ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return a small summary table with one row per ``cluster``, including empty clusters.

        Each row has the ``centroid``, the ``centroid_sha256`` of its comma-separated components, the
        number of ``vectors``, and the sum of squared distances for the cluster (``cluster_inertia``)
        and for all clusters (``inertia``). A sum that overflows a long is null.
        """
        distance_sum = F.sum(F.col("distance").cast("decimal(19)"))
        cluster_stats = (
            self.assignments.groupBy("cluster")
            .agg(F.count("*"), distance_sum)
            .collect()
        )
        sizes = {cluster: size for cluster, size, _ in cluster_stats}
        inertias = {cluster: int(inertia) for cluster, _, inertia in cluster_stats}
        total_inertia = _long_or_null(sum(inertias.values()))
        rows = []
        for cluster, centroid in enumerate(self.centroids.tolist()):
            digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            cluster_inertia = _long_or_null(inertias.get(cluster, 0))
            rows.append(
                (
                    cluster,
                    centroid,
                    digest,
                    sizes.get(cluster, 0),
                    cluster_inertia,
                    total_inertia,
                )
            )
        return create_lookup_table(
            self.assignments.sparkSession,
            rows,
            "cluster int, centroid array<long>, centroid_sha256 string, vectors long,"
            " cluster_inertia long, inertia long",
        )


def cluster_vectors(
    vectors_df: DataFrame,
    clusters: int,
    dimensions: int,
    iterations: int = 10,
    scale: int = 1024,
    seed: int = 0,
    leaf_size: int = 2,
) -> ClusteringResult:
    """Cluster (``vec_id``, ``embedding``) rows, quantising each component x to floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. Each iteration assigns vectors to their nearest centroid (the lowest index on ties) and
    updates each non-empty cluster's centroid to its mean, rounded down. A final assignment follows.

    Vectors are dropped if they are null, don't have `dimensions` components, or contain a null or
    non-finite value. All other rows are used, including zero vectors and duplicates. During
    initialisation, null ids sort last and equal ids are ordered by vector. There are never more
    centroids than vectors, so empty input yields none. Other columns are ignored. A scaled vector
    whose norm exceeds `MAX_NORM` raises an error, since its distances could overflow a long.
    """
    if min(clusters, dimensions) < 1 or clusters * dimensions > MAX_COMPONENTS:
        raise ValueError(
            f"clusters times dimensions must be from 1 to {MAX_COMPONENTS}"
        )
    spark = vectors_df.sparkSession
    valid_size_df = vectors_df.filter(F.size("embedding") == dimensions)
    quantised_df = valid_size_df.select(
        F.col("vec_id").cast("long"), "embedding"
    ).mapInArrow(
        partial(_quantise, dimensions=dimensions, scale=scale),
        "vec_id long, point binary",
    )
    points_df = store(quantised_df)
    centroids = _init_centroids(points_df, clusters, seed).reshape(-1, dimensions)
    assignments_df = create_empty_df(spark, _ASSIGNMENT_SCHEMA)
    if len(centroids):
        for _ in range(iterations):
            centroids = _update_centroids(points_df, VantageTree(centroids, leaf_size))
        tree = spark.sparkContext.broadcast(VantageTree(centroids, leaf_size))
        assignments_df = store(
            points_df.mapInArrow(
                partial(_assign_clusters, tree=tree), _ASSIGNMENT_SCHEMA
            )
        )
        tree.destroy()
    release_materialized(points_df)
    return ClusteringResult(centroids, assignments_df)


def _quantise(
    batches: Iterator[pa.RecordBatch], dimensions: int, scale: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components = batch["embedding"].flatten().cast(pa.float64())
        vectors = components.to_numpy(zero_copy_only=False).reshape(-1, dimensions)
        is_finite = np.isfinite(vectors).all(axis=1)
        quantised = np.floor(scale * vectors[is_finite])
        if (np.linalg.norm(quantised, axis=1) > MAX_NORM).any():
            raise ValueError(
                f"a scaled vector is longer than {MAX_NORM}; choose a smaller scale"
            )
        buffer = pa.py_buffer(quantised.astype(_COMPONENT).tobytes())
        point_type = pa.binary(dimensions * _COMPONENT.itemsize)
        points = pa.Array.from_buffers(point_type, len(quantised), [None, buffer]).cast(
            pa.binary()
        )
        yield pa.record_batch(
            {"vec_id": batch["vec_id"].filter(is_finite), "point": points}
        )


def _init_centroids(points_df: DataFrame, clusters: int, seed: int) -> np.ndarray:
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample_df = (
        points_df.withColumn("lot", sample_hash)
        .orderBy(F.asc_nulls_last("lot"), "point")
        .limit(clusters)
    )
    buffer = b"".join(row.point for row in sample_df.collect())
    return np.frombuffer(buffer, _COMPONENT).astype(np.int64)


def _update_centroids(points_df: DataFrame, centroid_tree: VantageTree) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    tree = points_df.sparkSession.sparkContext.broadcast(centroid_tree)
    partial_sums_df = points_df.select("point").mapInArrow(
        partial(_sum_by_centroid, tree=tree), "component long, total long, vectors long"
    )
    means = (
        partial_sums_df.groupBy("component")
        .agg(
            F.expr("sum(CAST(total AS decimal(19))) AS total"),
            F.sum("vectors").alias("vectors"),
        )
        .selectExpr("component", "(total - pmod(total, vectors)) DIV vectors AS mean")
        .toArrow()
    )
    tree.destroy()
    new_centroids = centroid_tree.points.copy()
    new_centroids.flat[means["component"].to_numpy()] = means["mean"].to_numpy()
    return new_centroids


def _sum_by_centroid(
    batches: Iterator[pa.RecordBatch], tree: Broadcast
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(tree.value.points)
    cluster_sizes = np.zeros(len(sums), np.int64)
    for batch in batches:
        vectors = _decode_vectors(batch, tree.value)
        cluster_ids = tree.value.nearest(vectors).point
        np.add.at(sums, cluster_ids, vectors)
        cluster_sizes += np.bincount(cluster_ids, minlength=len(cluster_sizes))
    counts = np.repeat(cluster_sizes, sums.shape[1])
    nonempty_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "component": nonempty_indices,
            "total": sums.flat[nonempty_indices],
            "vectors": counts[nonempty_indices],
        }
    )


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], tree: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster_ids, distances, _ = tree.value.nearest(
            _decode_vectors(batch, tree.value)
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "cluster": cluster_ids.astype(np.int32),
                "distance": distances,
            }
        )


def _decode_vectors(batch: pa.RecordBatch, tree: VantageTree) -> np.ndarray:
    components = Texts.of(batch["point"]).data.view(_COMPONENT)
    return components.reshape(-1, tree.points.shape[1]).astype(np.int64)


def _long_or_null(value: int) -> int | None:
    return value if value < 2**63 else None
