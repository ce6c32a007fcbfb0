"""User segmentation by k-means clustering of per-user totals."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import totals
from seektrail.session import run_concurrently
from seektrail.sources.archive import read_activity
from seektrail.sources.files import create_empty_df, write_table
from seektrail.vocabulary import BOOKMARKS, KEYSTROKES, QUERIES, TOTALS, VISITS
from seektrail.workspace import materialize, scratch_dir

_FEATURES = [totals.VALUE_COLUMNS[metric] for metric in TOTALS]


def searcher_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 4,
    restarts: int = 8,
) -> DataFrame:
    """Assign each user to a segment and compute their distance to its centroid.

    The features are ln(1 + x) of the user's four totals, standardised over all users. The job
    writes the ``scaling`` and ``centres`` tables, which can be used to assign new users.
    """
    output_dir = output_dir or scratch_dir(spark, "segments")
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS, KEYSTROKES, QUERIES)
    log_features = (F.log1p(name).alias(name) for name in _FEATURES)
    users = materialize(
        totals.compute_final_values(activity).fillna(0).select("user_id", *log_features)
    )
    if users.isEmpty():
        return create_empty_df(spark, "user_id string, segment int, distance double")

    scaling = users.agg(
        F.struct(*(F.avg(name).alias(name) for name in _FEATURES)).alias("mean"),
        F.struct(*(F.stddev_pop(name).alias(name) for name in _FEATURES)).alias(
            "deviation"
        ),
    )
    mean, stddev = write_table(scaling, f"{output_dir}/scaling").first()
    scaled_features = (
        (
            (F.col(name) - mean[name]) / stddev[name]
            if stddev[name] > 1e-12
            else F.lit(0.0)
        )
        for name in _FEATURES
    )
    points = users.select("user_id", F.array(*scaled_features).alias("point"))
    assignments = _with_segment(points, segments, restarts)

    dims = range(len(_FEATURES))
    centroid = F.array(*(F.avg(F.col("point")[dim]) for dim in dims))
    centroids = assignments.groupBy("segment").agg(
        centroid.alias("centre"), F.count("*").alias("users")
    )
    centroids = write_table(centroids, f"{output_dir}/centres")
    squared_diffs = ((F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    # One row per segment, so it is safe to broadcast.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "segment", F.sqrt(sum(squared_diffs)).alias("distance")
    )


def _with_segment(points: DataFrame, num_segments: int, restarts: int) -> DataFrame:
    """Assign segments using the lowest-cost restart, since k-means only finds a local optimum."""
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(num_segments + 1)
    )
    if len(distinct_points) <= num_segments:
        segment_id = F.array_position(F.lit(distinct_points), F.col("point")) - 1
        return points.withColumn("segment", segment_id.cast("int"))

    points = points.withColumn("features", array_to_vector(F.col("point")))
    weighted = materialize(points.groupBy("features").count())
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed,
            initSteps=max(num_segments - 1, 2),
            maxIter=100,
            tol=1e-3,
            weightCol="count",
            predictionCol="segment",
        )
        for seed in range(restarts)
    )
    models = run_concurrently(
        points.sparkSession, (partial(kmeans.fit, weighted) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
