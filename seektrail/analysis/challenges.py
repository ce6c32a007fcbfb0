"""Metrics per challenge attempt.

An attempt spans from a user's challenge start event to their next one and includes the records
in between. No state carries over between attempts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import bookmarks, markers, pages, studies, totals
from seektrail.operators.combine import lookup, full_outer_join
from seektrail.operators.ordered import (
    ORDER_COLUMNS,
    RunningAggregate,
    first_per_key,
    running,
    with_next,
)
from seektrail.sources.archive import read_activity
from seektrail.vocabulary import APP_EVENTS, KEYSTROKES, QUERIES
from seektrail.workspace import materialize


def key_by_attempt(activity: DataFrame, all_events: bool = False) -> DataFrame:
    """Return each attempt's records, including its start event, keyed by attempt instead of user.

    ``user_id`` becomes a struct of ``user_id`` and ``start_ms``, so every per-user operator
    computes its metric per attempt. No metric needs application events other than challenge
    starts, so they are filtered out unless `all_events` is set.
    """
    is_start = markers.is_challenge_start()
    records = (
        activity
        if all_events
        else activity.filter((F.col("source") != APP_EVENTS) | is_start)
    )
    required_cols = (
        "source",
        "url",
        "ts_ms",
        "visit_state",
        "bookmark_action",
        "relevant",
        "user_made",
    )
    start_time = F.when(is_start, F.col("at_ms"))
    attempt_activity = running(
        records.select(
            "user_id",
            *ORDER_COLUMNS,
            *required_cols,
            F.isnull(start_time).alias("follows")
        ),
        ["user_id"],
        {"start_ms": RunningAggregate(F.max, F.expr("IF(follows, NULL, at_ms)"))},
        order=("at_ms", "follows", "origin"),
    ).filter("start_ms IS NOT NULL")
    return materialize(
        attempt_activity.selectExpr(
            "struct(user_id, start_ms) AS user_id", *ORDER_COLUMNS, *required_cols
        )
    )


def count_queries_per_attempt(attempt_activity: DataFrame) -> DataFrame:
    """Count ``queries`` per attempt in the output of `key_by_attempt`, including zero counts."""
    return attempt_activity.groupBy("user_id").agg(
        F.count_if(F.col("source") == QUERIES).alias("queries")
    )


def challenge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics per attempt instead of over a user's full history."""
    activity = read_activity(spark, data_dir)
    starts = markers.filter_challenge_starts(activity).selectExpr(
        "user_id", *ORDER_COLUMNS, "at_ms AS start_ms"
    )
    attempts = with_next(
        first_per_key(starts, ["user_id", "start_ms"]), ["user_id"], "at_ms"
    )
    end_times = attempts.selectExpr(
        "struct(user_id, start_ms) AS user_id", "next.at_ms AS end_ms"
    )
    attempt_activity = key_by_attempt(activity)
    metric_cols = list(totals.VALUE_COLUMNS.values())
    return (
        totals.compute_final_values(
            attempt_activity, end_times, count_queries_per_attempt(attempt_activity)
        )
        .select("user_id.*", "end_ms", "queries", *metric_cols)
        .fillna(0, metric_cols)
    )


def search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts per study at each funnel step: query, page open, then relevant bookmark."""
    activity = read_activity(spark, data_dir)
    attempt_activity = key_by_attempt(activity.filter(F.col("source") != KEYSTROKES))
    query_time = F.when(F.col("source") == QUERIES, F.col("ts_ms"))
    bookmark_events = bookmarks.get_toggles(attempt_activity).filter("opens")
    time_bounds = full_outer_join(
        ["user_id"],
        attempt_activity.groupBy("user_id").agg(
            F.min(query_time).alias("first_query_ms")
        ),
        bookmark_events.groupBy("user_id").agg(
            F.max("ts_ms").alias("last_bookmark_ms")
        ),
    )
    first_opens = (
        lookup(
            pages.filter_page_enters(attempt_activity),
            time_bounds,
            ["user_id"],
            "inner",
        )
        .filter("ts_ms >= first_query_ms")
        .groupBy("user_id")
        .agg(F.min("ts_ms").alias("first_open_ms"))
    )
    attempts = time_bounds.join(first_opens, "user_id", "left").withColumn(
        "user_id", F.col("user_id.user_id")
    )
    return (
        lookup(attempts, studies.get_study_members(activity), ["user_id"], "inner")
        .groupBy("study_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count("first_query_ms").alias("queried"),
            F.count("first_open_ms").alias("opened"),
            F.expr("count_if(last_bookmark_ms >= first_open_ms)").alias("bookmarked"),
        )
    )
