"""Replays of the archive and of published metrics with periodic state cleanup enabled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import Expiry
from seektrail.operators import bookmarks, pages, writing
from seektrail.operators.combine import union_by_name
from seektrail.operators.expiry import (
    filter_effective_toggles,
    deduplicate_visits,
    resets,
    filter_unexpired_gaps,
)
from seektrail.operators.ordered import RunningAggregate, running
from seektrail.operators.totals import as_metrics, measure
from seektrail.sources import metric_messages
from seektrail.sources.archive import provenance_exprs, read_activity
from seektrail.sources.log import metric_log_path, read_log
from seektrail.vocabulary import (
    BOOKMARKS,
    KEYSTROKES,
    QUERIES,
    RELEVANT_BOOKMARKS,
    TOTAL_COVER,
    TOTAL_PAGE_STAY,
    VISITS,
    WATCHED_TOPICS,
    WRITING_TIME,
)
from seektrail.workspace import materialize


def merged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published updates that keep a user's metrics from expiring."""
    decoded = metric_messages.decode(
        read_log(spark, metric_log_path(data_dir), WATCHED_TOPICS)
    )
    return metric_messages.typed_rows(decoded).distinct()


def metric_last_update(
    spark: SparkSession, data_dir: str, expiry: Expiry = Expiry()
) -> DataFrame:
    """Return the update count, last publish time and expiry time for each user and metric."""
    last_update = F.max("arrival_ms")
    return (
        merged_metrics(spark, data_dir)
        .groupBy("user_id", "metric_type")
        .agg(
            F.count("*").alias("updates"),
            last_update.alias("last_update_ms"),
            expiry.deadline(last_update).alias("expires_ms"),
        )
    )


def expiring_dedup(
    spark: SparkSession, data_dir: str, expiry: Expiry = Expiry()
) -> DataFrame:
    """Deduplicate visits and bookmarks, letting a page count again once its key expires."""
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS)
    deduplicated = union_by_name(
        deduplicate_visits(pages.page_visits(activity), expiry).withColumn(
            "delta", F.lit(1)
        ),
        filter_effective_toggles(bookmarks.get_toggles(activity), expiry),
    )
    events = deduplicated.selectExpr(
        *provenance_exprs(), "user_id", "url", "at_ms AS ts_ms", "delta"
    )
    expires_ms = F.when(F.col("delta") > 0, expiry.deadline(F.col("ts_ms")))
    return events.withColumn("expires_ms", expires_ms)


def expire_idle_metrics(
    spark: SparkSession, data_dir: str, expiry: Expiry = Expiry()
) -> DataFrame:
    """Replay the four totals, resetting idle ones to zero. Each reset increments ``life``."""
    activity = read_activity(spark, data_dir, VISITS, BOOKMARKS, KEYSTROKES, QUERIES)
    gaps = materialize(
        writing.counted_gaps(activity).selectExpr("*", "bigint(NULL) AS cut_at_ms")
    )
    increments = materialize(
        union_by_name(
            measure(
                deduplicate_visits(pages.page_visits(activity), expiry), TOTAL_COVER
            ),
            measure(
                filter_effective_toggles(bookmarks.get_toggles(activity), expiry),
                RELEVANT_BOOKMARKS,
                "delta",
            ),
            measure(filter_unexpired_gaps(gaps, expiry), WRITING_TIME, "gap_ms"),
            measure(pages.compute_page_stays(activity), TOTAL_PAGE_STAY, "stay_ms"),
        )
    )
    aggregates = {
        "amount": RunningAggregate(F.sum, F.col("amount")),
        "resets": RunningAggregate(F.sum, F.isnull("origin").cast("bigint")),
    }
    replayed = running(
        union_by_name(increments, resets(increments, expiry)),
        ["user_id", "metric_type"],
        aggregates,
    )
    updates = as_metrics(replayed.filter("origin IS NOT NULL")).withColumnRenamed(
        "at_ms", "ts_ms"
    )
    return updates.selectExpr(
        "user_id",
        "metric_type",
        "origin.seq",
        "ts_ms",
        "resets + 1 AS life",
        "metric_value",
    )
