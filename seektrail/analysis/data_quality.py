"""Data quality checks for the assumptions that the metrics make about their input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.functions.clock import MINUTE_MS, utc_date, elapsed_ms_long
from seektrail.operators.combine import full_outer_join
from seektrail.operators.ordered import RunningAggregate, running
from seektrail.sources import activity_messages, log
from seektrail.sources.archive import SOURCE_SPECIFIC_COLUMNS, read_activity
from seektrail.vocabulary import APP_EVENTS, KEYSTROKES, QUERIES, VISITS

# Bookmarks are excluded because they only have an arrival timestamp.
_CLIENT_TIMESTAMP_TABLES = (VISITS, KEYSTROKES, QUERIES, APP_EVENTS)
_SEQ_BUCKETS = 2**15


def arrival_delay_report(
    spark: SparkSession, data_dir: str, late_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Count early, late, out-of-order and resent records per table and arrival date.

    These are the records that make live metrics differ from the backfilled history.
    """
    activity = read_activity(spark, data_dir, *_CLIENT_TIMESTAMP_TABLES)
    delay = elapsed_ms_long("ts_ms", "unix_millis(msg_ts)")
    records = activity.withColumns(
        {"arrival_date": utc_date(F.unix_millis("msg_ts")), "delay_ms": delay}
    )

    # Use quantiles so that a single seq outlier can't push all other rows into one bucket.
    seq_bounds = F.percentile_approx(F.col("seq").cast("double"), [0.01, 0.99], 1000)
    width = F.greatest((seq_bounds[1] - seq_bounds[0]) / _SEQ_BUCKETS, F.lit(1)).cast(
        "bigint"
    )
    # One row per table, so it is safe to broadcast.
    bucket_widths = activity.groupBy("source").agg(width.alias("slice_width"))
    with_running_max = running(
        records.join(F.broadcast(bucket_widths), "source"),
        ["source", "user_id"],
        {"newest_ms": RunningAggregate(F.max, F.col("ts_ms"))},
        order=["seq"],
        slices=F.expr("seq DIV slice_width"),
    )
    group_keys = ["source", "arrival_date"]
    delay_stats = with_running_max.groupBy(*group_keys).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("delay_ms") < 0).alias("ahead"),
        F.count_if(F.col("delay_ms") > late_ms).alias("late"),
        F.count_if(F.col("ts_ms") < F.col("newest_ms")).alias("out_of_order"),
        F.max("delay_ms").alias("max_delay_ms"),
    )

    payload_cols = [
        name
        for source in _CLIENT_TIMESTAMP_TABLES
        for name in SOURCE_SPECIFIC_COLUMNS[source]
    ]
    distinct_counts = (
        records.groupBy("source", "user_id", "study_id", "url", "ts_ms", *payload_cols)
        .agg(F.min_by("arrival_date", "seq").alias("arrival_date"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("originals"))
    )
    return full_outer_join(group_keys, delay_stats, distinct_counts).selectExpr(
        "source AS source_table",
        "arrival_date",
        "records",
        "ahead",
        "late",
        "out_of_order",
        "records - coalesce(originals, 0) AS resent",
        "max_delay_ms",
    )


def identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose message key and user id differ, or who span multiple partitions or studies."""
    keyed_partition = F.when(F.isnotnull("msg_key"), F.col("msg_partition")).alias(
        "partition"
    )
    decoded = activity_messages.decode(
        log.read_log(spark, log.activity_log_path(data_dir))
    )
    return (
        log.deduplicate_messages(log.accepted(decoded))
        .groupBy("user_id", keyed_partition, "study_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("user_id") != F.col("claimed_user_id")).alias(
                "mismatched"
            ),
        )
        .groupBy("user_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("mismatched").alias("mismatched"),
            F.count_distinct("partition").alias("partition_count"),
            F.count_distinct("study_id").alias("study_count"),
        )
        .filter("mismatched > 0 OR partition_count > 1 OR study_count > 1")
    )
