"""Build a deduplicated activity timeline from the archive, aligned to server time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators import alignment
from seektrail.operators.alignment import MAX_PAUSE_MS
from seektrail.operators.ordered import ORDER_COLUMNS
from seektrail.sources import archive
from seektrail.sources.files import replace_table
from seektrail.workspace import materialize, release_materialized, scratch_dir


def aligned_activity_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pause_ms: int = MAX_PAUSE_MS,
) -> DataFrame:
    """Deduplicate resent records, align timestamps to server time and write a single timeline.

    ``aligned_ms`` is ``ts_ms`` plus the ``offset_ms`` of the record's session, so durations within
    a session are preserved and bookmarks are ordered correctly relative to other records.
    ``place`` is the per-user sequence number in that order. A rerun overwrites the table.
    """
    output_dir = output_dir or scratch_dir(spark, "timeline")
    intermediates = []

    def materialize_step(df: DataFrame) -> DataFrame:
        intermediates.append(materialize(df))
        return intermediates[-1]

    activity = archive.read_activity(spark, data_dir)
    timeline = alignment.align_activity(
        activity, materialize_step, max_pause_ms
    ).selectExpr(
        *archive.provenance_exprs(),
        "user_id",
        "url",
        "ts_ms",
        "offset_ms",
        "at_ms aligned_ms",
        "place",
    )
    stored = replace_table(timeline, f"{output_dir}/timeline")
    release_materialized(*intermediates)
    return stored


def client_clock_offsets(
    spark: SparkSession, data_dir: str, max_pause_ms: int = MAX_PAUSE_MS
) -> DataFrame:
    """Return each user's sessions with their estimated clock offset (server minus client)."""
    slots = alignment.estimate_slot_offsets(
        _load_distinct_records(spark, data_dir), max_pause_ms
    )
    sessions = slots.groupBy("user_id", "sitting", "offset_ms").agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("records").alias("records"),
    )
    return sessions.select("user_id", "first_ms", "last_ms", "records", "offset_ms")


def _load_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = alignment.deduplicate_records(archive.read_activity(spark, data_dir))
    return materialize(
        records.select("user_id", *ORDER_COLUMNS, "source", "url", "ts_ms", "msg_ts")
    )
