"""Jobs that validate the raw message log and ingest it into typed tables.

Jobs that write output take an `output_dir`, defaulting to a new directory in the shared workspace.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seektrail.operators.combine import lookup
from seektrail.sources import activity_messages, log, metric_messages
from seektrail.sources.activity_messages import DEFAULT_TOPICS
from seektrail.sources.files import write_table
from seektrail.vocabulary import APP_EVENTS, BOOKMARKS, KEYSTROKES, QUERIES, VISITS
from seektrail.workspace import cached, scratch_dir


def validate_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write activity messages to valid and rejected partitions and return each message's status."""
    output_dir = output_dir or scratch_dir(spark, "validation")
    verdict = (
        F.when(F.col("status") == "ok", "valid").otherwise("rejected").alias("verdict")
    )
    decoded = activity_messages.read_decoded(spark, log.activity_log_path(data_dir))
    validated = decoded.select(*log.RAW_COLUMNS, "status", verdict)
    stored = write_table(validated, f"{output_dir}/messages", "verdict")
    return stored.select(*log.POSITION, "status")


def read_activity_log(
    spark: SparkSession, data_dir: str, topics: Mapping[str, str] = DEFAULT_TOPICS
) -> DataFrame:
    """Report each partition's message count, offset range and where a strict read would fail."""
    messages = log.read_log(spark, log.activity_log_path(data_dir), topics.values())
    partition_keys = ["topic", "msg_partition"]
    first_rejects = (
        log.rejected(activity_messages.decode(messages, topics))
        .groupBy(*partition_keys)
        .agg(
            F.min("msg_offset").alias("stop_offset"),
            F.min_by("status", "msg_offset").alias("stop_status"),
        )
    )
    offsets = messages.select(*log.POSITION).distinct()
    report = (
        lookup(offsets, first_rejects, partition_keys)
        .groupBy(*partition_keys, "stop_offset", "stop_status")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.expr("count_if(stop_offset IS NULL OR msg_offset < stop_offset)").alias(
                "readable"
            ),
        )
    )
    stats_columns = ("messages", "first_offset", "last_offset")
    return report.select(
        *partition_keys, *stats_columns, "stop_offset", "stop_status", "readable"
    )


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, source: str
) -> DataFrame:
    output_dir = output_dir or scratch_dir(spark, source)
    topics = {source: DEFAULT_TOPICS[source]}
    decoded = activity_messages.read_decoded(
        spark, log.activity_log_path(data_dir), topics
    )
    with cached(decoded):
        write_table(log.rejected(decoded), f"{output_dir}/quarantine/{source}")
        typed = activity_messages.select_typed_rows(decoded, source)
        return write_table(typed, f"{output_dir}/{source}")


def ingest_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode page enter and exit events into a typed table and quarantine invalid messages."""
    return _ingest(spark, data_dir, output_dir, VISITS)


def ingest_bookmarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode bookmarks into a typed table and quarantine invalid messages.

    Bookmarks use their arrival time as the event timestamp.
    """
    return _ingest(spark, data_dir, output_dir, BOOKMARKS)


def ingest_keystrokes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode keystrokes into a typed table and quarantine invalid messages."""
    return _ingest(spark, data_dir, output_dir, KEYSTROKES)


def ingest_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode submitted queries into a typed table and quarantine invalid messages."""
    return _ingest(spark, data_dir, output_dir, QUERIES)


def ingest_app_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode application events into a typed table and quarantine invalid messages."""
    return _ingest(spark, data_dir, output_dir, APP_EVENTS)


def recover_change_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover visits sent as change data capture (CDC) events, which validation rejects."""
    output_dir = output_dir or scratch_dir(spark, "recovery")
    raw = log.read_log(spark, log.activity_log_path(data_dir), [DEFAULT_TOPICS[VISITS]])
    visits = activity_messages.decode_change_events(raw).distinct()
    return write_table(visits, f"{output_dir}/recovered_visits")


def read_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode published metric topics into a typed table and quarantine invalid messages."""
    output_dir = output_dir or scratch_dir(spark, "metrics")
    with cached(
        metric_messages.read_decoded(spark, log.metric_log_path(data_dir))
    ) as decoded:
        write_table(log.rejected(decoded), f"{output_dir}/quarantine/metrics")
        return write_table(metric_messages.typed_rows(decoded), f"{output_dir}/metrics")
